"""Compile a BPE tokenizer with end-of-word suffixes into a deterministic transducer that emits token counts.

Byte-pair encoding only needs bounded lookahead: after a few more bytes, a token is final regardless of what
follows. A state therefore consists of the current word's type and its pending bytes. A transition consumes one
character and emits the number of tokens it finalises. The state space is finite but too large to enumerate, so
transitions are compiled on first use, as in a regex engine's lazy DFA.
"""

import json
import re
import sys
import unicodedata
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer, normalizers

START_STATE = 0

# The normalizer and pre-tokenizer steps that the transducer reproduces.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

# Character types. A state's name is its word type followed by its pending bytes.
_BLANK, _LETTER, _DIGIT, _SIGN, _CONTRACTION = " LDSC"

# Special tokens are replaced by a lone surrogate, which cannot occur in valid text.
_SPECIAL_TOKEN_SENTINEL = "\ud800"

_CODE_POINT_BITS = 21
_NO_MERGE = sys.maxsize


class CountingTransducer:
    """Token counter compiled from the JSON of a tokenizer that lowercases, splits words and marks word ends."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _validate_tokenizer_config(config)
        model = config["model"]
        self._tokenizer = Tokenizer.from_str(definition)
        self._word_end = model["end_of_word_suffix"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        tokens = {token.removesuffix(self._word_end) for token in model["vocab"]}
        self._token_starts = {
            token[:end] for token in tokens for end in range(1, len(token) + 1)
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._read = lru_cache(2**16)(self._read)
        self._cuts = lru_cache(2**17)(self._cuts)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled transitions. This invalidates every state id except `START_STATE`."""
        self._names, self._numbers = [_BLANK], {_BLANK: START_STATE}
        self.transitions = _TransitionTable()

    def symbols(self, text: str) -> str:
        """Return `text` in NFC form, with sentinels for special tokens and a trailing space to end the last word."""
        to_nfc = normalizers.NFC().normalize_str
        parts = self._specials.split(text)
        return (
            _SPECIAL_TOKEN_SENTINEL.join(
                part if unicodedata.is_normalized("NFC", part) else to_nfc(part)
                for part in parts
            )
            + " "
        )

    def step(
        self, states: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one transition to each state; return the next states and emitted token counts."""
        keys = states << _CODE_POINT_BITS | code_points
        values = self.transitions.get(keys)
        if len(missing := np.flatnonzero(values < 0)):
            new_keys, inverse = np.unique(keys[missing], return_inverse=True)
            compiled = np.fromiter(
                map(self._compile, new_keys.tolist()), np.int64, len(new_keys)
            )
            self.transitions.add(new_keys, compiled)
            values[missing] = compiled[inverse]
        return values >> 16, values & 0xFFFF

    def _compile(self, key: int) -> int:
        state_id, code_point = divmod(key, 1 << _CODE_POINT_BITS)
        state = self._names[state_id]
        character = chr(code_point)
        emitted = int(character == _SPECIAL_TOKEN_SENTINEL)
        for char_type, char_bytes in self._read(" " if emitted else character):
            state, token_count = self._advance(state, char_type, char_bytes)
            emitted += token_count
        if (state_id := self._numbers.setdefault(state, len(self._names))) == len(
            self._names
        ):
            self._names.append(state)
        return state_id << 16 | emitted

    def _read(self, character: str) -> list[tuple[str, str]]:
        """Return the type and bytes of each character this normalises to, using the tokenizer's Unicode tables."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        result = []
        for normalised in self._tokenizer.normalizer.normalize_str(character):
            if not (pre_tokens := pre_tokenize(normalised)):
                result.append((_BLANK, ""))
            elif len(pre_tokenize("x" + normalised)) == 1:
                result.append((_LETTER, pre_tokens[0][0]))
            else:
                result.append(
                    (
                        _SIGN if len(pre_tokenize("!" + normalised)) == 1 else _DIGIT,
                        pre_tokens[0][0],
                    )
                )
        return result

    def _advance(self, state: str, char_type: str, char_bytes: str) -> tuple[str, int]:
        word_type, pending = state[0], state[1:]
        if word_type == _CONTRACTION:
            if pending + char_bytes in _CONTRACTIONS:
                return _BLANK, self._word_tokens(pending + char_bytes)
            if char_bytes and any(
                contraction.startswith(pending + char_bytes)
                for contraction in _CONTRACTIONS
            ):
                return state + char_bytes, 0
            if pending == "'":
                return self._advance(_SIGN + pending, char_type, char_bytes)
            state, emitted = self._advance(_LETTER + pending[1:], char_type, char_bytes)
            return state, emitted + 1
        if word_type == char_type != _BLANK:
            pending, emitted = self._decide(pending + char_bytes)
            return char_type + pending, emitted
        emitted = self._word_tokens(pending)
        if char_type == _DIGIT:
            return _BLANK, emitted + self._word_tokens(char_bytes)
        return (_CONTRACTION if char_bytes == "'" else char_type) + char_bytes, emitted

    def _decide(self, pending: str) -> tuple[str, int]:
        """Finalise the tokens that no further input can change; return the remaining bytes and the token count.

        The token containing the last byte must start where the remaining bytes are a prefix of a vocabulary token,
        and the bytes before a token are encoded independently of it. Boundaries common to all such encodings are
        final.
        """
        boundary_mask = -1
        for start in range(len(pending)):
            if pending[start:] in self._token_starts and not (
                boundary_mask := boundary_mask & self._cuts(pending[:start], "")
            ):
                break
        return pending[boundary_mask.bit_length() :], boundary_mask.bit_count()

    def _word_tokens(self, pending: str) -> int:
        return self._cuts(pending, self._word_end).bit_count()

    def _cuts(self, word_bytes: str, suffix: str) -> int:
        """Apply BPE merges in rank order and return a bitmask marking the last byte of each token."""
        if not word_bytes:
            return 0
        parts = [*word_bytes[:-1], word_bytes[-1] + suffix]
        ends = list(range(len(word_bytes)))
        get_rank = self._ranks.get
        ranks = [get_rank(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (min_rank := min(ranks)) != _NO_MERGE:
            index = ranks.index(min_rank)
            parts[index] += parts.pop(index + 1)
            del ends[index], ranks[index]
            if index:
                ranks[index - 1] = get_rank((parts[index - 1], parts[index]), _NO_MERGE)
            if index < len(ranks):
                ranks[index] = get_rank((parts[index], parts[index + 1]), _NO_MERGE)
        return sum(1 << end for end in ends)


def _validate_tokenizer_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
    if not (
        model["type"] == "BPE"
        and model["end_of_word_suffix"]
        and not (
            model["dropout"]
            or model["continuing_subword_prefix"]
            or model.get("ignore_merges")
        )
        and (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [pre_tokenizer["type"] for pre_tokenizer in pre_tokenizers]
        == ["Split", "ByteLevel"]
        and pre_tokenizers[0]["pattern"] == {"Regex": _WORD_PATTERN}
        and not (
            pre_tokenizers[1]["add_prefix_space"] or pre_tokenizers[1]["use_regex"]
        )
        and not any(
            token["normalized"] or token["single_word"]
            for token in config["added_tokens"]
        )
    ):
        raise ValueError(
            "Only lower-casing, byte-level BPE tokenizers with word ends can be compiled."
        )


class _TransitionTable:
    """A linear-probing hash table of non-negative integers, with vectorised lookups and inserts."""

    def __init__(self):
        self._size = 0
        self._slots = np.full((2**12, 2), -1, np.int64)

    def __len__(self) -> int:
        return self._size

    def get(self, keys: np.ndarray) -> np.ndarray:
        """Return the value for each key, or -1 if the key is missing."""
        slot_indices = self._homes(keys)
        entries = self._slots.take(slot_indices, axis=0)
        unresolved = np.flatnonzero(entries[:, 0] != keys)
        while len(
            unresolved := unresolved[
                (entries[unresolved, 0] >= 0)
                & (entries[unresolved, 0] != keys[unresolved])
            ]
        ):
            slot_indices[unresolved] += 1
            entries[unresolved] = self._slots.take(
                slot_indices[unresolved], axis=0, mode="wrap"
            )
        return entries[:, 1]

    def add(self, keys: np.ndarray, values: np.ndarray) -> None:
        self._size += len(keys)
        entries = np.column_stack([keys, values])
        if 2 * self._size > len(self._slots):
            entries = np.concatenate([self._slots[self._slots[:, 0] >= 0], entries])
            self._slots = np.full((2 << self._size.bit_length(), 2), -1, np.int64)
        slot_indices = self._homes(entries[:, 0])
        while len(entries):
            candidates = np.flatnonzero(self._slots[slot_indices, 0] < 0)
            to_insert = candidates[
                np.unique(slot_indices[candidates], return_index=True)[1]
            ]
            self._slots[slot_indices[to_insert]] = entries[to_insert]
            entries = np.delete(entries, to_insert, 0)
            slot_indices = (np.delete(slot_indices, to_insert) + 1) % len(self._slots)

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (hashes >> np.uint64(65 - len(self._slots).bit_length())).view(np.int64)
