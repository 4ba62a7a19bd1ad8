"""Byte-level BPE encoding of texts to token ids, with a cache so that frequent words are encoded only once."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from timepoint.llm.buffers import to_binary_array, sizes_to_offsets, flatten_to_bytes

TOKEN_ID_BYTES = 4

# Word cache limits: the number of entries and the tokens per entry.
_MAX_CACHED_WORDS = 500_000
_MAX_TOKENS_PER_CACHED_WORD = 12
_ENCODE_BATCH_SIZE = 256

# The UTF-8 lead bytes of all whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]


class WordCachingEncoder:
    """Produces the same ids as the tokenizer with `add_special_tokens=False`, as little-endian 32-bit integers.

    Byte-level BPE always starts a new token at a space followed by non-whitespace. Texts are split at these
    boundaries and each word is looked up in the cache. Other tokenizer types encode each text without splitting.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cuts_at_spaces = _cuts_at_spaces(config)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._starts_word = np.ones(256, bool)
        self._starts_word[_WHITESPACE_LEAD_BYTES] = False
        for token in config["added_tokens"]:
            self._token_bytes[token["id"]] = len(
                content_bytes := token["content"].encode()
            )
            self._starts_word[content_bytes[0]] = False
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text as a binary value. Texts must be non-null."""
        if not self._cuts_at_spaces:
            return pa.array(
                [ids.tobytes() for ids in self._ids(texts.to_pylist())], pa.binary()
            )
        data, text_offsets = flatten_to_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[spaces[self._starts_word[data[spaces + 1]]]] = True
        is_boundary[text_offsets[1:] - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten_to_bytes(
            self._word_ids(words.dictionary).take(words.indices)
        )
        return to_binary_array(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _word_ids(self, words: pa.Array) -> pa.Array:
        word_bytes = words.to_numpy(False)
        cached_ids = pa.array(list(map(self._known.get, word_bytes)), pa.binary())
        is_miss = cached_ids.is_null().to_numpy(False)
        new_ids = self._encode_in_rows(words.filter(is_miss))
        if len(self._known) + len(new_ids) > _MAX_CACHED_WORDS:
            self._known = {word: self._known[word] for word in word_bytes[~is_miss]}
        is_cacheable = (
            pc.binary_length(new_ids).to_numpy()
            <= _MAX_TOKENS_PER_CACHED_WORD * TOKEN_ID_BYTES
        )
        self._known.update(
            zip(
                word_bytes[is_miss][is_cacheable], new_ids.to_numpy(False)[is_cacheable]
            )
        )
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _encode_in_rows(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches, then split the ids per word using the tokens' byte lengths.

        A word that starts at a space boundary can be appended to any other word without changing its tokens.
        """
        data, offsets = flatten_to_bytes(words)
        starts = offsets[:-1]
        can_append = (data[starts] == ord(" ")) & self._starts_word[
            data[np.minimum(starts + 1, offsets[1:] - 1)]
        ]
        can_append[::_ENCODE_BATCH_SIZE] = False
        batches = to_binary_array(
            data, np.append(starts[~can_append], offsets[-1])
        ).cast(pa.string())
        ids = np.concatenate(self._ids(batches.to_pylist() or [""]))
        return to_binary_array(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
            * TOKEN_ID_BYTES,
        )

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, "<u4") for encoding in encodings]


def _cuts_at_spaces(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        model["type"] == "BPE"
        and not (
            config["normalizer"]
            or model["end_of_word_suffix"]
            or model["continuing_subword_prefix"]
        )
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
    )
