"""Count tokens without materialising them, by running a compiled tokenizer over all text chunks at once.

The texts in a batch are concatenated and split into fixed-length chunks, regardless of word boundaries. Each
chunk defines a map from its entry state to its exit state and the number of tokens emitted. Composing these
maps is associative, so a prefix scan finds every chunk's actual state and cumulative count in a logarithmic
number of steps. One very large text therefore vectorises as well as many small ones.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from timepoint.llm.buffers import sizes_to_offsets, slice_by_bytes
from timepoint.llm.transducer import START_STATE, CountingTransducer
from timepoint.llm.vocabularies import make_cached_loader

CHUNK_LENGTH = 256

# A worker clears its transition cache once it exceeds this size, which bounds memory usage.
MOST_TRANSITIONS = 1_800_000

_LOOKBEHIND = 24


def count_tokens(
    docs: DataFrame, tokenizer_path: str, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Add `n_tokens`, the token count of `text` under a BPE tokenizer with end-of-word suffixes, without a shuffle.

    BOS and EOS tokens are not added; a special token that appears in the text counts as one token. Null and empty
    texts have 0 tokens. All rows are kept, including duplicates, and an existing `n_tokens` column is replaced.
    Texts are never truncated, and empty input produces an empty result.
    """
    load_transducer = make_cached_loader(
        docs.sparkSession, tokenizer_path, CountingTransducer
    )

    @arrow_udf("bigint")
    def token_count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts = [
                count_tokens_by_prefix_scan(
                    load_transducer(), texts[rows].to_pylist(), chunk_length
                )
                for rows in slice_by_bytes(texts)
            ]
            yield pa.array(np.concatenate(counts))

    return docs.withColumn(
        "n_tokens", token_count(make_valid_utf8(coalesce("text", lit(""))))
    )


def count_tokens_by_prefix_scan(
    transducer: CountingTransducer, texts: list[str], chunk_length: int = CHUNK_LENGTH
) -> np.ndarray:
    """Return the token count of each text."""
    if len(transducer.transitions) > MOST_TRANSITIONS:
        transducer.forget()
    inputs = [transducer.symbols(text) for text in texts]
    text_offsets = sizes_to_offsets([len(symbols) for symbols in inputs])
    padded = "".join([*inputs, " " * (chunk_length - text_offsets[-1] % chunk_length)])
    chunks = np.frombuffer(
        padded.encode("utf-32-le", "surrogatepass"), np.uint32
    ).reshape(-1, chunk_length)

    entry_states, successors, emitted = _build_state_maps(transducer, chunks)
    prefix_successors, prefix_counts = _prefix_scan(successors, emitted)
    chunk_indices, offsets_in_chunk = np.divmod(text_offsets, chunk_length)
    states = entry_states[
        chunk_indices, np.append(0, prefix_successors[:, 0])[chunk_indices]
    ]
    return np.diff(
        np.append(0, prefix_counts[:, 0])[chunk_indices]
        + _run_transducer(transducer, states, chunks[chunk_indices], offsets_in_chunk)[
            1
        ]
    )


def _run_transducer(
    transducer: CountingTransducer,
    states: np.ndarray,
    chunks: np.ndarray,
    prefix_lengths: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Process all chunks in lockstep; return their final states and token counts.

    If `prefix_lengths` is given, tokens are only counted for that many leading symbols of each chunk.
    """
    total = np.zeros(len(states), np.int64)
    for position, symbols in enumerate(np.ascontiguousarray(chunks.T)):
        states, emitted = transducer.step(states, symbols)
        total += (
            emitted if prefix_lengths is None else emitted * (position < prefix_lengths)
        )
    return states, total


def _build_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build each chunk's state map, with entry states that cover every exit state of the previous chunk.

    Returns the entry states per chunk and, for each entry state of every chunk but the last, the column index of
    the resulting entry state in the next chunk and the number of tokens emitted. The state only depends on the
    current word, so the end of the previous chunk almost always predicts the one state needed. Any missing states
    are added iteratively.
    """
    predicted, _ = _run_transducer(
        transducer, np.full(len(chunks), START_STATE), chunks[:, -_LOOKBEHIND:]
    )
    rows = np.arange(len(chunks))
    states = np.append(START_STATE, predicted[:-1])
    maps = np.empty((3, len(chunks), 0), np.int64)
    state_counts = np.zeros(len(chunks), np.int64)
    max_distance = 1
    while len(rows):
        if state_counts[rows].max() == maps.shape[2]:
            maps = np.pad(maps, [(0, 0), (0, 0), (0, 1)], constant_values=-1)
        maps[:, rows, state_counts[rows]] = states, *_run_transducer(
            transducer, states, chunks[rows]
        )
        state_counts[rows] += 1
        entry_states, exit_states, emitted = maps
        matches = exit_states[:-1, :, None] == entry_states[1:, None, :]
        missing = np.where(matches.any(axis=2), -1, exit_states[:-1]).max(axis=1)
        rows, states = _propagate_missing_states(
            np.append(-1, missing), entry_states, max_distance
        )
        max_distance = min(2 * max_distance, len(chunks))
    return entry_states, matches.argmax(axis=2), emitted[:-1]


def _propagate_missing_states(
    missing: np.ndarray, entry_states: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-fill each missing state to the following chunks, which all need it in a very long periodic word."""
    rows = np.arange(len(missing))
    source_rows = np.maximum.accumulate(np.where(missing >= 0, rows, 0))
    candidates = missing[source_rows]
    is_new = (
        (candidates >= 0)
        & (rows - source_rows < max_distance)
        & (entry_states != candidates[:, None]).all(axis=1)
    )
    return rows[is_new], candidates[is_new]


def _prefix_scan(
    successors: np.ndarray, emitted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compose each state map with all preceding maps, doubling the stride at each step."""
    successors = successors.copy()
    emitted = emitted.copy()
    stride = 1
    while stride < len(successors):
        intermediate = successors[:-stride]
        emitted[stride:] = emitted[:-stride] + np.take_along_axis(
            emitted[stride:], intermediate, axis=1
        )
        successors[stride:] = np.take_along_axis(
            successors[stride:], intermediate, axis=1
        )
        stride *= 2
    return successors, emitted
