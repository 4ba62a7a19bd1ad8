"""Group the sliding windows of a text into super-k-mers by their minimiser.

A window's minimiser is its n-gram with the smallest hash, with ties going to the leftmost. It depends only on the
window's content, so identical windows have the same minimiser at the same offset, wherever they occur. Adjacent
windows usually share a minimiser, and such a run of windows (a super-k-mer) can be processed as one string.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from timepoint.llm.buffers import find_run_starts, concat_ranges

_WINDOWS_PER_BLOCK = 2**15
_MAX_SUPER_KMERS_PER_BATCH = 2**17
_POSITION_MASK = np.uint64(2**24 - 1)
# The low bits of a key select its bucket, and the remaining bits select its key partition.
_ROUTING_KEY_BITS = 40
_GOLDEN_RATIO = 0x9E3779B97F4A7C15


class SuperKmers(NamedTuple):
    """Runs of windows, each with its symbol range [`start`, `end`) and its minimiser's position and hash."""

    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    key: np.ndarray


class KeySelection(NamedTuple):
    """The `hot` minimisers to avoid as routing keys, and the key partition to select (`part` out of `parts`)."""

    hot: tuple[int, ...] = ()
    part: int = 0
    parts: int = 1


def compute_rolling_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Hash every window of `length` symbols by repeatedly doubling the hashed length."""
    hashes = symbols.astype(np.uint64) + np.uint64(1)
    for level, step in enumerate(_doubling_steps(length), 2):
        hashes = (
            hashes[:-step] * np.uint64(pow(_GOLDEN_RATIO, 2**level, 2**64))
            + hashes[step:]
        )
    hashes ^= hashes >> np.uint64(29)
    return hashes * np.uint64(_GOLDEN_RATIO)


def iter_super_kmers(
    symbols: np.ndarray,
    offsets: np.ndarray,
    window_size: int,
    ngram_size: int,
    selection: KeySelection,
) -> Iterator[SuperKmers]:
    """Yield the super-k-mers of the selected key partition in bounded batches, for texts delimited by `offsets`.

    Each window belongs to exactly one super-k-mer in one key partition. A window with a hot minimiser becomes its
    own super-k-mer, keyed by the hash of the whole window.
    """
    is_window_start = np.ones(len(symbols), bool)
    tail_lengths = np.minimum(np.diff(offsets), window_size - 1)
    is_window_start[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    pending, hot_keys = [], np.array(selection.hot, np.int64)
    for block_start in range(0, len(symbols) - window_size + 1, _WINDOWS_PER_BLOCK):
        block = symbols[
            block_start : block_start + _WINDOWS_PER_BLOCK + window_size - 1
        ]
        window_starts = np.flatnonzero(
            is_window_start[block_start : block_start + _WINDOWS_PER_BLOCK]
        )
        for start, end, anchor, key in _find_block_super_kmers(
            block, window_starts, window_size, ngram_size, hot_keys
        ):
            if len(
                selected := np.flatnonzero(
                    (key >> _ROUTING_KEY_BITS) % selection.parts == selection.part
                )
            ):
                pending.append(
                    (
                        start[selected] + block_start,
                        end[selected] + block_start,
                        anchor[selected] + block_start,
                        key[selected],
                    )
                )
        if sum(len(key) for *_, key in pending) >= _MAX_SUPER_KMERS_PER_BATCH:
            yield SuperKmers(*map(np.concatenate, zip(*pending)))
            pending = []
    if pending:
        yield SuperKmers(*map(np.concatenate, zip(*pending)))


def _find_block_super_kmers(
    block: np.ndarray,
    window_starts: np.ndarray,
    window_size: int,
    ngram_size: int,
    hot_keys: np.ndarray,
) -> list[SuperKmers]:
    hashes = compute_rolling_hashes(block, ngram_size)
    minimisers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_size - ngram_size + 1):
        minimisers = np.minimum(minimisers[:-step], minimisers[step:])
    minimisers = minimisers[window_starts]
    run_starts = find_run_starts(minimisers)
    start = window_starts[run_starts]
    window_counts = np.diff(run_starts, append=len(window_starts))
    anchor = (minimisers[run_starts] & _POSITION_MASK).astype(np.int64)
    super_kmers = SuperKmers(
        start,
        start + window_counts + window_size - 1,
        anchor,
        _to_routing_keys(hashes[anchor]),
    )
    is_hot = np.isin(super_kmers.key, hot_keys)
    if not is_hot.any():
        return [super_kmers]
    hot_starts = concat_ranges(start[is_hot], window_counts[is_hot])
    return [
        SuperKmers(*[column[~is_hot] for column in super_kmers]),
        SuperKmers(
            hot_starts,
            hot_starts + window_size,
            hot_starts,
            _to_routing_keys(compute_rolling_hashes(block, window_size)[hot_starts]),
        ),
    ]


def _to_routing_keys(hashes: np.ndarray) -> np.ndarray:
    """Rehash to non-negative keys that are uniform under any modulus, since minimiser hashes skew small."""
    return (
        (hashes ^ hashes >> np.uint64(31)) * np.uint64(_GOLDEN_RATIO) >> np.uint64(8)
    ).astype(np.int64)


def _doubling_steps(length: int) -> Iterator[int]:
    covered = 1
    while covered < length:
        yield (step := min(covered, length - covered))
        covered += step
