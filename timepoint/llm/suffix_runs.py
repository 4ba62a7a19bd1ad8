"""Longest common prefix (LCP) helpers and an LCP-aware merge for sorted runs of byte strings."""

from collections.abc import Sequence

_EXHAUSTED = -1
_BYTE_BITS = 9


def common_prefix(one: bytes, other: bytes, known_lcp: int = 0) -> int:
    """Return the LCP length of two strings, assuming their first `known_lcp` bytes match."""
    end = min(len(one), len(other))
    difference = int.from_bytes(one[known_lcp:end], "big") ^ int.from_bytes(
        other[known_lcp:end], "big"
    )
    return end - (difference.bit_length() + 7) // 8


def common_prefixes(run: Sequence[bytes]) -> list[int]:
    """Return each string's LCP length with its predecessor, or 0 for the first string."""
    return list(map(common_prefix, [b"", *run], run))


def merge_runs(
    strings: Sequence[bytes], lcps: Sequence[int], offsets: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Merge the sorted, non-empty runs delimited by `offsets` with a loser tree; return the order and LCP array.

    Each node stores the loser of its match and that string's `_lcp_merge_key` relative to the winner. All keys on
    the path of the last emitted string are relative to that string, as is the key of the next string in its run.
    The larger key therefore wins without a string comparison, and ties only compare bytes after the known prefix.
    """
    heads = list(offsets[:-1])
    ends = offsets[1:]
    merge_keys = list(map(_lcp_merge_key, strings, lcps))
    num_runs = len(heads)
    losers = [0] * num_runs
    loser_keys = [0] * num_runs
    winners = [0] * num_runs + list(range(num_runs))
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(
            winners[2 * node : 2 * node + 2], key=lambda run: strings[heads[run]]
        )
        loser = strings[heads[losers[node]]]
        loser_keys[node] = _lcp_merge_key(
            loser, common_prefix(loser, strings[heads[winners[node]]])
        )

    order, merged_lcps = [], []
    run, key = winners[1], 0
    while key != _EXHAUSTED:
        order.append(head := heads[run])
        merged_lcps.append(key >> _BYTE_BITS)
        heads[run] = head = head + 1
        key = merge_keys[head] if head < ends[run] else _EXHAUSTED
        node = (num_runs + run) >> 1
        while node:
            if (other_key := loser_keys[node]) > key:
                run, losers[node], key, loser_keys[node] = (
                    losers[node],
                    run,
                    other_key,
                    key,
                )
            elif other_key == key != _EXHAUSTED:
                current = strings[heads[run]]
                other = strings[heads[losers[node]]]
                end = min(len(current), len(other))
                lcp = min((key >> _BYTE_BITS) + 1, end)
                while lcp < end and current[lcp] == other[lcp]:
                    lcp += 1
                if lcp < len(current) and (lcp == end or other[lcp] < current[lcp]):
                    run, losers[node], other = losers[node], run, current
                loser_keys[node] = _lcp_merge_key(other, lcp)
            node >>= 1
    return order, merged_lcps


def _lcp_merge_key(string: bytes, lcp: int) -> int:
    """Pack `lcp` and the next byte into a key. Relative to the same smaller string, larger keys sort first."""
    return lcp << _BYTE_BITS | (255 - string[lcp] if lcp < len(string) else 256)
