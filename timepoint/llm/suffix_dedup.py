"""Byte-level substring deduplication using a suffix array built by a distributed merge sort.

The suffix array is sparse: it only holds suffixes that start at a minimiser. Each is truncated at the end of its
last window and stored with the preceding bytes, back to the start of its first window. Equal windows have their
minimiser at the same offset, so about one suffix in forty is enough to find every duplicate. Tasks sort their
suffixes into runs and front-code them for the shuffle. Each bucket merges its runs with a loser tree, which also
yields the longest common prefix (LCP) lengths used to detect duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    expr,
    length,
    octet_length,
    substring,
    zip_with,
)

from timepoint.llm.buffers import sizes_to_offsets, flatten_to_bytes
from timepoint.llm.corpus import get_document_texts
from timepoint.llm.minimisers import KeySelection, iter_super_kmers
from timepoint.llm.repeats import (
    EMPTY_SPANS_SQL,
    BucketConfig,
    find_duplicate_spans,
    super_kmers_to_records,
)
from timepoint.llm.suffix_runs import common_prefixes, merge_runs
from timepoint.operators.joins import join_lookup


def remove_earlier_strings(
    docs: DataFrame, min_bytes: int = 100, buckets: BucketConfig = BucketConfig()
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by `doc_id`, then by byte offset. Substrings never cross document boundaries, may
    overlap their earlier occurrence, and are matched on the original input. Returns `doc_id`, `n_bytes`, the
    removed byte `spans`, and the `kept` bytes, which are binary because a span may end inside a character.

    Null texts are treated as empty and other columns are ignored. Null and duplicate ids are handled by
    `deduplicate_by_doc_id`. Texts are never truncated, and empty input produces an empty result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = get_document_texts(docs)
    with_spans = join_lookup(
        texts,
        find_duplicate_spans(texts, _SuffixSorter(min_bytes), buckets),
        ["doc_id"],
        "left",
    )
    spans = coalesce("spans", expr(EMPTY_SPANS_SQL))
    data = col("text").cast("binary")
    n_bytes = octet_length("text").cast("bigint")
    return with_spans.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        _remove_byte_spans(data, spans).alias("kept"),
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], 0)
    ends = array_append(spans["start"], length(data))
    segments = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(segments, "").cast("binary")


@dataclass(frozen=True)
class _SuffixSorter:
    """Keeps records sorted by suffix. Each record's suffix starts at byte offset `lead` in its text."""

    window: int
    spares_first = True

    def records(
        self, docs: pa.RecordBatch, key_selection: KeySelection
    ) -> Iterator[pa.Table]:
        symbols, doc_offsets = flatten_to_bytes(docs["text"])
        data = symbols.tobytes()
        for super_kmers in iter_super_kmers(
            symbols, doc_offsets, self.window, max(1, self.window // 5), key_selection
        ):
            leads = (super_kmers.anchor - super_kmers.start).astype(np.int32)
            texts = [
                data[start:end]
                for start, end in zip(
                    super_kmers.start.tolist(), super_kmers.end.tolist()
                )
            ]
            suffixes = [text[lead:] for text, lead in zip(texts, leads.tolist())]
            records = super_kmers_to_records(
                super_kmers, docs["doc_id"], doc_offsets, texts
            ).append_column("lead", pa.array(leads))
            yield records.take(sorted(range(len(suffixes)), key=suffixes.__getitem__))

    def encode(self, records: pa.Table) -> pa.Table:
        """Front-code the suffixes by dropping the prefix each shares with its predecessor."""
        texts = records["text"].to_numpy()
        leads = records["lead"].to_numpy().tolist()
        lcps = common_prefixes([text[lead:] for text, lead in zip(texts, leads)])
        encoded = [
            text[:lead] + text[lead + lcp :]
            for text, lead, lcp in zip(texts, leads, lcps)
        ]
        metadata = {
            name: records[name] for name in ("doc_id", "start", "route", "lead")
        }
        return pa.table(
            {
                **metadata,
                "shared": pa.array(lcps, pa.int32()),
                "coded": pa.array(encoded, pa.binary()),
            }
        )

    def merge(self, tables: list[pa.Table]) -> pa.Table:
        runs = pa.concat_tables(tables).combine_chunks()
        lcps = runs["shared"].to_numpy().tolist()
        suffix, suffixes, texts = b"", [], []
        for encoded, lead, lcp in zip(
            runs["coded"].to_numpy(), runs["lead"].to_numpy().tolist(), lcps
        ):
            suffixes.append(suffix := suffix[:lcp] + encoded[lead:])
            texts.append(encoded[:lead] + suffix)
        order, merged_lcps = merge_runs(
            suffixes, lcps, sizes_to_offsets([len(table) for table in tables]).tolist()
        )
        end = runs["start"].to_numpy() + np.fromiter(map(len, texts), np.int32)
        metadata = {name: runs[name] for name in ("doc_id", "start", "route", "lead")}
        records = pa.table(
            {**metadata, "end": end, "text": pa.array(texts, pa.binary())}
        )
        return records.take(order).append_column(
            "shared", pa.array(merged_lcps, pa.int32())
        )

    def repeats(self, records: pa.Table) -> pa.Table:
        """Find duplicate spans by matching suffixes up to the window end and leading bytes back to its start."""
        lcps = records["shared"].to_numpy()
        max_lcps = np.maximum(lcps, np.append(lcps[1:], 0))
        candidates = np.flatnonzero(
            max_lcps + records["lead"].to_numpy() >= self.window
        )
        records = records.take(candidates)
        if not len(candidates):
            return records
        doc_id, start, end, lead = (
            records[name].to_numpy() for name in ("doc_id", "start", "end", "lead")
        )
        forward_lcps = np.append(
            0, np.minimum.reduceat(np.append(lcps, 0), candidates + 1)[:-1]
        )
        reversed_prefixes = [
            text[:size][::-1]
            for text, size in zip(records["text"].to_numpy(), lead.tolist())
        ]
        prefix_order = np.array(
            sorted(range(len(candidates)), key=reversed_prefixes.__getitem__)
        )
        backward_lcps = np.array(
            common_prefixes([reversed_prefixes[index] for index in prefix_order])
        )
        prefix_rank = np.argsort(prefix_order)
        anchor = start + lead
        corpus_order = np.lexsort((anchor, doc_id))

        # Every window in a record contains the record's minimiser, so its duplicate windows form a single span.
        span_starts, span_ends = end.copy(), start.copy()
        for anchor_offset in range(lead.max() + 1):
            record_indices = corpus_order[
                (
                    (anchor_offset <= lead)
                    & (anchor - anchor_offset + self.window <= end)
                )[corpus_order]
            ]
            group_ids = (
                np.cumsum(forward_lcps < self.window - anchor_offset) << 32
                | np.cumsum(backward_lcps < anchor_offset)[prefix_rank]
            )
            duplicates = np.delete(
                record_indices,
                np.unique(group_ids[record_indices], return_index=True)[1],
            )
            span_starts[duplicates] = anchor[duplicates] - anchor_offset
            span_ends[duplicates] = np.maximum(
                span_ends[duplicates], span_starts[duplicates] + self.window
            )
        return pa.table(
            {"doc_id": doc_id, "start": span_starts, "end": span_ends}
        ).filter(span_starts < span_ends)
