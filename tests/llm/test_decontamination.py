"""Test winnowing-based decontamination against brute-force n-gram matching."""

import random
import re

import pytest

from tests.comparing import get_query_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    expand_spans,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.decontamination import drop_contaminated, find_contamination

BENCHMARK_SCHEMA = "item_id bigint, text string"


def extract_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def find_hits_reference(
    text: str | None, items: list[tuple], window: int
) -> tuple[list[int], list[int]]:
    words = extract_words(text)
    hits = set()
    matched_ids = set()
    for item_id, item in ((item_id, extract_words(item)) for item_id, item in items):
        size = min(window, len(item))
        ngrams = {item[i : i + size] for i in range(len(item) - size + 1) if size}
        for start in (i for i in range(len(words)) if words[i : i + size] in ngrams):
            hits.update(range(start, start + size))
            matched_ids.add(item_id)
    return sorted(hits), sorted(matched_ids - {None})


@pytest.mark.parametrize("window, vocabulary", [(13, 3000), (13, 3), (4, 30)])
def test_finds_all_shared_ngrams(spark, window, vocabulary):
    # Build a synthetic benchmark with an item of every length around the window size.
    rng = random.Random(window)
    items = [
        (size, generate_text(rng, size, vocabulary))
        for size in (*range(2 + vocabulary % 2 * 4, 16), 40, 60)
    ]
    items += [
        (70, "ONE"),
        (71, None),
        (72, "?!"),
        (None, "two words"),
        (73, items[-1][1]),
        items[0],
    ]

    def sample_excerpt() -> str:
        words = rng.choice(items[:-6])[1].split()
        start = rng.choice([0, 0, 1, 9])
        separator = rng.choice([" ", ", ", "\n-"])
        end = start + rng.choice([12, 13, 14, 30])
        return separator.join(words[start:end]).replace("k", "K")

    texts = [
        f"{sample_excerpt()} {generate_text(rng, rng.choice([0, 9, 300]), vocabulary)} {sample_excerpt()}"
        for _ in range(80)
    ]
    texts += [*EDGE_CASE_TEXTS, f"{generate_text(rng, 30_000)} {items[-2][1]}"]
    docs, benchmark = (
        with_conflicting_columns(df)
        for df in (documents(spark, texts), table(spark, items, BENCHMARK_SCHEMA))
    )
    result = collect_by_id(find_contamination(docs, benchmark, window))
    for doc_id, text in enumerate(texts):
        (hits, matched_ids), row = (
            find_hits_reference(text, items, window),
            result[doc_id],
        )
        assert (expand_spans(row["spans"]), row["item_ids"], row["n_hit"]) == (
            hits,
            matched_ids,
            len(hits),
        )
        assert (row["n_words"], row["contaminated"]) == (
            len(extract_words(text)),
            0 < len(hits) >= len(extract_words(text)) / 20,
        )


def test_default_contamination_threshold_is_five_percent(spark):
    item = generate_text(random.Random(1), 13)
    docs = with_conflicting_columns(
        documents(spark, [item + " x" * 247, item + " x" * 248, None])
    )
    clean_docs = drop_contaminated(
        docs.unionByName(docs), table(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert (
        sorted(row.doc_id for row in clean_docs.collect()) == [1, 2]
        and clean_docs.columns == docs.columns
    )


def test_handles_empty_inputs_and_uses_no_python_udfs(spark):
    result = find_contamination(
        documents(spark, ["some words"]), table(spark, [], BENCHMARK_SCHEMA)
    )
    assert [(row.n_words, row.n_hit, row.contaminated) for row in result.collect()] == [
        (2, 0, False)
    ]
    assert not re.search("Python|Pandas|InArrow", get_query_plan(result))
    assert find_contamination(
        documents(spark, []), table(spark, [(1, "a b")], BENCHMARK_SCHEMA)
    ).isEmpty()


def test_word_counts_do_not_rescan_documents(spark, small):
    input_files = queries.benchmark_contamination(spark, small.folder).inputFiles()
    assert input_files and not any("documents.parquet" in path for path in input_files)
