"""Test the positive-unlabelled (PU) quality classifier, including its held-out accuracy."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)
from timepoint.llm import queries
from timepoint.llm.quality import (
    fit_quality_model,
    quality_score,
    score_documents,
    get_positive_doc_ids,
)


def corrupt_text(rng: random.Random, text: str) -> str:
    """Generate synthetic low-quality text: all caps, symbol spam, menu-style separators or a single repeated word."""
    words = text.split()
    repeated_word = f"{words[0]} " * len(words)
    return rng.choice(
        [
            "!! ".join(words).upper(),
            "$$$ ".join(words),
            " | ".join(words),
            repeated_word,
        ]
    )


@pytest.mark.parametrize("good_share", [0.4, 0.85, 1.0])
def test_detects_low_quality_text_without_negative_labels(spark, good_share):
    rng = random.Random(1)
    n_good = round(1000 * good_share)
    texts = [generate_text(rng, rng.randrange(20, 200)) for _ in range(1000)]
    docs = documents(
        spark, [*texts[:n_good], *[corrupt_text(rng, text) for text in texts[n_good:]]]
    )
    model = fit_quality_model(
        docs, table(spark, [(doc_id,) for doc_id in range(100)], "doc_id bigint")
    )
    assert model.prior == pytest.approx(good_share, abs=0.03)
    accepted_ids = {
        row.doc_id
        for row in docs.filter(quality_score(col("text"), model) >= 0.5).collect()
    }
    assert len(accepted_ids ^ set(range(n_good))) <= 5


def test_scores_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, generate_text(random.Random(1), 300_000)])
    )
    docs = docs.unionByName(docs).unionByName(docs.withColumn("doc_id", lit(None)))
    positive_ids = table(spark, [(3,), (3,), (10,), (None,), (99,)], "doc_id bigint")
    score = quality_score(col("text"), fit_quality_model(docs, positive_ids)).alias(
        "score"
    )
    two_pass_scores = docs.select("doc_id", score).orderBy("doc_id", "score").collect()
    assert len(two_pass_scores) == docs.count() and all(
        0 <= row.score <= 1 for row in two_pass_scores
    )

    single_pass_scores = (
        score_documents(docs, positive_ids).orderBy("doc_id", "score").collect()
    )
    assert single_pass_scores == [
        (row.doc_id, pytest.approx(row.score)) for row in two_pass_scores
    ]


def test_scoring_does_not_rescan_documents(spark, small):
    input_files = queries.quality_scores(spark, small.folder).inputFiles()
    assert input_files and not any("documents.parquet" in path for path in input_files)


@pytest.mark.parametrize("texts", [[], [None], ["$$$ %%%"]])
def test_accepts_all_documents_when_no_positive_labels_exist(spark, texts):
    docs = documents(spark, texts)
    empty_ids = table(spark, [], "doc_id bigint")
    assert docs.filter(
        quality_score(col("text"), fit_quality_model(docs, empty_ids)) >= 0.5
    ).count() == len(texts)
    assert score_documents(docs, empty_ids).filter("score >= 0.5").count() == len(texts)


def test_positive_doc_ids_include_only_positive_labels_outside_held_out_split(spark):
    # Document 2 is in the held-out third because crc32("2") % 3 == 1; documents 0 and 1 are not.
    labels = table(
        spark,
        [(0, 1), (1, 0), (1, None), (2, 1), (None, 1)],
        "doc_id bigint, quality int",
    )
    assert [row.doc_id for row in get_positive_doc_ids(labels).collect()] == [0]


@pytest.mark.parametrize("tables", ["small", "medium"])
def test_held_out_accuracy_on_sample_corpus(request, spark, tables):
    folder = request.getfixturevalue(tables).folder
    scored = collect_by_id(queries.quality_scores(spark, folder))
    held_out = [
        label
        for label in read_sample_rows(folder, "labels")
        if scored[label["doc_id"]]["held_out"]
    ]
    for quality in (0, 1):
        predicted = [
            scored[label["doc_id"]]["predicted"]
            for label in held_out
            if label["quality"] == quality
        ]
        assert predicted.count(quality) >= 0.95 * len(predicted)
