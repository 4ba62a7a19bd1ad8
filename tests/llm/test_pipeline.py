"""Test the pipeline on a synthetic corpus with one injected case per stage."""

import random

import pytest
from pyspark.sql.functions import col, length

import corpus_pipeline
from tests.llm.samples import (
    collect_by_id,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_packing
from timepoint.llm.corpus import read_table, stored

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(
    spark, folder, texts: list[tuple], labels: list[tuple], benchmark_items: list[tuple]
) -> str:
    docs = table(
        spark,
        [(doc_id, text, None, "web", text and len(text)) for doc_id, text in texts],
        DOCUMENT_SCHEMA,
    )
    with_conflicting_columns(docs).write.parquet(f"{folder}/documents.parquet")
    table(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    table(spark, benchmark_items, "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_each_stage_removes_injected_case_and_preserves_clean_documents(
    spark, tmp_path
):
    rng = random.Random(1)
    texts = {
        doc_id: generate_text(rng, 120).replace(" ", "\n", 1) for doc_id in range(100)
    }
    passage = generate_text(rng, 60)
    benchmark_item = generate_text(rng, 30)
    original_texts = dict(texts)
    texts |= {doc_id: f"{texts[doc_id]} {passage}" for doc_id in (10, 11)}
    texts |= {
        20: f"{benchmark_item} {texts[20]}",
        100: texts[0],
        101: texts[1].replace("k", "K"),
        102: passage,
        103: None,
    }
    texts |= {
        doc_id: generate_text(rng, 80).replace(" ", "$$$ ")
        for doc_id in range(200, 220)
    }
    rows = [*texts.items(), (5, texts[5]), (None, generate_text(rng, 50))]
    folder = write_corpus(
        spark,
        tmp_path,
        rows,
        [(doc_id, 1) for doc_id in range(60)],
        [(1, benchmark_item)],
    )

    docs, dropped_ids = read_table(spark, folder, "documents"), []
    for name, stage in corpus_pipeline.PIPELINE_STAGES[:-1]:
        output_df = stored(stage(spark, docs, folder), name)
        assert (
            output_df.dtypes == docs.dtypes
            and output_df.filter(col("n_chars") != length("text")).isEmpty()
        )
        dropped_ids.append(
            {
                row.doc_id
                for row in docs.select("doc_id")
                .subtract(output_df.select("doc_id"))
                .collect()
            }
        )
        docs = output_df
    assert dropped_ids == [set(range(200, 220)), {None, 100, 101}, {102}, {20}]

    expected = {
        doc_id: text for doc_id, text in original_texts.items() if doc_id != 20
    } | {103: None}
    assert {
        doc_id: row["text"] for doc_id, row in collect_by_id(docs).items()
    } == expected
    assert_valid_packing(
        corpus_pipeline.pack_sequences(spark, docs, folder).toArrow().to_pylist(),
        expected,
        1024,
    )


@pytest.mark.parametrize("texts", [[], [(7, "the only document")]])
def test_pipeline_runs_end_to_end(spark, tmp_path, texts):
    pieces = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, texts, [], []))
    assert [row.doc_id for row in pieces.collect()] == [doc_id for doc_id, _ in texts]
