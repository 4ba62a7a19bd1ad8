"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the corpus tables.
Every stage except the last preserves its input schema. All stages treat null text as an empty string. From the
second stage on, rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`. Text is never
truncated, extra columns pass through regardless of name, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from timepoint.llm.corpus import read_documents, read_table, stored
from timepoint.llm.decontamination import drop_contaminated
from timepoint.llm.packing import pack_documents
from timepoint.llm.quality import fit_quality_model, quality_score, get_positive_doc_ids
from timepoint.llm.simhash import drop_near_duplicates
from timepoint.llm.substring_dedup import remove_repeated_passages
from timepoint.llm.vocabularies import BYTE_BPE_FILE, get_tokenizer_path
from timepoint.session import open_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the source corpus, which the labels refer to."""
    positive_ids = get_positive_doc_ids(read_table(spark, sf_dir, "labels"))
    model = fit_quality_model(read_documents(spark, sf_dir), positive_ids)
    return docs.filter(quality_score(col("text"), model) >= 0.5)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 35 words, update `n_chars`, and drop documents emptied as a result."""
    was_modified = size("spans") > 0
    row = col("source_row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        n_chars = when(was_modified, length("text")).otherwise(
            col("source_row.n_chars")
        )
        row = row.withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType))
    cleaned = remove_repeated_passages(docs, min_words=35).filter(
        ~was_modified | (col("text") != "")
    )
    return cleaned.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), window=13, percent=5
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences. Return one row per piece, with its token IDs and their checksum."""
    pieces = pack_documents(docs, get_tokenizer_path(BYTE_BPE_FILE), capacity=1024)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


PIPELINE_STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read."""
    docs = read_documents(spark, sf_dir)
    for name, stage in PIPELINE_STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(open_session(), arguments.corpus).write.parquet(arguments.output)
