"""Queries that run the operators on the tables in a folder, replacing large outputs with checksums."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    sort_array,
)

from timepoint.llm.corpus import read_documents, read_table
from timepoint.llm.decontamination import find_contamination
from timepoint.llm.packing import pack_documents
from timepoint.llm.quality import is_held_out, score_documents, get_positive_doc_ids
from timepoint.llm.simhash import find_simhash_components
from timepoint.llm.substring_dedup import remove_repeated_passages
from timepoint.llm.suffix_dedup import remove_earlier_strings
from timepoint.llm.token_counts import count_tokens
from timepoint.llm.vocabularies import BYTE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from timepoint.llm.words import split_words

TOKEN_LIMIT = 2048


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and a checksum of its token ids."""
    pieces = pack_documents(
        read_documents(spark, folder), get_tokenizer_path(BYTE_BPE_FILE)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes that duplicate an earlier 100-byte substring, and checksum the remaining text."""
    return remove_earlier_strings(read_documents(spark, folder)).select(
        "doc_id",
        "n_bytes",
        _total_span_length(col("spans")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest `doc_id` in its near-duplicate cluster."""
    components = find_simhash_components(read_documents(spark, folder))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and checksum the matched item ids."""
    contamination = find_contamination(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words that fall in a duplicated 35-word passage, and checksum the remaining text."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, folder).select("doc_id", "text")
    )
    return deduplicated.withColumns(
        {
            "n_removed": _total_span_length(col("spans")),
            "words": split_words(col("text")),
        }
    ).select(
        "doc_id",
        (size("words") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("words", " "), 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the one-third holdout set."""
    scored = score_documents(
        read_documents(spark, folder),
        get_positive_doc_ids(read_table(spark, folder, "labels")),
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds `TOKEN_LIMIT`."""
    return count_tokens(
        read_documents(spark, folder), get_tokenizer_path(WORD_BPE_FILE)
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def _total_span_length(spans: Column) -> Column:
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
