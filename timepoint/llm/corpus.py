"""Corpus I/O, and the null and duplicate handling shared by all operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct, to_json

from timepoint.llm.buffers import SLICE_BYTES
from timepoint.session import configured, estimate_size_bytes, scratch_folder

# Spark sizes Arrow batches by row count, and 10,000 documents far exceed SLICE_BYTES.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_MIN_BYTES_PER_TASK = 2**20
# The default Parquet row group size. A row group cannot be split across tasks.
_ROW_GROUP_BYTES = 128 * 2**20


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table, such as `documents`, from `<corpus_dir>/<name>.parquet`.

    Also lowers the session's Arrow batch byte limit, which affects queries that the caller runs later.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(SLICE_BYTES))
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the `documents` table. Text processing is expensive, so a single small file is repartitioned across cores."""
    docs = read_table(spark, corpus_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    num_tasks = estimate_size_bytes(docs) // _MIN_BYTES_PER_TASK
    is_single_small_file = (
        1 < num_tasks < _ROW_GROUP_BYTES // _MIN_BYTES_PER_TASK
        and len(docs.inputFiles()) == 1
    )
    return (
        docs.repartition(min(num_tasks, parallelism), "doc_id")
        if is_single_small_file
        else docs
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Make `doc_id` a unique, non-null key, as required by operators that compare documents.

    Drops rows with a null id and keeps the row with the lexicographically greatest text for each id.
    Only the ids are shuffled unless there are duplicates.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        return docs
    rows = docs.select("doc_id", struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row")))
    return rows.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def get_document_texts(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` after `deduplicate_by_doc_id`, replacing null texts with empty strings."""
    return deduplicate_by_doc_id(
        docs.select(col("doc_id").cast("bigint"), "text")
    ).fillna({"text": ""})


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as compressed Parquet to shared scratch storage, where it survives executor loss, and read it back."""
    path = scratch_folder(df.sparkSession, label)
    with configured(df.sparkSession, _ARROW_BATCH_BYTES_CONF, SLICE_BYTES):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
