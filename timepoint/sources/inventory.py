"""Read and write the archive inventory, a single JSON array with one object per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    lit,
    posexplode,
    struct,
    to_json,
    when,
)

from timepoint.schemas import INVENTORY_COLUMNS, to_ddl
from timepoint.sources.files import is_http_url, read_text

INVENTORY_FILE = "inventory.json"


def read_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Read the inventory from a path or HTTP URL, returning one row per entry.

    `entry_no` is the entry's array index, which matters because later entries override earlier ones.
    Malformed JSON raises an error instead of producing an empty inventory.
    """
    if is_http_url(location):
        json_df = spark.createDataFrame([(read_text(location),)], "value string")
    else:
        json_df = spark.read.text(location, wholetext=True)
    entries = from_json(
        "value", f"array<struct<{to_ddl(INVENTORY_COLUMNS)}>>", {"mode": "FAILFAST"}
    )
    exploded_df = json_df.select(posexplode(entries).alias("entry_no", "entry"))
    return exploded_df.select(col("entry_no").cast("bigint"), "entry.*")


def write_inventory(inventory: DataFrame, output_dir: str) -> None:
    """Write the inventory to a new directory as a single JSON array, ordered by `entry_no`.

    The format requires a single file, so one task streams the sorted lines without holding the array in memory.
    """
    first_entry_no = inventory.agg(F.min("entry_no")).scalar()
    separator = when(col("entry_no") == first_entry_no, " ").otherwise(",")
    lines = inventory.select(
        lit(1).alias("section"),
        "entry_no",
        concat(separator, to_json(struct(*INVENTORY_COLUMNS))).alias("line"),
    )
    brackets = inventory.sparkSession.sql("VALUES (0, 0L, '['), (2, 0L, ']')")
    json_df = (
        lines.union(brackets).repartition(1).sortWithinPartitions("section", "entry_no")
    )
    json_df.select("line").write.text(output_dir)
