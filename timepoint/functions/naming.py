"""Column expressions for building keys, paths and labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    base64,
    col,
    concat,
    encode,
    format_number,
    lit,
    md5,
    struct,
    to_json,
    translate,
    when,
)

DATA_FILE = "data.parquet"

# Decimal size units, smallest first.
_SIZE_UNITS = {"KB": 10**3, "MB": 10**6, "GB": 10**9}


def encode_feed_key(url: Column | str) -> Column:
    """Encode a feed URL as its archive key: URL-safe base64 without padding or line breaks."""
    return translate(base64(encode(url, "UTF-8")), "+/=\r\n", "-_")


def partition_path() -> Column:
    """Build the data file path from feed_type, partition_date and feed_base64, relative to the archive root."""
    date_str = col("partition_date").cast("string")
    return concat(
        "feed_type",
        lit("/date="),
        date_str,
        lit("/base64url="),
        "feed_base64",
        lit(f"/{DATA_FILE}"),
    )


def surrogate_key(*columns: Column | str) -> Column:
    """Hash the columns into an MD5 surrogate key. JSON encoding distinguishes null from any string value."""
    return md5(to_json(struct(*columns), {"timeZone": "UTC"}))


def size_label(col_name: str) -> Column:
    """Format a byte count column as a string such as "999 B" or "1.2 KB", rounding half to even."""
    size = col(col_name)
    label = concat(size.cast("string"), lit(" B"))
    for unit, scale in _SIZE_UNITS.items():
        formatted = translate(format_number(size / scale, 1), ",", "")
        label = when(size >= scale, concat(formatted, lit(f" {unit}"))).otherwise(label)
    return label
