"""Detect feeds with duplicate vehicle reports, without an all-pairs comparison or a shuffle of the raw rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    size,
    xxhash64,
)

from timepoint.functions.filters import all_positive
from timepoint.functions.geo import has_fix
from timepoint.session import materialize

# Number of bins in a feed's MinHash signature. The estimate's standard error is at most 0.004.
SIGNATURE_BINS = 2**14


def find_mirrored_feeds(positions: DataFrame, min_overlap: float = 0.1) -> DataFrame:
    """Return feed pairs whose sets of (timestamp, latitude, longitude) overlap by at least `min_overlap`.

    Each feed is reduced to the minimum report hash per bin (one-permutation hashing; Li, Owen and Zhang,
    2012). The fraction of non-empty bins in which two feeds match estimates their Jaccard similarity.
    """
    report_hash = xxhash64("timestamp", "latitude", "longitude")
    signatures = materialize(
        positions.filter(all_positive("timestamp") & has_fix())
        .groupBy(
            col("feed_base64").alias("feed"),
            pmod(report_hash, lit(SIGNATURE_BINS)).alias("bin"),
        )
        .agg(F.min(report_hash).alias("digest"))
    )
    signature_arrays = signatures.groupBy("feed").agg(
        collect_list("bin"), collect_list("digest")
    )
    matching_bin_count = size(array_intersect("digests_a", "digests_b"))
    nonempty_bin_count = size(array_union("bins_a", "bins_b"))
    return (
        _candidate_pairs(signatures, min_overlap)
        .join(signature_arrays.toDF("feed_a", "bins_a", "digests_a"), "feed_a")
        .join(signature_arrays.toDF("feed_b", "bins_b", "digests_b"), "feed_b")
        .select(
            "feed_a",
            "feed_b",
            (matching_bin_count / nonempty_bin_count).alias("overlap_estimate"),
        )
        .filter(col("overlap_estimate") >= min_overlap)
    )


def _candidate_pairs(signatures: DataFrame, min_overlap: float) -> DataFrame:
    """Use prefix filtering to find the feed pairs that could meet the overlap threshold.

    A qualifying pair must share a hash outside the most frequent `min_overlap` fraction of either signature
    (Bayardo, Ma and Srikant, 2007). A placeholder report sent by every feed falls within that fraction, so it
    generates no candidates.
    """
    digest_counts = (
        signatures.groupBy("digest")
        .agg(count("*").alias("feeds"))
        .filter(col("feeds") > 1)
    )
    signature_sizes = signatures.groupBy("feed").agg(count("*").alias("size"))
    frequency_window = Window.partitionBy("feed").orderBy(desc("feeds"), "digest")
    prefixes = materialize(
        signatures.join(digest_counts, "digest")
        .join(signature_sizes, "feed")
        .withColumn("place", row_number().over(frequency_window))
        .filter(col("place") >= floor(min_overlap * col("size")))
        .select("digest", "feed")
    )
    # Mirrored feeds match in thousands of bins. Keeping one digest per distinct set of feeds yields the same pairs.
    feed_sets = prefixes.groupBy("digest").agg(bit_xor(xxhash64("feed")).alias("feeds"))
    deduplicated = prefixes.join(
        feed_sets.groupBy("feeds").agg(F.min("digest").alias("digest")),
        "digest",
        "left_semi",
    )
    return (
        deduplicated.toDF("digest", "feed_a")
        .join(deduplicated.toDF("digest", "feed_b"), "digest")
        .filter(col("feed_a") < col("feed_b"))
        .select("feed_a", "feed_b")
        .distinct()
    )
