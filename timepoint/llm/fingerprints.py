"""Bottom-k sketches of documents, with built-in functions only.

A sketch is the sorted array of the k least distinct hashes of a text's word shingles. It is a uniform sample of
the shingles that is the same for equal texts, and the k least of two sketches are the sketch of the union. A text
with fewer than k distinct shingles is held whole, so that all figures about such texts are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    dense_rank,
    explode_outer,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    transform,
    try_divide,
    when,
)

from timepoint.llm.words import ngram_hash, indices, let, split_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_SHINGLES_PER_CHUNK = 4096
_MAX_HASH = 2**63 - 1


def sketch(
    text: Column, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """The sketch of a whole text, whatever its case and spacing. A long one is sketched in parts and merged.

    Fewer words than `shingle_words` are one shingle. A null text, like one without words, has an empty sketch.
    """

    def of_words(words: Column) -> Column:
        shingles = greatest(
            size(words) - shingle_words + 1, F.least(size(words), lit(1))
        )

        def add_part(so_far: Column, part: Column) -> Column:
            starts = sequence(
                part * _SHINGLES_PER_CHUNK,
                F.least((part + 1) * _SHINGLES_PER_CHUNK, shingles) - 1,
            )
            return merge(
                so_far,
                transform(
                    starts, lambda start: ngram_hash(words, start, shingle_words)
                ),
                k,
            )

        parts = indices(ceil(shingles / _SHINGLES_PER_CHUNK).cast("int"))
        return aggregate(parts, array().cast("array<bigint>"), add_part)

    return let(split_words(lower(text)), of_words)


def fingerprint_documents(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the `sketch` of `text` and its estimated `distinct_shingles` to every row, replacing such columns.

    Repeated rows stay and get equal sketches, a null text gets an empty one, and an empty table stays empty.
    """
    sketched = docs.withColumn("sketch", sketch(col("text"), k, shingle_words))
    return sketched.withColumn(
        "distinct_shingles", estimate_distinct_count(col("sketch"), k)
    )


def merge(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """The sketch of the union of two sets of shingles."""
    return F.slice(sort_array(array_union(one, other)), 1, k)


def merge_sketches_by_key(
    parts: DataFrame, key: str, k: int = SKETCH_SIZE
) -> DataFrame:
    """One `sketch` per value of `key`, null included, such as a book from its chapters or a source from its pages.

    Hashes are made distinct all over the cluster, and each task then sends only its k least per key. A key may
    therefore hold any share of the rows.
    """
    hashes = parts.select(col(key).alias("key"), explode_outer("sketch").alias("hash"))
    rank = dense_rank().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    least = hashes.distinct().withColumn("rank", rank).filter(col("rank") <= k)
    return least.groupBy(col("key").alias(key)).agg(
        sort_array(collect_list("hash")).alias("sketch")
    )


def estimate_jaccard(one: Column, other: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated Jaccard similarity: the share of the union's sketch that both have. 1 if both are empty."""

    def share(union: Column) -> Column:
        in_both = array_intersect(union, array_intersect(one, other))
        return coalesce(try_divide(size(in_both), size(union)), lit(1.0))

    return let(merge(one, other, k), share)


def estimate_containment(part: Column, whole: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of `part` that `whole` has, among the hashes that its sketch can vouch for.

    1 for an empty `part`, and null if `whole` is so much larger that its sketch vouches for none.
    """
    horizon = coalesce(get(whole, k - 1), lit(_MAX_HASH))
    judged = size(F.filter(part, lambda value: value <= horizon))
    return when(size(part) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(part, whole)), judged)
    )


def estimate_distinct_count(sketch: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimated distinct shingles, from how far into the range of hashes the k-th lies. The error is about 1/√k."""
    reach = get(sketch, k - 1) / 2.0**64 + 0.5
    return coalesce(try_divide(lit(k - 1), reach), size(sketch).cast("double"))


def sketch_to_hex(sketch: Column) -> Column:
    """A sketch as text, 16 lower-case digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )
