"""Column expressions for words and shingles."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat_ws,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
    xxhash64,
)

NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for use in `body`. Inside a lambda, Spark would re-evaluate it for each element."""
    return transform(array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return an array of 0 to `count` - 1, or an empty array if `count` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(
        array().cast("array<int>")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def split_words(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    """Return all matches of `pattern`, or an empty array if `text` is null."""
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def ngram_hash(words: Column, start: Column, length: int) -> Column:
    """Return the XXH64 hash (seed 42) of `length` words from index `start`, joined by spaces."""
    return xxhash64(
        concat_ws(" ", *[get(words, start + offset) for offset in range(length)])
    )


def shingle_hashes(words: Column, length: int) -> Column:
    """Return the `ngram_hash` of each shingle of `length` words, including duplicates.

    A non-empty array with fewer than `length` words produces a single shingle.
    """

    def hash_shingles(words: Column) -> Column:
        num_shingles = greatest(size(words) - length + 1, least(size(words), lit(1)))
        return transform(
            indices(num_shingles), lambda start: ngram_hash(words, start, length)
        )

    return let(words, hash_shingles)
