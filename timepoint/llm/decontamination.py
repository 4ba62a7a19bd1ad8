"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Of every few consecutive word grams, the one with the least hash is kept as a fingerprint. The grams of a shared
window have the same least one on both sides, so every shared window is certain to be hit, while most grams are
never looked up. Each hit is then extended to the windows around it, which are compared word for word.

Fingerprints and windows that many items share are looked up once, so a stock phrase never multiplies rows.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    expr,
    flatten,
    get,
    inline,
    least,
    lit,
    posexplode_outer,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from timepoint.llm.corpus import get_document_texts, deduplicate_by_doc_id, stored
from timepoint.llm.words import ascii_lower, indices, let, split_words
from timepoint.operators.joins import join_lookup

# Words are parted by all of ASCII but its letters and digits. Java matches a list of characters faster than ranges.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

# A fingerprint is a hash with the gram's position in its low bits, so that the least one tells its place.
_POSITION_BITS = 30


@dataclass(frozen=True)
class Winnowing:
    """Fingerprints that hit every shared span of `guarantee` words or more."""

    guarantee: int

    @property
    def gram(self) -> int:
        return self.guarantee // 2 + 1

    def fingerprints(self, words: Column) -> Column:
        """The distinct fingerprints of an array of words, which must be a column or a lambda's variable."""

        def located(start: Column) -> Column:
            hashed = xxhash64(*[get(words, start + step) for step in range(self.gram)])
            return shiftleft(hashed, _POSITION_BITS) + start

        def least_per_window(grams: Column) -> Column:
            width = self.guarantee - self.gram + 1
            windows = indices(size(grams) - width + 1)
            return array_distinct(
                transform(
                    windows, lambda start: array_min(F.slice(grams, start + 1, width))
                )
            )

        return let(
            transform(indices(size(words) - self.gram + 1), located), least_per_window
        )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """Which words of each document lie in a window of a benchmark item (`item_id`, `text`).

    A window is `window` consecutive words of an item, or all the words of a shorter one. Case of A to Z and
    ASCII punctuation don't matter. Returns `doc_id`, `n_words`, `n_hit`, the maximal `spans` of hit words, the
    sorted `item_ids` with an occurring window, and `contaminated`: whether at least `percent` of the words,
    and at least one, are hit.

    Null and empty texts have no words on either side. Repeated items count once, and an item without an id hits
    words but is not listed. Other columns are ignored; `one_row_per_document` settles null and repeated ids.
    """
    sizes, found = _find_matches(get_document_texts(docs), benchmark, window)
    nothing = {
        name: coalesce(name, array().cast(found.schema[name].dataType))
        for name in ("spans", "item_ids")
    }
    return (
        join_lookup(sizes, found.drop("n_words"), ["doc_id"], "left")
        .fillna({"n_hit": 0})
        .withColumns({**nothing, "contaminated": _is_contaminated(percent)})
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, percent: int = 5
) -> DataFrame:
    """The rows of `docs`, with all their columns, that `find_contamination` doesn't call contaminated."""
    docs = deduplicate_by_doc_id(docs)
    _, found = _find_matches(docs.select("doc_id", "text"), benchmark, window)
    return join_lookup(
        docs,
        found.filter(_is_contaminated(percent)).select("doc_id"),
        ["doc_id"],
        "left_anti",
    )


def _is_contaminated(percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= percent * col("n_words"))


def _find_matches(
    texts: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame]:
    """The `n_words` of every document, and the findings in those that have any."""
    if window < 1:
        raise ValueError("window must be positive.")
    words = split_words(ascii_lower(col("text")), WORD_PATTERN)
    windows = stored(
        _build_benchmark_windows(
            benchmark.select("item_id", words.alias("words")), window
        ),
        "windows",
    )
    probed = stored(
        _find_candidates(texts.select("doc_id", words.alias("words")), windows, window),
        "probed",
    )
    suspects = probed.filter(size("places") > 0).select("doc_id", "places")

    def spelled_out(words: Column) -> Column:
        def candidate(place: Column) -> Column:
            passage = array_join(F.slice(words, place.start + 1, place.length), " ")
            return struct(
                place.start.alias("start"),
                passage.alias("passage"),
                size(words).alias("n_words"),
            )

        return transform("places", candidate)

    candidates = join_lookup(texts, suspects, ["doc_id"]).select(
        "doc_id", inline(let(words, spelled_out))
    )
    found = stored(
        _aggregate_matches_by_document(join_lookup(candidates, windows, ["passage"])),
        "contamination",
    )
    return probed.select("doc_id", col("n_words").cast("bigint")), found


def _find_candidates(docs: DataFrame, windows: DataFrame, window: int) -> DataFrame:
    """Each document's `n_words`, and the `places` in its `words` at which a fingerprint suggests a window.

    This is the only pass that splits all texts, so a document's first probe stays, hit or not, to carry its size.
    """
    schemes = {
        row.length: _select_winnowing_scheme(row.length, window)
        for row in windows.select("length").distinct().collect()
    }
    in_use = sorted(set(schemes.values()), key=lambda scheme: scheme.guarantee) or [
        Winnowing(window)
    ]
    fingerprints = concat(*[scheme.fingerprints(col("words")) for scheme in in_use])
    probes = (
        docs.select(
            "doc_id", size("words").alias("n_words"), fingerprints.alias("fingerprints")
        )
        .select(
            "doc_id",
            "n_words",
            posexplode_outer("fingerprints").alias("number", "fingerprint"),
        )
        .select(
            "doc_id",
            "n_words",
            (zeroifnull("number") == 0).alias("is_first"),
            *_unpack_fingerprint("position"),
        )
    )
    start = col("position") - col("offset")
    return (
        join_lookup(
            probes,
            stored(_fingerprint_windows(windows, schemes), "fingerprints"),
            ["hash"],
            "left",
        )
        .filter(col("is_first") | (start >= 0))
        .groupBy("doc_id", "n_words")
        .agg(
            collect_set(when(start >= 0, struct(start.alias("start"), "length"))).alias(
                "places"
            )
        )
    )


def _build_benchmark_windows(items: DataFrame, window: int) -> DataFrame:
    """Each distinct window as a `passage`, with its `length` and the `item_ids` that have it."""
    length = least(size("words"), lit(window))
    starts = indices(size("words") - length + 1)
    passage = explode(
        transform(
            starts, lambda start: array_join(F.slice("words", start + 1, length), " ")
        )
    )
    return (
        items.filter(size("words") > 0)
        .select("item_id", length.alias("length"), passage.alias("passage"))
        .groupBy("passage", "length")
        .agg(collect_set("item_id").alias("item_ids"))
    )


def _select_winnowing_scheme(length: int, window: int) -> Winnowing:
    """Short items need finer fingerprints. They share a few schemes, whose guarantees are powers of two."""
    return Winnowing(window if length == window else 1 << length.bit_length() - 1)


def _fingerprint_windows(
    windows: DataFrame, schemes: dict[int, Winnowing]
) -> DataFrame:
    """One fingerprint of each window: its `hash`, and the `offset` and `length` to which a hit is extended."""

    def first_fingerprint(words: Column) -> Column:
        def add_case(others: Column, length: int) -> Column:
            return when(
                col("length") == length, schemes[length].fingerprints(words)[0]
            ).otherwise(others)

        return reduce(add_case, schemes, lit(None).cast("bigint"))

    fingerprinted = windows.select(
        "length", let(split("passage", " "), first_fingerprint).alias("fingerprint")
    )
    return fingerprinted.select(*_unpack_fingerprint("offset"), "length").distinct()


def _unpack_fingerprint(position_name: str) -> list[Column]:
    position = col("fingerprint").bitwiseAND(2**_POSITION_BITS - 1).cast("int")
    return [
        shiftright("fingerprint", _POSITION_BITS).alias("hash"),
        position.alias(position_name),
    ]


def _aggregate_matches_by_document(matches: DataFrame) -> DataFrame:
    along = Window.partitionBy("doc_id").orderBy("start", "end")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    all_items = sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
        "item_ids"
    )
    return (
        matches.select(
            "doc_id",
            "n_words",
            "item_ids",
            "start",
            expr("start + length").alias("end"),
        )
        .withColumn("after_gap", col("start") > reached)
        .withColumn("run", count_if("after_gap").over(along))
        .groupBy("doc_id", "n_words", "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), all_items)
        .groupBy("doc_id", col("n_words").cast("bigint").alias("n_words"))
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
            all_items,
        )
    )
