"""URL classification using host and path rules, falling back to a model trained on labelled URLs.

The model is a logistic regression on hashed character n-grams of the host and path. Its size is fixed by the
number of hash buckets, so it can be broadcast and classification needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    when,
    xxhash64,
)

from timepoint.llm.buffers import find_run_starts
from timepoint.llm.descent import minimise_with_adam, sigmoid
from timepoint.llm.minimisers import compute_rolling_hashes
from timepoint.llm.words import ascii_lower

ALLOW, BLOCK = "allow", "block"
MAX_LABELLED_URLS = 100_000

_NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Matches URLs on `host` or any of its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"A rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict}."
            )

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """One weight per hash bucket, plus a bias: the log-odds of blocking a URL that has no n-grams."""

    weights: np.ndarray
    bias: float


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path after the first `://`, dropping the query and fragment.

    ASCII letters in the host are lowercased. Both values are empty if the URL has no `://`.
    """
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return ascii_lower(host), path


def fit_url_model(
    labelled_urls: DataFrame,
    num_buckets: int = 2**18,
    l2_penalty: float = 3e-4,
    most_labelled: int = MAX_LABELLED_URLS,
) -> UrlModel:
    """Train on the `url` and boolean `blocked` columns by minimising L2-regularised log loss.

    Rows with nulls and duplicate rows are dropped. If more than `most_labelled` rows remain, a hash-based sample
    of that size is used. With no training rows, the model allows every URL.
    """
    valid_rows = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    sample = valid_rows.orderBy(xxhash64("url"), "url", "blocked").limit(most_labelled)
    rows = (
        sample.select(*parse_host_and_path(col("url")), "blocked")
        .toDF("host", "path", "blocked")
        .toArrow()
    )
    if not len(rows):
        return UrlModel(np.zeros(num_buckets), -1.0)
    row_indices, bucket_ids, values = _build_features(
        rows["host"], rows["path"], num_buckets
    )
    active_buckets, column_indices = np.unique(bucket_ids, return_inverse=True)
    labels = rows["blocked"].to_numpy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        margins = (
            np.bincount(row_indices, weights[column_indices] * values, len(rows))
            + weights[-1]
        )
        errors = (sigmoid(margins) - labels) / len(rows)
        weight_gradients = (
            np.bincount(
                column_indices, errors[row_indices] * values, len(active_buckets)
            )
            + l2_penalty * weights[:-1]
        )
        return np.append(weight_gradients, errors.sum())

    fitted = minimise_with_adam(
        compute_gradient, np.zeros(len(active_buckets) + 1), steps=400, rate=0.1
    )
    weights = np.zeros(num_buckets)
    weights[active_buckets] = fitted[:-1]
    return UrlModel(weights, float(fitted[-1]))


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[UrlRule] = ()
) -> DataFrame:
    """Classify `url`, adding `host`, `path`, the matched `rule`, the model's `block_probability` and the `verdict`.

    The matching rule with the longest name takes precedence, with ties going to the first listed. If no rule
    matches, the URL is blocked when its probability exceeds 0.5. Null or malformed URLs are treated as having an
    empty host and path. All rows are kept, including duplicates, and existing columns with these five names are
    replaced. URLs are never truncated, and empty input produces an empty result.
    """
    weights = pages.sparkSession.sparkContext.broadcast(model.weights)
    bias = model.bias

    @arrow_udf("double")
    def block_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        row_indices, bucket_ids, values = _build_features(
            hosts, paths, len(weights.value)
        )
        return pa.array(
            sigmoid(
                np.bincount(row_indices, weights.value[bucket_ids] * values, len(hosts))
                + bias
            )
        )

    host, path = col("host"), col("path")
    rule_name = lit(None).cast("string")
    verdict = when(col("block_probability") > 0.5, BLOCK).otherwise(ALLOW)
    for rule in sorted(reversed(rules), key=lambda rule: len(rule.name)):
        rule_name = when(rule.fits(host, path), rule.name).otherwise(rule_name)
        verdict = when(col("rule") == rule.name, rule.verdict).otherwise(verdict)
    return (
        pages.withColumns(dict(zip(("host", "path"), parse_host_and_path(col("url")))))
        .withColumns(
            {"rule": rule_name, "block_probability": block_probability(host, path)}
        )
        .withColumn("verdict", verdict)
    )


def _build_features(
    hosts: pa.Array, paths: pa.Array, num_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, hash bucket and value of each distinct n-gram, hashing hosts and paths separately.

    Rows are L2-normalised so that long URLs carry no more weight than short ones.
    """
    feature_keys = []
    for field_index, texts in enumerate((hosts, paths)):
        delimited = [f"^{text.lower()}$" for text in texts.to_pylist()]
        code_points = np.frombuffer("".join(delimited).encode("utf-32-le"), np.uint32)
        char_rows = np.repeat(np.arange(len(delimited)), list(map(len, delimited)))
        for length in _NGRAM_LENGTHS:
            bucket_ids = (
                compute_rolling_hashes(2 * code_points + field_index, length)
                >> np.uint64(16)
            ).astype(np.int64) % num_buckets
            start_rows = char_rows[: len(bucket_ids)]
            feature_keys.append(
                (start_rows * num_buckets + bucket_ids)[
                    start_rows == char_rows[length - 1 :]
                ]
            )
    sorted_keys = np.sort(np.concatenate(feature_keys))
    row_indices, bucket_ids = np.divmod(
        sorted_keys[find_run_starts(sorted_keys)], num_buckets
    )
    return row_indices, bucket_ids, np.bincount(row_indices)[row_indices] ** -0.5
