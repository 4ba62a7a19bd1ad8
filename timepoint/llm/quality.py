"""Text quality classifier trained with positive-unlabelled (PU) learning, which needs no negative examples.

The corpus is a mixture of high-quality (positive) and low-quality (negative) text. Given the positive class prior,
the negative risk can be estimated as the risk on the corpus minus the prior-weighted risk on the labelled positives.
A flexible model can overfit and drive this unbiased estimate below zero, so it is constrained to be non-negative
(Kiryo et al., 2017). The prior comes from best-bin estimation (Garg et al., 2021).

Each text is binned into one cell of a fixed grid of quality signals. Spark counts the unlabelled and positive
documents per cell, so the model is fitted on every document using a table whose size is bounded by the grid.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, count, crc32, lit

from timepoint.llm.buffers import to_binary_array, flatten_to_bytes, slice_by_bytes
from timepoint.llm.corpus import stored
from timepoint.llm.descent import minimise_with_adam, sigmoid
from timepoint.operators.joins import join_lookup

# Bin edges per signal. The first three signals are fractions of non-whitespace bytes; the rest are fractions of words.
SIGNAL_BIN_EDGES = {
    "symbols": (0.01, 0.02, 0.04, 0.06, 0.08, 0.11, 0.15, 0.2, 0.3),
    "capitals": (0.05, 0.1, 0.2, 0.35, 0.5),
    "digits": (0.02, 0.08, 0.2, 0.4),
    "words_without_letters": (0.05, 0.1, 0.2, 0.3, 0.4),
    "words_like_the_last": (0.05, 0.1, 0.2, 0.35, 0.6),
    "word_pairs_seen_before": (0.1, 0.25, 0.45, 0.7),
}
_BINS_PER_SIGNAL = [len(edges) + 1 for edges in SIGNAL_BIN_EDGES.values()]
NUM_GRID_CELLS = math.prod(_BINS_PER_SIGNAL)

_SLICE_BYTES = 2**20
_BLANK, _LETTER, _CAPITAL, _DIGIT, _PUNCTUATION, _SYMBOL = range(6)
_PROSE_PUNCTUATION = ".,;:'\"()-?"


@dataclass(frozen=True)
class QualityModel:
    """Logistic model with one weight per bin edge followed by the bias, plus the estimated positive class prior."""

    weights: np.ndarray
    prior: float

    def scores(self, cells: np.ndarray) -> np.ndarray:
        return sigmoid(_build_features(cells) @ self.weights)


def is_held_out(doc_id: Column) -> Column:
    """Return whether the id is in the deterministic one-third holdout, whose labels are reserved for evaluation."""
    return crc32(doc_id.cast("string")) % 3 == 1


def get_positive_doc_ids(labels: DataFrame) -> DataFrame:
    """Return the ids whose `quality` is 1, excluding the holdout set. Other labels are ignored."""
    return labels.filter((col("quality") == 1) & ~is_held_out(col("doc_id"))).select(
        "doc_id"
    )


def fit_quality_model(
    docs: DataFrame, positive_ids: DataFrame, prior: float | None = None
) -> QualityModel:
    """Fit a model using all `docs` as unlabelled examples and those with a `doc_id` in `positive_ids` as positives.

    Features come from the text only. Every row of `docs` counts, including duplicates. Duplicate and null positive
    ids and all other columns have no effect. If there are no positives, as with empty input, the classes cannot be
    separated and the model accepts every text. `prior` overrides the estimated positive class prior.
    """
    return _fit_from_cells(_assign_grid_cells(docs), positive_ids, prior)


def score_documents(
    docs: DataFrame, positive_ids: DataFrame, prior: float | None = None
) -> DataFrame:
    """Fit a model on `docs` as in `fit_quality_model`, and return each row's `doc_id` and quality `score`.

    The texts are read only once, since the materialised cells are reused for training and scoring. Every row is
    scored, even with a null or duplicate id. Other columns are ignored, and empty input gives an empty result.
    """
    doc_cells = stored(_assign_grid_cells(docs), "cells")
    model = _fit_from_cells(doc_cells, positive_ids, prior)

    @arrow_udf("double")
    def score(cells: pa.Array) -> pa.Array:
        return pa.array(model.scores(cells.to_numpy()))

    return doc_cells.select("doc_id", score("cell").alias("score"))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Return the probability that the full text is high quality. Null and empty texts are scored with all signals 0."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(compute_grid_cells(texts)))

    return score(text)


def estimate_prior(
    features: np.ndarray, positive_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the positive class prior from per-cell counts using best-bin estimation.

    A positive-vs-unlabelled classifier ranks the cells. For any prefix of that ranking, the ratio of its unlabelled
    fraction to its positive fraction is an upper bound on the prior, and is exact if the prefix has no negatives.
    The prefix with the lowest ratio is used, after a penalty for the sampling noise of small prefixes.
    """
    positive_freq = positive_counts / positive_counts.sum()
    unlabelled_freq = unlabelled_counts / unlabelled_counts.sum()

    def gradient(weights: np.ndarray) -> np.ndarray:
        probs = sigmoid(features @ weights)
        return (
            unlabelled_freq * probs - positive_freq * (1 - probs)
        ) @ features + _l2_gradient(weights, 1 / positive_counts.sum())

    ranking = np.argsort(
        -features @ minimise_with_adam(gradient, np.zeros(features.shape[1]), 300, 0.1),
        kind="stable",
    )
    positive_cdf = np.cumsum(positive_freq[ranking])
    unlabelled_cdf = np.cumsum(unlabelled_freq[ranking])
    error_bound = sum(
        math.sqrt(math.log(4 / 0.1) / (2 * counts.sum()))
        for counts in (positive_counts, unlabelled_counts)
    )
    best_cutoff = np.argmin(
        (unlabelled_cdf + error_bound) / np.maximum(positive_cdf, 1e-12)
    )
    return float(min(unlabelled_cdf[best_cutoff] / positive_cdf[best_cutoff], 1.0))


def minimise_risk(
    features: np.ndarray,
    positive_counts: np.ndarray,
    unlabelled_counts: np.ndarray,
    prior: float,
) -> np.ndarray:
    """Return the weights that minimise the non-negative PU risk under the logistic loss.

    The risk is prior * loss(positive, y=1) + max(0, loss(unlabelled, y=0) - prior * loss(positive, y=0)). When the
    term inside the max is negative, the model has overfitted, so the step does gradient ascent on that term instead.
    """
    positive_loss_weights = prior * positive_counts / positive_counts.sum()
    negative_loss_weights = (
        unlabelled_counts / unlabelled_counts.sum() - positive_loss_weights
    )

    def gradient(weights: np.ndarray) -> np.ndarray:
        logits = features @ weights
        probs = sigmoid(logits)
        if negative_loss_weights @ np.logaddexp(0, logits) < 0:
            return -(negative_loss_weights * probs) @ features
        return (
            negative_loss_weights * probs - positive_loss_weights * (1 - probs)
        ) @ features + _l2_gradient(weights, 0.1 / positive_counts.sum() ** 0.5)

    return minimise_with_adam(gradient, np.zeros(features.shape[1]), 600, 0.05)


def compute_grid_cells(texts: pa.Array) -> np.ndarray:
    """Return the cell index of each full text in the grid defined by `SIGNAL_BIN_EDGES`."""
    cells = []
    for row_slice in slice_by_bytes(texts, _SLICE_BYTES):
        signals = _compute_signals(texts[row_slice].fill_null(""))
        bins = [
            np.searchsorted(edges, signals[name], "right")
            for name, edges in SIGNAL_BIN_EDGES.items()
        ]
        cells.append(np.ravel_multi_index(bins, _BINS_PER_SIGNAL))
    return np.concatenate(cells)


def _assign_grid_cells(docs: DataFrame) -> DataFrame:
    @arrow_udf("bigint")
    def compute_cells(texts: pa.Array) -> pa.Array:
        return pa.array(compute_grid_cells(texts))

    return docs.select("doc_id", compute_cells("text").alias("cell"))


def _fit_from_cells(
    doc_cells: DataFrame, positive_ids: DataFrame, prior: float | None
) -> QualityModel:
    positive_flags = (
        positive_ids.select("doc_id").distinct().withColumn("is_trusted", lit(True))
    )
    by_cell = join_lookup(doc_cells, positive_flags, ["doc_id"], "left").groupBy("cell")
    counts = by_cell.agg(
        count("*").alias("all"), count("is_trusted").alias("trusted")
    ).toArrow()
    cells, unlabelled_counts, positive_counts = (
        column.to_numpy() for column in counts.sort_by("cell").columns
    )
    features = _build_features(cells)
    if not positive_counts.any():
        return QualityModel(np.append(np.zeros(features.shape[1] - 1), 1.0), 1.0)
    prior = (
        estimate_prior(features, positive_counts, unlabelled_counts)
        if prior is None
        else prior
    )
    return QualityModel(
        minimise_risk(features, positive_counts, unlabelled_counts, prior), prior
    )


def _build_features(cells: np.ndarray) -> np.ndarray:
    """Thermometer-encode each cell's bins, so adjacent bins share most of their weights, and add a bias column."""
    indicators = [
        bins[:, None] > np.arange(n_bins - 1)
        for bins, n_bins in zip(
            np.unravel_index(cells, _BINS_PER_SIGNAL), _BINS_PER_SIGNAL
        )
    ]
    return np.column_stack([*indicators, np.ones(len(cells))])


def _l2_gradient(weights: np.ndarray, strength: float) -> np.ndarray:
    return strength * np.append(weights[:-1], 0)


def _compute_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_to_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    byte_classes = np.frombuffer(
        data.tobytes().translate(bytes(map(_classify_byte, range(256)))), np.uint8
    )
    is_whitespace = byte_classes == _BLANK
    word_starts = np.flatnonzero(~is_whitespace & np.append(True, is_whitespace[:-1]))
    word_ends = np.flatnonzero(is_whitespace & np.append(False, ~is_whitespace[:-1]))
    doc_word_offsets = np.searchsorted(word_starts, offsets)
    n_words = np.diff(doc_word_offsets)
    doc_indices = np.repeat(np.arange(len(texts)), n_words)
    n_word_bytes = np.maximum(
        np.bincount(doc_indices, word_ends - word_starts, len(texts)), 1
    )

    def byte_fraction(byte_class: int) -> np.ndarray:
        return (
            np.diff(
                np.searchsorted(np.flatnonzero(byte_classes == byte_class), offsets)
            )
            / n_word_bytes
        )

    def word_fraction(match_doc_indices: np.ndarray) -> np.ndarray:
        return np.bincount(match_doc_indices, minlength=len(texts)) / np.maximum(
            n_words, 1
        )

    word_ids = (
        to_binary_array(
            data[~is_whitespace], np.append(0, np.cumsum(word_ends - word_starts))
        )
        .dictionary_encode()
        .indices.to_numpy()
    )
    has_letter = np.logical_or.reduceat(
        (byte_classes == _LETTER) | (byte_classes == _CAPITAL), word_starts
    )
    bigram_ends = np.flatnonzero(doc_indices[1:] == doc_indices[:-1]) + 1
    bigram_hashes = (
        word_ids[bigram_ends - 1].astype(np.int64) * 0x9E3779B1 + word_ids[bigram_ends]
    ) % 2**40
    bigram_keys = np.sort(doc_indices[bigram_ends] << 40 | bigram_hashes)
    return {
        "symbols": byte_fraction(_SYMBOL),
        "capitals": byte_fraction(_CAPITAL),
        "digits": byte_fraction(_DIGIT),
        "words_without_letters": word_fraction(doc_indices[~has_letter]),
        "words_like_the_last": word_fraction(
            doc_indices[bigram_ends[word_ids[bigram_ends] == word_ids[bigram_ends - 1]]]
        ),
        "word_pairs_seen_before": word_fraction(
            bigram_keys[1:][bigram_keys[1:] == bigram_keys[:-1]] >> 40
        ),
    }


def _classify_byte(value: int) -> int:
    """Return a byte's character class. Non-ASCII bytes count as letters, since most of them encode part of one."""
    byte = bytes([value])
    if byte.isspace():
        return _BLANK
    if byte.islower() or not byte.isascii():
        return _LETTER
    if byte.isalnum():
        return _CAPITAL if byte.isupper() else _DIGIT
    return _PUNCTUATION if chr(value) in _PROSE_PUNCTUATION else _SYMBOL
