"""Rank documents by quality with a Bradley-Terry model, and reject the lowest quantile.

A document's *strength* is a weighted sum of surface features. The probability that one document is preferred to
another is the logistic function of the difference in their strengths, so the weights are fitted by minimizing
logistic loss on the feature differences of preference pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, exp, lit, struct, zip_with

from shiftguard.llm.arrays import (
    ODD_MULTIPLIER,
    find_equal_runs,
    hash_slices,
    splitmix64,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_list_array,
)
from shiftguard.llm.sampling import sample_per_label
from shiftguard.llm.texts import (
    DIGIT,
    MARK,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    TextBlock,
    apply_blockwise,
    sanitize_utf8,
)
from shiftguard.operators.ordering import running_totals
from shiftguard.operators.quantiles import summarize_column
from shiftguard.runtime import materialize

PASS_SCORE = 0.3

# Byte-level ratios, then word-level ratios, then the fraction of lines that duplicate an earlier line.
FEATURES = (
    *("capital_runs", "symbols", "stops", "digits", "tripled_bytes"),
    *("letterless_words", "symbol_ended_words", "short_words", "long_words"),
    *("repeated_words", "top_word", "doubled_words", "repeated_trigrams"),
    "repeated_lines",
)

_PRIOR_WORDS = 4
_PAIRS_PER_EXAMPLE = 10
_L2_PENALTY = 1e-5
_NEWTON_STEPS = 50


def _count_repeats(
    hashes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate items and the number of repeats of its most frequent item."""
    hash_bits = np.uint64(64 - len(counts).bit_length())
    keys = np.sort(
        lengths_to_segment_ids(counts).astype(np.uint64) << hash_bits
        | hashes >> (np.uint64(64) - hash_bits)
    )
    starts, lengths = find_equal_runs(keys)
    doc_indices = (keys[starts] >> hash_bits).astype(np.int64)
    max_repeats = np.zeros(len(counts), np.int64)
    np.maximum.at(max_repeats, doc_indices, lengths - 1)
    return counts - np.bincount(doc_indices, minlength=len(counts)), max_repeats


def _extract_block_features(texts: pa.Array) -> pa.Array:
    block = TextBlock.of(texts)
    data, kinds = block.data, block.kinds()
    starts, ends, n_words = block.runs(kinds != SPACE)
    word_hashes = hash_slices(data, starts, ends)
    word_offsets = lengths_to_offsets(n_words)
    line_starts, line_ends, n_lines = block.runs(data != ord("\n"))

    def lag(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        shifted = np.concatenate((np.zeros(1, values.dtype), values))
        shifted[offsets] = 0
        return shifted[:-1]

    is_upper = kinds == UPPER
    is_repeat = data == lag(data, block.offsets)
    byte_masks = (
        is_upper & lag(is_upper, block.offsets) & (data >> 6 != 2),
        *(kinds == kind for kind in (SYMBOL, STOP, DIGIT)),
        is_repeat & lag(is_repeat, block.offsets),
    )
    prev_hashes = lag(word_hashes, word_offsets)
    has_letter = np.minimum.reduceat(kinds, starts) < MARK
    word_masks = (
        ~has_letter,
        kinds[ends - 1] == SYMBOL,
        has_letter & (ends - starts <= 3),
        ends - starts > 24,
    )
    trigrams = splitmix64(
        (lag(prev_hashes, word_offsets) * ODD_MULTIPLIER + prev_hashes) * ODD_MULTIPLIER
        + word_hashes
    )
    word_counts = (
        *(block.count_per_text(starts[mask]) for mask in word_masks),
        *_count_repeats(word_hashes, n_words),
        block.count_per_text(starts[word_hashes == prev_hashes]),
        _count_repeats(trigrams, n_words)[0],
    )
    # Smooth the denominators with pseudocounts so that one unusual word can't dominate a very short text.
    ratios = (
        *(
            block.count_per_text(np.flatnonzero(m))
            / (np.diff(block.offsets) + 6 * _PRIOR_WORDS)
            for m in byte_masks
        ),
        *(count / (n_words + _PRIOR_WORDS) for count in word_counts),
        _count_repeats(hash_slices(data, line_starts, line_ends), n_lines)[0]
        / (n_lines + 1),
    )
    return to_list_array(
        np.stack(ratios, axis=1).ravel(), np.full(len(texts), len(FEATURES))
    )


def text_features(text: Column | str) -> Column:
    """Compute the :data:`FEATURES` of the full text as an array; all are 0 for a null or empty text."""
    return apply_blockwise(
        _extract_block_features, "array<double>", sanitize_utf8(text)
    )


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Fit weights to preference pairs, each given as the preferred document's features minus the other's."""
    weights = np.zeros(differences.shape[1])
    n_pairs = max(1, len(differences))
    for _ in range(_NEWTON_STEPS):
        error_prob = np.exp(-np.logaddexp(0, differences @ weights))
        gradient = _L2_PENALTY * weights - error_prob @ differences / n_pairs
        hessian = (
            differences.T * (error_prob * (1 - error_prob))
        ) @ differences / n_pairs + _L2_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        # Cap the change in any pair's log odds to keep Newton's method from overshooting.
        weights -= step / max(1.0, np.abs(differences @ step).max(initial=0) / 5)
        if step @ gradient < 1e-14:
            break
    return weights


def _linear_score(features: Column, weights: tuple[float, ...]) -> Column:
    return aggregate(
        zip_with(features, lit(list(weights)), lambda x, w: x * w),
        lit(0.0),
        lambda acc, x: acc + x,
    )


@dataclass(frozen=True)
class QualityModel:
    """One weight for each of the :data:`FEATURES`, and the minimum strength required to pass (``cut``)."""

    weights: tuple[float, ...]
    cut: float

    def score(self, text: Column | str) -> Column:
        """Map the odds of being preferred to a text at the threshold to a 0-1 score; even odds give ``PASS_SCORE``."""
        odds_against = exp(self.cut - _linear_score(text_features(text), self.weights))
        return PASS_SCORE / (PASS_SCORE + (1 - PASS_SCORE) * odds_against)


def _sample_pair_differences(
    examples: DataFrame, max_examples: int, seed: int
) -> np.ndarray:
    """Return the feature differences of random (positive, negative) document pairs from a bounded sample."""
    sample = sample_per_label(examples, max_examples, seed).toArrow().sort_by("place")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    rng = np.random.default_rng(seed)
    labels = sample["label"].to_numpy()
    positives, negatives = (
        rng.choice(features[labels == label], _PAIRS_PER_EXAMPLE * len(labels))
        for label in (1, 0)
    )
    return positives - negatives


def _best_threshold_quantile(strengths: DataFrame, n_examples: int) -> Fraction:
    """Return the lowest quantile level that minimizes misclassifications; it lies halfway between two documents."""
    # Rejecting a positive example adds one error, and rejecting a negative example removes one.
    error_deltas = strengths.groupBy("strength").agg(
        F.count("*").alias("n"), F.sum(2 * col("label") - 1).alias("mistakes")
    )
    totals = running_totals(error_deltas, [], "strength", ["n", "mistakes"])
    _, n_rejected = totals.agg(F.min(struct("mistakes_through", "n_through"))).first()[
        0
    ]
    return min(Fraction(2 * n_rejected - 1, 2 * (n_examples - 1)), Fraction(1))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    reject_share: float | None = None,
    max_examples: int = 10_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model that ranks documents labelled 1 above those labelled 0; other labels and null ids are ignored.

    Pairs are sampled from at most ``max_examples`` labelled documents. The threshold is the exact ``reject_share``
    quantile of the strengths of all labelled documents; by default, the quantile that best matches the labels is
    used. If either class is missing, every text passes with ``PASS_SCORE``. Duplicate labels count once, and a
    document with both labels counts once in each class.
    """
    valid_labels = labels.filter(labels[label_col].isin(0, 1))
    valid_labels = valid_labels.select(
        valid_labels[id_col].alias("id"),
        valid_labels[label_col].cast("int").alias("label"),
    ).distinct()
    doc_features = docs.select(
        docs[id_col].alias("id"), text_features(docs[text_col]).alias("features")
    )
    examples = materialize(
        doc_features.join(valid_labels.hint("merge"), "id").drop("id")
    )
    n_examples, n_positive = examples.agg(F.count("*"), F.sum("label")).first()
    if not n_examples or n_positive in (0, n_examples):
        return QualityModel((0.0,) * len(FEATURES), 0.0)
    weights = tuple(
        fit_bradley_terry(
            _sample_pair_differences(examples, max_examples, seed)
        ).tolist()
    )
    strengths = examples.select(
        "label", _linear_score(col("features"), weights).alias("strength")
    )
    quantile = (
        _best_threshold_quantile(strengths, n_examples)
        if reject_share is None
        else Fraction(reject_share)
    )
    threshold = summarize_column(
        strengths, [], "strength", {"cut": quantile.limit_denominator(10**8)}
    ).first()["cut"]
    return QualityModel(weights, threshold)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the text passes, else 0), overwriting existing columns of those names.

    A null text is scored as an empty string. Texts exactly at the threshold pass. Each row is scored independently
    on its full text, so duplicate rows get the same score and empty input gives an empty result.
    """
    scored = docs.withColumn("score", model.score(docs[text_col]))
    return scored.withColumn("predicted", (col("score") >= PASS_SCORE).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, *, text_col: str = "text"
) -> DataFrame:
    """Return the passing rows of ``docs`` unchanged, scoring each on its full text as in :func:`score_quality`.

    A null or empty text is scored like any other. It has no low-quality signals, so it is usually kept.
    """
    return docs.filter(model.score(docs[text_col]) >= PASS_SCORE)
