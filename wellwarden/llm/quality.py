"""A document quality classifier trained with positive-unlabelled (PU) learning.

Based on Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator" (2017). The negative-class risk
is estimated without labelled negatives, as the risk on unlabelled text minus the positives' contribution, and is
constrained to be non-negative. The class prior (the fraction of good documents) comes from the best-bin estimator of
Garg et al., "Mixture Proportion Estimation and PU Learning" (2021).

The classifier is linear in features that measure how far a text's statistics deviate above and below those of the
trusted documents.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, xxhash64
from pyspark.sql.types import ArrayType

from wellwarden.llm.descent import descend, sigmoid
from wellwarden.llm.sampling import sample_documents
from wellwarden.llm.tasks import encode_utf8, with_computed_columns
from wellwarden.schemas import DOUBLE, build_schema
from wellwarden.sources.scratch import materialize

# Byte classes whose relative frequencies are measured. Non-ASCII bytes count as lower-case letters.
_BYTE_KINDS = {
    "lower_case": bytes([*range(ord("a"), ord("z") + 1), *range(128, 256)]),
    "upper_case": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "commas": b",:;",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
}
_KIND_OF_BYTE = np.array(
    [[byte in members for members in _BYTE_KINDS.values()] for byte in range(256)],
    float,
)

STATISTICS = [
    *_BYTE_KINDS,
    "length",
    "word_length",
    "distinct_words",
    "stutter",
    "repeated_lines",
    "compression",
]

_SPAN_WORDS = 100
_MIN_SPREAD = 0.01
_WEIGHT_DECAY = 1e-4
_QUANTILE_STEPS = 2**14

# Examples are split into two folds. A Summand maps a batch of deviation features and its fold index to an array.
# A SumAggregator sums a Summand over all rows and returns one total per fold.
Summand = Callable[[np.ndarray, int], np.ndarray]
SumAggregator = Callable[[Summand], np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A linear classifier with the trusted documents' centre and spread per statistic, and the estimated prior."""

    centre: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    prior: float

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        """Return a quality score from 0 to 1 for each row of statistics."""
        return sigmoid(
            (
                _deviation_features(statistics, self.centre, self.spread) * self.weights
            ).sum(axis=1)
        )


def text_statistics(text: bytes) -> np.ndarray:
    """Compute the ``STATISTICS`` vector over the full text."""
    words, lines = text.split(), text.splitlines()
    num_bytes = max(len(text), 1)
    num_words = max(len(words), 1)
    byte_fractions = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        @ _KIND_OF_BYTE
        / num_bytes
    )
    num_distinct = sum(
        len(set(words[start : start + _SPAN_WORDS]))
        for start in range(0, len(words), _SPAN_WORDS)
    )
    other_stats = [
        math.log(num_bytes),
        math.log(num_bytes / num_words),
        num_distinct / num_words,
        sum(map(eq, words, words[1:])) / num_words,
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / num_bytes,
        min(len(zlib.compress(text, 1, wbits=-12)) / num_bytes, 1),
    ]
    return np.concatenate([byte_fractions, other_stats])


def train_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    key: str = "doc_id",
    text_col: str = "text",
    max_examples: int = 20_000,
    max_collected: int = 250_000,
) -> QualityModel:
    """Train the classifier with documents whose keys are in ``trusted`` as positives and all ``docs`` as unlabelled.

    At most ``max_examples`` distinct, non-null trusted keys are sampled by hash. Every row of ``docs`` contributes to
    the prior and the risk. Up to ``max_collected`` rows of statistics are aggregated on the driver; larger inputs are
    aggregated by Spark at each step, which gives the same model. Null and empty texts are excluded. If there are no
    positive or no unlabelled examples, the model scores every text 0.5.
    """
    texts = docs.select(
        col(key).alias("key"), encode_utf8(text_col).alias("text")
    ).filter(length("text") > 0)

    def compute_stats(chunk: pa.Array) -> list[list]:
        return [[text_statistics(text) for text in chunk.to_pylist()]]

    with_stats = with_computed_columns(
        texts, col("text"), compute_stats, build_schema(statistics=ArrayType(DOUBLE))
    )
    stats_df = materialize(
        with_stats.select(
            "key", "statistics", xxhash64("key", "statistics").alias("draw")
        )
    )
    trusted_keys = trusted.select(col(key).alias("key")).distinct()
    sampled = sample_documents(stats_df, trusted_keys, "key", max_examples, "positive")
    positives = (
        sampled.groupBy("key")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by("key")
    )
    unlabelled = stats_df.select("statistics", "draw")
    if unlabelled.count() <= max_collected:
        unlabelled = unlabelled.toArrow().sort_by("draw")
    return fit_model(_to_feature_matrix(positives), unlabelled)


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text"
) -> DataFrame:
    """Add a quality ``score`` from 0 to 1 for each full text, where 0.5 and above is good. Requires no shuffle.

    Null, empty and blank texts score 0. Duplicate rows are preserved, and empty input gives an empty result.
    """

    def compute_scores(chunk: pa.Array) -> list[np.ndarray]:
        texts = chunk.to_pylist()
        has_words = np.array([bool(text.strip()) for text in texts])
        return [
            model.scores(np.stack([text_statistics(text) for text in texts]))
            * has_words
        ]

    return with_computed_columns(
        docs, encode_utf8(text_col), compute_scores, build_schema(score=DOUBLE)
    )


def fit_model(
    positives: np.ndarray, unlabelled: np.ndarray | pa.Table | DataFrame
) -> QualityModel:
    """Estimate the class prior from rows of statistics, then minimise the non-negative risk under the sigmoid loss.

    ``unlabelled`` may be a table with a ``statistics`` column and a ``draw`` hash that assigns each row to a fold.
    """
    num_stats = positives.shape[1]
    if not len(positives) or (
        unlabelled.isEmpty()
        if isinstance(unlabelled, DataFrame)
        else not len(unlabelled)
    ):
        return QualityModel(
            np.zeros(num_stats), np.ones(num_stats), np.zeros(2 * num_stats + 1), 0.5
        )
    p10, centre, p90 = np.quantile(positives, [0.1, 0.5, 0.9], axis=0)
    spread = np.maximum(p90 - p10, _MIN_SPREAD)
    positive_folds = _split_feature_halves(positives, centre, spread)
    unlabelled_agg = _make_aggregator(unlabelled, centre, spread)
    positive_agg = _make_local_aggregator(positive_folds)
    *fold_weights, initial_weights = _fit_pu_classifiers(
        positive_agg, unlabelled_agg, 2 * num_stats + 1
    )
    prior = estimate_prior(positive_folds, unlabelled_agg, fold_weights)

    def gradient(weights: np.ndarray) -> np.ndarray:
        (positive_mean, positive_grad), (unlabelled_mean, unlabelled_grad) = (
            _mean_score_and_gradient(positive_agg, weights),
            _mean_score_and_gradient(unlabelled_agg, weights),
        )
        negative_grad = unlabelled_grad - prior * positive_grad
        # A negative-class risk estimate below zero indicates overfitting, so take a gradient ascent step on it.
        if unlabelled_mean - prior * positive_mean < 0:
            return -negative_grad
        return negative_grad - prior * positive_grad

    # Initialise the bias so the predicted positive rate matches the prior. Features are at most 1, bounding margins.
    thresholds = np.linspace(-1, 1, _QUANTILE_STEPS) * np.abs(initial_weights).sum()
    initial_weights[-1] -= thresholds[
        _share_above(unlabelled_agg, [initial_weights, initial_weights], thresholds)
        >= prior
    ].max(initial=thresholds[0])
    return QualityModel(
        centre, spread, descend(gradient, initial_weights, _WEIGHT_DECAY), prior
    )


def estimate_prior(
    positive_folds: list[np.ndarray],
    unlabelled_agg: SumAggregator,
    fold_weights: list[np.ndarray],
) -> float:
    """Estimate the fraction of unlabelled rows that belong to the positive class.

    Only positives score above a high enough threshold, so the prior is the ratio of the unlabelled fraction to the
    positive fraction above it. The threshold with the lowest upper confidence bound is used. Each fold is scored by
    the classifier in ``fold_weights`` that was fitted on the other fold.
    """
    sizes = (
        sum(map(len, positive_folds)),
        unlabelled_agg(lambda features, _: np.array(len(features))).sum(),
    )
    if min(sizes) < 2:
        return 0.5
    out_of_fold_weights = fold_weights[::-1]
    positive_scores = np.sort(
        np.concatenate(
            [
                features @ weights
                for features, weights in zip(positive_folds, out_of_fold_weights)
            ]
        )
    )
    # Place thresholds just below each score so identical rows fall on the same side despite floating-point rounding.
    thresholds = positive_scores - 1e-9
    positive_above, unlabelled_above = (
        _share_above(agg, out_of_fold_weights, thresholds)
        for agg in (_make_local_aggregator(positive_folds), unlabelled_agg)
    )
    error_bound = sum(math.sqrt(math.log(40) / (2 * size)) for size in sizes)
    best_index = np.argmin((unlabelled_above + error_bound) / positive_above)
    return float(
        np.clip(unlabelled_above[best_index] / positive_above[best_index], 0.01, 1)
    )


def _to_feature_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(STATISTICS))
    )


def _split_feature_halves(
    rows: np.ndarray | pa.Table, centre: np.ndarray, spread: np.ndarray
) -> list[np.ndarray]:
    """Split rows of statistics into two random folds and return each fold's deviation features."""
    if isinstance(rows, pa.Table):
        statistics, split_keys = _to_feature_matrix(rows), rows["draw"].to_numpy()
    else:
        statistics, split_keys = np.random.default_rng(0).permutation(rows), np.arange(
            len(rows)
        )
    return [
        _deviation_features(statistics[split_keys % 2 == fold], centre, spread)
        for fold in (0, 1)
    ]


def _make_local_aggregator(folds: list[np.ndarray]) -> SumAggregator:
    return lambda summand: np.array(
        [summand(features, fold) for fold, features in enumerate(folds)], float
    )


def _make_aggregator(
    rows: np.ndarray | pa.Table | DataFrame, centre: np.ndarray, spread: np.ndarray
) -> SumAggregator:
    """Build an aggregator over local or distributed rows. Each Spark task streams batches and emits one partial sum."""
    if not isinstance(rows, DataFrame):
        return _make_local_aggregator(_split_feature_halves(rows, centre, spread))

    def aggregate(summand: Summand) -> np.ndarray:
        zero = _make_local_aggregator(
            _split_feature_halves(np.empty((0, len(centre))), centre, spread)
        )(summand)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = (
                _make_local_aggregator(
                    _split_feature_halves(pa.table(batch), centre, spread)
                )(summand)
                for batch in batches
            )
            yield pa.record_batch({"sums": [sum(sums, zero).tobytes()]})

        partial_sums = rows.mapInArrow(sum_partition, "sums binary").collect()
        return sum(
            (np.frombuffer(row.sums).reshape(zero.shape) for row in partial_sums), zero
        )

    return aggregate


def _deviation_features(
    statistics: np.ndarray, centre: np.ndarray, spread: np.ndarray
) -> np.ndarray:
    """Return each statistic's tanh-scaled deviation above and below its typical range, plus a bias term."""
    scaled = (statistics - centre) / spread
    deviations = (np.hstack([scaled, -scaled]) - 0.5).clip(min=0)
    return np.hstack([np.tanh(deviations / 4), np.ones((len(statistics), 1))])


def _share_above(
    aggregator: SumAggregator, fold_weights: list[np.ndarray], thresholds: np.ndarray
) -> np.ndarray:
    """Return the fraction of rows whose margin, under their fold's weights, is at or above each threshold."""

    def count_above(features: np.ndarray, fold: int) -> np.ndarray:
        return np.append(
            len(features)
            - np.searchsorted(np.sort(features @ fold_weights[fold]), thresholds),
            len(features),
        )

    sums = aggregator(count_above).sum(axis=0)
    return sums[:-1] / sums[-1]


def _mean_score_and_gradient(
    aggregator: SumAggregator, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the mean score (the sigmoid loss when all rows are treated as negatives) and its gradient."""

    def sum_gradient_and_loss(features: np.ndarray, _: int) -> np.ndarray:
        scores = sigmoid(features @ weights)
        return np.append(
            scores * (1 - scores) @ features, [scores.sum(), len(features)]
        )

    sums = aggregator(sum_gradient_and_loss).sum(axis=0)
    return sums[-2] / sums[-1], sums[:-2] / sums[-1]


def _fit_pu_classifiers(
    positive_agg: SumAggregator, unlabelled_agg: SumAggregator, num_features: int
) -> np.ndarray:
    """Fit positive-versus-unlabelled logistic regressions, which rank rows as a fit on the true labels would.

    Three models are fitted in the same passes over the data: one per fold, and one on all rows.
    """

    def mean_gradients(aggregator: SumAggregator, weights: np.ndarray) -> np.ndarray:
        def sum_gradients(features: np.ndarray, fold: int) -> np.ndarray:
            return np.array(
                [
                    np.append(sigmoid(features @ weights[i]) @ features, len(features))
                    for i in (fold, 2)
                ]
            )

        fold_sums = aggregator(sum_gradients)
        sums = np.vstack([fold_sums[:, 0], fold_sums[:, 1].sum(axis=0)])
        return sums[:, :-1] / sums[:, -1:].clip(min=1)

    def gradient(weights: np.ndarray) -> np.ndarray:
        return mean_gradients(unlabelled_agg, weights) - mean_gradients(
            positive_agg, -weights
        )

    return descend(gradient, np.zeros((3, num_features)), _WEIGHT_DECAY)
