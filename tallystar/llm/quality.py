"""A quality classifier that learns a ranking from preference pairs (Bradley and Terry, 1952).

A text's strength is a sum of piecewise linear functions of its features. The probability that one
text is preferred to another is the logistic function of their strength difference, so fitting is
logistic regression on feature differences. The ranking becomes a classifier by thresholding at a
quantile of the strengths of all documents.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    exp,
    explode,
    floor,
    lit,
    xxhash64,
)

from tallystar.llm.arrays import offsets_of
from tallystar.llm.documents import doc_id, text_bytes
from tallystar.llm.quality_features import FEATURES, features
from tallystar.operators.frames import exprs, materialize
from tallystar.operators.ordering import first_per_key

log = logging.getLogger(__name__)

# Training set limits: labelled rows per class, and total preference pairs.
MAX_LABELS = 10_000
MAX_PAIRS = 40_000

_PAIRS_PER_LABEL = 16
_KNOT_QUANTILES = (0, 0.05, 0.25, 0.5, 0.75, 0.95, 1)
_RIDGE_PENALTY = 1e-3
_NEWTON_STEPS = 15
# Bin width of the strength histogram. Strengths are bounded, so the number of bins is too.
_BIN_WIDTH = 0.01


@dataclass(frozen=True)
class RankingModel:
    """Additive model with each feature's `knots` and its strength contribution at each knot."""

    knots: list[np.ndarray]
    heights: list[np.ndarray]

    def strength(self, features_col: Column) -> Column:
        def predict_strengths(vectors: pa.Array) -> pa.Array:
            return pa.array(
                sum(
                    map(
                        np.interp,
                        _to_feature_matrix(vectors).T,
                        self.knots,
                        self.heights,
                    )
                )
            )

        return arrow_udf(predict_strengths, "double")(features_col)


@dataclass(frozen=True)
class QualityClassifier:
    """A ranking model with a strength threshold, `cut`, at which the score equals `pass_mark`.

    Scores depend only on the full text, not on ids or other columns, so identical texts and
    duplicate rows get the same result. Null text is scored as empty text. Empty input returns no
    rows.
    """

    ranking: RankingModel
    cut: float
    pass_mark: float

    def _score(self, features_col: Column) -> Column:
        threshold_odds = self.pass_mark / (1 - self.pass_mark)
        return 1 / (
            1 + exp(self.cut - self.ranking.strength(features_col)) / threshold_odds
        )

    def scores(self, features_df: DataFrame) -> DataFrame:
        """Return `doc_id`, a `score` in [0, 1] and `passes` for each row of `extract_features`."""
        scored_df = features_df.select(
            "doc_id", self._score(col("features")).alias("score")
        )
        return scored_df.withColumn("passes", col("score") >= self.pass_mark)

    def passing(self, docs_df: DataFrame) -> DataFrame:
        """Filter to the documents that pass, keeping all columns. No text is shuffled."""
        return docs_df.filter(self._score(features(text_bytes())) >= self.pass_mark)


def extract_features(docs_df: DataFrame) -> DataFrame:
    """Compute and materialize `doc_id` and `features` for each row."""
    return materialize(
        docs_df.select(doc_id(), features(text_bytes()).alias("features"))
    )


def fit_classifier(
    features_df: DataFrame,
    labels_df: DataFrame,
    reject_fraction: float | None = None,
    pass_mark: float = 0.7,
    max_labels: int = MAX_LABELS,
) -> QualityClassifier:
    """Fit a model that ranks texts with `quality` 1 above those with 0, and set its threshold.

    The threshold is the `reject_fraction` quantile over all documents or, by default, the quantile
    with the fewest misclassifications. Null labels, labels with no matching document and documents
    with tied labels are ignored. If no document is labelled 0, all documents pass.
    """
    votes_df = labels_df.groupBy(doc_id()).agg(
        avg(col("quality").cast("double")).alias("vote")
    )
    majority_labels_df = votes_df.filter("vote != 0.5").selectExpr(
        "doc_id", "vote > 0.5 AS good"
    )
    majority_labels_df = materialize(
        majority_labels_df.join(features_df, "doc_id", "left_semi")
    )
    model = fit_ranking(
        features_df, sample_preference_pairs(majority_labels_df, max_labels)
    )
    distribution = StrengthDistribution.of(model, features_df, majority_labels_df)
    if reject_fraction is None:
        reject_fraction = distribution.share_to_reject()
    log.info(
        "The classifier rejects the weakest %.2f%% of the documents",
        100 * reject_fraction,
    )
    return QualityClassifier(model, distribution.quantile(reject_fraction), pass_mark)


def sample_preference_pairs(
    labels_df: DataFrame, max_labels: int = MAX_LABELS
) -> DataFrame:
    """Sample each class of `good` and randomly pair a positive `winner` with a negative `loser`."""
    winners, losers = (
        _sample_by_hash(
            labels_df.filter(col("good") == label).select("doc_id"), max_labels
        )
        .toArrow()["doc_id"]
        .to_numpy()
        for label in (True, False)
    )
    num_pairs = min(
        _PAIRS_PER_LABEL * max(len(winners), len(losers)), len(winners) * len(losers)
    )
    losers = np.random.default_rng(0).permutation(
        np.resize(losers, min(num_pairs, MAX_PAIRS))
    )
    pairs = pa.table({"winner": np.resize(winners, len(losers)), "loser": losers})
    return labels_df.sparkSession.createDataFrame(pairs)


def fit_ranking(
    features_df: DataFrame, pairs_df: DataFrame, max_pairs: int = MAX_PAIRS
) -> RankingModel:
    """Fit a ranking model on sampled (`winner`, `loser`) id pairs. With no pairs, all texts tie."""
    pairs_df = materialize(
        _sample_by_hash(pairs_df.select("winner", "loser"), max_pairs)
    )
    pair_ids_df = broadcast(
        pairs_df.select(explode(array("winner", "loser")).alias("doc_id"))
    )
    lookup_df = first_per_key(
        features_df.join(pair_ids_df, "doc_id", "left_semi"), ["doc_id"], "features"
    )
    lookup_df = materialize(lookup_df)
    sample = (
        pairs_df.join(lookup_df.toDF("winner", "better"), "winner")
        .join(lookup_df.toDF("loser", "worse"), "loser")
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
    )
    if not len(sample):
        return RankingModel(*[[np.zeros(1)] * len(FEATURES)] * 2)
    x_winner, x_loser = (
        _to_feature_matrix(sample[side].combine_chunks())
        for side in ("better", "worse")
    )
    quantiles = np.quantile(np.vstack([x_winner, x_loser]), _KNOT_QUANTILES, axis=0)
    knots = [np.unique(column) for column in quantiles.T]
    weights = _fit_logistic_weights(
        _piecewise_linear_basis(x_winner, knots)
        - _piecewise_linear_basis(x_loser, knots)
    )
    weights_by_feature = np.split(
        weights, np.cumsum([len(points) - 1 for points in knots])[:-1]
    )
    return RankingModel(
        knots,
        [np.append(0, np.cumsum(increments)) for increments in weights_by_feature],
    )


@dataclass(frozen=True)
class StrengthDistribution:
    """Strength distribution over all rows, as candidate thresholds (`cuts`) between histogram bins.

    For each threshold, stores the fraction of rows below it and the number of misclassifications.
    """

    cuts: np.ndarray
    shares: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(
        cls,
        model: RankingModel,
        features_df: DataFrame,
        labels_df: DataFrame | None = None,
    ) -> StrengthDistribution:
        strength = model.strength(col("features"))
        binned_df = features_df.select(
            "doc_id", floor(strength / _BIN_WIDTH).alias("bin")
        )
        if labels_df is None:
            binned_df = binned_df.withColumn("good", lit(None).cast("boolean"))
        else:
            binned_df = binned_df.join(labels_df, "doc_id", "left")
        count_exprs = exprs(
            "count(*) AS rows", "count_if(good) AS good", "count_if(NOT good) AS bad"
        )
        bins, *counts = map(
            np.array,
            binned_df.groupBy("bin").agg(*count_exprs).toArrow().sort_by("bin"),
        )
        cum_rows, cum_positives, cum_negatives = map(offsets_of, counts)
        edges = [bins[:1] - 1, (bins[:-1] + 1 + bins[1:]) / 2, bins[-1:] + 2]
        thresholds = (
            np.concatenate(edges) * _BIN_WIDTH if len(bins) else np.array([-math.inf])
        )
        return cls(
            thresholds,
            cum_rows / max(cum_rows[-1], 1),
            cum_positives + cum_negatives[-1] - cum_negatives,
        )

    def quantile(self, share: float) -> float:
        return float(self.cuts[np.abs(self.shares - share).argmin()])

    def share_to_reject(self) -> float:
        """Return the rejection fraction that minimises misclassifications.

        Ties go to the threshold nearest the midpoint of the tied thresholds.
        """
        best_indices = np.flatnonzero(self.errors == self.errors.min())
        midpoint = float(self.cuts[best_indices[[0, -1]]].mean())
        return float(
            self.shares[
                min(best_indices, key=lambda i: abs(float(self.cuts[i]) - midpoint))
            ]
        )


def _sample_by_hash(df: DataFrame, size: int) -> DataFrame:
    """Return the `size` rows with the lowest hashes.

    A prefilter limits the shuffled rows to a small multiple of `size`.
    """
    unit_hash = xxhash64(*df.columns) / 2.0**64 + 0.5
    fraction = (2 * size + 100) / max(df.count(), 1)
    return df.filter(unit_hash <= fraction).orderBy(unit_hash).limit(size)


def _to_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, len(FEATURES))


def _piecewise_linear_basis(matrix: np.ndarray, knots: list[np.ndarray]) -> np.ndarray:
    """Encode each feature value as its relative position in each knot interval, clipped to [0, 1]."""
    fractions = (
        (column[:, None] - points[:-1]) / np.diff(points)
        for column, points in zip(matrix.T, knots)
    )
    return np.hstack([fraction.clip(0, 1) for fraction in fractions])


def _fit_logistic_weights(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean of log(1 + exp(-difference . weights)), plus a ridge penalty."""
    num_pairs, num_weights = differences.shape
    weights = np.zeros(num_weights)
    for _ in range(_NEWTON_STEPS):
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = _RIDGE_PENALTY * weights - error_prob @ differences / num_pairs
        hessian = (
            (differences.T * (error_prob * (1 - error_prob))) @ differences / num_pairs
        )
        weights -= np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(num_weights), gradient
        )
    return weights
