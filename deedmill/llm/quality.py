"""Rank documents by quality with a Bradley-Terry model and filter out the lowest quantile.

A document's *strength* is a weighted sum of its text features. The probability that one document
is preferred to another is modeled as the logistic function of the difference in their strengths.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    broadcast,
    col,
    exp,
    explode,
    floor,
    greatest,
    least,
    xxhash64,
)

from deedmill.llm.bloom import drop_documents
from deedmill.llm.text import DOCUMENT_KEY, select_keyed_texts, select_texts
from deedmill.llm.text_features import extract_text_features
from deedmill.workspace import checkpoint, materialize_as_parquet

# Score assigned to a document whose strength is exactly at the threshold.
SCORE_THRESHOLD = 0.3

_N_FEATURES = len(extract_text_features(b""))
_PAIR_COLUMNS = ["winner_id", "loser_id"]
_PAIRS_PER_EXAMPLE = 4
_HISTOGRAM_BINS = 2**16
# Floor on the standard deviation, so that scaling does not inflate the weights of rare features.
_MIN_STD = 0.05
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class QualityModel:
    """Feature ``weights`` and a linear calibration from strength to the log-odds of label 1."""

    weights: np.ndarray
    slope: float = 0.0
    intercept: float = math.inf


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_preferences(
    feature_diffs: np.ndarray, ridge: float = 1.0, votes: np.ndarray | int = 1
) -> np.ndarray:
    """Fit weights that minimize the ridge-penalized logistic loss, using Newton's method.

    Each row of ``feature_diffs`` holds the winner's features minus the loser's. ``votes`` gives
    the sample weight of each row.
    """
    weights = np.zeros(feature_diffs.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = _sigmoid(-feature_diffs @ weights)
        gradient = feature_diffs.T @ (votes * error_probs) - ridge * weights
        hessian = (
            feature_diffs.T * (votes * error_probs * (1 - error_probs))
        ) @ feature_diffs
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return weights


def _build_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    rows = [
        extract_text_features(text.as_py())
        for text in batch["text"].cast(pa.large_binary())
    ]
    return np.array(rows).reshape(-1, _N_FEATURES)


def _collect_features(
    docs: DataFrame, sample_df: DataFrame
) -> tuple[pa.Table, np.ndarray]:
    """Collect a size-bounded sample to the driver, sorted by ``draw``, with its feature matrix."""
    columns = sample_df.columns

    def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = pa.array(
                list(_build_feature_matrix(batch)), pa.list_(pa.float64())
            )
            yield batch.select(columns).append_column("features", features)

    schema = ", ".join([*map(" ".join, sample_df.dtypes), "features array<double>"])
    features_df = (
        select_texts(docs)
        .join(broadcast(sample_df), "doc_id")
        .mapInArrow(add_features, schema)
    )
    deduplicated_df = features_df.groupBy(columns).agg(
        F.min("features").alias("features")
    )
    sample = deduplicated_df.toArrow().sort_by("draw")
    return sample, sample["features"].combine_chunks().flatten().to_numpy().reshape(
        -1, _N_FEATURES
    )


def _sample_labeled_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> tuple[np.ndarray, ...]:
    """Return features and labels for up to ``max_examples`` documents, sampled by ID hash."""
    sample_df = (
        labels.filter("quality IS NOT NULL")
        .groupBy(col("doc_id").cast("bigint").alias("doc_id"))
        .agg(bool_and(col("quality").cast("int") == 1).alias("is_good"))
        .join(select_texts(docs), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample, features = _collect_features(docs, sample_df)
    return features, sample["is_good"].to_numpy().astype(bool)


def _feature_std(features: np.ndarray) -> np.ndarray:
    return np.maximum(features.std(axis=0), _MIN_STD)


def fit_ranking(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = 10_000
) -> QualityModel:
    """Fit a model to pairwise preferences in which ``winner_id`` ranks above ``loser_id``.

    Up to ``max_pairs`` distinct pairs are sampled by a hash of their IDs. Each row is one vote, so
    repeated preferences accumulate and conflicting ones offset each other. Self-pairs and pairs
    with a null or unknown ID are ignored. Preferences do not indicate how much of a corpus is low
    quality, so the model rejects nothing unless it is applied with a ``reject_share``.
    """
    pairs_df = preferences.select(
        [col(id_col).cast("bigint").alias(id_col) for id_col in _PAIR_COLUMNS]
    )
    pairs_df = pairs_df.filter("winner_id != loser_id").groupBy(_PAIR_COLUMNS).count()
    for id_col in _PAIR_COLUMNS:
        pairs_df = pairs_df.join(
            select_texts(docs).select(col("doc_id").alias(id_col)), id_col, "left_semi"
        )
    symmetric_hash = xxhash64(least(*_PAIR_COLUMNS), greatest(*_PAIR_COLUMNS))
    pairs_df = checkpoint(
        pairs_df.orderBy(symmetric_hash, *_PAIR_COLUMNS).limit(max_pairs)
    )
    pair_counts = pairs_df.toArrow().sort_by(
        [(id_col, "ascending") for id_col in _PAIR_COLUMNS]
    )
    if not len(pair_counts):
        return QualityModel(np.zeros(_N_FEATURES))

    doc_ids_df = pairs_df.select(
        explode(array(*_PAIR_COLUMNS)).alias("doc_id")
    ).distinct()
    sample, features = _collect_features(
        docs, doc_ids_df.withColumn("draw", col("doc_id"))
    )
    winner_idx, loser_idx = (
        np.searchsorted(sample["doc_id"], pair_counts[id_col])
        for id_col in _PAIR_COLUMNS
    )
    std = _feature_std(features)
    feature_diffs = (features[winner_idx] - features[loser_idx]) / std
    return QualityModel(
        fit_preferences(feature_diffs, votes=pair_counts["count"].to_numpy()) / std
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit a model to binary labels by pairing ``quality`` 1 documents with ``quality`` 0 ones.

    Up to ``max_examples`` labeled documents are used, and only their features are collected. Null
    labels and labels with no matching document are ignored; conflicting labels resolve to the
    lower one. An ID with several texts contributes one deterministically chosen example. If either
    class has no examples, the model rejects nothing.
    """
    features, is_good = _sample_labeled_examples(docs, labels, max_examples)
    positives = features[is_good]
    negatives = features[~is_good]
    if not len(positives) or not len(negatives):
        return QualityModel(np.zeros(_N_FEATURES))

    rng = np.random.default_rng(0)
    n_pairs = _PAIRS_PER_EXAMPLE * len(features)
    feature_diffs = positives[rng.permutation(n_pairs) % len(positives)]
    feature_diffs -= negatives[rng.permutation(n_pairs) % len(negatives)]
    std = _feature_std(features)
    weights = fit_preferences(feature_diffs / std) / std

    strengths = features @ weights
    midpoint = (strengths[is_good].mean() + strengths[~is_good].mean()) / 2
    design = np.column_stack([strengths - midpoint, np.ones(len(strengths))])
    slope, intercept = fit_preferences(
        np.where(is_good[:, None], design, -design), ridge=0.01
    )
    return QualityModel(weights, slope, intercept - slope * midpoint)


def _compute_threshold(
    strengths_df: DataFrame, model: QualityModel, reject_share: float | None
) -> float:
    """Return the ``reject_share`` strength quantile, midway between two non-empty histogram bins."""
    # Features are in [0, 1], so the weights bound the strength range and the number of bins.
    bin_width = float(np.abs(model.weights).sum()) / _HISTOGRAM_BINS or 1.0
    bins_df = strengths_df.groupBy(
        floor(col("strength") / bin_width).alias("bin")
    ).count()
    histogram = bins_df.toArrow().sort_by("bin")
    if not len(histogram):
        return 0.0
    centers = (histogram["bin"].to_numpy() + 0.5) * bin_width
    counts = histogram["count"].to_numpy()
    if reject_share is None:
        reject_probs = _sigmoid(-(model.slope * centers + model.intercept))
        reject_share = np.average(reject_probs, weights=counts)
    cdf = np.concatenate([[0], np.cumsum(counts)]) / counts.sum()
    padded_centers = np.concatenate([[centers[0] - 2], centers, [centers[-1] + 2]])
    cutoff_idx = np.abs(cdf - reject_share).argmin()
    return float(padded_centers[cutoff_idx : cutoff_idx + 2].mean())


def score_quality(
    docs: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``strength``, ``score`` (0 to 1) and ``accepted`` per row.

    The threshold is the ``reject_share`` quantile of all strengths. ``reject_share`` defaults to
    the fraction of rows that the model expects to have label 0. The score increases with strength
    and equals :data:`SCORE_THRESHOLD` at the threshold. Only the text is scored, with null treated
    as empty, so identical texts tie. Tied rows are accepted or rejected together.
    """

    def compute_strengths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strengths = (_build_feature_matrix(batch) * model.weights).sum(axis=1)
            yield batch.select(DOCUMENT_KEY).append_column(
                "strength", pa.array(strengths)
            )

    schema = "doc_id bigint, text_hash bigint, strength double"
    strengths_df = materialize_as_parquet(
        select_keyed_texts(docs).mapInArrow(compute_strengths, schema)
    )
    margin = col("strength") - _compute_threshold(strengths_df, model, reject_share)
    score = SCORE_THRESHOLD / (SCORE_THRESHOLD + (1 - SCORE_THRESHOLD) * exp(-margin))
    return strengths_df.withColumns(
        {"score": score, "accepted": score >= SCORE_THRESHOLD}
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, reject_share: float | None = None
) -> DataFrame:
    """Filter ``docs`` to the rows that :func:`score_quality` accepts."""
    return drop_documents(
        docs, score_quality(docs, model, reject_share).filter("NOT accepted")
    )
