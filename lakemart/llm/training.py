"""Shared classifier utilities: size-limited training samples and calibration of features into scores."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemart.llm.stages import Checkpoint
from lakemart.llm.tables import or_empty

# Default size limits for a classifier's training sample. Each class may use up to half.
MAX_SAMPLE_ROWS = 10_000
MAX_SAMPLE_BYTES = 24 << 20

NUM_FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def training_labels(labels_df: DataFrame, label_col: str) -> DataFrame:
    """Select ``doc_id`` and ``label_col`` (as ``label``), excluding the holdout set."""
    return labels_df.filter(~held_out(F.col("doc_id"))).select(
        "doc_id", F.col(label_col).alias("label")
    )


def sample_by_hash(
    df: DataFrame, hash_col: Column, row_count: int, max_rows: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows``, prefiltering by hash to keep the final sort small."""
    return (
        df.filter(F.pmod(hash_col, F.lit(max(1, row_count // (2 * max_rows)))) == 0)
        .orderBy(hash_col)
        .limit(max_rows)
    )


@dataclass(frozen=True)
class LabelledSample:
    """Distinct texts in random order, with labels and sample weights that restore the original class distribution."""

    texts: pa.Array
    labels: np.ndarray
    weights: np.ndarray

    @classmethod
    def draw(
        cls,
        docs: DataFrame,
        labels_df: DataFrame,
        max_rows: int = MAX_SAMPLE_ROWS,
        max_bytes: int = MAX_SAMPLE_BYTES,
    ) -> LabelledSample:
        """Draw a stratified sample of the documents labelled 0 or 1 in ``labels_df`` (``doc_id``, ``label``).

        Other labels, including nulls, are ignored. Duplicate texts count once and take their maximum label.
        """
        text = or_empty("text")
        hashed_df = docs.select(
            "doc_id", text.alias("text"), F.xxhash64(text).alias("hash")
        )
        candidates_df = Checkpoint(
            hashed_df.select("doc_id", "hash", F.octet_length("text").alias("bytes"))
            .join(
                labels_df.select("doc_id", "label").filter(F.col("label").isin(0, 1)),
                "doc_id",
            )
            .groupBy("hash", "bytes")
            .agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
        ).rows
        class_counts = np.array(
            candidates_df.agg(
                *(F.count_if(F.col("label") == label) for label in (0, 1))
            ).first()
        )
        eligible_df = candidates_df.filter(F.col("bytes") <= max_bytes // 2)
        negatives_df, positives_df = (
            sample_by_hash(
                eligible_df.filter(F.col("label") == label),
                F.col("hash"),
                int(count),
                max_rows // 2,
            )
            for label, count in enumerate(class_counts)
        )
        cumulative_bytes = F.sum("bytes").over(
            Window.partitionBy("label").orderBy("hash")
        )
        sampled_df = (
            negatives_df.union(positives_df)
            .withColumn("bytes", cumulative_bytes)
            .filter(F.col("bytes") <= max_bytes // 2)
        )
        sample_table = (
            hashed_df.join(F.broadcast(sampled_df), ["doc_id", "hash"])
            .distinct()
            .toArrow()
            .sort_by("hash")
        )
        labels = sample_table["label"].to_numpy().astype(np.int64)
        weights = (
            class_counts[labels]
            / np.bincount(labels, minlength=2)[labels]
            * len(labels)
            / max(class_counts.sum(), 1)
        )
        return cls(sample_table["text"].combine_chunks(), labels, weights)

    def folds(self) -> Iterator[np.ndarray]:
        """Return k-fold validation masks. In-sample features are too optimistic to use for calibration."""
        return (
            np.arange(len(self.labels)) % NUM_FOLDS == fold
            for fold in range(min(NUM_FOLDS, len(self.labels)))
        )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


@dataclass(frozen=True)
class Calibration:
    """A logistic regression model that maps a few text features to the probability of label 1."""

    slopes: np.ndarray
    intercept: float
    loss: float

    @classmethod
    def fit(
        cls, features: np.ndarray, sample: LabelledSample, ridge: float
    ) -> Calibration:
        """Fit with the damped Newton method. If the training set is empty, every score is 0.5."""
        if not len(features):
            return cls(np.zeros(features.shape[1]), 0.0, 0.0)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 1e-6)
        inputs = np.column_stack([(features - mean) / scale, np.ones(len(features))])

        def compute_loss(coefficients: np.ndarray) -> float:
            margins = (1 - 2 * sample.labels) * (inputs @ coefficients)
            return float(
                sample.weights @ np.logaddexp(0, margins)
                + ridge / 2 * coefficients @ coefficients
            )

        params = np.zeros(inputs.shape[1])
        for _ in range(30):
            predicted = sigmoid(inputs @ params)
            gradient = (
                inputs.T @ (sample.weights * (predicted - sample.labels))
                + ridge * params
            )
            hessian = (
                inputs.T * sample.weights * predicted * (1 - predicted)
            ) @ inputs + ridge * np.eye(len(params))
            step = np.linalg.solve(hessian, gradient)
            params = min(
                (params - step / 2**halvings for halvings in range(6)), key=compute_loss
            )
        slopes = params[:-1] / scale
        return cls(slopes, float(params[-1] - slopes @ mean), compute_loss(params))

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return sigmoid((features * self.slopes).sum(axis=1) + self.intercept)
