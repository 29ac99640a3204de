"""Shared training utilities for text models: bounded sampling, distributed vector sums and isotonic calibration."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, create_map, lit, row_number

from kithnet.functions.hashing import SEED, hash_to_uniform

# Models store per-class state, so a label column with higher cardinality is assumed to be a mistake.
MAX_CLASSES = 1_000


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a row's `doc_id` hashes to `fold`. CRC-32 makes the split reproducible in any engine."""
    return coalesce(crc32(col("doc_id").cast("string")) % num_folds == fold, lit(False))


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label`, 0 or 1, for each `doc_id` with a valid label. Conflicting labels resolve to 1."""
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_col).cast("int").isin(0, 1)
    )
    return valid_labels.groupBy("doc_id").agg(
        F.max(col(label_col).cast("int")).alias("label")
    )


def class_sizes(df: DataFrame, label_col: str) -> dict:
    """Return the row count per class, sorted by class. Raise ValueError if there are more than `MAX_CLASSES`."""
    sizes = df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"{label_col} has more than {MAX_CLASSES} distinct values")
    return dict(sorted(map(tuple, sizes)))


def sample_per_class(
    df: DataFrame, label_col: str, sizes: dict, key: Column, limit: int
) -> DataFrame:
    """Sample up to `limit` rows per class uniformly by a hash of `key`, adding the rank within the class as `place`.

    Classes are downsampled to about twice the limit during the scan, so a large class is never shuffled to one task.
    Rows are deduplicated by key within each class.
    """
    class_size = create_map(
        *(lit(value) for entry in sizes.items() for value in entry)
    )[col(label_col)]
    hashed = df.withColumn("draw", hash_to_uniform(SEED, "sample", key))
    downsampled = hashed.filter(col("draw") * class_size < 2 * limit).dropDuplicates(
        [label_col, "draw"]
    )
    rank = row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    return (
        downsampled.withColumn("place", rank).filter(col("place") <= limit).drop("draw")
    )


def aggregate_vector(
    df: DataFrame, size: int, accumulate: Callable[[np.ndarray, pa.RecordBatch], None]
) -> np.ndarray:
    """Aggregate `df` into a vector of length `size`, calling `accumulate` to add each batch in place.

    Each partition builds a partial vector. These are summed in a shuffle by position, so only the total is collected.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size)
        for batch in batches:
            accumulate(totals, batch)
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"position": nonzero_indices, "value": totals[nonzero_indices]}
        )

    partial_sums = df.mapInArrow(aggregate_partition, "position long, value double")
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    totals = np.zeros(size)
    totals[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return totals


@dataclass(frozen=True)
class Isotonic:
    """A non-decreasing, piecewise linear mapping from scores to probabilities."""

    scores: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(
        cls, scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
    ) -> "Isotonic":
        """Fit a histogram with ascending `scores` using pool adjacent violators. Empty input maps all scores to 0.5."""
        if not len(scores):
            return cls(np.zeros(1), np.full(1, 0.5))
        pools: list[np.ndarray] = []
        for pool in np.column_stack([positives, counts, np.ones(len(scores))]):
            while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
                pool = pool + pools.pop()
            pools.append(pool)
        pooled_positives, pooled_counts, num_bins = np.array(pools).T
        return cls(
            np.asarray(scores, float),
            np.repeat(pooled_positives / pooled_counts, num_bins.astype(int)),
        )

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return np.interp(scores, self.scores, self.probabilities)
