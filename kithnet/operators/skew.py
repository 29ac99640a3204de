"""Skew-safe joins based on salting hot keys.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle, and it detects
skew by input size, which misses join fan-out. These helpers count rows per key and salt the hot keys
explicitly. They affect only partitioning, never the join result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from kithnet.sources.scratch import Saved, materialize

ROWS_PER_TASK_SETTING = "spark.kithnet.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 2_000_000

# Below this row count, a separate task isn't worth the overhead.
MIN_ROWS_PER_TASK = 25_000

# Minimum output rows per join tile. Below this, replicating the inputs costs more than the join itself.
MIN_TILE = 10_000

# Caps the size of every broadcast list of hot keys. Keys beyond the cap are joined unsalted; each is
# smaller than all listed keys, so it accounts for less than 1/100,000 of the work.
MAX_SPLIT_KEYS = 100_000

SALT_COLUMN = "_slice"


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task should process for a single key."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def task_count(spark: SparkSession, num_rows: float) -> int:
    """Return the partition count for `num_rows` rows, capped by the session's parallelism."""
    cores = spark.sparkContext.defaultParallelism
    target_partitions = max(
        math.ceil(num_rows / rows_per_task(spark)),
        min(cores, math.ceil(num_rows / MIN_ROWS_PER_TASK)),
        1,
    )
    return min(
        target_partitions,
        max(cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )


def _fits_size_threshold(df: DataFrame, size_setting: str) -> bool:
    """Return whether the estimated size of `df` is within the threshold named by `size_setting`.

    PySpark has no public size estimation API. If the private one is unavailable, `df` is treated as large.
    """
    try:
        size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        return int(str(size_bytes)) <= getattr(df.sparkSession._jconf, size_setting)()
    except (AttributeError, Py4JError):
        return False


def is_broadcastable(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within `spark.sql.autoBroadcastJoinThreshold`."""
    return _fits_size_threshold(df, "autoBroadcastJoinThreshold")


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition `df` only if it fits in one input split, to parallelize expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if _fits_size_threshold(df, "filesMaxPartitionBytes")
        else df
    )


def _deterministic_salt(df: DataFrame, salt_count_column: str) -> Column:
    """Derive a salt from a hash of the row's values, so it is stable across task retries."""
    return pmod(xxhash64(*df.columns), coalesce(salt_count_column, lit(1))).cast("int")


def _explode_salts(salt_count_column: str) -> Column:
    return explode(
        sequence(lit(0), (coalesce(salt_count_column, lit(1)) - 1).cast("int"))
    )


def _as_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for one task. `slices` holds their salt bucket counts, or None if no key is hot."""

    slices: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str | Sequence[str]) -> "HotKeys":
        if is_broadcastable(df):
            return cls()
        return cls.among(
            df.groupBy(*_as_list(key)).agg(count("*").alias("_rows")), key, "_rows"
        )

    @classmethod
    def among(
        cls,
        counts: DataFrame,
        key: str | Sequence[str],
        count_column: str,
        max_count: float | None = math.inf,
    ) -> "HotKeys":
        """Detect hot keys from precomputed per-key row counts. Passing a known `max_count` may avoid a Spark job."""
        threshold = rows_per_task(counts.sparkSession)
        if (max_count or 0) <= threshold:
            return cls()
        salt_count = ceil(col(count_column) / threshold).alias("_slices")
        hot_keys = counts.filter(col(count_column) > threshold).select(
            *_as_list(key), salt_count
        )
        top_keys = Saved(hot_keys.orderBy(desc("_slices")).limit(MAX_SPLIT_KEYS))
        return cls(top_keys.rows if top_keys.count else None)

    def join_columns(self, key: str | Sequence[str]) -> list[str]:
        return _as_list(key) + ([] if self.slices is None else [SALT_COLUMN])

    def scatter(self, df: DataFrame, key: str | Sequence[str]) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets."""
        return (
            self._sliced(df, key, _deterministic_salt(df, "_slices"))
            if self.slices is not None
            else df
        )

    def gather(
        self, df: DataFrame, key: str, split_by: str, num_partitions: int
    ) -> DataFrame:
        """Repartition by `key`, salting hot keys on `split_by` to spread them over several partitions."""
        if self.slices is not None:
            df = self._sliced(
                df, key, _deterministic_salt(df.select(split_by), "_slices")
            )
        return df.repartition(num_partitions, *self.join_columns(key)).drop(SALT_COLUMN)

    def replicate(self, df: DataFrame, key: str | Sequence[str]) -> DataFrame:
        """Replicate each hot key's rows to all of its salt buckets."""
        return (
            self._sliced(df, key, _explode_salts("_slices"))
            if self.slices is not None
            else df
        )

    def join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        key: str | Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        return (
            self.scatter(df, key)
            .join(self.replicate(lookup, key), self.join_columns(key), how)
            .drop(SALT_COLUMN)
        )

    def _sliced(
        self, df: DataFrame, key: str | Sequence[str], salt: Column
    ) -> DataFrame:
        aliases = {name: f"_hot_{name}" for name in _as_list(key)}
        hot_keys = broadcast(self.slices.toDF(*aliases.values(), "_slices"))
        join_condition = [
            col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()
        ]
        return df.join(hot_keys, join_condition, "left").select(
            *df.columns, salt.alias(SALT_COLUMN)
        )


def prefilter_by_join_key(
    df: DataFrame, other: DataFrame, key: str | Sequence[str]
) -> DataFrame:
    """If `df` is large and `other` is small, drop unmatched rows with a broadcast semi join before any shuffle.

    This lets a micro-batch scan the stored tables it joins to without shuffling them in full.
    """
    if is_broadcastable(df) or not is_broadcastable(other):
        return df
    return df.join(
        broadcast(other.select(*_as_list(key))), _as_list(key), "left_semi"
    ).select(*df.columns)


def skew_safe_lookup(
    df: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join key may be skewed or null, to a lookup table with one row (or a few) per key.

    `how` is inner, left, left_semi or left_anti. Identical rows get the same salt, so aggregate duplicates first.
    Unless one side is broadcastable, `df` is read twice.
    """
    if is_broadcastable(lookup):
        return df.join(lookup, _as_list(key), how)
    return HotKeys.of(df, key).join(
        df, prefilter_by_join_key(lookup, df, key), key, how
    )


def filter_known_keys(df: DataFrame, known_keys: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key is in `known_keys`. If few keys are unmatched, a broadcast anti join avoids shuffling `df`."""
    known_keys = known_keys.select(key)
    if not is_broadcastable(known_keys) and not is_broadcastable(df):
        unmatched_keys = materialize(
            df.select(key).distinct().join(known_keys, key, "left_anti")
        )
        if is_broadcastable(unmatched_keys):
            return df.filter(col(key).isNotNull()).join(
                broadcast(unmatched_keys), key, "left_anti"
            )
    return skew_safe_lookup(df, known_keys, key, "left_semi")


def _repartition_by_output_size(
    left: DataFrame, small_right: DataFrame, key: str, row_cost: float
) -> DataFrame:
    """Repartition `left` if any of its partitions would produce too many rows in a broadcast join."""
    fanout = broadcast(
        small_right.groupBy(key).agg((count("*") * row_cost).alias("_partners"))
    )
    by_partition = (
        left.select(key, spark_partition_id().alias("_task"))
        .join(fanout, key)
        .groupBy("_task")
    )
    total_cost, max_cost = (
        by_partition.agg(F.sum("_partners").alias("_made"))
        .agg(F.sum("_made"), F.max("_made"))
        .first()
    )
    if (max_cost or 0) <= rows_per_task(left.sparkSession):
        return left
    return left.repartition(
        task_count(left.sparkSession, total_cost), xxhash64(*left.columns)
    )


def skew_safe_many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    keep_together: Sequence[str],
    row_cost: float = 1.0,
) -> DataFrame:
    """Run a many-to-many inner join, balancing partitions by output row count.

    A key with l rows on the left and r on the right produces l * r rows. If that exceeds the per-task limit,
    both sides are salted to form a grid of tiles. A small right side is broadcast instead. In that case, a large left
    side is repartitioned only if a task would produce too many rows, and a small one is partitioned by `keep_together`
    to avoid a shuffle when later grouping by those columns. `row_cost` is the processing cost per output row,
    relative to passing the row through.
    """
    spark = left.sparkSession
    if (filtered_right := prefilter_by_join_key(right, left, key)) is not right:
        right = materialize(filtered_right)
    if is_broadcastable(right):
        if is_broadcastable(left):
            left = left.repartition(
                spark.sparkContext.defaultParallelism, *keep_together
            )
        else:
            left = _repartition_by_output_size(left, right, key, row_cost)
        return left.join(broadcast(right), key)

    max_tile_rows = max(
        rows_per_task(spark) / row_cost, min(rows_per_task(spark), MIN_TILE)
    )
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    counts = tagged_keys.groupBy(key).agg(
        count_if("is_left").alias("left_rows"),
        count_if(~col("is_left")).alias("right_rows"),
    )
    output_rows = col("left_rows").cast("double") * col("right_rows")
    key_stats = Saved(
        counts.filter(output_rows > 0),
        total=F.sum(output_rows),
        heavy=count_if(output_rows > max_tile_rows),
    )
    join_keys = [key]
    if key_stats["heavy"]:
        num_tiles = ceil(output_rows / max_tile_rows)
        left_salt_count = least(
            num_tiles, ceil(col("left_rows") / math.sqrt(max_tile_rows))
        )
        salt_grid = broadcast(
            key_stats.rows.filter(output_rows > max_tile_rows)
            .orderBy(output_rows.desc(), key)
            .limit(MAX_SPLIT_KEYS)
            .select(
                key,
                left_salt_count.alias("_lefts"),
                ceil(num_tiles / left_salt_count).alias("_rights"),
            )
        )
        left = left.join(salt_grid, key, "left").select(
            *left.columns,
            _deterministic_salt(left, "_lefts").alias("_row"),
            _explode_salts("_rights").alias("_col"),
        )
        right = right.join(salt_grid, key, "left").select(
            *right.columns,
            _explode_salts("_lefts").alias("_row"),
            _deterministic_salt(right, "_rights").alias("_col"),
        )
        join_keys += ["_row", "_col"]
    num_partitions = task_count(spark, row_cost * (key_stats["total"] or 0))
    return (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .drop("_row", "_col")
    )
