"""Top-k selection, ranking and running aggregates that avoid sorting a large group in a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    greatest,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from kithnet.operators.skew import is_broadcastable, skew_safe_lookup
from kithnet.sources.scratch import Saved, materialize, row_count

Order = Sequence[Column | str]

# Up to this n, Spark limits each group to its top n rows both before and after the shuffle.
PARTIAL_LIMIT = 1_000

# Largest global top-n computed in a single task; above this, rows are numbered in parallel.
MAX_SINGLE_TASK_LIMIT = 100_000

# Range partitioning isn't worth the overhead for a table known to have at most this many rows.
_SMALL_LIMIT = 100

_PAGE_SIZE = 16


def global_top_n(rows: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the top n rows of a table, with `list_position` as the first column. The window sees only these n rows."""
    position = row_number().over(Window.orderBy(*order)).alias("list_position")
    return rows.orderBy(*order).limit(n).select(position, "*")


def top_n(rows: DataFrame, group: Sequence[str], order: Order, n: int) -> DataFrame:
    """Return the top n rows of each group, with `list_position`. The order must break all ties."""
    if n <= PARTIAL_LIMIT:
        position = row_number().over(Window.partitionBy(*group).orderBy(*order))
        return rows.withColumn("list_position", position).filter(
            col("list_position") <= n
        )
    top_rows = with_row_number(rows, group, order, "list_position").filter(
        col("list_position") <= n
    )
    return top_rows.withColumn("list_position", col("list_position").cast("int"))


def _with_running_aggregate(
    rows: DataFrame,
    group: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Range-partition the table, run a window within each partition, and combine it with preceding partition totals."""

    def running_aggregate(*keys: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return aggregate(value).over(window)

    if row_count(rows) <= _SMALL_LIMIT or (group and is_broadcastable(rows)):
        return rows.withColumn(name, running_aggregate(*group))

    # Range bounds are sampled, so materialize the result to give both downstream plans the same partitioning.
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_range", spark_partition_id()
        )
    )
    keys = [*group, "_range"]
    preceding_ranges = (
        Window.partitionBy(*group)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so there is at most one offset row per partition.
    offsets = (
        partitioned.groupBy(*keys)
        .agg(aggregate(value).alias("_total"))
        .withColumn("_carried", aggregate("_total").over(preceding_ranges))
        .filter(col("_carried").isNotNull())
        .select(*(col(key).alias(f"_at_{key}") for key in keys), "_carried")
    )
    join_condition = [col(key).eqNullSafe(col(f"_at_{key}")) for key in keys]
    joined = partitioned.join(broadcast(offsets), join_condition, "left")
    return joined.select(
        *rows.columns, combine(running_aggregate(*keys), col("_carried")).alias(name)
    )


def running_sum(
    rows: DataFrame, group: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add the cumulative sum of `value` within each group, including the current row. `value` must not be null."""
    return _with_running_aggregate(
        rows,
        group,
        order,
        value,
        name,
        F.sum,
        lambda local_sum, offset: local_sum + zeroifnull(offset),
    )


def running_max(
    rows: DataFrame, group: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add the cumulative maximum of `value` within each group, including the current row."""
    return _with_running_aggregate(rows, group, order, value, name, F.max, greatest)


def with_row_number(
    rows: DataFrame, group: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based row number within each group, or across the whole table. The order must break all ties."""
    return running_sum(rows, group, order, lit(1), name)


def with_rank(rows: DataFrame, score: Column, name: str) -> DataFrame:
    """Add each row's rank by descending `score`, which must not be null. Ties share a rank, as in SQL `RANK`."""
    scored = rows.withColumn("_score", score)
    score_counts = materialize(scored.groupBy("_score").count())
    cumulative = running_sum(
        score_counts, [], [desc("_score")], col("count"), "_at_least"
    )
    ranks = cumulative.select(
        "_score", (col("_at_least") - col("count") + 1).alias(name)
    )
    return skew_safe_lookup(scored, ranks, "_score").drop("_score")


def top_n_unseen(
    users: DataFrame,
    catalogue: DataFrame,
    item_col: str,
    order: Order,
    seen: DataFrame,
    n: int,
    shelf: Sequence[str] = (),
) -> DataFrame:
    """Return the top n catalogue rows for each `user_id`, excluding their `seen` items, which must be distinct.

    A user who has seen s items needs only the first n + s rows. `shelf` lists optional partition columns, present in
    all three tables; each partition is ranked as a separate catalogue.
    """
    user_key = ["user_id", *shelf]
    depth = (zeroifnull("count") + n).alias("depth")
    user_depths = (
        users.select(*user_key)
        .join(seen.groupBy(*user_key).count(), user_key, "left")
        .select(*user_key, depth)
    )
    top_unseen = top_n_unseen_within_depth(
        Saved(user_depths, deepest=F.max("depth")),
        catalogue,
        item_col,
        order,
        seen,
        n,
        shelf,
    )
    return top_unseen.select("user_id", "list_position", *catalogue.columns)


def top_n_unseen_within_depth(
    user_depths: Saved,
    catalogue: DataFrame,
    item_col: str,
    order: Order,
    seen: DataFrame,
    n: int,
    shelf: Sequence[str] = (),
) -> DataFrame:
    """Compute `top_n_unseen` from precomputed scan depths, preserving the columns of `user_depths`.

    `user_depths` must have a `depth` column and be saved with its maximum as `deepest`. The top of the catalogue is
    split into pages, and each user is joined only to the pages within their depth.
    """
    max_depth = user_depths["deepest"] or 0
    if shelf or max_depth > MAX_SINGLE_TASK_LIMIT:
        top_items = with_row_number(catalogue, shelf, order, "_place").filter(
            col("_place") <= max_depth
        )
    else:
        top_items = global_top_n(catalogue, order, max_depth).withColumnRenamed(
            "list_position", "_place"
        )

    page = expr(f"(_place - 1) DIV {_PAGE_SIZE} AS _page")
    pages = top_items.groupBy(*shelf, page).agg(
        collect_list(struct("_place", *catalogue.columns)).alias("_entries")
    )
    user_pages = user_depths.rows.withColumn(
        "_page", expr(f"explode(sequence(0L, (depth - 1) DIV {_PAGE_SIZE}))")
    )
    candidates = (
        skew_safe_lookup(user_pages, pages, [*shelf, "_page"])
        .select(*user_depths.rows.drop(*shelf).columns, inline("_entries"))
        .filter("_place <= depth")
        .join(seen.select("user_id", item_col), ["user_id", item_col], "left_anti")
    )
    return top_n(candidates, ["user_id", *shelf], ["_place"], n).drop("_place")
