"""Data quality checks and compaction for the raw inputs."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    sha2,
    when,
    zeroifnull,
)

from kithnet.graph.edges import drop_null_endpoints
from kithnet.operators.skew import HotKeys

# Maps each audited table to its primary key, which is excluded when rows are compared.
AUDITED_TABLES = {
    "connections": None,
    "posts": "post_id",
    "post_interactions": None,
    "engagements": "id",
    "edge_events": "event_id",
}
USER_COLUMNS = ("user_id", "user_a", "user_b", "recommended_user_id")


def _count_rows_with_any(conditions: list[Column]) -> Column:
    return zeroifnull(
        F.sum(when(reduce(lambda a, b: a | b, conditions, lit(False)), col("copies")))
    )


def _audit_table(
    table_name: str, df: DataFrame, users: DataFrame, posts: DataFrame
) -> DataFrame:
    value_cols = [
        column for column in df.columns if column != AUDITED_TABLES[table_name]
    ]
    user_fk_cols = [column for column in value_cols if column in USER_COLUMNS]
    post_fk_cols = [column for column in value_cols if column == "post_id"]
    if "content" in value_cols:
        df = df.withColumn("content", sha2("content", 256))
    distinct = df.groupBy(*value_cols).agg(count("*").alias("copies"))
    for column in user_fk_cols + post_fk_cols:
        ids = (
            users.select("user_id")
            if column in user_fk_cols
            else posts.select("post_id")
        )
        known_ids = ids.toDF(column).withColumn(f"known_{column}", lit(True))
        distinct = HotKeys.of(df.select(column), column).join(
            distinct, known_ids, column, "left"
        )

    def count_orphaned_rows(fk_cols: list[str]) -> Column:
        return _count_rows_with_any(
            [
                expr(f"{column} IS NOT NULL AND known_{column} IS NULL")
                for column in fk_cols
            ]
        )

    return distinct.agg(
        lit(table_name).alias("table_name"),
        expr("zeroifnull(sum(copies)) AS row_count"),
        _count_rows_with_any([isnull(column) for column in value_cols]).alias(
            "null_rows"
        ),
        expr("zeroifnull(sum(copies - 1)) AS repeated_rows"),
        count_orphaned_rows(user_fk_cols).alias("unknown_user_rows"),
        count_orphaned_rows(post_fk_cols).alias("unknown_post_rows"),
    )


def audit_inputs(tables: Mapping[str, DataFrame], users: DataFrame) -> DataFrame:
    """Return one row per audited table, counting duplicates and rows with nulls or orphaned foreign keys."""
    audits = [
        _audit_table(name, tables[name], users, tables["posts"])
        for name in AUDITED_TABLES
    ]
    return reduce(lambda acc, df: acc.unionByName(df), audits)


def compact_edges(connections: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate historical connections and streamed events into one row per unordered pair of accounts."""
    history = connections.selectExpr(
        "user_a", "user_b", "true AS in_history", "timestamp(NULL) AS landed_at"
    )
    edges = drop_null_endpoints(
        history.union(events.selectExpr("user_a", "user_b", "false", "landed_at"))
    )
    forward = expr("count_if(user_a <= user_b)")
    backward = expr("count_if(user_a > user_b)")
    pair_key = least("user_a", "user_b").alias("low_id"), greatest(
        "user_a", "user_b"
    ).alias("high_id")
    return edges.groupBy(*pair_key).agg(
        forward.alias("forward_rows"),
        backward.alias("backward_rows"),
        ((forward > 0) & (backward > 0)).alias("is_mutual"),
        (~F.max("in_history")).alias("is_new"),
        F.max("landed_at").alias("last_landed_at"),
    )
