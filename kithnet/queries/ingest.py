"""File and request ingestion, data quality checks and synthetic data generation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from kithnet import schemas
from kithnet.graph.edges import drop_null_endpoints
from kithnet.operators import parsing, quality
from kithnet.operators.parsing import CSV_FEEDS
from kithnet.plans import ingest
from kithnet.queries.trial import (
    AS_OF,
    RECEIVED_AT,
    create_scratch_path,
    create_scratch_workspace,
)
from kithnet.sources.dataset import Dataset


def users_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the users CSV feed and return the status and fields of each loaded or quarantined line."""
    return ingest.load_csv_feed(
        Dataset(spark, folder)["raw_lines"],
        CSV_FEEDS["users"],
        create_scratch_path(spark),
    )


def connections_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the connections CSV feed and return the status and IDs of each loaded or quarantined line."""
    return ingest.load_csv_feed(
        Dataset(spark, folder)["raw_lines"],
        CSV_FEEDS["connections"],
        create_scratch_path(spark),
    )


def posts_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the posts CSV feed and return the status and fields of each loaded or quarantined line."""
    return ingest.load_csv_feed(
        Dataset(spark, folder)["raw_lines"],
        CSV_FEEDS["posts"],
        create_scratch_path(spark),
    )


def csv_schema_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the column types of each incoming CSV file."""
    return parsing.infer_csv_types(
        Dataset(spark, folder)["raw_lines"].filter(col("feed").isin(*CSV_FEEDS))
    )


def edge_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest connection requests and count each user pair's rows in the history and the events directory."""
    data = Dataset(spark, folder)
    workspace = create_scratch_workspace(data, raw=["connections"])
    ingest.ingest_edges(
        workspace, data["raw_lines"].filter("feed = 'edges'"), RECEIVED_AT, delivery=1
    )
    history = drop_null_endpoints(workspace.read_raw("connections")).withColumn(
        "in_history", lit(True)
    )
    events = spark.read.json(
        workspace.events, schemas.CONNECTIONS, recursiveFileLookup=True
    )
    return (
        history.union(events.withColumn("in_history", lit(False)))
        .groupBy("user_a", "user_b")
        .agg(
            expr("count_if(in_history) AS history_rows"),
            expr("count_if(NOT in_history) AS stream_rows"),
        )
    )


def engagement_log_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append valid impression and click requests to the engagement log and return the log."""
    data = Dataset(spark, folder)
    store = create_scratch_workspace(data, stored=["engagements"]).store()
    return ingest.append_engagements(
        store, data["raw_lines"].filter("feed = 'engagements'"), RECEIVED_AT, delivery=1
    )


def effective_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve the ranking weights for each release and variant from the weight files."""
    return parsing.effective_weights(Dataset(spark, folder)["weight_files"])


def input_quality_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each raw input for nulls, duplicates and referential integrity violations."""
    data = Dataset(spark, folder)
    return quality.audit_inputs(
        {name: data[name] for name in quality.AUDITED_TABLES}, data["users"]
    )


def _audit_sql(table: str, columns: list[str]) -> str:
    def orphan_predicate(foreign_keys: list[str], parent_ids_sql: str) -> str:
        return " OR ".join(
            [
                f"{column} IS NOT NULL AND {column} NOT IN ({parent_ids_sql})"
                for column in foreign_keys
            ]
            or ["false"]
        )

    unknown_user = orphan_predicate(
        [column for column in columns if "user" in column], "SELECT user_id FROM users"
    )
    unknown_post = orphan_predicate(
        [column for column in columns if column == "post_id"],
        "SELECT post_id FROM posts",
    )
    return f"""
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) FILTER ({" OR ".join(f"{column} IS NULL" for column in columns)}) AS null_rows,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT {", ".join(columns)} FROM {table})) AS repeated_rows,
           count(*) FILTER ({unknown_user}) AS unknown_user_rows, count(*) FILTER ({unknown_post}) AS unknown_post_rows
    FROM {table}"""


INPUT_QUALITY_SQL = " UNION ALL ".join(
    [
        _audit_sql("connections", ["user_a", "user_b"]),
        _audit_sql("posts", ["user_id", "content", "created_at"]),
        _audit_sql(
            "post_interactions",
            ["user_id", "post_id", "interaction_type", "created_at"],
        ),
        _audit_sql(
            "engagements",
            [
                "user_id",
                "recommended_user_id",
                "experiment_variant",
                "interaction_type",
                "logged_at",
            ],
        ),
        _audit_sql("edge_events", ["landed_at", "user_a", "user_b"]),
    ]
)


def edge_history_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the connection history and streamed events into one row per unordered user pair."""
    data = Dataset(spark, folder)
    return ingest.compact_history(
        data["connections"], data["edge_events"], create_scratch_path(spark)
    )


COMPACT_EDGES_SQL = """
SELECT least(user_a, user_b) AS low_id, greatest(user_a, user_b) AS high_id,
       count(*) FILTER (user_a <= user_b) AS forward_rows, count(*) FILTER (user_a > user_b) AS backward_rows,
       forward_rows > 0 AND backward_rows > 0 AS is_mutual, count(landed_at) = count(*) AS is_new,
       max(landed_at) AS last_landed_at
FROM (SELECT * FROM connections UNION ALL BY NAME SELECT * FROM edge_events)
WHERE user_a IS NOT NULL AND user_b IS NOT NULL GROUP BY 1, 2"""


def synth_users(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic users matching the dataset's user count."""
    data = Dataset(spark, folder)
    return ingest.generate_users(create_scratch_workspace(data), data["users"].count())


def synth_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic connections based on the dataset's user and connection counts."""
    data = Dataset(spark, folder)
    return ingest.generate_connections(
        create_scratch_workspace(data),
        data["users"].count(),
        data["connections"].count(),
    )


def synth_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Generate synthetic posts based on the dataset's user and post counts."""
    data = Dataset(spark, folder)
    return ingest.generate_posts(
        create_scratch_workspace(data),
        data["users"].count(),
        data["posts"].count(),
        AS_OF,
    )
