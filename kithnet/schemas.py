"""Explicit schemas for the jobs' input and output tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
TIME = TimestampType()
FLAG = BooleanType()


def columns(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns from keyword arguments."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


USERS = columns(user_id=LONG, name=TEXT, username=TEXT, email=TEXT)
CONNECTIONS = columns(user_a=LONG, user_b=LONG)
POSTS = columns(post_id=LONG, user_id=LONG, content=TEXT, created_at=TIME)
POST_INTERACTIONS = columns(
    user_id=LONG, post_id=LONG, interaction_type=TEXT, created_at=TIME
)
ENGAGEMENTS = columns(
    id=LONG,
    user_id=LONG,
    recommended_user_id=LONG,
    experiment_variant=TEXT,
    interaction_type=TEXT,
    logged_at=TIME,
)
EDGE_EVENTS = columns(event_id=TEXT, landed_at=TIME, user_a=LONG, user_b=LONG)
SERVING_USERS = columns(user_id=LONG, name=TEXT, username=TEXT, pagerank_score=DOUBLE)
SERVING_RECOMMENDATIONS = columns(user_id=LONG, recommended_user_id=LONG, score=DOUBLE)
RAW_LINES = columns(line_id=LONG, feed=TEXT, file_name=TEXT, line_no=LONG, line=TEXT)
WEIGHT_FILES = columns(release_id=LONG, control_json=TEXT, treatment_json=TEXT)
WEIGHT_TRIALS = columns(
    trial_id=LONG,
    w_mutual=DOUBLE,
    w_influence=DOUBLE,
    w_activity=DOUBLE,
    w_recency=DOUBLE,
)

USER_METRICS = columns(
    user_id=LONG,
    name=TEXT,
    username=TEXT,
    total_connections=LONG,
    post_count=LONG,
    recency_score=DOUBLE,
)
RANKS = columns(user_id=LONG, pagerank=DOUBLE)
RECOMMENDATIONS = columns(
    user_id=LONG,
    recommended_user_id=LONG,
    mutual_friends=LONG,
    pagerank=DOUBLE,
    experiment_variant=TEXT,
    recommendation_score=DOUBLE,
)
INFLUENCE_SCORES = columns(user_id=LONG, score=DOUBLE)
CACHE_ENTRIES = columns(cache_key=TEXT, value=TEXT, ttl_seconds=INT)
