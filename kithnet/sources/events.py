"""Read and write the JSON event files that feed new connections to the streaming jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, regexp_replace

from kithnet import schemas
from kithnet.functions.json_text import json_string, json_time
from kithnet.operators.parsing import parse_edge_events
from kithnet.sources.dataset import batch_bytes

_EVENT_JSON = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][XXX]",
}


def write_edge_events(events: DataFrame, path: str) -> None:
    """Write events to a new directory as JSON Lines."""
    events.select(*schemas.EDGE_EVENTS.names).write.options(**_EVENT_JSON).json(path)


def read_edge_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream JSON Lines events under `path`. Truncated or wrongly typed records get null IDs instead of failing.

    Only `user_a` and `user_b` are required; `event_id` and `landed_at` default to the file name and modification time.
    """
    raw_df = spark.readStream.option("maxBytesPerTrigger", batch_bytes(spark)).text(
        path, recursiveFileLookup=True
    )
    lines = raw_df.select(
        col("value").alias("line"),
        "_metadata.file_name",
        "_metadata.file_modification_time",
    )
    return parse_edge_events(lines, event_id=json_string, landed_at=json_time).select(
        coalesce("event_id", regexp_replace("file_name", r"^event_|\.json$", "")).alias(
            "event_id"
        ),
        coalesce("landed_at", "file_modification_time").alias("landed_at"),
        "user_a",
        "user_b",
    )
