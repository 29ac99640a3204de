"""Read incoming text files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct

from kithnet import schemas
from kithnet.operators.ranking import with_row_number
from kithnet.sources.scratch import materialize


def read_lines(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """Return one row per line of the files under `path`. `line_id` is sequential across files, oldest first."""
    lines = spark.read.text(path, recursiveFileLookup=True).select(
        lit(feed).alias("feed"),
        col("value").alias("line"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_modification_time").alias("arrived_at"),
        # Each task reads its file split sequentially, so the block offset and row ID give the order within the file.
        struct(
            "_metadata.file_block_start", monotonically_increasing_id().alias("row")
        ).alias("place"),
    )
    numbered = materialize(
        with_row_number(materialize(lines), ["file_name"], ["place"], "line_no")
    )
    return with_row_number(
        numbered, [], ["arrived_at", "file_name", "line_no"], "line_id"
    ).select(*schemas.RAW_LINES.names)
