"""SparkSession setup tuned for these jobs. The library also works with any other session."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has Parquet statistics, enabling data skipping for timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Iterative and streaming jobs rerun the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "kithnet",
    master: str | None = None,
    settings: dict[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. Leave `master` unset under spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    disable_unsafe_optimization(spark)
    return spark


def disable_unsafe_optimization(spark: SparkSession) -> None:
    """Disable union output partitioning, which is unsafe for these jobs. Called by the library's readers.

    Spark 4.1 may skip the shuffle after a union of co-partitioned inputs and then, after adaptive replanning,
    run the union without that partitioning. A downstream join fails, and an aggregation may emit duplicate keys.
    """
    spark.conf.set("spark.sql.unionOutputPartitioning", "false")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results. Wait for all jobs before raising any error."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]
