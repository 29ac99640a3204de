"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, truncates lineage and gives the optimizer accurate size statistics
instead of the unreliable estimate produced by a chain of joins.
"""

import math
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from queue import Empty, SimpleQueue
from threading import Thread
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kithnet.session import disable_unsafe_optimization
from kithnet.sources.filesystem import TemporaryFolder

# Number of iterations to run as a single query plan before checkpointing the result.
ITERATIONS_PER_SAVE = 5

OBSERVATION_WAIT_SECONDS = 10

_application_folders: dict[tuple[str, str], str] = {}
_row_counts: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the configured shared checkpoint directory. Only local mode falls back to the system temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


def _application_folder(spark: SparkSession) -> str:
    app_id = spark.sparkContext.applicationId
    root = checkpoint_root(spark)
    if (app_id, root) not in _application_folders:
        folder = TemporaryFolder(spark, root, "kithnet")
        folder.remove_on_exit()
        _application_folders[app_id, root] = folder.path
    return _application_folders[app_id, root]


def scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a new directory that is deleted when the enclosing `scratch_scope` (or, if none, the application) ends."""
    disable_unsafe_optimization(spark)
    return TemporaryFolder(spark, _scope.get() or _application_folder(spark), label)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the intermediate tables that this thread created inside the block."""
    folder = scratch_folder(spark, "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def write_measured(rows: DataFrame, path: str, **aggregates: Column) -> dict[str, Any]:
    """Write a new Parquet directory and return the row count (key `rows`) and aggregates observed during the write.

    Observed metrics are delivered by Spark's listener bus, which can drop events under load on a large cluster. On
    timeout, the metrics are recomputed from the written files.
    """
    observation = Observation()
    metrics_queue = SimpleQueue()
    agg_exprs = [
        F.expr("count(1) AS rows"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    ]
    rows.observe(observation, *agg_exprs).write.parquet(path)
    Thread(target=lambda: metrics_queue.put(observation.get), daemon=True).start()
    try:
        return metrics_queue.get(timeout=OBSERVATION_WAIT_SECONDS)
    except Empty:
        return (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(path)
            .agg(*agg_exprs)
            .first()
            .asDict()
        )


class Saved:
    """A materialized intermediate table exposing its `rows`, row `count` and any requested aggregates by name."""

    def __init__(
        self,
        rows: DataFrame,
        folder: TemporaryFolder | None = None,
        /,
        **aggregates: Column,
    ):
        spark = rows.sparkSession
        self._folder = folder or scratch_folder(spark, "table")
        self._measured = write_measured(rows, self._folder.path, **aggregates)
        self.count: int = self._measured["rows"]
        self.path = self._folder.path
        self.rows = spark.read.schema(rows.schema).parquet(self.path)
        _row_counts[self.rows] = self.count

    def __getitem__(self, aggregate_name: str) -> Any:
        return self._measured[aggregate_name]

    def then(self, rows: DataFrame, **aggregates: Column) -> "Saved":
        """Materialize the next iteration's state, then delete this table."""
        next_checkpoint = Saved(rows, **aggregates)
        self.free()
        return next_checkpoint

    def free(self) -> None:
        self._folder.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage for reuse, or return it unchanged if it is already materialized."""
    return rows if rows in _row_counts else Saved(rows).rows


def leaves_only_its_result[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and delete its other intermediate tables.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(rows: DataFrame, /, *args: Any, **kwargs: Any) -> DataFrame:
        result_folder = scratch_folder(rows.sparkSession, "table")
        with scratch_scope(rows.sparkSession):
            return Saved(operator(rows, *args, **kwargs), result_folder).rows

    return wrapper


def row_count(rows: DataFrame) -> float:
    """Return the recorded row count of a materialized table, or infinity for any other DataFrame."""
    return _row_counts.get(rows, math.inf)


def iterate(
    state: DataFrame, step: Callable[[DataFrame], DataFrame], num_iterations: int
) -> DataFrame:
    """Apply `step` a fixed number of times and materialize the result. `step` should read its input only once."""
    checkpoint = None
    for iteration in range(1, num_iterations + 1):
        state = step(state)
        if iteration % ITERATIONS_PER_SAVE == 0 or iteration == num_iterations:
            checkpoint = checkpoint.then(state) if checkpoint else Saved(state)
            state = checkpoint.rows
    return state
