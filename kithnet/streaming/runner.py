"""Write a stream to a store with exactly-once semantics.

Spark replays the last micro-batch after a restart. The batch ID is committed atomically with its rows, so the replay
is detected and skipped. The stored tables also serve as streaming state, so late data is always fully processed
and no state has to be held in executor memory indefinitely.
"""

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from kithnet.functions.times import duration_micros
from kithnet.sources.files import read_snapshot
from kithnet.sources.filesystem import Location
from kithnet.sources.scratch import Saved, scratch_scope
from kithnet.sources.store import Change, Snapshot, Store, Table


@dataclass(frozen=True)
class MicroBatch:
    """A non-empty micro-batch. `span` is its minimum and maximum event time in microseconds, if it has event times."""

    rows: DataFrame
    stream_id: str
    number: int
    span: tuple[int, int] | None

    def around(
        self, time: str, before: timedelta = timedelta(), after: timedelta = timedelta()
    ) -> Column:
        """Return a data-skipping predicate that `time` is within the batch's span, extended by `before` and `after`."""
        start = self.span[0] - duration_micros(before)
        end = self.span[1] + duration_micros(after)
        return col(time).between(
            timestamp_micros(lit(start)), timestamp_micros(lit(end))
        )

    def commit(
        self, store: Store, build_change: Callable[[Snapshot], Change], step: int = 0
    ) -> None:
        """Commit a change idempotently. A batch that commits more than once must pass an increasing `step`."""
        position = [self.number, step]

        def build_if_uncommitted(snapshot: Snapshot) -> Change | None:
            if snapshot.progress.get(self.stream_id, []) >= position:
                return None
            change = build_change(snapshot)
            return replace(
                change, progress={**change.progress, self.stream_id: position}
            )

        store.transact(build_if_uncommitted)


@dataclass(frozen=True)
class Sink:
    """A stream's target store and checkpoint location.

    With a trigger `interval`, such as "10 seconds", the stream runs until it is stopped. Without one, it processes
    all available data and terminates.
    """

    store: Store
    checkpoint: str
    interval: str | None = None

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[MicroBatch], None],
        time: str | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each non-empty micro-batch to `handler`, reading and parsing it only once."""
        spark = self.store.spark

        def on_batch(batch_df: DataFrame, batch_id: int) -> None:
            bounds = (
                {"first": F.min(unix_micros(time)), "last": F.max(unix_micros(time))}
                if time
                else {}
            )
            with scratch_scope(spark):
                saved = Saved(batch_df, **bounds)
                if saved.count:
                    stream_id = json.loads(
                        Location(spark, f"{self.checkpoint}/metadata").read_text()
                    )["id"]
                    span = (saved["first"], saved["last"]) if time else None
                    handler(
                        MicroBatch(
                            read_snapshot(spark, saved.path, batch_df.schema),
                            stream_id,
                            batch_id,
                            span,
                        )
                    )

        writer = stream.writeStream.outputMode(mode).option(
            "checkpointLocation", self.checkpoint
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.foreachBatch(on_batch).trigger(**trigger).start()

    def fold(
        self,
        stream: DataFrame,
        build_updates: Callable[[MicroBatch, Snapshot], Mapping[Table, DataFrame]],
        time: str | None = None,
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that commits the rows `build_updates` derives from each micro-batch and the latest snapshot."""

        def process_batch(batch: MicroBatch) -> None:
            batch.commit(
                self.store, lambda snapshot: Change(build_updates(batch, snapshot))
            )

        return self.for_each_batch(stream, process_batch, time, mode)


def merge_aggregates(
    stored_df: DataFrame, delta_df: DataFrame, keys: list[str], *aggregates: Column
) -> DataFrame:
    """Merge a batch's partial aggregates with the stored rows for the same keys."""
    return (
        stored_df.join(delta_df, keys, "left_semi")
        .unionByName(delta_df)
        .groupBy(*keys)
        .agg(*aggregates)
    )
