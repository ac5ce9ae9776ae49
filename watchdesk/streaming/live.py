"""Exactly-once ingestion of incoming files into a table, without dropping late data.

Signals arrive up to months late, and some objects have clocks years ahead, so any watermark would drop
valid rows, and without one Spark's state store would grow without bound. Ingestion therefore has two steps:

1. A stateless streaming query transforms each file once and writes the rows to a landing zone through
   Spark's file sink, partitioned by the current *delivery* (a sequential batch number).
2. A batch step merges the pending deliveries into the table. It benefits from adaptive execution and
   partition pruning, and its state is an ordinary table.

Table properties record the last delivery started and the last one merged. A gap between them tells a
restarted job that some of the landed rows may already be in the table.
"""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, localtimestamp

from watchdesk.functions.keys import has_object_key
from watchdesk.plans import facts
from watchdesk.plans.facts import FIRST_YEAR
from watchdesk.plans.star import SourceStarSchema
from watchdesk.sources.files import ParquetSource
from watchdesk.warehouse.database import Warehouse
from watchdesk.warehouse.specs import TableSpec

DELIVERY = "delivery"

# A task combines partial aggregates in chunks of about this many rows or bytes, whichever is reached first.
# Sorting and grouping a chunk takes several times its size, outside Spark-managed memory.
ROWS_PER_LOT = 1_000_000
BYTES_PER_CHUNK = 8 << 20

# Target number of partial aggregates per task in the batch step.
ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class LandingZone:
    """The rows landed by a job's streams, with the last merged and the current delivery numbers."""

    landed: Mapping[str, DataFrame]
    merged: int
    delivery: int

    @property
    def resumed(self) -> bool:
        """Whether an earlier attempt was interrupted, possibly after writing some of the new rows."""
        return self.delivery > self.merged + 1

    def new(self, stream: str) -> DataFrame:
        """Return a stream's unmerged rows, pruning the partitions of older deliveries."""
        return self.landed[stream].filter(col(DELIVERY) > self.merged)

    def old(self, stream: str) -> DataFrame:
        """Return a stream's already merged rows."""
        return self.landed[stream].filter(col(DELIVERY) <= self.merged)


class LiveTable(ABC):
    """A job, identified by ``name``, that incrementally updates the table defined by ``spec``.

    Landed rows are cleaned up after merging, unless ``keeps_landed`` retains them as the job's state. Within a
    delivery they are partitioned by the ``landed_by`` columns.
    """

    name: str
    spec: TableSpec
    keeps_landed = False
    landed_by: Sequence[str] = ()

    def __init__(
        self, source: ParquetSource, warehouse: Warehouse, first_year: int = FIRST_YEAR
    ) -> None:
        self.source = source
        self.warehouse = warehouse
        self.first_year = first_year
        self.lookups = SourceStarSchema(source, first_year)
        self.table = warehouse.create_table(self.spec)
        self._home = f"{warehouse.location}/streams/{self.name}"

    @abstractmethod
    def streams(self) -> dict[str, DataFrame]:
        """Return the stateless streaming DataFrames to write to the landing zone, keyed by name."""

    def rejects(self) -> dict[str, DataFrame]:
        """Return streaming DataFrames of rejected rows, keyed by source table."""
        return {}

    @abstractmethod
    def merge(self, landing_zone: LandingZone) -> None:
        """Merge pending rows into the table. Must not double-count rows when ``landing_zone.resumed`` is true."""

    def read(self) -> DataFrame:
        """Return the user-facing contents of the table."""
        return self.table.read()

    def event_stream(self, objects_only: bool = False) -> DataFrame:
        """Return incoming events in the warehouse schema, optionally only those with an object key."""
        signals = self.source.stream("event_data")
        selected_signals = signals.filter(has_object_key()) if objects_only else signals
        return facts.events(
            selected_signals, self.first_year, localtimestamp()
        ).accepted

    def catch_up(self) -> DataFrame:
        """Ingest all currently available files and return the table."""
        last_started, last_merged = (
            int(self.table.get_property(f"{self.name}.{step}") or 0)
            for step in ("begun", "merged")
        )
        delivery = last_started + 1
        self.table.set_property(f"{self.name}.begun", delivery)

        streams = self.streams()
        for name in streams:
            self.warehouse.folders.claim(self._landing(name, delivery))
        landing_zone = LandingZone(self._land(streams, delivery), last_merged, delivery)
        if not all(landing_zone.new(name).isEmpty() for name in streams):
            self.merge(landing_zone)
        self.table.set_property(f"{self.name}.merged", delivery)

        if not self.keeps_landed:
            merged_deliveries = range(last_merged + 1, delivery + 1)
            self.warehouse.folders.release(
                self._landing(name, number)
                for name in streams
                for number in merged_deliveries
            )
        return self.read()

    def follow(
        self, poll_interval_seconds: float, stop_event: threading.Event
    ) -> DataFrame:
        """Poll for and ingest new files until ``stop_event`` is set, then return the table."""
        self.catch_up()
        while not stop_event.wait(poll_interval_seconds):
            self.catch_up()
        return self.read()

    def _landing(self, stream: str, delivery: int | None = None) -> str:
        folder = f"{self._home}/landed/{stream}"
        return folder if delivery is None else f"{folder}/{DELIVERY}={delivery}"

    def _land(
        self, streams: Mapping[str, DataFrame], delivery: int
    ) -> dict[str, DataFrame]:
        """Run the streams concurrently over the available files and return batch reads of all landed rows."""
        tagged_streams = {
            name: df.withColumn(DELIVERY, lit(delivery)) for name, df in streams.items()
        }
        writers = {
            name: df.writeStream.partitionBy(DELIVERY, *self.landed_by).option(
                "path", self._landing(name)
            )
            for name, df in tagged_streams.items()
        }
        for source_table, df in self.rejects().items():
            name = f"streamed_{source_table}"
            writers[name] = df.writeStream.option(
                "path", self.warehouse.quarantine.folder(name)
            )

        with ExitStack() as stack:
            queries = []
            for name, writer in writers.items():
                checkpoint = f"{self._home}/checkpoints/{name}"
                queries.append(
                    writer.trigger(availableNow=True).start(
                        format="parquet", checkpointLocation=checkpoint
                    )
                )
                stack.callback(queries[-1].stop)
            for query in queries:
                query.awaitTermination()

        spark = self.warehouse.spark
        return {
            name: spark.read.schema(df.schema).parquet(self._landing(name))
            for name, df in tagged_streams.items()
        }


class LiveAggregate(LiveTable):
    """A live table of partial aggregates that can be combined in any order, such as counts and maxima.

    Each stored row records the last delivery it includes. Month partitions are replaced atomically, so
    after an interruption that number identifies the landed rows each partition is still missing.

    Before landing, each task pre-aggregates its rows by ``lot_key``. ``lot_measures`` maps every other column
    to its Arrow aggregate function, and ``lot_order`` sets the sort order used by ``last``.
    """

    lot_key: Sequence[str]
    lot_measures: Mapping[str, str]
    lot_order: Sequence[str] = ()

    @abstractmethod
    def partials(self) -> DataFrame:
        """Return a stream with one partial aggregate per event, in the table's schema."""

    @abstractmethod
    def combine(self, partials: DataFrame) -> DataFrame:
        """Combine partial aggregates, per month if the table is partitioned by month."""

    def publish(self, months: set[int]) -> None:
        """Refresh downstream outputs after the given month partitions have changed."""

    def streams(self) -> dict[str, DataFrame]:
        return {
            "partials": _aggregate_within_partitions(
                self.partials(), self.lot_key, self.lot_measures, self.lot_order
            )
        }

    def merge(self, landing_zone: LandingZone) -> None:
        partials = self.spec.conform(
            landing_zone.new("partials").drop(
                *set(self.lot_key) - set(self.spec.columns)
            )
        )
        if self.table.months():
            partials = self._with_stored(partials, landing_zone.resumed)
        self.publish(
            self.table.replace(
                self.combine(partials).withColumn(DELIVERY, lit(landing_zone.delivery))
            )
        )

    def _with_stored(self, new_df: DataFrame, resumed: bool) -> DataFrame:
        table = self.table
        stored_df = table.read(table.months_in(new_df))
        if resumed:
            for month, last_merged in (
                stored_df.groupBy(table.month).agg(F.max(DELIVERY)).collect()
            ):
                new_df = new_df.filter(
                    (table.month != month) | (col(DELIVERY) > last_merged)
                )
        return stored_df.unionByName(new_df)


def estimate_partition_count(partials: DataFrame) -> int:
    """Return a partition count that scales with the row count, so that task size stays bounded.

    Spark sizes tasks by compressed bytes, but these rows take many times that space once sorted or grouped.
    """
    return max(
        math.ceil(partials.count() / ROWS_PER_TASK),
        partials.sparkSession.sparkContext.defaultParallelism,
    )


def _aggregate_within_partitions(
    df: DataFrame,
    key: Sequence[str],
    aggregations: Mapping[str, str],
    order_by: Sequence[str],
) -> DataFrame:
    """Pre-aggregate within each task. Spark's streaming aggregation would keep every group in state indefinitely.

    A worker buffers one chunk at a time. A chunk's result is never fed into the next chunk: its ``last`` values
    can come from different rows, so ``order_by`` no longer ranks them.
    """
    columns = [*key, *aggregations]
    max_chunk_rows = ROWS_PER_LOT
    max_chunk_bytes = BYTES_PER_CHUNK

    def aggregate_chunk(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        if order_by:
            table = table.sort_by([(name, "ascending") for name in order_by])
        aggregated = table.group_by(list(key), use_threads=False).aggregate(
            list(aggregations.items())
        )
        return aggregated.rename_columns(columns).cast(table.schema).to_batches()

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, fill_ratio = [], 0.0
        for batch in batches:
            chunk.append(batch)
            fill_ratio += max(
                len(batch) / max_chunk_rows, batch.nbytes / max_chunk_bytes
            )
            if fill_ratio >= 1:
                yield from aggregate_chunk(chunk)
                chunk, fill_ratio = [], 0.0
                # Arrow's memory pool retains freed pages, and workers are reused across tasks.
                pa.default_memory_pool().release_unused()
        if chunk:
            yield from aggregate_chunk(chunk)

    projected_df = df.select(*columns)
    return projected_df.mapInArrow(aggregate_partition, projected_df.schema)
