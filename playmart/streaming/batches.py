"""Run a load for each micro-batch and persist state across batches."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from playmart.operators.day_spans import DaySpans, build_day_filter
from playmart.schemas import DATE, TEXT, Table, schema_of
from playmart.storage.folders import Folder
from playmart.storage.scratch import short_lived_scratch
from playmart.storage.warehouse import Warehouse

# Number of per-batch partitions a ledger accumulates before compacting them into daily partitions.
OPEN_BATCHES = 12

# The only stream that writes the staged events; all others read them.
LOG_STREAM = "logs"

_RETIRED_MARKER = "retired"


def start_batch_loads(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    load_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``load_batch`` with each micro-batch and a load name that is stable across replays.

    The stream's checkpoint is stored under ``name`` in the warehouse directory.
    """
    checkpoint = _get_checkpoint_folder(warehouse) / name

    def raise_if_retired() -> None:
        if (checkpoint / _RETIRED_MARKER).exists():
            raise ValueError(
                f"the warehouse was reset or erased from after the stream {name} began; "
                f"drop its tables and delete {checkpoint} to start it afresh"
            )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        raise_if_retired()
        # The query ID is stored in the checkpoint, so it has the same lifetime as the batch IDs.
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with short_lived_scratch(warehouse.spark):
            load_batch(batch, f"{name}-{query_id}-{batch_id}")

    raise_if_retired()
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch)
        .queryName(f"{warehouse.database}_{name}")
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )


def retire_streams(warehouse: Warehouse, spared: Collection[str] = ()) -> None:
    """Mark checkpointed streams, except those in ``spared``, as retired so they cannot continue."""
    for name in set(_get_checkpoint_folder(warehouse).names()).difference(spared):
        (_get_checkpoint_folder(warehouse) / name / _RETIRED_MARKER).create()


def _get_checkpoint_folder(warehouse: Warehouse) -> Folder:
    return warehouse.root / "stream.checkpoints"


def get_or_stage_changes(
    warehouse: Warehouse,
    table: Table,
    compute_changes: Callable[[], DataFrame],
    load: str,
) -> DataFrame:
    """Return the batch's new partition contents, computing and staging them on the first attempt.

    Partition overwrites are not atomic. Staging the result first lets a replay retry the overwrite.
    """
    changes_table = _define_last_change_table(table)
    if load not in warehouse.loads(changes_table):
        warehouse.replace(changes_table, compute_changes(), load)
    return warehouse.read(changes_table).hint("rebalance", *table.partitioned_by)


def _define_last_change_table(table: Table) -> Table:
    return Table(f"{table.name}_last_change", table.schema)


def define_ledger_table(name: str, **columns: DataType) -> Table:
    """Define a ledger table with the given ``columns`` and a ``day`` partition column."""
    return Table(name, schema_of(**columns, day=DATE), partitioned_by=("day",))


class Ledger:
    """Table-backed streaming state, partitioned by batch for recent entries and by day otherwise.

    The partition count is bounded by the number of days plus ``OPEN_BATCHES``. Compaction rewrites
    only the days affected by the open batches. Pass ``aggregate`` to also sum additive entries.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        table: Table,
        aggregate: Callable[[DataFrame], DataFrame] = lambda entries: entries,
    ):
        self._warehouse = warehouse
        self._closed = table
        open_schema = StructType([*table.schema, *schema_of(load=TEXT)])
        self._open = Table(f"{table.name}_open", open_schema, partitioned_by=("load",))
        self._netted = aggregate

    def begin(self, load: str) -> None:
        """Prepare for a batch or its replay, compacting earlier batches once enough accumulate."""
        previous_loads = self._warehouse.partitions(self._open) - {load}
        compaction_started = load in self._warehouse.loads(
            _define_last_change_table(self._closed)
        )
        if len(previous_loads) >= OPEN_BATCHES or compaction_started:
            compacted = get_or_stage_changes(
                self._warehouse, self._closed, lambda: self._folded(load), load
            )
            self._warehouse.overwrite_partitions(self._closed, compacted)
            self._warehouse.drop_partitions(self._open, previous_loads)

    def record(self, entries: DataFrame, load: str) -> DataFrame:
        """Write a batch's entries, overwriting any previous attempt, and return them."""
        self._warehouse.overwrite_partitions(
            self._open, entries.withColumn("load", F.lit(load))
        )
        return self._warehouse.read(self._open).filter(F.col("load") == load)

    def on_days(self, days: DaySpans) -> DataFrame:
        """Read the entries for ``days``, pruning other daily partitions.

        Compacted entries have an empty ``load``.
        """
        compacted = self._warehouse.read(self._closed).withColumn("load", F.lit(""))
        return compacted.unionByName(self._warehouse.read(self._open)).filter(
            days.contain("day")
        )

    def before(self, load: str, days: DaySpans) -> DataFrame:
        """Read the entries for ``days`` that were recorded before the current batch."""
        return self.on_days(days).filter(F.col("load") != load)

    def _folded(self, load: str) -> DataFrame:
        uncompacted = (
            self._warehouse.read(self._open).filter(F.col("load") != load).drop("load")
        )
        compacted = self._warehouse.read(self._closed).filter(
            build_day_filter(uncompacted)
        )
        return self._netted(uncompacted.unionByName(compacted))
