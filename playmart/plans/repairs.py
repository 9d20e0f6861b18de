"""Replay corrected versions of rejected records into the staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playmart import schemas
from playmart.operators.joins import union_with_labels, lookup_join
from playmart.operators.ranking import first_per_group
from playmart.schemas import BIGINT, TEXT, Table, rejects_of, schema_of
from playmart.session import run_concurrently
from playmart.sources.json_paths import PathList, paths_by_name
from playmart.sources.json_records import parse_records
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse

_RECORD_KEY = ["file_path", "line_no"]


def replay_repairs(
    warehouse: Warehouse, repairs: DataFrame, log_paths: PathList, *, decimals: int = 0
) -> DataFrame:
    """Stage the first valid repair of each rejected record and remove the record from the rejects.

    Repairs are matched on ``source`` (log or song), ``file_path`` and ``line_no``, so only log
    lines staged with line numbers can be repaired. Returns each rejected record with its number
    of ``repairs``, its ``outcome`` and, if it was staged, the ``repair_id`` and staged row.
    Replays are idempotent and safe to retry after an interruption.
    """
    songs = schemas.staging_songs(decimals)
    sources = {
        "log": (schemas.staging_events(decimals), log_paths),
        "song": (songs, paths_by_name(songs.schema)),
    }

    def replay(source: str) -> DataFrame:
        return _replay_rejects(
            warehouse, *sources[source], repairs.filter(F.col("source") == source)
        )

    return union_with_labels(
        "source", dict(zip(sources, run_concurrently(warehouse.spark, replay, sources)))
    )


def _replay_rejects(
    warehouse: Warehouse, table: Table, paths: PathList, repairs: DataFrame
) -> DataFrame:
    _apply_pending_repairs(warehouse, table)
    reject_keys = warehouse.read(rejects_of(table)).select(_RECORD_KEY).distinct()
    candidates = lookup_join(repairs, reject_keys, _RECORD_KEY, "left_semi")
    candidates = materialize(
        candidates.select(*_RECORD_KEY, "repair_id", F.col("content").alias("raw_text"))
    )
    valid = parse_records(candidates, table.schema, paths).filter(F.isnull("reason"))
    selected = first_per_group(valid, _RECORD_KEY, ["repair_id"]).select(
        _pending_repairs_table(table).columns
    )
    counts = candidates.groupBy(_RECORD_KEY).agg(F.count("*").alias("repairs"))
    outcome = (
        F.when(F.isnotnull("repair_id"), "staged")
        .when(F.col("repairs") > 0, "still_bad")
        .otherwise("unrepaired")
    )
    report = lookup_join(
        lookup_join(reject_keys, counts, _RECORD_KEY), selected, _RECORD_KEY
    ).fillna({"repairs": 0})
    report = materialize(report.withColumn("outcome", outcome))
    if not (pending := report.filter(F.isnotnull("repair_id"))).isEmpty():
        warehouse.replace(
            _pending_repairs_table(table), pending, _replay_load_name(warehouse, table)
        )
        _apply_pending_repairs(warehouse, table)
    return report


def _apply_pending_repairs(warehouse: Warehouse, table: Table) -> None:
    """Stage any repairs pending for the current rejects version and remove the repaired rejects."""
    rejects = rejects_of(table)
    load = _replay_load_name(warehouse, table)
    if load in warehouse.loads(_pending_repairs_table(table)):
        pending = warehouse.read(_pending_repairs_table(table))
        warehouse.append(table, pending, load)
        remaining = lookup_join(
            warehouse.read(rejects),
            pending.select(_RECORD_KEY),
            _RECORD_KEY,
            "left_anti",
        )
        warehouse.replace(rejects, remaining)
        warehouse.drop(_pending_repairs_table(table))


def _replay_load_name(warehouse: Warehouse, table: Table) -> str:
    """Return a load name that is stable until a replay rewrites the rejects table."""
    return f"repairs-{warehouse.version(rejects_of(table))}"


def _pending_repairs_table(table: Table) -> Table:
    columns = [
        *schema_of(file_path=TEXT, line_no=BIGINT, repair_id=BIGINT),
        *table.schema,
    ]
    return Table(f"{table.name}_pending_repairs", StructType(columns))
