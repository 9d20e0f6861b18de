"""Attribute upgrades to the adverts played shortly before them, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.instants import (
    MINUTE_MS,
    floor_ms,
    is_valid_epoch_ms,
    instant,
    utc_day,
)
from playmart.functions.listening import SESSION_KEY, filter_user_sessions
from playmart.operators.day_spans import DaySpans
from playmart.operators.joins import lookup_join, prefilter_by_batch_keys, find_new_rows
from playmart.schemas import BIGINT, TIMESTAMP_NTZ, TEXT, Table, schema_of
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse
from playmart.streaming.batches import Ledger, define_ledger_table, start_batch_loads

MAX_LAG_MS = 30 * MINUTE_MS

ADVERT_UPGRADES = Table(
    "advert_upgrades",
    schema_of(
        user_id=TEXT,
        session_id=BIGINT,
        upgrade_time=TIMESTAMP_NTZ,
        advert_time=TIMESTAMP_NTZ,
        lag_ms=BIGINT,
    ),
)
ATTRIBUTION_LEDGER = define_ledger_table(
    "advert_upgrades_ledger", user_id=TEXT, session_id=BIGINT, ts=BIGINT, page=TEXT
)


def link_adverts_to_upgrades(
    warehouse: Warehouse, events: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Pair each upgrade with every advert in the preceding 30 minutes of the same session.

    A pair is appended to ``advert_upgrades`` by the batch in which its second event arrives.
    """
    ledger = Ledger(warehouse, ATTRIBUTION_LEDGER)

    def load_batch(batch: DataFrame, load: str) -> None:
        ledger.begin(load)
        batch = materialize(batch)
        days = DaySpans.of(batch, F.col("day"))
        seen_events = prefilter_by_batch_keys(
            ledger.before(load, days), batch, days.rows, SESSION_KEY
        )
        ledger.record(find_new_rows(batch, seen_events), load)
        candidates = prefilter_by_batch_keys(
            ledger.on_days(days.widened(1)), batch, days.rows, SESSION_KEY
        )
        pairs = _get_new_attribution_pairs(
            candidates.withColumn("is_new", F.col("load") == load)
        )
        warehouse.append(ADVERT_UPGRADES, pairs, load)

    attribution_events = (
        filter_user_sessions(events)
        .filter(is_valid_epoch_ms("ts") & F.col("page").isin("Advert", "Upgrade"))
        .select(*SESSION_KEY, "ts", "page", utc_day("ts").alias("day"))
    )
    return start_batch_loads(
        warehouse, "adverts", attribution_events, load_batch, interval
    )


def _get_new_attribution_pairs(events: DataFrame) -> DataFrame:
    """Return the advert-upgrade pairs in which at least one event is new.

    Each upgrade is joined only to adverts in the same or the previous 30-minute time bucket.
    """
    time_bucket = floor_ms("ts", MAX_LAG_MS)
    adverts = events.filter(F.col("page") == "Advert").select(
        *SESSION_KEY,
        time_bucket.alias("slot"),
        F.struct("ts", "is_new").alias("advert"),
    )
    upgrades = events.filter(F.col("page") == "Upgrade").select(
        *SESSION_KEY,
        F.explode(F.array(time_bucket, time_bucket - MAX_LAG_MS)).alias("slot"),
        F.struct("ts", "is_new").alias("upgrade"),
    )
    lag = F.col("upgrade.ts") - F.col("advert.ts")
    return (
        lookup_join(upgrades, adverts, [*SESSION_KEY, "slot"], "inner")
        .filter(
            lag.between(0, MAX_LAG_MS)
            & (F.col("upgrade.is_new") | F.col("advert.is_new"))
        )
        .select(
            *SESSION_KEY,
            instant("upgrade.ts").alias("upgrade_time"),
            instant("advert.ts").alias("advert_time"),
            lag.alias("lag_ms"),
        )
    )
