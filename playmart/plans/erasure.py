"""Erase user data from the staged events, the fact table and the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart import schemas
from playmart.functions.listening import is_known_user
from playmart.functions.text import empty_to_null
from playmart.operators.enrichment import enrich
from playmart.operators.joins import union_by_name
from playmart.schemas import SONGPLAYS, TEXT, USERS, Table, rejects_of, schema_of
from playmart.storage import layout
from playmart.storage.scratch import materialize
from playmart.storage.warehouse import Warehouse
from playmart.streaming.batches import LOG_STREAM, retire_streams

# Owners whose rows an incomplete erasure still has to delete: "user <id>" or "session <id>".
PENDING_ERASURES = Table("pending_erasures", schema_of(owner=TEXT))


def find_cancelled_users(events: DataFrame) -> DataFrame:
    """Return the ``user_id`` of every user who has ever cancelled their account."""
    return (
        events.filter(is_known_user() & (F.col("page") == "Cancel"))
        .select("user_id")
        .distinct()
    )


def erase_users(
    warehouse: Warehouse, users: DataFrame, *, decimals: int = 0
) -> list[str]:
    """Delete all rows for the given ``user_id`` values, plus logged-out rows in their sessions.

    Quarantined rows of the fact table and user dimension are deleted too. Raw rejected lines and
    derived tables, such as the sorted copy of the fact table, are not scanned. Streams over the
    staged events are invalidated and must be restarted from scratch. Sessions are recorded before
    any row is deleted, so calling this again resumes an interrupted erasure.

    Old table versions written by this run are removed. Returns the folders of versions written by
    earlier runs: these still contain the erased rows, and the warehouse operator must delete them.
    """
    events_table = schemas.staging_events(decimals)
    user_key = F.concat(F.lit("user "), empty_to_null("user_id"))
    session_key = F.concat(F.lit("session "), F.col("session_id").cast("string"))

    users = materialize(users.filter(is_known_user()).select("user_id").distinct())
    user_sessions = union_by_name(
        warehouse.read(t).select("user_id", "session_id")
        for t in (events_table, SONGPLAYS)
    )
    sessions = enrich(user_sessions, users, ["user_id"], "inner").select(
        session_key.alias("owner")
    )
    owner_dfs = [
        users.select(user_key.alias("owner")),
        sessions,
        warehouse.read(PENDING_ERASURES),
    ]
    owners = warehouse.replace(
        PENDING_ERASURES, union_by_name(owner_dfs).dropna().distinct()
    )

    reject_tables = filter(warehouse.exists, map(rejects_of, (USERS, SONGPLAYS)))
    tables = [USERS, SONGPLAYS, *reject_tables, events_table]
    for table in tables:
        owner = (
            F.coalesce(user_key, session_key)
            if "session_id" in table.columns
            else user_key
        )
        df = warehouse.read_with_origin(table).withColumn("owner", owner)
        if enrich(df.select("owner"), owners, ["owner"], "inner").isEmpty():
            continue
        if table is events_table:
            retire_streams(warehouse, spared=[LOG_STREAM])
        retained_rows = enrich(df, owners, ["owner"], "left_anti")
        if table.time_column:
            layout.write_by_day(warehouse, table, retained_rows)
        else:
            warehouse.replace(table, retained_rows)
    warehouse.replace(PENDING_ERASURES, owners.limit(0))
    return [
        folder
        for table in (*tables, PENDING_ERASURES)
        for folder in warehouse.expire(table)
    ]
