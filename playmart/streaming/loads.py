"""Streaming loads for the staging, time and fact tables, reusing the batch load logic."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.matching.exact import prune_dimensions
from playmart.operators.keys import SurrogateKeyGenerator
from playmart.plans import dimensions, facts, staging
from playmart.schemas import ARTISTS, SONGPLAYS, SONGS, Table
from playmart.sources.json_paths import PathList
from playmart.storage.warehouse import Warehouse
from playmart.streaming.batches import LOG_STREAM, start_batch_loads

_SONG_COLUMNS = ["artist_name", "song", "length"]
_PLAY_COLUMNS = ["ts", "user_id", "level", "session_id", "location", "user_agent"]


def stage_logs(
    warehouse: Warehouse,
    records: DataFrame,
    paths: PathList,
    *,
    decimals: int = 0,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each log line to the staged events exactly once, routing invalid lines to rejects."""

    def load_batch(batch: DataFrame, load: str) -> None:
        staging.stage_logs(warehouse, batch, paths, load, decimals=decimals)

    return start_batch_loads(warehouse, LOG_STREAM, records, load_batch, interval)


def extend_time(
    warehouse: Warehouse, events: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Append timestamps that are not yet in the time dimension."""

    def load_batch(batch: DataFrame, load: str) -> None:
        dimensions.load_time(warehouse, batch, load)

    return start_batch_loads(
        warehouse, "time", events.select("ts"), load_batch, interval
    )


def extend_songplays(
    warehouse: Warehouse,
    events: DataFrame,
    read_dimension: Callable[[Table], DataFrame] | None = None,
    *,
    interval: str | None = None,
) -> StreamingQuery:
    """Match incoming events to the song catalog and append new plays to the fact table.

    Songs and artists are re-read for each batch, by default from the warehouse, so rows loaded by
    another process in the meantime are also matched.
    """
    key_generator = SurrogateKeyGenerator(SONGPLAYS.key)
    read = read_dimension or warehouse.refresh

    def load_batch(batch: DataFrame, load: str) -> None:
        catalog = prune_dimensions(batch, read(SONGS), read(ARTISTS))
        facts.load_songplays(
            warehouse, batch, *catalog, load, skip_stored=True, keys=key_generator
        )

    song_events = events.dropna(subset=_SONG_COLUMNS).select(
        *_SONG_COLUMNS, *_PLAY_COLUMNS
    )
    return start_batch_loads(warehouse, "songplays", song_events, load_batch, interval)
