"""Warehouse table definitions: two staging tables, four dimensions and the songplays fact table.

These are the single source of truth for table creation, load validation, audits and file layout.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()

STAGING_DECIMAL_PRECISION = 18


def schema_of(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table's schema, constraints and file layout.

    Attributes:
        key: The primary key. Loads enforce NOT NULL; duplicates are only reported by the audits.
        required: Additional NOT NULL columns.
        widths: The maximum length in UTF-8 bytes of each length-limited string column.
        sort_key: The columns that rows are sorted by within each file.
        time_column: The timestamp column whose date readers can use for file pruning.
        partitioned_by: Trailing partition columns. Partitions can be overwritten individually.
        keeps_origin: Whether rows are stored by the month directory of their source log file, so
            that a month can be reloaded.
    """

    name: str
    schema: StructType = field(hash=False)
    key: str | None = None
    required: tuple[str, ...] = ()
    widths: Mapping[str, int] = field(default_factory=dict, hash=False)
    sort_key: tuple[str, ...] = ()
    time_column: str | None = None
    partitioned_by: tuple[str, ...] = ()
    keeps_origin: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def short_name(self) -> str:
        return self.name.removeprefix("dim_")

    @property
    def not_null(self) -> tuple[str, ...]:
        return (self.key, *self.required) if self.key else self.required


def staging_events(decimals: int = 0) -> Table:
    """Define the event staging table, with ``decimals`` as the scale of play lengths."""
    return Table(
        "staging_events",
        schema_of(
            artist_name=TEXT,
            auth=TEXT,
            first_name=TEXT,
            gender=TEXT,
            item_in_session=INT,
            last_name=TEXT,
            length=DecimalType(STAGING_DECIMAL_PRECISION, decimals),
            level=TEXT,
            location=TEXT,
            method=TEXT,
            page=TEXT,
            registration=TEXT,
            session_id=BIGINT,
            song=TEXT,
            status=TEXT,
            ts=BIGINT,
            user_agent=TEXT,
            user_id=TEXT,
        ),
        keeps_origin=True,
    )


def staging_songs(decimals: int = 0) -> Table:
    """Define the song staging table, with ``decimals`` as the scale of duration and coordinates."""
    decimal_type = DecimalType(STAGING_DECIMAL_PRECISION, decimals)
    return Table(
        "staging_songs",
        schema_of(
            num_songs=INT,
            artist_id=TEXT,
            artist_latitude=decimal_type,
            artist_longitude=decimal_type,
            artist_location=TEXT,
            artist_name=TEXT,
            song_id=TEXT,
            title=TEXT,
            duration=decimal_type,
            year=INT,
        ),
    )


STAGING_EVENTS = staging_events()
STAGING_SONGS = staging_songs()

USERS = Table(
    "dim_users",
    schema_of(user_id=TEXT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT),
    key="user_id",
    widths={
        "user_id": 18,
        "first_name": 128,
        "last_name": 128,
        "gender": 1,
        "level": 4,
    },
    sort_key=("user_id",),
)

SONGS = Table(
    "dim_songs",
    schema_of(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=DOUBLE),
    key="song_id",
    widths={"song_id": 18, "title": 1024, "artist_id": 1024},
    sort_key=("artist_id",),
)

ARTISTS = Table(
    "dim_artists",
    schema_of(
        artist_id=TEXT, name=TEXT, location=TEXT, latitude=DOUBLE, longitude=DOUBLE
    ),
    key="artist_id",
    widths={"artist_id": 18, "name": 1024, "location": 1024},
    sort_key=("artist_id",),
)

TIME = Table(
    "dim_time",
    schema_of(
        start_time=TIMESTAMP_NTZ,
        hour=INT,
        day=INT,
        week=INT,
        month=INT,
        year=INT,
        weekday=INT,
    ),
    key="start_time",
    sort_key=("start_time",),
    time_column="start_time",
)

SONGPLAYS = Table(
    "songplays",
    schema_of(
        songplay_id=BIGINT,
        start_time=TIMESTAMP_NTZ,
        user_id=TEXT,
        level=TEXT,
        song_id=TEXT,
        artist_id=TEXT,
        session_id=BIGINT,
        location=TEXT,
        user_agent=TEXT,
    ),
    key="songplay_id",
    required=("start_time", "user_id", "song_id", "artist_id"),
    widths={
        "user_id": 18,
        "level": 4,
        "song_id": 18,
        "artist_id": 18,
        "location": 1024,
        "user_agent": 1024,
    },
    sort_key=("user_id", "song_id", "artist_id"),
    time_column="start_time",
)

# Each foreign key in the fact table has the same name as its dimension's primary key.
DIMENSIONS = (USERS, SONGS, ARTISTS, TIME)
STAR_TABLES = (*DIMENSIONS, SONGPLAYS)
WAREHOUSE_TABLES = (STAGING_EVENTS, STAGING_SONGS, *STAR_TABLES)

# The natural key of a play: fact rows that match on these columns represent the same play.
PLAY_COLUMNS = tuple(name for name in SONGPLAYS.columns if name != SONGPLAYS.key)

# Raw input files compacted into tables, so readers do not have to list many small files.
LOG_LINES = Table("log_lines", schema_of(file_path=TEXT, line_no=BIGINT, line=TEXT))
LOG_PATHS = Table("log_paths", schema_of(ordinal=INT, json_path=TEXT))
SONG_FILES = Table("song_files", schema_of(file_path=TEXT, content=TEXT))

# Resubmitted records, each of which replaces a log line or song file.
REPAIRED_RECORDS = Table(
    "repaired_records",
    schema_of(
        repair_id=BIGINT, source=TEXT, file_path=TEXT, line_no=BIGINT, content=TEXT
    ),
)

REJECTED_RECORD_SCHEMA = schema_of(
    file_path=TEXT, line_no=BIGINT, reason=TEXT, column_name=TEXT, raw_text=TEXT
)


def rejects_of(table: Table) -> Table:
    """Define the table that stores rows rejected while loading ``table``, each with a ``reason``.

    A table with constraints rejects typed rows. A table without them can only reject raw records.
    """
    if table.not_null or table.widths:
        schema = StructType([*table.schema, StructField("reason", TEXT)])
    else:
        schema = REJECTED_RECORD_SCHEMA
    return Table(f"{table.name}_rejects", schema, keeps_origin=table.keeps_origin)
