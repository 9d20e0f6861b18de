"""A synthetic delivery of log and song files, small enough to compute expected results by hand."""

from __future__ import annotations

import json
from collections.abc import Sequence
from pathlib import Path

from playmart.plans.etl import Delivery
from tests.odd_tables import LOG_KEYS
from tests.support import write_files

LOG_PATHS = [(key,) for key in LOG_KEYS]

# Midnight on Sunday, 2018-11-04.
BASE_TS_MS = 1_541_289_600_000

_SONG_KEYS = (
    "song_id title artist_id artist_name artist_location artist_latitude artist_longitude "
    "duration year"
).split()

SONGS = [
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 59.91, 10.75, 200.4, 2001),
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 59.91, 10.75, 200.4, 2001),
    ("SO2", "Beta", "AR1", "Ann", "Oslo", None, None, 180.5, 0),
    ("SO3", "Gamma", "AR1", "Ann feat. Bo", "Oslo", 59.91, 10.75, 240.0, 2005),
    ("SO4", "Delta", "AR2", "Cy", "", None, None, 100.0, 1999),
    ("SO5", "Echo", "AR2", "Cy", "Lima", -12.5, -77.04, 150.0, 2010),
    ("SO5", "Echo", "AR2", "Cy", "Lima", -14.0, -70.0, 150.0, 2011),
]

EVENTS = [
    ("1", "free", BASE_TS_MS + 123, "Ann", "Alpha", 200.4),
    ("1", "free", BASE_TS_MS + 123, "Ann", "Alpha", 200.4),
    ("1", "free", BASE_TS_MS + 60_000, "Ann", "Alpha", 199.6),
    ("1", "paid", BASE_TS_MS + 120_000, None, None, None),
    ("2", "free", BASE_TS_MS + 180_000, "Cy", "Delta", 100.0),
    ("2", "paid", BASE_TS_MS + 180_000, "Cy", "Echo", 150.0),
    ("", "free", BASE_TS_MS + 240_000, None, None, None),
    (None, "free", BASE_TS_MS + 300_000, None, None, None),
    ("3", "paid", 1_546_214_400_000, "Ann", "Beta", 180.4),
    ("3", "paid", BASE_TS_MS + 360_000, "ann", "Alpha", 200.4),
    ("3", "free", BASE_TS_MS + 420_000, "Ann feat. Bo", "Alpha", 200.4),
]

LATER_EVENTS = [
    ("1", "free", BASE_TS_MS + 480_000, "Ann", "Beta", 180.5),
    ("4", "free", BASE_TS_MS + 540_000, None, None, None),
]


def format_log_lines(events: Sequence[tuple | str]) -> str:
    """Serialize events as JSON Lines, passing string entries through unchanged."""
    keys = ("userId", "level", "ts", "artist", "song", "length")
    lines = (
        e if isinstance(e, str) else json.dumps(dict(zip(keys, e))) for e in events
    )
    return "".join(f"{line}\n" for line in lines)


def write_delivery(
    output_dir: Path,
    events: Sequence[tuple | str] = EVENTS,
    songs: Sequence[tuple] = SONGS,
) -> Delivery:
    song_files = {
        f"A/B/{n % 2}/TR{n}.json": json.dumps(
            dict(zip(_SONG_KEYS, song)), indent=n % 2 or None
        )
        for n, song in enumerate(songs)
    }
    return Delivery(
        write_files(
            output_dir / "logs",
            {"2018/11/2018-11-04-events.json": format_log_lines(events)},
        ),
        write_files(output_dir / "songs", song_files),
        LOG_PATHS,
    )
