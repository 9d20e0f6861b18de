"""Generate small warehouse tables of edge cases. All names, IDs and malformed records are synthetic.

Values are sampled from short lists so that ties, duplicates and near matches are common.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from decimal import Decimal

from playmart import schemas
from playmart.functions.instants import (
    DAY_MS,
    MIN_EPOCH_MS,
    HOUR_MS,
    MAX_EPOCH_MS,
    MINUTE_MS,
)

LOG_KEYS = (
    "artist auth firstName gender itemInSession lastName length level location method page "
    "registration sessionId song status ts userAgent userId"
).split()

NAN, INF = float("nan"), float("inf")
MAX_INT, MAX_LONG = 2**31 - 1, 2**63 - 1

# The evening before an ISO year starts, and a day on which DST starts in New York.
NEW_YEAR_MS = 1_735_513_200_000
CLOCK_CHANGE_MS = 1_741_485_600_000

USERS = ["1", "2", "10", "77", "77", "77", "a", "A", "", " ", "ü" * 10, "x" * 19]
NAMES = [
    "Ann",
    "Ann",
    "ann ",
    "Bo",
    "Café",
    "Café",
    "Ann feat. Bo",
    "",
    "\U0001f3b5",
    "￮",
]
TITLES = [
    "Alpha",
    "Alpha",
    "alpha",
    "Alph",
    "Xlpha",
    "Béta",
    "Béta",
    "\U0001f3b5",
    "a",
    "",
]
SONG_IDS = [f"SO{n}" for n in range(14)] + ["", "S" * 19]
ARTIST_IDS = [f"AR{n}" for n in range(7)] + ["", "R" * 19]
LEVELS = ["free"] * 5 + ["paid"] * 4 + ["Paid", "payé", ""]
LOCATIONS = ["Oslo", "Oslo", "Lima", "", "é" * 513]
PAGES = ["Play"] * 4 + [
    "Advert",
    "Advert",
    "Plans",
    "Upgrade",
    "Upgrade",
    "Home",
    "play",
    "",
]
USER_AGENTS = [
    "A/1 (Sys; Pad)",
    '"B (Os) (x; y)"',
    "C/2",
    "D (open",
    "E ()",
    "a;b)(c\n(d;",
    "u" * 1025,
]
DURATIONS_SECONDS = [100, 100, 100, 200, 200, 102, 103, 0]


class _RandomDataGenerator(random.Random):
    def of(self, values: list, nulls: float = 0.06):
        return None if self.random() < nulls else self.choice(values)

    def mostly(self, common_values: list, rare_values: list, nulls: float = 0.06):
        return self.of(rare_values if self.random() < 0.08 else common_values, nulls)

    def usual_ms(self) -> int:
        day_ms = self.choice(
            [NEW_YEAR_MS + n * DAY_MS for n in (0, 0, 0, 1, 2, 7, 9, 28, 40)]
        )
        start_ms = self.choice([day_ms] * 8 + [CLOCK_CHANGE_MS, -HOUR_MS])
        minutes = self.choice([0, 1, 30, 60, 61, 90])
        return start_ms + minutes * MINUTE_MS + self.choice([0, 0, 1, 50_000])

    def any_ms(self) -> int | None:
        boundary_values = [
            0,
            MIN_EPOCH_MS - 1,
            MIN_EPOCH_MS + 2 * DAY_MS,
            MAX_EPOCH_MS,
            MAX_EPOCH_MS + 1,
        ]
        return self.mostly(
            [self.usual_ms()], [*boundary_values, MAX_LONG, -MAX_LONG - 1]
        )

    def instant(self) -> datetime:
        epoch_offset = timedelta(
            milliseconds=self.usual_ms(), microseconds=self.choice([0, 0, 0, 7])
        )
        return self.mostly(
            [datetime(1970, 1, 1) + epoch_offset], [datetime.min, datetime.max], nulls=0
        )

    def whole(self, common_values: list, rare_values: list) -> Decimal | None:
        value = self.mostly(common_values, rare_values)
        return None if value is None else Decimal(value)

    def repeated(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 5)
        self.shuffle(rows)
        return rows


def _generate_event(rng: _RandomDataGenerator) -> dict:
    return {
        "artist_name": rng.mostly(NAMES, ["Nobody"]),
        "auth": rng.mostly(["Logged In"], ["Logged Out"]),
        "first_name": rng.mostly(["Kim", "Lee"], ["", "k" * 129]),
        "gender": rng.mostly(["F", "M"], ["", "é", "XX"]),
        "item_in_session": rng.mostly(list(range(6)), [-1, 63, 64, 130, MAX_INT]),
        "last_name": rng.of(["Oak", "Elm"]),
        "length": rng.whole(
            DURATIONS_SECONDS, [-5, 1, 3600, 86_400, 86_401, 10**18 - 1]
        ),
        "level": rng.of(LEVELS),
        "location": rng.of(LOCATIONS),
        "method": rng.of(["PUT"]),
        "page": rng.of(PAGES),
        "registration": rng.of(["1700000000000"]),
        "session_id": rng.mostly([1, 1, 2, 3], [0, -4, 5, 6, 7, MAX_LONG]),
        "song": rng.of(TITLES, nulls=0.2),
        "status": rng.mostly(
            ["200", "404", "500"], ["404\n", "4040", " 500", "٤٠٤", ""]
        ),
        "ts": rng.any_ms(),
        "user_agent": rng.of(USER_AGENTS),
        "user_id": rng.mostly(USERS, [f"rare{n}" for n in range(30)]),
    }


def _generate_staged_song(rng: _RandomDataGenerator) -> dict:
    return {
        "num_songs": rng.of([1]),
        "artist_id": rng.of(ARTIST_IDS),
        "artist_latitude": rng.whole([-3, 0, 60, 90], [91]),
        "artist_longitude": rng.whole([-180, 10, 11], [-181]),
        "artist_location": rng.of(LOCATIONS),
        "artist_name": rng.mostly(NAMES, ["n" * 1025]),
        "song_id": rng.of(SONG_IDS),
        "title": rng.mostly(TITLES, ["t" * 1025]),
        "duration": rng.whole(DURATIONS_SECONDS, [-5]),
        "year": rng.of([0, 1999, 2001]),
    }


def _generate_songplay(rng: _RandomDataGenerator) -> dict:
    return {
        "start_time": rng.instant(),
        "user_id": rng.choice(USERS),
        "level": rng.of(LEVELS),
        "song_id": rng.choice(SONG_IDS),
        "artist_id": rng.choice(ARTIST_IDS),
        "session_id": rng.of([1, 1, 2, 3, -4]),
        "location": rng.of(LOCATIONS),
        "user_agent": rng.of(USER_AGENTS[:2]),
    }


def _to_fuzzed_json(
    rng: _RandomDataGenerator, values: dict, indent: int | None = None
) -> str:
    """Serialize a record to JSON, occasionally corrupting it on purpose."""
    record = {}
    for key, value in rng.sample(list(values.items()), len(values)):
        if isinstance(value, Decimal):
            value = float(value) + rng.choice([0, 0, 0.25, -0.5, 0.49999])
        if isinstance(value, (int, float)) and rng.random() < 0.02:
            value = rng.choice(["many", "", 17.5, 2**70, True, [1], {"n": 1}])
        elif isinstance(value, str) and value.isascii() and value.isdigit():
            value = rng.choice([value, int(value)])
        record[rng.mostly([key], [key, key, key.upper(), "extra"], nulls=0)] = value
    text = json.dumps(record, ensure_ascii=rng.random() < 0.5, indent=indent)
    malformed = [
        "",
        " \t",
        text[:-1],
        text[: len(text) // 2],
        f"[{text}]",
        "null",
        "text",
        "{'a': 1}",
    ]
    return rng.mostly([text], [*malformed, "{}", f" {text}\r"], nulls=0)


def _generate_log_lines(rng: _RandomDataGenerator) -> list[tuple]:
    line_counts = {
        "log_data/2025/01/2025-01-02-events-000.json": 150,
        "log_data/2025/02/2025-02-01-events-000.json": 150,
        "log_data/2025/02/deep/er/2025-02-30-events.json": 4,
        "log_data/2025/02/_odd name+%41.json.gz": 3,
        "log_data/2025/020/2025-1-5-events.json": 3,
        "2024-12-29.json": 2,
    }
    lines = [
        (
            path,
            line_no,
            _to_fuzzed_json(rng, dict(zip(LOG_KEYS, _generate_event(rng).values()))),
        )
        for path, line_count in line_counts.items()
        for line_no in range(1, line_count + 1)
    ]
    return [*lines, ("log_data/2025/03/blank.json", 1, "")]


def _make_log_paths() -> list[tuple]:
    """Return JSONPath rows in reverse order, with an invalid, a missing, a duplicate and an extra entry."""
    paths = {ordinal: f"$['{key}']" for ordinal, key in enumerate(LOG_KEYS, start=1)}
    paths |= {2: "auth", 6: paths[3], 19: "$['extra']"}
    del paths[10]
    return sorted(paths.items(), reverse=True)


def _generate_song_files(rng: _RandomDataGenerator) -> list[tuple]:
    releases = [
        {"title": "Box", "discs": [1, 2, "more"]},
        {"discs": [None, 3], "song_id": "inner"},
        {"title": None, "discs": []},
        {"Title": "Miscased", "discs": {"0": 1}},
        '{"title": "only text"}',
        [1],
    ]
    files = []
    for n in range(70):
        record = {**_generate_staged_song(rng), "release": rng.of(releases, nulls=0.3)}
        content = _to_fuzzed_json(rng, record, indent=rng.of([2], nulls=0.5))
        files.append((f"song_data/A/{n % 3}/C/TR{n}.json", content))
    return files


def generate_edge_case_tables(seed: int) -> dict[schemas.Table, list]:
    rng = _RandomDataGenerator(seed)
    plays = rng.repeated([_generate_songplay(rng) for _ in range(400)])
    play_ids = [MAX_LONG, *rng.sample(range(-50, 5_000), len(plays) - 1)]
    durations = [float(seconds) for seconds in DURATIONS_SECONDS]
    songs = [
        (
            rng.choice(SONG_IDS[4:]),
            rng.of(TITLES),
            rng.of(ARTIST_IDS),
            rng.mostly([0, 1999, 2000, 2011], [-3, MAX_INT]),
            rng.mostly(durations, [NAN, INF, -INF, -0.0, -5.0, 100.5]),
        )
        for _ in range(45)
    ]
    artists = [
        (
            rng.choice(ARTIST_IDS[2:]),
            rng.of(NAMES),
            rng.of(LOCATIONS),
            rng.mostly([-3.0, -0.0, 60.0, 90.0, -90.0], [NAN, 90.5]),
            rng.mostly([-180.0, 10.0, 19.5, 180.0], [NAN, INF]),
        )
        for _ in range(20)
    ]
    users = [
        {**_generate_event(rng), "user_id": rng.choice([*USERS[1:4], "", "old"])}
        for _ in range(12)
    ]
    time_rows = [
        (rng.instant(), *(rng.of([1, 2], 0.2) for _ in range(6))) for _ in range(120)
    ]
    return {
        schemas.STAGING_EVENTS: rng.repeated(
            [_generate_event(rng) for _ in range(900)]
        ),
        schemas.STAGING_SONGS: rng.repeated(
            [_generate_staged_song(rng) for _ in range(60)]
        ),
        schemas.SONGPLAYS: [
            {**play, "songplay_id": play_id} for play, play_id in zip(plays, play_ids)
        ],
        schemas.USERS: rng.repeated(users),
        schemas.SONGS: rng.repeated(songs),
        schemas.ARTISTS: rng.repeated(artists),
        schemas.TIME: rng.repeated(time_rows),
        schemas.LOG_LINES: _generate_log_lines(rng),
        schemas.LOG_PATHS: _make_log_paths(),
        schemas.SONG_FILES: _generate_song_files(rng),
    }
