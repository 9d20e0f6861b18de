"""JSON path lists that map each table column to a value in a JSON object."""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

log = logging.getLogger(__name__)

# Object keys and array indices, starting from the root. The first step is always a key.
JsonPath = tuple[str | int, ...]

# One path per table column, or None for a column that stays null.
PathList = Sequence[JsonPath | None]

_PATH_STEP_PATTERN = re.compile(
    r"""\['(.*?)'\]|\["(.*?)"\]|\.([^.\[\]*]+)|\[([0-9]+)\]""", re.DOTALL
)


def parse_path(text: str) -> JsonPath:
    """Parse a JSON path such as ``$['release']['discs'][0]`` or ``$.release.discs[0]``."""
    steps = list(_PATH_STEP_PATTERN.finditer(text))
    if not steps or steps[0][4] or "$" + "".join(step[0] for step in steps) != text:
        raise ValueError(f"not a path into a JSON object: {text!r}")
    return tuple(int(step[4]) if step[4] else step[step.lastindex] for step in steps)


def parse_top_level_path(text: str | None) -> JsonPath | None:
    """Parse a ``$['key']`` path. Otherwise log a warning and return None for a null column."""
    match = re.fullmatch(r"\$\['(.*)'\]", text or "", re.DOTALL)
    if match is None or "']" in match[1]:
        log.warning("ignoring the unusable JSON path %r", text)
        return None
    return (match[1],)


def paths_by_name(schema: StructType) -> list[JsonPath]:
    """Return paths that map each column to the top-level key of the same name."""
    return [(name,) for name in schema.fieldNames()]


def read_path_file(spark: SparkSession, location: str) -> list[JsonPath]:
    """Read a small JSONPaths file of the form ``{"jsonpaths": ["$['artist']", ...]}``."""
    text = spark.read.text(location, wholetext=True).first()[0]
    return [parse_path(path) for path in json.loads(text)["jsonpaths"]]
