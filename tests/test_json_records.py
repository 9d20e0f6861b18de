"""Tests for typed JSON parsing. Invalid records are synthetic and deliberately corrupted."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from playmart.plans import staging
from playmart.schemas import BIGINT, INT, TEXT, schema_of
from playmart.sources import sql
from playmart.sources.json_paths import parse_path, paths_by_name, parse_top_level_path
from playmart.sources.json_records import parse_records, top_level_entries
from playmart.sources.tables import Tables
from tests.support import assert_matches_sql, assert_rows_equal, frame

SCHEMA = schema_of(name=TEXT, item=INT, length=DecimalType(18, 0), ts=BIGINT)


def parse_texts(spark, texts, schema=SCHEMA, paths=None):
    records = frame(spark, "raw_text string", [(text,) for text in texts])
    result = parse_records(records, schema, paths or paths_by_name(schema))
    return {row.raw_text: row for row in result.collect()}


def test_valid_records_are_cast_to_schema_types(spark):
    cases = {
        '{"name": "a", "item": 1, "length": 2.5, "ts": 3}': ("a", 1, 3, 3),
        '{"length": -2.5, "name": ""}': ("", None, -3, None),
        '{"length": 0.49999999999999999999}': (None, None, 0, None),
        '{"length": 123456789012345678.4}': (None, None, 123456789012345678, None),
        '{"length": 1.5e2}': (None, None, 150, None),
        '{"name": 12345678901234567890123}': (
            "12345678901234567890123",
            None,
            None,
            None,
        ),
        '{"name": " \\u00e9\\n"}': (" é\n", None, None, None),
        '{"Name": "miscased", "other": {"name": "inner", "item": "x"}}': (None,) * 4,
        '{"name": null, "ts": 9223372036854775807}': (None, None, None, 2**63 - 1),
        ' {\n"item"\t: -2147483648}\r': (None, -(2**31), None, None),
        "{}": (None,) * 4,
    }
    rows = parse_texts(spark, cases)
    assert {text: tuple(row)[1:] for text, row in rows.items()} == {
        text: (*values, None, None) for text, values in cases.items()
    }


def test_reports_first_column_with_invalid_value(spark):
    cases = {
        '{"item": 1.5}': "item",
        '{"item": 1.0}': "item",
        '{"item": 2147483648}': "item",
        '{"item": ""}': "item",
        '{"item": true}': "item",
        '{"length": "long"}': "length",
        '{"length": 999999999999999999.5}': "length",
        '{"ts": [1]}': "ts",
        '{"ts": "n/a", "length": {"a": 1}}': "length",
    }
    rows = parse_texts(spark, cases)
    assert {text: (row.reason, row.column_name) for text, row in rows.items()} == {
        text: ("bad_value", column) for text, column in cases.items()
    }


def test_invalid_json_and_non_objects_are_malformed(spark):
    texts = [
        '{"item": "cut off',
        '{"item": "unfit as well"',
        '{"item": 1,}',
        "{'item': 1}",
        '{"length": NaN}',
        '{"item": 01}',
        '{"unread": "\\q"}',
        '[{"item": 1}]',
        "null",
        "17",
        "plain text",
    ]
    rows = parse_texts(spark, texts)
    assert [(rows[t].reason, rows[t].column_name) for t in texts] == [
        ("malformed", None)
    ] * 11


def test_parsing_fuzzed_records_matches_strict_parser(spark):
    rng = random.Random(1)
    valid_json = '{"name": "a\\u00e9", "item": -12, "length": 2.5e1, "x": {"y": [true, null], "z": "w"}}'
    texts = set()
    for _ in range(4_000):
        pos = rng.randrange(len(valid_json) - 1)
        noise = "".join(rng.choices("{}[]\",:\\ \t0.e-+ntN'/", k=rng.randrange(3)))
        texts.add(valid_json[:pos] + noise + valid_json[pos + rng.randrange(3) :])

    def parse_keys(text):
        """Return the keys of the leading JSON object in ``text``, or None if there is none."""
        try:
            value, _ = json.JSONDecoder().raw_decode(text.lstrip())
        except ValueError:
            return None
        return list(value) if isinstance(value, dict) else None

    rows = parse_texts(spark, texts)
    malformed = {text for text in texts if rows[text].reason == "malformed"}
    assert malformed == {text for text in texts if parse_keys(text) is None}
    records = frame(spark, "raw_text string", zip(texts))
    actual = records.select(
        "raw_text", F.map_keys(top_level_entries(F.col("raw_text")))
    )
    assert_rows_equal(actual, [(text, parse_keys(text)) for text in texts])


def test_blank_records_are_skipped(spark):
    assert parse_texts(spark, ["", " ", "\t\r\n"]) == {}


def test_nested_paths_resolve_at_correct_depth(spark):
    schema = schema_of(title=TEXT, inner_title=TEXT, second=INT, deep=DecimalType(6, 2))
    paths = ["$.title", "$['box']['title']", "$.box.discs[1]", "$.box['it''s'][0].x"]
    cases = {
        '{"title": "a", "box": {"title": "b", "discs": [1, 2, "x"]}}': (
            "a",
            "b",
            2,
            None,
        ),
        '{"box": {"it\'\'s": [{"x": 1.005}], "discs": [1]}}': (
            None,
            None,
            None,
            Decimal("1.01"),
        ),
        '{"box": "{\\"title\\": \\"text, not an object\\"}"}': (None,) * 4,
        '{"box": {"Title": "miscased", "discs": {"1": 2}}}': (None,) * 4,
        '{"box": {"title": null, "discs": [1, null]}}': (None,) * 4,
    }
    rows = parse_texts(spark, cases, schema, [parse_path(path) for path in paths])
    assert {text: tuple(row)[1:] for text, row in rows.items()} == {
        text: (*values, None, None) for text, values in cases.items()
    }


def test_columns_can_share_a_key_or_be_unmapped(spark):
    schema = schema_of(as_text=TEXT, as_number=INT, upper=TEXT, unmapped=INT)
    valid = '{"id": 7, "ID": "other"}'
    invalid = '{"id": "seven"}'
    rows = parse_texts(
        spark, [valid, invalid], schema, [("id",), ("id",), ("ID",), None]
    )
    assert tuple(rows[valid])[1:] == ("7", 7, "other", None, None, None)
    assert (rows[invalid].reason, rows[invalid].column_name) == (
        "bad_value",
        "as_number",
    )


def test_path_count_must_match_column_count(spark):
    with pytest.raises(ValueError, match="4 columns"):
        parse_texts(spark, ["{}"], SCHEMA, [("name",)])


@pytest.mark.parametrize(
    "text", ["", "$", "artist", "$[0]", "$.a[*]", "$['a'] x", "$..a"]
)
def test_unsupported_paths_are_rejected(text):
    with pytest.raises(ValueError):
        parse_path(text)


def test_parse_top_level_path_accepts_only_bracketed_top_level_keys():
    assert parse_top_level_path("$['first.name']") == ("first.name",)
    assert [parse_top_level_path(text) for text in (None, "artist", "$['a']['b']")] == [
        None
    ] * 3


def test_staged_logs_match_reference_sql(spark, warehouse, source):
    tables = Tables(spark, source)
    staged = staging.stage_logs(warehouse, tables.log_records, tables.log_paths())
    assert_matches_sql(staged, sql.STAGED_LOG_LINES, source)


def test_staged_songs_match_reference_sql(spark, warehouse, source):
    staged = staging.stage_songs(warehouse, Tables(spark, source).song_records)
    assert_matches_sql(staged, sql.STAGED_SONG_FILES, source)
