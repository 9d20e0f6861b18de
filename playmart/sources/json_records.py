"""Parse JSON records against a schema, with a rejection reason for each invalid record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType, VariantType

from playmart.schemas import TEXT
from playmart.sources.json_paths import PathList

MALFORMED = "malformed"
BAD_VALUE = "bad_value"

_CORRUPT_RECORD_COLUMN = "_playmart_unread"

# Spark's parser accepts single quotes and unquoted NaN by default.
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def drop_blank_records(records_df: DataFrame) -> DataFrame:
    """Drop records that are empty or contain only whitespace."""
    return records_df.filter(F.col("raw_text").rlike(r"\S"))


def top_level_entries(text: Column) -> Column:
    """Parse a JSON object into a string map, or null if it is not a complete object."""
    entries = F.from_json(text, "map<string,string>", _STRICT_JSON_OPTIONS)
    return F.when(~_is_malformed(text), entries)


def parse_records(
    records_df: DataFrame, schema: StructType, paths: PathList
) -> DataFrame:
    """Add the columns of ``schema`` to the records, extracting each from its corresponding path.

    Keys are case-sensitive. A path that is None, is missing or points to JSON null yields null.
    String columns also accept numbers, integer columns accept in-range integer literals, and
    decimals are rounded half away from zero. Blank records are dropped.

    Two additional columns report errors. ``reason`` is null for a valid record, ``malformed`` if it
    is not a complete JSON object, and ``bad_value`` if a value does not match its column's type,
    in which case ``column_name`` is the first invalid column. Valid records are parsed once; only
    invalid records are reparsed to find the cause.
    """
    if len(paths) != len(schema):
        raise ValueError(f"{len(schema)} columns need as many paths, not {len(paths)}")
    raw_text = F.col("raw_text")
    types_by_key = _top_level_types(schema, paths)
    # Producing the struct from a generator keeps downstream filters from reparsing the JSON.
    parsed_df = drop_blank_records(records_df).withColumn(
        "_json", F.explode(F.array(_read(raw_text, types_by_key)))
    )
    is_corrupt = F.isnotnull("_json.unread")

    values, column_errors, nested_errors = [], [], []
    for field, path in zip(schema, paths):
        if path is None:
            values.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        key, *steps = path
        value = F.col(f"_json.value_{list(types_by_key).index(key)}")
        if types_by_key[key] != TEXT:
            parsed_field = _read(raw_text, {key: types_by_key[key]})
            column_errors.append(
                F.when(F.isnotnull(parsed_field["unread"]), field.name)
            )
        if types_by_key[key] != field.dataType:
            nested = _extract_nested_value(value, steps, field.dataType)
            value = nested["value_0"]
            nested_errors.append(nested["unread"])
            column_errors.append(F.when(F.isnotnull(nested["unread"]), field.name))
        values.append(value.alias(field.name))

    null_string = F.lit(None).cast("string")
    is_malformed = is_corrupt & _is_malformed(raw_text)
    is_invalid = is_corrupt | F.isnotnull(F.coalesce(*nested_errors, null_string))
    reason = F.when(is_malformed, MALFORMED).when(is_invalid, BAD_VALUE)
    invalid_column = F.when(
        reason == BAD_VALUE, F.coalesce(*column_errors, null_string)
    )
    return parsed_df.select(
        *records_df.columns,
        *values,
        reason.alias("reason"),
        invalid_column.alias("column_name"),
    )


def _is_malformed(text: Column) -> Column:
    return F.isnotnull(_read(text, {})["unread"])


def _top_level_types(schema: StructType, paths: PathList) -> dict[str, DataType]:
    """Map each top-level key to its column type, or variant for nested paths or type conflicts."""
    types_by_key: dict[str, DataType] = {}
    for field, path in zip(schema, paths):
        if path is not None:
            key, *steps = path
            parse_directly = (
                not steps and types_by_key.get(key, field.dataType) == field.dataType
            )
            types_by_key[key] = field.dataType if parse_directly else VariantType()
    return types_by_key


def _read(text: Column, types_by_key: dict[str, DataType]) -> Column:
    """Parse JSON into a struct with ``value_<i>`` per key and the corrupt-record field ``unread``.

    The fields are renamed by position, because Spark would confuse keys that differ only in case.
    """
    key_fields = [
        StructField(key, data_type) for key, data_type in types_by_key.items()
    ]
    positional_fields = [
        f"value_{i}:{data_type.simpleString()}"
        for i, data_type in enumerate(types_by_key.values())
    ]
    parsed = F.from_json(
        text,
        StructType([*key_fields, StructField(_CORRUPT_RECORD_COLUMN, TEXT)]),
        _STRICT_JSON_OPTIONS,
    )
    return parsed.cast(f"struct<{','.join([*positional_fields, 'unread:string'])}>")


def _extract_nested_value(
    variant: Column, steps: Sequence[str | int], data_type: DataType
) -> Column:
    """Extract the value at ``steps`` from a variant and convert it like a top-level value."""
    for step in steps:
        if isinstance(step, int):
            variant = F.try_variant_get(variant, f"$[{step}]", "variant")
        else:
            entries = F.try_variant_get(variant, "$", "map<string,variant>")
            variant = F.try_element_at(entries, F.lit(step))
    return _read(F.to_json(F.struct(variant.alias("found"))), {"found": data_type})
