"""Column expressions for names, ids and other strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, TimestampNTZType

from playmart.functions.instants import epoch_micros


def empty_to_null(col_name: str) -> Column:
    """Replace empty strings with null."""
    return F.when(F.col(col_name) != "", F.col(col_name))


def normalize_case(text: Column | str) -> Column:
    """Lowercase text and trim leading and trailing spaces."""
    return F.trim(F.lower(text))


def normalize_unicode(col_name: str) -> Column:
    """Normalize text to Unicode NFC, then apply ``normalize_case``.

    NFC normalization uses the ICU library bundled with Spark and is skipped for ASCII text.
    """
    nfc_text = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"),
        F.lit("compose"),
        F.col(col_name),
        F.lit(False),
    )
    has_non_ascii = F.octet_length(col_name) > F.length(col_name)
    return normalize_case(F.when(has_non_ascii, nfc_text).otherwise(F.col(col_name)))


def key_to_string(key: StructField) -> Column:
    """Cast a key column to string so that keys from different tables can share one report.

    Timestamps are converted to epoch microseconds to preserve their full precision.
    """
    is_timestamp = isinstance(key.dataType, TimestampNTZType)
    return (epoch_micros(key.name) if is_timestamp else F.col(key.name)).cast("string")


def extract_month_folder(file_path: Column | str) -> Column:
    """Extract the path prefix ending in ``YYYY/MM/``, falling back to the parent directory."""
    folder = F.regexp_substr(file_path, F.lit(r"(?s)^(.*?[0-9]{4}/[0-9]{2}/|.*/)"))
    return F.coalesce(folder, F.when(F.isnotnull(file_path), "./"))
