"""Row counts and table previews for sanity-checking a warehouse after a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import union_by_name

_PREVIEW_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def load_totals(plays: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with the row and distinct user counts of the fact table and staged events.

    The empty user id counts as a user here, consistent with the user dimension.
    """
    counts_per_user = union_by_name(
        df.groupBy("user_id").agg(F.count("*").alias(name))
        for name, df in (("plays", plays), ("events", events))
    )
    return counts_per_user.agg(
        F.coalesce(F.sum("plays"), F.lit(0)).alias("plays"),
        F.count_if(F.isnotnull("user_id") & F.isnotnull("plays")).alias(
            "listening_users"
        ),
        F.coalesce(F.sum("events"), F.lit(0)).alias("staged_events"),
        F.count_if(F.isnotnull("user_id") & F.isnotnull("events")).alias(
            "staged_users"
        ),
    )


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of a stored table as JSON strings, numbered from 1.

    A limit inside a larger query would launch a task for every file, so the scan is first pruned
    to a few files that contain enough rows.
    """
    file_name = F.col("_metadata.file_name")
    pruned_rows = df.filter(
        file_name.isin([name for (name,) in df.select(file_name).take(num_rows)])
    )
    json_rows = pruned_rows.limit(num_rows).select(
        F.to_json(F.struct("*"), _PREVIEW_JSON_OPTIONS).alias("row")
    )
    collected_rows = json_rows.agg(F.collect_list("row").alias("rows"))
    numbered_rows = collected_rows.select(
        F.posexplode("rows").alias("position", "row_json")
    )
    return numbered_rows.select((F.col("position") + 1).alias("row_no"), "row_json")
