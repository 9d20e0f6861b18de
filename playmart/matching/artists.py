"""Merge duplicate artist records and group the ids that refer to the same artist."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.text import normalize_case, empty_to_null
from playmart.operators.components import connected_components
from playmart.operators.joins import lookup_join


def has_valid_coordinates() -> Column:
    """Check that ``latitude`` and ``longitude`` are both non-null and in range."""
    return F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)


def extract_staged_artists(staged_songs: DataFrame) -> DataFrame:
    """Project staged song records onto the artist dimension schema."""
    return staged_songs.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").cast("double").alias("latitude"),
        F.col("artist_longitude").cast("double").alias("longitude"),
    )


def union_artist_records(artists: DataFrame, staged_songs: DataFrame) -> DataFrame:
    """Union the stored and staged records with a non-null artist id, keeping duplicates."""
    return artists.unionByName(extract_staged_artists(staged_songs)).filter(
        F.isnotnull("artist_id")
    )


def merged_artists(records: DataFrame) -> DataFrame:
    """Return one row per artist id with its most frequent name, location and coordinates.

    Nulls, empty strings and invalid coordinates are ignored. Ties go to the smallest string, or
    to the highest latitude and then longitude. All three modes are computed together in two shuffles.
    """
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")

    def build_attribute_struct(
        attribute: str, text=null_string, latitude=null_double, longitude=null_double
    ) -> Column:
        return F.struct(
            F.lit(attribute).alias("topic"),
            text.alias("text"),
            latitude.alias("latitude"),
            longitude.alias("longitude"),
        )

    def get_most_frequent_text(attribute: str) -> Column:
        is_candidate = (F.col("topic") == attribute) & F.isnotnull("text")
        return F.min(F.when(is_candidate, F.struct(-F.col("votes"), "text")))[
            "text"
        ].alias(attribute)

    attribute_structs = F.array(
        build_attribute_struct("name", text=empty_to_null("name")),
        build_attribute_struct("location", text=empty_to_null("location")),
        build_attribute_struct(
            "position", latitude=F.col("latitude"), longitude=F.col("longitude")
        ),
    )
    value_counts = (
        records.select("artist_id", F.inline(attribute_structs))
        .groupBy("artist_id", "topic", "text", "latitude", "longitude")
        .agg(F.count("*").alias("votes"))
    )
    coordinates = F.max(
        F.when(has_valid_coordinates(), F.struct("votes", "latitude", "longitude"))
    )
    return value_counts.groupBy("artist_id").agg(
        get_most_frequent_text("name"),
        get_most_frequent_text("location"),
        coordinates["latitude"].alias("latitude"),
        coordinates["longitude"].alias("longitude"),
        F.sum(F.when(F.col("topic") == "name", F.col("votes"))).alias("records"),
    )


def resolve_artist_identities(records: DataFrame) -> DataFrame:
    """Group artist ids transitively connected by shared names, compared trimmed and ignoring case.

    Each id gets ``group_id``, the smallest id in its component, and ``group_size``. Ids that share a
    name are linked only to the smallest of them, so even a very common name adds one edge per id.
    """
    names = records.select("artist_id", normalize_case("name").alias("name")).distinct()
    min_id_by_name = (
        names.filter(F.col("name") != "")
        .groupBy("name")
        .agg(F.min("artist_id").alias("hub"))
    )
    edges = lookup_join(names, min_id_by_name, "name", "inner").select(
        "artist_id", "hub"
    )
    components = connected_components(edges).toDF("artist_id", "group_id")
    artist_groups = lookup_join(
        records.select("artist_id").distinct(), components, "artist_id"
    ).select("artist_id", F.coalesce("group_id", "artist_id").alias("group_id"))
    group_sizes = components.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    return lookup_join(artist_groups, group_sizes, "group_id").select(
        "artist_id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )
