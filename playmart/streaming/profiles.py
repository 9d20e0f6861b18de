"""Current user profiles, updated incrementally from an event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from playmart.plans.profiles import get_latest_profiles, get_profile_versions
from playmart.schemas import BIGINT, INT, USERS, Table, schema_of
from playmart.storage.warehouse import Warehouse
from playmart.streaming.batches import get_or_stage_changes, start_batch_loads

# The bucket count determines each user's partition, so it must not change once the table has data.
PROFILE_BUCKETS = 16

USER_PROFILES = Table(
    "user_profiles",
    StructType([*USERS.schema, *schema_of(last_ts=BIGINT, bucket=INT)]),
    partitioned_by=("bucket",),
)


def track_profiles(
    warehouse: Warehouse, events: DataFrame, *, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming profiles into ``user_profiles``, leaving one row per user after each batch.

    A late-arriving event never overwrites a newer profile. The table is hash-partitioned by user
    ID, and only the partitions containing a batch's users are rewritten.
    """
    bucket = F.pmod(F.hash("user_id"), F.lit(PROFILE_BUCKETS))

    def load_batch(batch: DataFrame, load: str) -> None:
        def merge_profiles() -> DataFrame:
            batch_buckets = batch.agg(F.collect_set(bucket)).first()[0]
            existing_df = warehouse.read(USER_PROFILES).filter(
                F.col("bucket").isin(batch_buckets)
            )
            profile_versions = get_profile_versions(batch).unionByName(
                existing_df.drop("bucket")
            )
            return get_latest_profiles(profile_versions).withColumn("bucket", bucket)

        merged_profiles = get_or_stage_changes(
            warehouse, USER_PROFILES, merge_profiles, load
        )
        warehouse.overwrite_partitions(USER_PROFILES, merged_profiles)

    profiles = events.select(*USERS.columns, "ts").dropna(subset=["user_id", "ts"])
    return start_batch_loads(warehouse, "profiles", profiles, load_batch, interval)
