from __future__ import annotations

import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from playmart.llm import queries
from playmart.llm.sharding import assign_shards, write_shards
from tests.llm.support import (
    make_edge_case_rows,
    documents,
    read_document_texts,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_sorted_rows, settings


def assert_balanced_and_gapless(rows, num_shards: int) -> None:
    sizes, slots = Counter(), defaultdict(list)
    for row in rows:
        sizes[row.shard] += row.size
        slots[row.shard].append(row.slot)
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    mean_size = sizes.total() / num_shards
    max_row_size = max(row.size for row in rows)
    assert set(sizes) <= set(range(num_shards))
    assert all(
        abs(sizes[shard] - mean_size) <= max(0.002 * mean_size, max_row_size)
        for shard in range(num_shards)
    )


def make_documents_with_duplicates(spark, count: int):
    """Create `count` documents, a third of which have the same text."""
    text = F.when(F.col("id") % 3 == 0, "copy").otherwise(F.col("id").cast("string"))
    return spark.range(count).select(F.col("id").alias("doc_id"), text.alias("text"))


def test_sample_shards_are_balanced_and_colocate_duplicates(spark, large_sample):
    texts = read_document_texts(large_sample)
    rows = queries.shard_documents(spark, large_sample).collect()
    assert_balanced_and_gapless(rows, 16)
    expected = {
        doc_id: (len(t.encode()) + 1, zlib.crc32(t.encode()))
        for doc_id, t in texts.items()
    }
    assert {row.doc_id: (row.size, row.text_crc32) for row in rows} == expected
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )


def test_skewed_input_is_balanced_regardless_of_partitioning(spark):
    docs = make_documents_with_duplicates(spark, 30_000)
    sharded_df = assign_shards(docs, 16)
    assert_balanced_and_gapless(sharded_df.collect(), 16)
    with settings(spark, {"spark.sql.shuffle.partitions": 700}):
        assert collect_sorted_rows(
            assign_shards(docs.repartition(5), 16)
        ) == collect_sorted_rows(sharded_df)


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        assign_shards(make_documents_with_duplicates(spark, 1000))
    ).split("Initial Plan")[0]
    assert (
        plan.count("Exchange hashpartitioning") == 1 and "SinglePartition" not in plan
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_assigns_shard_to_every_edge_case_row(spark):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    for num_shards in (1, 40):
        sharded_df = assign_shards(docs, num_shards)
        rows = sharded_df.collect()
        assert sharded_df.columns == docs.columns and len(rows) == len(
            make_edge_case_rows()
        )
        assert_balanced_and_gapless(rows, num_shards)
        assert {row.size for row in rows if not row.text} == {1}
        assert {(row["_key"], row["start"]) for row in rows} == {("mine", "mine")}


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    docs = make_documents_with_duplicates(spark, 2000)
    output_dir = tmp_path / "shards"
    write_shards(docs, str(output_dir), 4)
    assert {path.name for path in output_dir.glob("shard=*")} == {
        f"shard={n}" for n in range(4)
    }
    expected = assign_shards(docs, 4)
    assert collect_sorted_rows(
        spark.read.parquet(str(output_dir)).select(expected.columns)
    ) == collect_sorted_rows(expected)
