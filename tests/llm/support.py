"""Helpers for small test corpora. All texts are synthetic, mostly numbered placeholder words."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal, frame

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """_copy _hashes _key _place _result _score _start class_id count fingerprint group
    hashes host label n_words node payload row score shard size slot start tile words""".split()


def generate_unique_text(seed: int, num_words: int) -> str:
    """Generate a text that shares no word 5-gram with the text for any other seed."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(num_words))


def edited(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    words = text.split()
    for pos in positions:
        words[pos] = f"{prefix}{pos}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple] | Mapping, num_partitions: int = 3
) -> DataFrame:
    rows = rows.items() if isinstance(rows, Mapping) else rows
    return frame(spark, "doc_id long, text string", rows).repartition(num_partitions)


def make_edge_case_rows() -> list[tuple]:
    """Return null, empty, blank and very long texts, duplicate rows, a duplicate id and null ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \n\t "),
        (4, "one"),
        (5, generate_unique_text(5, 150_000)),
        (6, "x" * 700_000),
        (7, generate_unique_text(7, 80)),
        (7, generate_unique_text(7, 80)),
        (8, generate_unique_text(8, 60)),
        (8, generate_unique_text(9, 60)),
        (None, generate_unique_text(10, 70)),
        (None, None),
        (-(1 << 63), "größer 大きい 🎵 ​ nul\0byte"),
        ((1 << 63) - 1, generate_unique_text(11, 30)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("mine") for name in [*CONFLICTING_COLUMN_NAMES, "a.b"]}
    )


def write_corpus(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables as Parquet. Omitted tables are empty and missing columns are null."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_corpus_rows(source: str, table: str) -> list[dict]:
    return pq.read_table(f"{source}/{table}.parquet").to_pylist()


def read_document_texts(source: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in read_corpus_rows(source, "documents")
    }


def assert_equals_sql(result: DataFrame, sql: str, source: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
        expected = connection.sql(sql)
        assert result.columns == list(expected.columns)
        assert_rows_equal(result, expected.fetchall())


def brute_force_connected_components(ids: Iterable[int], is_linked) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, with edges given by ``is_linked``."""
    components: dict[int, int] = {}
    for node in sorted(ids):
        to_merge = {
            components[other] for other in components if is_linked(node, other)
        } | {node}
        components = {
            key: min(to_merge) if root in to_merge else root
            for key, root in components.items()
        }
        components[node] = min(to_merge)
    return components


def compute_holdout_error_rates(
    scored: DataFrame, source: str, label_col: str
) -> tuple[float, float]:
    """Return the false positive and false negative rates on the held-out documents."""
    labels = {
        row["doc_id"]: row[label_col] for row in read_corpus_rows(source, "labels")
    }
    rows = [row for row in scored.where("held_out").collect() if row.doc_id in labels]
    errors_by_label = [
        [r.predicted != label for r in rows if labels[r.doc_id] == label]
        for label in (0, 1)
    ]
    return tuple(sum(errors) / len(errors) for errors in errors_by_label)
