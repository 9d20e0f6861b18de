"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the Parquet
tables ``documents``, ``labels`` and ``benchmark``. Each stage processes the full output of the
previous one, and all but the last preserve the input columns. Empty input produces empty output,
null text is treated as an empty string, and text is never truncated.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.bpe import encode_documents
from playmart.llm.corpus import read_table
from playmart.llm.decontamination import drop_contaminated
from playmart.llm.minhash import drop_near_duplicates
from playmart.llm.queries import (
    TOXICITY_THRESHOLD,
    load_training_labels,
    with_token_digests,
)
from playmart.llm.substrings import without_repeated_passages
from playmart.llm.toxicity import fit_toxicity
from playmart.session import build_session
from playmart.storage.scratch import materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Duplicate rows and null ids do not affect the filtering."""
    model = fit_toxicity(docs, load_training_labels(spark, sf_dir, "toxic"))
    return model.drop_toxic(docs, TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, and drop null ids."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word windows that also occur in a document with a smaller id.

    Recomputes ``n_chars``. Documents that lose all their words or have a null id are dropped.
    """
    deduped_df = without_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or have a null id."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and of the decoded text."""
    return with_token_digests(encode_documents(docs, round_trip=True))


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "folder", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token ids, as Parquet")
    options = parser.parse_args(argv)
    run(build_session(), options.folder).write.parquet(options.output)


if __name__ == "__main__":
    main()
