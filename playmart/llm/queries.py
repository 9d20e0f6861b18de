"""Queries that run each corpus operator on a full table, with the signature ``(spark, source)``.

``source`` is a directory with the Parquet tables ``documents``, ``pages``, ``labels`` and
``benchmark``. For operators that produce texts, token ids or files, the query reports their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.bpe import encode_documents
from playmart.llm.corpus import is_held_out, null_to_empty, read_table
from playmart.llm.decontamination import contamination
from playmart.llm.extraction import extract_main_text
from playmart.llm.minhash import cluster_near_duplicates
from playmart.llm.quality import grade_documents
from playmart.llm.sharding import assign_shards
from playmart.llm.substrings import remove_repeated_passages
from playmart.llm.toxicity import fit_toxicity
from playmart.llm.warc import Archive
from playmart.storage.scratch import scratch_location

# Label column -> (number of folds, fold held out from training).
HOLDOUT_FOLDS = {"toxic": (3, 1), "quality": (5, 0)}
TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3


def load_training_labels(spark: SparkSession, source: str, label_col: str) -> DataFrame:
    """Load ``doc_id`` and ``label`` for the labelled documents outside the holdout fold."""
    labels = read_table(spark, source, "labels").filter(
        ~is_held_out(*HOLDOUT_FOLDS[label_col])
    )
    return labels.select("doc_id", F.col(label_col).alias("label"))


def _with_predictions(scored: DataFrame, label_col: str, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    held_out = is_held_out(*HOLDOUT_FOLDS[label_col]).alias("held_out")
    return scored.select("doc_id", held_out, "score", predicted)


def score_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for toxicity using a weakly supervised classifier."""
    docs = read_table(spark, source, "documents")
    model = fit_toxicity(docs, load_training_labels(spark, source, "toxic"))
    return _with_predictions(model.with_scores(docs), "toxic", TOXICITY_THRESHOLD)


def score_quality(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality using a ranker trained on good/bad document pairs."""
    docs = read_table(spark, source, "documents")
    labels = load_training_labels(spark, source, "quality")
    return _with_predictions(
        grade_documents(docs, labels, pass_mark=QUALITY_THRESHOLD),
        "quality",
        QUALITY_THRESHOLD,
    )


def extract_articles(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of every page."""
    texts = extract_main_text(read_table(spark, source, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def flag_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and report which one."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return contamination(docs, benchmark)


def group_near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and mark the smallest id as ``keep``."""
    clusters = cluster_near_duplicates(read_table(spark, source, "documents"))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def archive_pages(spark: SparkSession, source: str) -> DataFrame:
    """Write every page to a WARC archive and read each record back through the index."""
    archive = Archive(spark, scratch_location(spark, "archive"))
    archive.write(read_table(spark, source, "pages"))
    return archive.fetch(archive.index()).select(
        "page_id",
        F.coalesce(F.length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def shard_documents(spark: SparkSession, source: str) -> DataFrame:
    """Assign every document to one of 16 shards, balanced by byte size."""
    checksum = F.crc32(null_to_empty("text").cast("binary")).alias("text_crc32")
    docs = read_table(spark, source, "documents").select("doc_id", "text", checksum)
    return assign_shards(docs, shards=16).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def cut_repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Remove 50-word windows that appear in an earlier document and hash the remaining text."""
    docs = read_table(spark, source, "documents").select("doc_id", "text")
    normalized_text = F.regexp_replace(
        null_to_empty("text"), r"[\t-\r ]{2,}|[\t-\r]", " "
    )
    return remove_repeated_passages(docs, window=50).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def tokenize_documents(spark: SparkSession, source: str) -> DataFrame:
    """Encode every document with the 50k byte-level vocabulary, and decode it again."""
    encoded = encode_documents(read_table(spark, source, "documents"), round_trip=True)
    return with_token_digests(encoded).drop("token_ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Summarize a round trip with the token count and digests of the ids and decoded text."""
    decimal_ids = F.concat_ws(" ", F.col("token_ids").cast("array<string>"))
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(decimal_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )
