"""Benchmark contamination detection, using only DataFrame functions.

Benchmark items are bucketed into size classes. For each class, a window close to the item size
slides over every document, and a 64-bit SimHash is computed from each window's words. Item windows,
at every offset, are indexed by the four 16-bit blocks of their fingerprints (Norouzi, Punjani and
Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012). Two fingerprints within the
Hamming radius differ by at most a quarter of it in some block, and the index contains all such
bit-flip variants of each block, so no pair is missed. Each candidate document is then compared with
the items exactly and in full, so an item matches however far apart its parts are.

Verbatim copies are always detected. Edits can push all windows of a long item beyond the radius, so
it is also indexed by shorter windows: a document that contains any 13 consecutive words of the item
is always a candidate. Only candidate documents are shingled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.corpus import (
    drop_null_ids,
    materialize_with_broadcast_hint,
    exclude_ids,
)
from playmart.operators.joins import lookup_join, union_by_name
from playmart.storage.scratch import materialize

BLOCKS, BLOCK_BITS = 4, 16
SHORT_WORD_BYTES = 3


class SizeClass(NamedTuple):
    """Sliding window settings for items with at least ``fewest_words`` words.

    Such items always contain a full window, regardless of stride alignment.
    """

    fewest_words: int
    window: int
    stride: int


# Window sizes are odd to avoid ties in the SimHash majority vote.
SIZE_CLASSES = (
    SizeClass(1, 1, 1),
    SizeClass(4, 3, 1),
    SizeClass(6, 5, 1),
    SizeClass(13, 11, 2),
    SizeClass(24, 19, 3),
    SizeClass(48, 37, 6),
)

# Longer items are also indexed in this size class, by exact blocks only (no bit flips).
PIECE_SIZE_CLASS = SIZE_CLASSES[3]


@dataclass(frozen=True)
class MatchConfig:
    """Settings that determine when a document matches a benchmark item.

    Similarity is weighted containment: the weight of the item's shingles found in the document,
    divided by the weight of all its shingles. A shingle's weight is its count in the item,
    discounted by the number of items that contain it, so shared templates contribute little. The
    index is broadcast in shards of about ``index_rows`` rows, each requiring one document scan.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 7
    index_rows: int = 2_000_000

    @property
    def block_changes(self) -> list[int]:
        """All bit-flip masks that the index must cover for one block."""
        bits = [1 << bit for bit in range(BLOCK_BITS)]
        flip_counts = range(self.radius // BLOCKS + 1)
        return [
            sum(flipped)
            for num_flips in flip_counts
            for flipped in combinations(bits, num_flips)
        ]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return each matching ``doc_id`` and ``item_id`` pair with its ``similarity``.

    Words are runs of letters, marks and digits; case, punctuation and whitespace are ignored.
    Items and documents without words never match, and an item shorter than a shingle forms a single
    shingle. Rows with a null ``doc_id`` are dropped, but items with a null id are still matched.
    Rows that share an id are searched separately and their results are aggregated.
    """
    words = _hash_words(F.col("text"))
    hashed_items = benchmark.select("item_id", words.alias("words")).filter(
        F.size("words") > 0
    )
    hashed_items = materialize(hashed_items.withColumn("item", F.xxhash64("words")))
    items = hashed_items.select("item", "words").distinct()
    bucketed_items = _assign_size_classes(items, config)
    entry_count = (
        (F.size("words") - F.col("window") + 1).cast("long") * F.col("changes") * BLOCKS
    )
    entries_by_window = (
        bucketed_items.groupBy("window").agg(F.sum(entry_count)).collect()
    )
    total_entries = sum(dict(entries_by_window).values())
    active_classes = [
        c for c in SIZE_CLASSES if c.window in dict(entries_by_window)
    ] or SIZE_CLASSES[-1:]

    fingerprints = materialize(
        _fingerprint_items(bucketed_items, active_classes[-1].window)
    )
    windows = _fingerprint_documents(
        drop_null_ids(docs).select("doc_id", words.alias("words")), active_classes
    )
    num_shards = total_entries // config.index_rows + 1
    shard = F.pmod(F.xxhash64("item", "offset"), F.lit(num_shards))
    candidate_ids = union_by_name(
        materialize(
            _find_candidate_docs(
                windows, fingerprints.filter(shard == shard_id), config
            )
        )
        for shard_id in range(num_shards)
    )
    candidate_docs = docs.select("doc_id", "text").join(
        materialize_with_broadcast_hint(candidate_ids.distinct()), "doc_id", "left_semi"
    )
    scored = _compute_similarities(
        candidate_docs, materialize(_weight_shingles(items, config))
    )
    best_scores = scored.groupBy("doc_id", "item").agg(
        F.max("similarity").alias("similarity")
    )
    return (
        lookup_join(
            best_scores,
            hashed_items.select("item", "item_id").distinct(),
            "item",
            "inner",
        )
        .filter(F.col("similarity") >= config.threshold)
        .groupBy("doc_id", "item_id")
        .agg(F.max("similarity").alias("similarity"))
    )


def contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag and the match count ``n_items`` for every ``doc_id``.

    Matches come from ``find_benchmark_matches``. ``item_id`` and ``similarity`` refer to the most
    similar item, with ties broken by the smallest id.
    """
    match_summary = (
        find_benchmark_matches(docs, benchmark, config)
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("n_items"),
            F.min_by("item_id", F.struct(-F.col("similarity"), "item_id")).alias(
                "item_id"
            ),
            F.max("similarity").alias("similarity"),
        )
    )
    return (
        drop_null_ids(docs)
        .select("doc_id")
        .distinct()
        .join(match_summary, "doc_id", "left")
        .select(
            "doc_id",
            F.isnotnull("n_items").alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "item_id",
            "similarity",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop rows with a null id and documents matched by ``find_benchmark_matches``."""
    return exclude_ids(
        drop_null_ids(docs), find_benchmark_matches(docs, benchmark, config)
    )


def _hash_words(text: Column) -> Column:
    """Hash each word, setting the low bit for short words. Uppercased, ``ß`` equals ``ss``."""

    def hash_word(word: Column) -> Column:
        is_short = F.octet_length(word) <= SHORT_WORD_BYTES
        return F.shiftleft(F.xxhash64(word), 1).bitwiseOR(is_short.cast("long"))

    words = F.regexp_extract_all(
        F.upper(F.coalesce(text, F.lit(""))), F.lit(r"[\pL\pM\pN]+"), 0
    )
    return F.transform(words, hash_word)


def _with_votes(texts: DataFrame) -> DataFrame:
    """Add ``votes``, one SimHash feature hash per word. Short words are hashed with the next word.

    Otherwise a few very common words would give unrelated windows similar fingerprints.
    """

    def hash_feature(word: Column, index: Column) -> Column:
        return F.xxhash64(
            word, F.when(word.bitwiseAND(1) == 1, F.get("words", index + 1))
        )

    return texts.withColumn("votes", F.transform("words", hash_feature))


def _size_class_struct(size_class: SizeClass) -> Column:
    values = {"size_class": SIZE_CLASSES.index(size_class), **size_class._asdict()}
    del values["fewest_words"]
    return F.struct(*(F.lit(value).alias(name) for name, value in values.items()))


def _assign_size_classes(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item and assigned size class, with ``changes``, the masks per block."""
    eligible_classes = (
        F.when(F.size("words") >= c.fewest_words, _size_class_struct(c))
        for c in SIZE_CLASSES
    )
    primary_class = F.greatest(*eligible_classes).withField(
        "changes", F.lit(len(config.block_changes))
    )
    piece_class = _size_class_struct(PIECE_SIZE_CLASS).withField("changes", F.lit(1))
    size_classes = F.when(
        primary_class["window"] > PIECE_SIZE_CLASS.window,
        F.array(primary_class, piece_class),
    ).otherwise(F.array(primary_class))
    return items.select("*", F.inline(size_classes))


def _fingerprint_items(items: DataFrame, max_window: int) -> DataFrame:
    starts = F.sequence(F.lit(0), F.size("words") - F.col("window"))
    windows = _with_votes(items).withColumn("start", F.explode(starts))
    return with_fingerprint(windows, max_window).select(
        "item",
        "size_class",
        "changes",
        F.col("start").alias("offset"),
        "fingerprint",
    )


def _fingerprint_documents(docs: DataFrame, size_classes: list[SizeClass]) -> DataFrame:
    """Fingerprint every window of every size class. Generated code avoids copying ``words``."""
    class_structs = F.array(*map(_size_class_struct, size_classes))
    last_start = F.size("words") - F.col("window")
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start, "stride"))
    windows = (
        _with_votes(docs)
        .select("*", F.inline(class_structs))
        .withColumn("start", F.explode(starts))
    )
    return with_fingerprint(windows, size_classes[-1].window)


def with_fingerprint(windows: DataFrame, max_window: int) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of ``window`` hashes in ``votes`` from ``start``.

    All 64 bit positions are counted in parallel using bit-sliced counters, with one long per binary
    digit. Each carry-save adder layer reduces three digits of equal weight to a sum of that weight
    and a carry of twice that weight. Shorter windows are padded with votes that cancel out.
    """
    passthrough_cols = windows.drop("window", "stride", "votes").columns
    votes = F.when(F.col("window") == 1, F.col("words")).otherwise(F.col("votes"))
    df = windows.withColumn(
        "voters", F.slice(votes, F.col("start") + 1, F.col("window"))
    )
    layer = [[f"coalesce(get(voters, {i}), {-(i % 2)}L)" for i in range(max_window)]]
    for depth in count():
        digits = [
            [f"d{power}_{i}" for i in range(len(operands))]
            for power, operands in enumerate(layer)
        ]
        aliased_exprs = zip(sum(layer, []), sum(digits, []))
        df = df.selectExpr(
            *passthrough_cols, *(f"{expr} AS {name}" for expr, name in aliased_exprs)
        )
        if all(len(operands) == 1 for operands in digits):
            break
        if depth == 1:
            df = _split_codegen_method(df)
        layer = list(_build_adder_layer(digits))

    majority = max_window // 2 + 1
    majority_expr = reduce(
        lambda acc, power: f"(d{power}_0 {'&' if majority >> power & 1 else '|'} {acc})",
        range(len(digits)),
        "-1L",
    )
    return df.selectExpr(*passthrough_cols, f"{majority_expr} AS fingerprint")


def _split_codegen_method(df: DataFrame) -> DataFrame:
    """Insert a no-op generator so that Spark's generated code starts a new method.

    The JVM does not JIT-compile methods over 8,000 bytes, and a single method containing all the
    adders would just exceed that limit.
    """
    return df.withColumn("once", F.explode(F.array(F.lit(0)))).drop("once")


def _build_adder_layer(digits: list[list[str]]) -> Iterator[list[str]]:
    """Build one carry-save adder layer over digits grouped by weight, least significant first."""
    carry_in: list[str] = []
    for operands in digits:
        triples = list(zip(operands[::3], operands[1::3], operands[2::3]))
        sums = [f"{a} ^ {b} ^ {c}" for a, b, c in triples] + operands[
            3 * len(triples) :
        ]
        carry_out = [f"({a} & {b}) | ({c} & ({a} | {b}))" for a, b, c in triples]
        if len(operands) == 2 and not carry_in:
            sums = [" ^ ".join(operands)]
            carry_out = [" & ".join(operands)]
        yield sums + carry_in
        carry_in = carry_out
    if carry_in:
        yield carry_in


def _block_keys(flip_mask: Column) -> Column:
    """Build one join key per block from the size class, block index and bits XOR ``flip_mask``.

    The keys are kept dense, which lets Spark look them up in a plain array.
    """
    keys = []
    for block in range(BLOCKS):
        bits = F.shiftright("fingerprint", block * BLOCK_BITS).bitwiseAND(
            (1 << BLOCK_BITS) - 1
        )
        key_prefix = F.shiftleft(F.col("size_class") * BLOCKS + block, BLOCK_BITS)
        keys.append(bits.bitwiseXOR(flip_mask).bitwiseOR(key_prefix))
    return F.stack(F.lit(BLOCKS), *keys).alias("key")


def _find_candidate_docs(
    windows: DataFrame, item_fingerprints: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return each ``doc_id`` that has a window within the Hamming radius of an item window."""
    flip_masks = F.slice(F.lit(config.block_changes), 1, F.col("changes"))
    index = item_fingerprints.withColumn("change", F.explode(flip_masks)).select(
        _block_keys(F.col("change")), F.col("fingerprint").alias("item_fingerprint")
    )
    hamming_distance = F.bit_count(
        F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint"))
    )
    return (
        windows.select("*", _block_keys(F.lit(0)))
        .join(F.broadcast(index), "key")
        .filter(hamming_distance <= config.radius)
        .select("doc_id")
        .distinct()
    )


def _shingles(size: Column) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - size + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.xxhash64(F.slice("words", start, size)))


def _weight_shingles(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's distinct shingles, with integer weights and their exact ``total``."""
    items_with_size = items.withColumn(
        "size", F.least(F.size("words"), F.lit(config.shingle_words))
    )
    shingle_counts = (
        items_with_size.select(
            "item", "size", F.explode(_shingles(F.col("size"))).alias("shingle")
        )
        .groupBy("item", "size", "shingle")
        .count()
    )
    idf_weight = F.ceil(
        1000 / (1 + F.log2(F.count("*").over(Window.partitionBy("shingle"))))
    )
    weighted_shingles = shingle_counts.select(
        "item", "size", "shingle", (F.col("count") * idf_weight).alias("weight")
    )
    return weighted_shingles.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("item"))
    )


def _compute_similarities(docs: DataFrame, weighted_shingles: DataFrame) -> DataFrame:
    """Compute the weighted containment of each item in each text.

    Different texts that share an id are scored separately.
    """
    sizes = [
        row["size"] for row in weighted_shingles.select("size").distinct().collect()
    ]
    texts = docs.select(
        "doc_id",
        F.xxhash64("text").alias("digest"),
        _hash_words(F.col("text")).alias("words"),
    )
    texts_with_size = texts.withColumn(
        "size", F.explode(F.lit(sizes).cast("array<int>"))
    )
    shingle = F.explode(_shingles(F.col("size"))).alias("shingle")
    shingles = texts_with_size.select("doc_id", "digest", shingle)
    matched_shingles = lookup_join(
        shingles, weighted_shingles, "shingle", "inner"
    ).distinct()
    similarity = (F.sum("weight") / F.max("total")).alias("similarity")
    return matched_shingles.groupBy("doc_id", "digest", "item").agg(similarity)
