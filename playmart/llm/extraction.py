"""Extract the main text of web pages, using suffix arrays to detect each site's template.

Pages are parsed into blocks map-side, so raw HTML is never shuffled. Each host's pages are then
partitioned into groups of bounded size. A group's token streams are concatenated, and adjacent
entries in their suffix array give the number of distinct pages containing each token n-gram. A
large host is salted across many groups, whose counts are summed by 64-bit n-gram hash, so every
page is evaluated against its entire host. Blocks covered by repeated n-grams are boilerplate.

Most n-grams occur once, and their hashes would be larger than the text itself. Groups therefore
first compare the hash slots their n-grams occupy, at under two bytes per n-gram, and aggregate only
the n-grams in slots shared with another group. Identical n-grams map to the same slot, so no count
is lost. Blocks are compressed before they are shuffled.

Frequency alone would keep ads that vary between pages and remove articles that were published
twice. Elements that the markup identifies as boilerplate are therefore dropped first, and within a
page's article, only blocks that appear on nearly all pages are removed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.batches import (
    Batches,
    sizes_to_bounds,
    flatten_lists,
    map_batches,
    find_run_bounds,
    iter_slices,
    rebatch_by_key,
)
from playmart.llm.corpus import materialize_with_broadcast_hint, null_to_empty
from playmart.llm.html_blocks import Block, parse_blocks
from playmart.llm.words import GOLDEN_GAMMA, WordBatch, mix64, sanitize_texts
from playmart.operators.joins import repartition_for_fanout
from playmart.storage.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?/*(?:[^/?#@]*@)?([^/?#:]*)"
_BLOCK_FIELD_TYPES = [
    pa.string(),
    pa.int64(),
    pa.int32(),
    pa.bool_(),
    pa.bool_(),
    pa.bool_(),
]
_BLOCKS_TYPE = pa.list_(pa.struct(zip(Block._fields, _BLOCK_FIELD_TYPES)))
_COUNTS_SCHEMA = "group long, runs array<long>, pages array<long>"

# A host's n-grams are hash-partitioned for aggregation, about this many groups' worth per partition.
_GROUPS_PER_PARTITION = 16
_MIN_PARTITIONS = 16

# At most one in this many n-grams has a slot collision, which only costs shuffling its hash.
_SLOTS_PER_TOKEN = 64
_GROUPS_PER_SLOT_PARTITION = 64


@dataclass(frozen=True)
class BoilerplateConfig:
    """Thresholds for boilerplate detection.

    An n-gram has ``run_tokens`` tokens, counting words and block start and end markers. A block's
    support is the largest k for which n-grams found on at least k pages cover ``covered_share`` of
    it. Outside the article, a support of two is enough to remove a block. Inside, the support must
    reach both ``template_share`` of the host's pages and ``template_pages``. ``group_pages`` is the
    approximate maximum group size; it bounds suffix array memory and never affects the output.
    """

    run_tokens: int = 6
    covered_share: float = 0.8
    template_share: float = 0.8
    template_pages: int = 4
    group_pages: int = 64


class NgramCounts(NamedTuple):
    """Distinct n-gram hashes (``runs``) and the number of ``pages`` containing each."""

    runs: np.ndarray = np.empty(0, np.int64)
    pages: np.ndarray = np.empty(0, np.int64)


def extract_main_text(
    pages: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and article ``text``, with one block per line.

    HTML that is null, empty or has no visible text yields an empty string. URLs without a host are
    treated as a single host. Pages with identical blocks are counted once, so duplicate rows do not
    turn each other into boilerplate. All rows are returned, including duplicates and rows with a
    null id. If two containers tie as the article, the first one is used.
    """

    def extract(group: pa.Table, host_counts: pa.Table) -> pa.Table:
        rows = _unpack_blocks(pa.concat_batches(group.to_batches()))
        columns = (
            flatten_lists(host_counts[name].combine_chunks())[0]
            for name in NgramCounts._fields
        )
        texts = pa.array(
            extract_group_texts(rows, NgramCounts(*columns), config), pa.string()
        )
        return pa.table({"page_id": rows["page_id"], "url": rows["url"], "text": texts})

    grouped = _partition_pages(_parse_pages(pages), config.group_pages)
    shared_slots = _find_shared_slots(_collect_group_slots(grouped, config.run_tokens))
    host_counts = _aggregate_host_counts(
        _count_group_ngrams(grouped, shared_slots, config.run_tokens)
    )
    cogrouped = grouped.groupBy("group").cogroup(
        repartition_for_fanout(host_counts, "group").groupBy("group")
    )
    return cogrouped.applyInArrow(extract, "page_id long, url string, text string")


def _parse_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into compressed ``blocks``, adding a token count and host, content and row hashes."""

    def parse(batches: Batches) -> Iterator[Sequence]:
        compress = zstandard.ZstdCompressor().compress
        for batch in batches:
            for span in iter_slices(batch["html"]):
                page_blocks = [
                    parse_blocks(page)
                    for page in sanitize_texts(batch["html"][span]).to_pylist()
                ]
                compressed = [
                    compress(json.dumps(page, ensure_ascii=False).encode())
                    for page in page_blocks
                ]
                token_counts = [
                    sum(block.text.count(" ") + 3 for block in page)
                    for page in page_blocks
                ]
                yield batch["page_id"][span], batch["url"][
                    span
                ], compressed, token_counts, [*map(_hash_blocks, page_blocks)]

    schema = "page_id long, url string, blocks binary, tokens long, digest binary"
    parsed = map_batches(pages.select("page_id", "url", "html"), parse, schema)
    host_hash = F.xxhash64(
        F.regexp_extract(F.lower(null_to_empty("url")), _HOST_PATTERN, 1)
    )
    content_hash = F.xxhash64(host_hash, "digest")
    parsed = parsed.withColumns({"host": host_hash, "content": content_hash})
    return parsed.withColumn("row", F.xxhash64("content", "page_id", "url"))


def _hash_blocks(blocks: Sequence[Block]) -> bytes:
    return xxhash.xxh3_128_digest(
        "\n".join(f"{b.path} {b.text}" for b in blocks).encode()
    )


def _unpack_blocks(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Decompress and deserialize the ``blocks`` column."""
    pages = map(zstandard.ZstdDecompressor().decompress, rows["blocks"].to_pylist())
    blocks = pa.array([[*map(tuple, json.loads(page))] for page in pages], _BLOCKS_TYPE)
    return rows.drop_columns("blocks").append_column("blocks", blocks)


def _partition_pages(parsed: DataFrame, pages_per_group: int) -> DataFrame:
    """Partition pages by ``group``, flagging one ``row`` per host and content as ``is_counted``.

    Pages whose host spans multiple groups also get the host's ``groups``, ``distinct_pages`` and
    ``slots`` counts. These statistics and the duplicates are computed in a separate pass, which
    avoids materializing a copy of the text.
    """
    content_counts = parsed.groupBy("host", "content", "tokens").agg(
        F.count("*").alias("copies"), F.min("row").alias("first_row")
    )
    content_counts = materialize(content_counts)
    duplicates = content_counts.filter("copies > 1").select(
        "host", "content", "first_row"
    )
    host_stats = content_counts.groupBy("host").agg(
        F.ceil(F.sum("copies") / pages_per_group).alias("groups"),
        F.count_if(F.col("tokens") > 0).alias("distinct_pages"),
        (F.sum("tokens") * _SLOTS_PER_TOKEN).alias("slots"),
    )
    joined = parsed.join(
        materialize_with_broadcast_hint(duplicates), ["host", "content"], "left"
    )
    joined = joined.join(
        materialize_with_broadcast_hint(host_stats.filter("groups > 1")), "host", "left"
    )
    group = F.xxhash64("host", F.pmod("row", "groups")).alias("group")
    is_counted = (F.coalesce("first_row", "row") == F.col("row")).alias("is_counted")
    output_columns = (
        "host",
        "groups",
        "distinct_pages",
        "slots",
        "content",
        "page_id",
        "url",
        "blocks",
    )
    return repartition_for_fanout(
        joined.select(group, is_counted, *output_columns), "group"
    )


def _collect_group_slots(grouped: DataFrame, ngram_size: int) -> DataFrame:
    """Return each group's occupied slots, delta-encoded per ``part``, for multi-group hosts."""

    def collect_slots(batches: Batches) -> Iterator[Sequence]:
        for batch, bounds in rebatch_by_key(batches, "group"):
            for start, stop in zip(bounds, bounds[1:]):
                if batch["slots"][start].as_py():
                    yield from partition_slots(_unpack_blocks(batch[start:stop]))

    def partition_slots(rows: pa.RecordBatch) -> Iterator[Sequence]:
        if not len(rows["blocks"].flatten()):
            return
        host, group, num_groups = (
            rows[name][0].as_py() for name in ("host", "group", "groups")
        )
        stream = _TokenStream.of(rows)
        num_slots = rows["slots"][0].as_py()
        page_ends = np.repeat(stream.page_edges[1:], np.diff(stream.page_edges))
        starts = np.flatnonzero(np.arange(len(page_ends)) + ngram_size <= page_ends)
        if not len(starts):
            return
        slots = np.sort(
            _assign_ngram_slots(stream.tokens, ngram_size, num_slots)[starts]
        )
        slots = slots[find_run_bounds(slots)[:-1]]
        partition_ids = slots // (
            num_slots // max(num_groups // _GROUPS_PER_SLOT_PARTITION, _MIN_PARTITIONS)
            + 1
        )
        offsets = find_run_bounds(partition_ids)[:-1]
        encoded = _delta_encode(np.split(slots, offsets[1:]))
        yield np.full(len(offsets), host), partition_ids[offsets], np.full(
            len(offsets), group
        ), encoded

    schema = "host long, part long, group long, taken binary"
    group_slots = map_batches(
        grouped.sortWithinPartitions("group"), collect_slots, schema
    )
    return group_slots.withColumn("part", F.xxhash64("host", "part")).drop("host")


def _assign_ngram_slots(
    tokens: np.ndarray, ngram_size: int, num_slots: int
) -> np.ndarray:
    """Assign each n-gram a slot by its minimizer, the smaller hash of its two (n-1)-grams.

    Overlapping n-grams often share a minimizer, so a third fewer slots are occupied.
    """
    subgram_hashes = _hash_ngrams(
        tokens, np.arange(len(tokens) - ngram_size + 2), ngram_size - 1
    )
    return np.minimum(subgram_hashes[:-1], subgram_hashes[1:]) % num_slots


def _find_shared_slots(group_slots: DataFrame) -> DataFrame:
    """Return the slots that each group shares with at least one other group."""

    def filter_shared(batches: Batches) -> Iterator[Sequence]:
        for batch, bounds in rebatch_by_key(batches, "part"):
            for start, stop in zip(bounds, bounds[1:]):
                slots, row_indices = _delta_decode(batch["taken"][start:stop])
                order = np.argsort(slots)
                groups_per_slot = np.diff(find_run_bounds(slots[order]))
                is_shared = np.empty(len(slots), bool)
                is_shared[order] = np.repeat(groups_per_slot > 1, groups_per_slot)
                slots = slots[is_shared]
                row_indices = row_indices[is_shared]
                if len(slots):
                    offsets = find_run_bounds(row_indices)[:-1]
                    groups = batch["group"].take(start + row_indices[offsets])
                    yield groups, _delta_encode(np.split(slots, offsets[1:]))

    partitioned = repartition_for_fanout(group_slots, "part").sortWithinPartitions(
        "part"
    )
    return map_batches(partitioned, filter_shared, "group long, taken binary")


def _delta_encode(arrays: Sequence[np.ndarray]) -> list[bytes]:
    """Delta-encode, byte-shuffle and compress each array of ascending integers."""
    compress = zstandard.ZstdCompressor(level=1).compress
    deltas = (np.diff(values, prepend=0).astype("<i8") for values in arrays)
    return [
        compress(delta.view(np.uint8).reshape(-1, 8).T.tobytes()) for delta in deltas
    ]


def _delta_decode(encoded: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode one or more arrays, returning their concatenated values and each value's array index."""
    buffers = map(zstandard.ZstdDecompressor().decompress, encoded.to_pylist())
    deltas = (
        np.frombuffer(buffer, np.uint8).reshape(8, -1).T.copy().view("<i8")
        for buffer in buffers
    )
    arrays = [delta.cumsum() for delta in deltas]
    return np.concatenate(arrays), np.repeat(
        np.arange(len(arrays)), [*map(len, arrays)]
    )


def _count_group_ngrams(
    grouped: DataFrame, shared_slots: DataFrame, ngram_size: int
) -> DataFrame:
    """Count each group's n-grams in ``shared_slots``, including singletons, in lists per ``part``."""

    def count(pages: pa.Table, slots: pa.Table) -> pa.Table:
        host, group, num_groups = (
            pages[name][0].as_py() for name in ("host", "group", "groups")
        )
        counts = NgramCounts()
        if len(slots):
            stream = _TokenStream.of(
                _unpack_blocks(pa.concat_batches(pages.to_batches()))
            )
            starts, ngram_ids, counts = _count_ngrams(
                stream.tokens, stream.page_edges, stream.pages, ngram_size
            )
            ngram_slots = pa.array(
                _assign_ngram_slots(
                    stream.tokens, ngram_size, pages["slots"][0].as_py()
                )
            )
            in_shared_slot = pc.is_in(
                ngram_slots, pa.array(_delta_decode(slots["taken"])[0])
            ).to_numpy(False)
            is_shared = np.zeros(len(counts.runs), bool)
            is_shared[ngram_ids] = in_shared_slot[starts]
            counts = NgramCounts(*(column[is_shared] for column in counts))
        partition_ids = counts.runs % max(
            (num_groups or 1) // _GROUPS_PER_PARTITION, _MIN_PARTITIONS
        )
        partition_ids, *lists = _collect_by_key(partition_ids, *counts)
        columns = [
            np.full(len(partition_ids), host),
            partition_ids,
            np.full(len(partition_ids), group),
            *lists,
        ]
        return pa.table(columns, names=["host", "part", "group", *NgramCounts._fields])

    cogrouped = grouped.groupBy("group").cogroup(
        repartition_for_fanout(shared_slots, "group").groupBy("group")
    )
    group_counts = cogrouped.applyInArrow(
        count, f"host long, part long, {_COUNTS_SCHEMA}"
    )
    return group_counts.withColumn("part", F.xxhash64("host", "part")).drop("host")


def _aggregate_host_counts(counts: DataFrame) -> DataFrame:
    """Return host-wide counts of each group's repeated n-grams, where they exceed its local counts."""

    def sum_counts(batches: Batches) -> Iterator[Sequence]:
        for batch, bounds in rebatch_by_key(batches, "part"):
            for start, stop in zip(bounds, bounds[1:]):
                rows = batch[start:stop]
                (hashes, row_indices), (page_counts, _) = flatten_lists(
                    rows["runs"]
                ), flatten_lists(rows["pages"])
                _, ngram_ids = np.unique(hashes, return_inverse=True)
                totals = np.bincount(ngram_ids, page_counts).astype(np.int64)[ngram_ids]
                exceeds_local = totals > np.maximum(page_counts, 1)
                if exceeds_local.any():
                    groups = rows["group"].to_numpy()[row_indices[exceeds_local]]
                    yield _collect_by_key(
                        groups, hashes[exceeds_local], totals[exceeds_local]
                    )

    return map_batches(
        repartition_for_fanout(counts, "part").sortWithinPartitions("part"),
        sum_counts,
        _COUNTS_SCHEMA,
    )


def _collect_by_key(keys: np.ndarray, *columns: np.ndarray) -> Sequence:
    """Return the distinct keys and each column as one list per key, to reduce shuffle cost."""
    order = np.argsort(keys)
    bounds = find_run_bounds(keys[order]).astype(np.int32)
    lists = (pa.ListArray.from_arrays(bounds, column[order]) for column in columns)
    return keys[order[bounds[:-1]]], *lists


def extract_group_texts(
    rows: pa.RecordBatch, host_counts: NgramCounts, config: BoilerplateConfig
) -> list[str]:
    """Extract the text of each page in a group, using ``host_counts`` for cross-group n-grams."""
    pages = rows["blocks"]
    blocks = pages.flatten()
    bounds = sizes_to_bounds(pages.value_lengths().to_numpy())
    if not len(blocks):
        return [""] * len(pages)
    texts, _, *fields = blocks.flatten()
    container, in_article, is_heading, is_links = (
        field.to_numpy(False) for field in fields
    )
    stream, texts = _TokenStream.of(rows), texts.to_numpy(zero_copy_only=False)
    words = stream.words
    support = _compute_block_support(stream, host_counts, config)
    distinct_pages = rows["distinct_pages"][0].as_py() or len(set(stream.pages) - {-1})
    is_sitewide = support >= max(2, config.template_share * distinct_pages)
    is_template = is_sitewide & (support >= config.template_pages)
    # Down-weight site-wide blocks: even below template_pages, they are unlikely to be the article.
    content_scores = np.where(is_template | is_links, 0, words.counts) * np.where(
        is_sitewide, 0.01, 1
    )

    def build_content_mask(page: slice) -> np.ndarray:
        if in_article[page].any():
            is_content = in_article[page] & ~is_template[page]
            # An article that is mostly template is one that the site has republished many times.
            is_duplicate = (
                2 * words.counts[page] @ is_content
                < words.counts[page] @ in_article[page]
            )
            return (
                in_article[page]
                if is_duplicate and not content_scores[page] @ is_content
                else is_content
            )
        in_main_container = (
            container[page]
            == np.bincount(container[page], content_scores[page], 1).argmax()
        )
        is_unique_or_heading = (support[page] < 2) | is_heading[page]
        return (
            ~is_template[page]
            & ~is_links[page]
            & (in_main_container | is_unique_or_heading)
        )

    return [
        "\n".join(texts[a:b][build_content_mask(slice(a, b))])
        for a, b in zip(bounds, bounds[1:])
    ]


class _TokenStream(NamedTuple):
    """A group's concatenated tokens. ``pages`` holds page ids, or -1 for duplicate or empty pages."""

    words: WordBatch
    word_places: np.ndarray
    tokens: np.ndarray
    page_edges: np.ndarray
    pages: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> _TokenStream:
        texts, paths, *_ = rows["blocks"].flatten().flatten()
        words = WordBatch.of(texts)
        block_counts = rows["blocks"].value_lengths().to_numpy()
        block_bounds = sizes_to_bounds(words.counts + 2)
        word_positions = np.arange(len(words.starts)) + 2 * words.owners + 1
        tokens = np.zeros(block_bounds[-1], np.uint64)
        tokens[block_bounds[:-1]] = mix64(paths.to_numpy().astype(np.uint64) + 1)
        tokens[word_positions] = words.hashes
        is_counted = rows["is_counted"].to_numpy(False) & (block_counts > 0)
        _, content_ids = np.unique(rows["content"].to_numpy(), return_inverse=True)
        page_ids = np.where(is_counted, content_ids, -1)
        return cls(
            words,
            word_positions,
            tokens,
            block_bounds[sizes_to_bounds(block_counts)],
            page_ids,
        )


def _compute_block_support(
    stream: _TokenStream, host_counts: NgramCounts, config: BoilerplateConfig
) -> np.ndarray:
    """Return the number of distinct pages on the host that contain each block."""
    words, word_positions, tokens, page_bounds, page_ids = stream
    token_support = compute_token_support(
        tokens, page_bounds, page_ids, config.run_tokens, host_counts
    )
    radix = token_support.max() + 1
    sorted_support = (
        np.sort(words.owners * radix + token_support[word_positions]) % radix
    )
    quantile_offsets = (words.counts * (1 - config.covered_share) + 1e-9).astype(
        np.int64
    )
    return sorted_support[words.bounds[:-1] + quantile_offsets]


def _count_ngrams(
    tokens: np.ndarray, page_bounds: np.ndarray, page_ids: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, NgramCounts]:
    """Return each occurrence's start position and n-gram id, and page counts per distinct n-gram."""
    page_sizes = np.diff(page_bounds)
    suffixes, ranks = build_suffix_array(tokens, ngram_size)
    suffixes = suffixes[
        suffixes + ngram_size <= np.repeat(page_bounds[1:], page_sizes)[suffixes]
    ]
    # Suffixes that start with the same n-gram are adjacent and have the same rank.
    bounds = find_run_bounds(ranks[suffixes])
    starts = suffixes[bounds[:-1]]
    suffix_pages = np.repeat(page_ids, page_sizes)[suffixes]
    ngram_ids = np.repeat(np.arange(len(starts)), np.diff(bounds))
    pair_keys = np.sort((ngram_ids * len(page_ids) + suffix_pages)[suffix_pages >= 0])
    counts = np.bincount(
        pair_keys[find_run_bounds(pair_keys)[:-1]] // len(page_ids),
        minlength=len(starts),
    )
    return (
        suffixes,
        ngram_ids,
        NgramCounts(_hash_ngrams(tokens, starts, ngram_size), counts),
    )


def _hash_ngrams(tokens: np.ndarray, starts: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(ngram_size):
        hashes = mix64(hashes + GOLDEN_GAMMA) ^ tokens[starts + offset]
    return hashes.view(np.int64)


def compute_token_support(
    tokens: np.ndarray,
    page_bounds: np.ndarray,
    page_ids: np.ndarray,
    ngram_size: int,
    host_counts: NgramCounts = NgramCounts(),
) -> np.ndarray:
    """Return, for each token, the highest distinct page count among the n-grams that contain it.

    Pages with a negative id are not counted. Entries in ``host_counts`` override the local counts.
    """
    starts, ngram_ids, counts = _count_ngrams(tokens, page_bounds, page_ids, ngram_size)
    order = np.argsort(counts.runs)
    counts.pages[order[np.searchsorted(counts.runs[order], host_counts.runs)]] = (
        host_counts.pages
    )
    ngram_support = np.ones(len(tokens), np.int64)
    ngram_support[starts] = np.maximum(counts.pages[ngram_ids], 1)
    token_support = ngram_support.copy()
    for offset in range(1, ngram_size):
        np.maximum(
            token_support[offset:], ngram_support[:-offset], out=token_support[offset:]
        )
    return token_support


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted by their first ``depth`` tokens, and the rank of each suffix.

    Uses prefix doubling (Manber and Myers, 1993), stopping early once ``depth`` is reached.
    """
    keys, prefix_length = tokens, 1
    while True:
        suffixes = np.argsort(keys)
        ranks = np.empty(len(tokens), np.int64)
        sizes = np.diff(find_run_bounds(keys[suffixes]))
        ranks[suffixes] = np.repeat(np.arange(1, len(sizes) + 1), sizes)
        if prefix_length >= depth or len(sizes) == len(tokens):
            return suffixes, ranks
        step = min(prefix_length, depth - prefix_length)
        keys = ranks * (len(sizes) + 1)
        keys[:-step] += ranks[step:]
        prefix_length += step
