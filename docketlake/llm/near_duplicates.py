"""Cluster near-duplicate documents by word shingle similarity, using HyperMinHash and LSH.

1. Sketch every text. Texts with identical shingle sets are linked directly and reduced to one representative.
2. Put sketches that match in a band into the same LSH bucket. Each bucket's best-connected member is its
   pivot, and buckets with the same pivot form a neighbourhood. Every candidate pair is in some
   neighbourhood, but each text is shuffled once per pivot instead of once per band or pair.
3. Within a neighbourhood, verify pairs whose estimated similarity may reach the threshold against their
   full shingle sets. Pairs that are already connected are skipped, so the output is a spanning forest.
4. Split oversized neighbourhoods into blocks and replicate the pivot to each, which links a large cluster
   of near duplicates in linear time. Members outside the largest component are then compared with all
   other members, one block pair (tile) at a time, so splitting loses no links.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from docketlake.llm.arrays import (
    sizes_to_offsets,
    distinct,
    lookup_indices,
    segment_sums,
)
from docketlake.llm.batches import (
    Columns,
    as_bytes,
    text_or_empty,
    with_computed_columns,
)
from docketlake.llm.hyperminhash import (
    BUCKETS,
    LshBanding,
    estimate_jaccard,
    build_sketches,
)
from docketlake.llm.words import Words, window_hashes
from docketlake.operators.frames import (
    join_null_safe,
    materialize,
    materialize_measured,
    materialize_with_cleanup,
    union_all,
    with_group_aggregates,
)
from docketlake.operators.graph import connected_components

# Approximate size limits for a block. A task compares at most two blocks at a time.
BLOCK_BYTES = 4 << 20
BLOCK_TEXTS = 128

# Composite key that identifies a text even when ids are duplicated. The version is a hash of the text.
_TEXT_KEY = ["doc_id", "version"]


@dataclass(frozen=True)
class Similarity:
    """Texts are linked if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    Texts are split on whitespace, with ASCII letters lowercased. A text with fewer than ``shingle_words``
    words is a single shingle. There are no false positives. LSH banding or the sketch estimate misses a
    pair exactly at the threshold with probability about ``miss_rate``, and more similar pairs far less often.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_rate: float = 1e-6

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.miss_rate < 1
            and self.shingle_words >= 1
        ):
            raise ValueError(
                "threshold and miss_rate must lie between 0 and 1, and a shingle needs a word."
            )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted 64-bit hashes of each text's distinct shingles."""
        words = Words([text.lower() for text in as_bytes(texts)])
        size = self.shingle_words
        hashes = words.hashes()
        shingle_hashes = window_hashes(hashes, size)
        return [
            (
                distinct(shingle_hashes[start : end - size + 1])
                if end - start >= size
                else window_hashes(hashes[start:end], end - start)[:1]
            )
            for start, end in itertools.pairwise(words.bounds.tolist())
        ]

    def is_reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using exact arithmetic."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection * ratio.denominator >= union * ratio.numerator

    def may_be_reached(self, estimate: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        """Check whether an estimate could meet the threshold, allowing for sampling error.

        The error margin is Bernstein's bound with ``buckets`` as the sample size.
        """
        log_term = -math.log(self.miss_rate) / buckets
        variance = self.threshold * (1 - self.threshold)
        return estimate >= self.threshold - log_term / 3 - np.sqrt(
            log_term**2 / 9 + 2 * variance * log_term
        )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    *,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles``, ``component_id`` (the lowest id in its cluster) and ``kept``.

    Null texts and texts with no words never match. Rows with a null id are dropped. Rows with the same id
    are treated as one document, with the links of all its texts and their maximum shingle count.
    Texts are never truncated, other input columns are ignored, and empty input returns no rows.
    """
    texts = documents.filter(col("doc_id").isNotNull()).select(
        col("doc_id").cast("long"), text_or_empty()
    )
    return materialize_with_cleanup(
        documents.sparkSession, lambda: _cluster_texts(texts, similarity, block_bytes)
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the full row with the lowest id in each near-duplicate cluster, breaking ties by ascending text."""
    canonical_ids = (
        near_duplicate_groups(documents, similarity).filter("kept").select("doc_id")
    )
    rows = documents.select("doc_id", struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(asc_nulls_last("row.text"))
    )
    return rows.withColumn("place", row_number).filter("place = 1").select("row.*")


def _cluster_texts(
    texts: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    banding = LshBanding.for_threshold(similarity.threshold, similarity.miss_rate)
    texts = texts.withColumn("version", xxhash64("text"))
    sketches = materialize(_compute_sketches(texts, similarity))
    representative = F.min(
        struct(*_TEXT_KEY, "bytes", "n_shingles", "registers")
    ).alias("first")
    deduped = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(representative)
        .select("fingerprint", "first.*")
    )
    exact_edges = sketches.selectExpr("fingerprint", "doc_id AS source").join(
        deduped.selectExpr("fingerprint", "doc_id AS target"), "fingerprint"
    )
    members, metrics = materialize_measured(
        _build_neighbourhoods(deduped, banding, block_bytes), most=F.max("blocks")
    )
    candidates = materialize(
        deduped.join(members, "doc_id", "left_semi")
        .join(texts, _TEXT_KEY)
        .dropDuplicates(_TEXT_KEY)
    )
    fuzzy_edges = materialize(
        _confirm(_build_pivot_tiles(members), candidates, similarity)
    )
    components = connected_components(
        union_all([exact_edges.drop("fingerprint"), fuzzy_edges])
    )
    if (metrics["most"] or 0) > 1:
        components = _add_cross_block_links(
            members.filter("blocks > 1"),
            components,
            candidates,
            similarity,
            block_bytes,
        )
    shingle_counts = sketches.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles")
    )
    return _with_component(shingle_counts, components).selectExpr(
        "doc_id",
        "n_shingles",
        "component AS component_id",
        "doc_id = component AS kept",
    )


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        shingle_sets = similarity.shingle_sets(batch)
        return {
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "fingerprint": [
                xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets
            ],
            "registers": [
                registers.tobytes() for registers in build_sketches(shingle_sets)
            ],
        }

    texts_with_sizes = texts.withColumn("bytes", octet_length("text"))
    schema = "n_shingles long, fingerprint binary, registers binary"
    return with_computed_columns(
        texts_with_sizes, col("text"), sketch_batch, schema
    ).drop("text")


def _build_neighbourhoods(
    sketches: DataFrame, banding: LshBanding, block_bytes: int
) -> DataFrame:
    """Return each ``pivot`` with its members' ``doc_id`` and ``bytes``, and the number of ``blocks`` they need."""

    def compute_band_keys(batch: pa.Array) -> Columns:
        keys = banding.keys(_as_registers(batch))
        return {
            "buckets": pa.FixedSizeListArray.from_arrays(keys.ravel(), banding.bands)
        }

    entries = with_computed_columns(
        sketches, col("registers"), compute_band_keys, "buckets array<long>"
    )
    entries = entries.select(explode("buckets").alias("bucket"), "doc_id", "bytes")
    shared_buckets = entries.groupBy("bucket").count().filter("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    entries = materialize(
        join_null_safe(entries, shared_buckets, ["bucket"]).withColumn(
            "contacts", total_bucket_size
        )
    )
    pivot = F.min(struct(-col("contacts"), "doc_id"))["doc_id"].alias("pivot")
    members = (
        with_group_aggregates(entries, ["bucket"], pivot)
        .select("pivot", "doc_id", "bytes")
        .distinct()
    )
    return with_group_aggregates(
        members, ["pivot"], _block_count(col("bytes"), block_bytes).alias("blocks")
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Hash-partition each neighbourhood into single-block tiles, replicating the pivot to every tile."""
    hashed = array(pmod(xxhash64("pivot", "doc_id"), "blocks"))
    blocks = when(
        col("doc_id") == col("pivot"), sequence(lit(0), col("blocks") - 1)
    ).otherwise(hashed)
    return members.withColumn("block", explode(blocks)).selectExpr(
        "pivot",
        "block AS low",
        "block AS high",
        "block",
        "doc_id",
        "doc_id AS component",
    )


def _add_cross_block_links(
    oversized: DataFrame,
    components: DataFrame,
    candidates: DataFrame,
    similarity: Similarity,
    block_bytes: int,
) -> DataFrame:
    """Update the connected components with edges between different blocks of the ``oversized`` neighbourhoods."""
    labelled = _with_component(oversized.drop("blocks"), components)
    unresolved, metrics = materialize_measured(
        _filter_multi_component_neighbourhoods(labelled), rows=count("*")
    )
    if not metrics["rows"]:
        return components
    pruned = materialize(
        _prune_by_shingle_overlap(
            unresolved, candidates.join(unresolved, "doc_id", "left_semi"), similarity
        )
    )
    tiles = _build_cross_component_tiles(
        materialize(_filter_multi_component_neighbourhoods(pruned)), block_bytes
    )
    verified_edges = _confirm(tiles, candidates, similarity)
    edges, metrics = materialize_measured(verified_edges, rows=count("*"))
    if not metrics["rows"]:
        return components
    return connected_components(union_all([components.toDF("source", "target"), edges]))


def _filter_multi_component_neighbourhoods(members: DataFrame) -> DataFrame:
    """Keep neighbourhoods with multiple components, flagging members outside the largest component as ``loose``."""
    component_sizes = members.groupBy("pivot", "component").agg(
        F.sum("bytes").alias("bytes")
    )
    largest = F.max(struct("bytes", "component"))["component"].alias("main")
    multi_component = (
        component_sizes.groupBy("pivot")
        .agg(largest, count("*").alias("parts"))
        .filter("parts > 1")
    )
    return join_null_safe(members, multi_component, ["pivot"]).selectExpr(
        "pivot", "doc_id", "bytes", "component", "component != main AS loose"
    )


def _prune_by_shingle_overlap(
    members: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members that cannot meet the threshold because too many of their shingles are in no other candidate.

    The Jaccard upper bound assumes a text shares all its remaining shingles with the smallest member that
    could contain them. In linear time, this prunes groups that share only boilerplate, as well as cluster outliers.
    """

    def compute_shingles(batch: pa.Array) -> Columns:
        return {
            "shingles": [
                shingles.view(np.int64) for shingles in similarity.shingle_sets(batch)
            ]
        }

    postings = with_computed_columns(
        candidates, col("text"), compute_shingles, "shingles array<long>"
    )
    postings = postings.select("version", explode("shingles").alias("shingle"))
    doc_frequencies = postings.groupBy("shingle").agg(
        count("*").alias("texts"), F.min("version").alias("version")
    )
    unshared_counts = (
        doc_frequencies.filter("texts = 1")
        .groupBy("version")
        .agg(count("*").alias("own"))
    )
    size = col("n_shingles")
    max_overlap = col("n_shingles") - zeroifnull("own")
    eligible = candidates.join(unshared_counts, "version", "left").filter(
        similarity.is_reached(max_overlap, size)
    )
    member_stats = members.join(
        materialize(eligible.select("doc_id", "n_shingles", "own")), "doc_id"
    )
    member_stats = with_group_aggregates(
        member_stats, ["pivot"], F.min(size).alias("smallest")
    )
    min_union = size + greatest("smallest", max_overlap) - max_overlap
    return (
        member_stats.filter(similarity.is_reached(max_overlap, min_union))
        .select(*members.columns)
        .distinct()
    )


def _build_cross_component_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Pair each ``loose`` block with itself, every later ``loose`` block and every block of the largest component."""
    is_loose, size = col("loose"), col("bytes")
    loose_blocks = col("loose_blocks")
    main_blocks = col("main_blocks")
    member_stats = with_group_aggregates(
        members,
        ["pivot"],
        _block_count(when(is_loose, size), block_bytes).alias("loose_blocks"),
        _block_count(when(~is_loose, size), block_bytes).alias("main_blocks"),
    )
    salt = xxhash64("doc_id")
    block = when(is_loose, pmod(salt, loose_blocks)).otherwise(
        loose_blocks + pmod(salt, main_blocks)
    )
    paired_blocks = sequence(
        lit(0), loose_blocks + when(is_loose, main_blocks).otherwise(0) - 1
    )
    return member_stats.select(
        "*", block.alias("block"), explode(paired_blocks).alias("partner")
    ).selectExpr(
        "pivot",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "block",
        "doc_id",
        "component",
    )


def _confirm(
    tiles: DataFrame, candidates: DataFrame, similarity: Similarity
) -> DataFrame:
    """Verify each tile's candidates and return (``source``, ``target``) edges between components of similar texts."""

    def find_edges(tile: pa.Table) -> pa.Table:
        return _find_links_in_tile(tile, similarity)

    tiles_with_text = tiles.join(
        candidates.select("doc_id", "n_shingles", "registers", "text"), "doc_id"
    )
    return tiles_with_text.groupBy("pivot", "low", "high").applyInArrow(
        find_edges, "source long, target long"
    )


def _find_links_in_tile(tile: pa.Table, similarity: Similarity) -> pa.Table:
    """Find edges by comparing texts pairwise within one block or across two blocks, starting with the pivot."""
    tile = tile.take(np.argsort(tile["doc_id"].to_numpy() != tile["pivot"].to_numpy()))
    sizes, blocks, old_components = (
        tile[name].to_numpy() for name in ("n_shingles", "block", "component")
    )
    sides = np.arange(len(tile)) if tile["low"][0] == tile["high"][0] else blocks
    registers = _as_registers(tile["registers"])
    components = old_components.copy()
    shingles = {}
    for i in range(len(tile) - 1):
        is_candidate = (components != components[i]) & (sides != sides[i])
        is_candidate &= similarity.is_reached(
            np.minimum(sizes, sizes[i]), np.maximum(sizes, sizes[i])
        )
        others = i + np.flatnonzero(is_candidate[i:])
        if len(others):
            estimates = estimate_jaccard(
                registers[i], sizes[i], registers[others], sizes[others]
            )
            others = others[similarity.may_be_reached(*estimates)]
        if not len(others):
            continue
        if uncached := [row for row in (i, *others.tolist()) if row not in shingles]:
            shingles.update(
                zip(uncached, similarity.shingle_sets(tile["text"].take(uncached)))
            )
        is_shared = (
            lookup_indices(
                shingles[i], np.concatenate([shingles[row] for row in others.tolist()])
            )
            < sizes[i]
        )
        intersection = segment_sums(is_shared, sizes_to_offsets(sizes[others]))
        matches = others[
            similarity.is_reached(intersection, sizes[i] + sizes[others] - intersection)
        ]
        components_to_merge = components[[i, *matches]]
        components[np.isin(components, components_to_merge)] = components_to_merge.min()
    return pa.table(
        {
            "source": old_components[components != old_components],
            "target": components[components != old_components],
        }
    )


def _as_registers(sketches: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(-1, BUCKETS)


def _block_count(size: Column, block_bytes: int) -> Column:
    """Return an aggregate expression for the number of blocks needed by the texts with a non-null ``size``."""
    required_blocks = ceil(
        greatest(F.sum(size) / block_bytes, count(size) / BLOCK_TEXTS)
    )
    return least(required_blocks, count(size))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component", coalesce("component", "doc_id"))
