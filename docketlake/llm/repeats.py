"""Remove passages that appear in an earlier document, using fixed-block anchors to find them.

A window of w words always contains one whole block of (w + 1) // 2 words, regardless of block alignment.
It is therefore enough to index the non-overlapping blocks and probe them with every block-sized
rolling window:

1. Index and probe. Match blocks and probes by hash. A block matched by a probe is an anchor.
2. Extend. Extend every occurrence of an anchor left and right into each window that contains it.
   Group equal extensions to find the earliest document for each. A passage shared by a million
   documents thus costs a million records, not a million squared comparisons.
3. Chain. Within each document, merge the extensions found in an earlier document into maximal repeats.

Texts are shuffled once, into size-bounded bundles that all three steps read. Bundles exchange hashes
with shards of the hash space as arrays. A bundle emits a hash at most twice, however often it occurs,
so no passage becomes a hot key. Neither does a row: heavily duplicated rows (same id and text) are
deduplicated before bundling, and the result is joined back to every copy.

Extensions are considered equal if both a 64-bit fingerprint and an independently hashed shard match.
The shard count grows with the corpus, keeping the per-window collision probability below 1e-13 at any size.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from docketlake.llm.arrays import (
    overlap_group_offsets,
    find_hashes,
    run_offsets,
    segment_sums,
)
from docketlake.llm.batches import as_bytes, text_or_empty
from docketlake.llm.words import SECONDARY_HASH_MULTIPLIER, Words, window_hashes
from docketlake.operators.frames import with_join_hint, union_all

WINDOW_WORDS = 13
BUNDLE_BYTES = 6 << 20

RESULT_FIELDS = "n_words long, n_removed long, repeats array<struct<first_word: long, end_word: long, source_id: long>>"

# Per-row overhead beyond the text, and the fraction of a bundle above which a row's duplicates count as a hot key.
_ROW_BYTES, _CROWD_SHARE = 64, 0.25
_KEY_MESSAGE_FIELDS = "receiver long, sender long, keys array<int>"
_EXTENSION_MESSAGE_FIELDS = (
    "receiver long, sender long, fingerprints array<long>, doc_ids array<long>"
)
# The two lowest bits of a probe flag whether it is also a block and whether it occurs more than once in its bundle.
_IS_BLOCK, _IS_REPEATED, _FLAGS = 1, 2, 3


def with_repeats_removed(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    *,
    bundle_bytes: int = BUNDLE_BYTES,
) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` words found in a document with a smaller ``doc_id``.

    Words are runs of non-whitespace characters, compared exactly as they appear in the input. A repeat is
    removed with its trailing whitespace, and the rest of the text is unchanged. Adds ``n_words`` (before
    removal), ``n_removed`` and ``repeats``: the removed word ranges, each with its smallest source id.

    A null text stays null and has no words. Rows with the same id are not sources for one another, so
    repeats within a document are kept. A row with a null id is neither modified nor used as a source. Texts
    are scanned in full, input columns with the added names are overwritten, and empty input returns no rows.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    # The input row passes through Python with its text replaced by a not-null flag.
    packed = documents.select(
        xxhash64("doc_id", "text", col("text").isNull()).alias("version"),
        col("doc_id").cast("long"),
        text_or_empty(),
        struct("*").withField("text", col("text").isNotNull()).alias("row"),
    )
    row_bytes = octet_length("text") + _ROW_BYTES
    versions = packed.groupBy("version").agg(
        F.max(row_bytes).alias("one"), F.sum(row_bytes).alias("all")
    )
    is_hot = col("all") - col("one") > bundle_bytes * _CROWD_SHARE
    searched_bytes = F.sum(when(is_hot, col("one")).otherwise(col("all")))
    total_bytes, n_hot_keys = versions.agg(
        zeroifnull(searched_bytes), count_if(is_hot)
    ).first()
    shuffle_partitions = int(
        documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    search = _AnchorSearch(
        window_words, max(shuffle_partitions, math.ceil(total_bytes / bundle_bytes))
    )
    if n_hot_keys:
        result = _remove_repeats_deduplicated(
            packed, with_join_hint(versions.where(is_hot).select("version")), search
        )
    else:
        result = _remove_repeats_in_bundles(packed, search)
    row = col("row").withField("text", when(col("row.text"), col("text")))
    for name in StructType.fromDDL(RESULT_FIELDS).names:
        row = row.withField(name, col(name))
    return result.select(row.alias("row")).select("row.*")


def _remove_repeats_in_bundles(packed: DataFrame, search: _AnchorSearch) -> DataFrame:
    """Return each ``version`` and ``row`` with the ``RESULT_FIELDS`` and its deduplicated ``text``."""
    bundles = packed.withColumn("bundle", pmod("version", lit(search.shards))).groupBy(
        "bundle"
    )
    probes = bundles.applyInArrow(
        lambda bundle: search.index_and_probe(bundle), _KEY_MESSAGE_FIELDS
    )
    anchors = probes.groupBy("receiver").applyInArrow(
        _find_anchors, _KEY_MESSAGE_FIELDS
    )
    extensions = bundles.cogroup(anchors.groupBy("receiver")).applyInArrow(
        lambda bundle, messages: search.extend(bundle, messages),
        _EXTENSION_MESSAGE_FIELDS,
    )
    sources = extensions.groupBy("receiver").applyInArrow(
        _find_sources, _EXTENSION_MESSAGE_FIELDS
    )
    added_fields = StructType.fromDDL(f"{RESULT_FIELDS}, text string")
    output_schema = StructType(
        [*packed.select("version", "row").schema, *added_fields]
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    return bundles.cogroup(sources.groupBy("receiver")).applyInArrow(
        lambda bundle, messages: search.chain_and_cut(bundle, messages).cast(
            arrow_schema
        ),
        output_schema,
    )


def _remove_repeats_deduplicated(
    packed: DataFrame, hot_keys: DataFrame, search: _AnchorSearch
) -> DataFrame:
    """Run ``_remove_repeats_in_bundles`` with one representative for each version in ``hot_keys``.

    A representative has a null ``row``, and its result is joined back to all rows of its version.
    """
    hot_rows, other_rows = (
        packed.join(hot_keys, "version", how) for how in ("left_semi", "left_anti")
    )
    result = _remove_repeats_in_bundles(
        union_all([other_rows, hot_rows.drop("row").distinct()]), search
    )
    is_representative = col("row").isNull()
    hot_results = hot_rows.select("version", "row").join(
        result.where(is_representative).drop("row"), "version"
    )
    return union_all([result.where(~is_representative), hot_results])


@dataclass(frozen=True)
class _AnchorSearch:
    """Per-bundle implementation of the three search steps. The number of bundles equals ``shards``."""

    window: int
    shards: int

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def index_and_probe(self, bundle: pa.Table) -> pa.Table:
        """Route the bundle's distinct rolling-window hashes to their shards, flagging those that are blocks."""
        words, _, is_valid_start = self._read(bundle, self.block)
        is_block = words.positions() % self.block == 0
        probes = np.sort(
            (self._keys(words.hashes()) | is_block * _IS_BLOCK)[is_valid_start]
        )
        bounds = run_offsets(probes & ~_FLAGS)
        probes = probes[bounds[1:] - 1] | (np.diff(bounds) > 1) * _IS_REPEATED
        return _pack_messages(
            probes >> 32, bundle["bundle"], keys=probes.astype(np.int32)
        )

    def extend(self, bundle: pa.Table, anchors: pa.Table) -> pa.Table:
        """Route each window containing an anchor to its shard, with its min and max document id in the bundle."""
        words, doc_ids, is_valid_start = self._read(bundle, self.window)
        hashes = words.hashes()
        shards, keys = _unpack_messages(anchors, "keys")
        hits, _ = find_hashes(
            np.sort(shards << 32 | keys.view(np.uint32)) >> 2, self._keys(hashes) >> 2
        )
        has_anchor = np.zeros(len(words), bool)
        for offset in range(self.window - self.block + 1):
            has_anchor[np.maximum(hits - offset, 0)] = True
        starts = np.flatnonzero(has_anchor & is_valid_start)

        fingerprints = window_hashes(hashes, self.window).view(np.int64)
        starts = starts[np.argsort(fingerprints[starts])]
        runs = run_offsets(fingerprints[starts])[:-1]
        min_ids = np.minimum.reduceat(doc_ids[starts], runs)
        max_ids = np.maximum.reduceat(doc_ids[starts], runs)
        starts = starts[np.concatenate([runs, runs[min_ids < max_ids]])]
        shards = self._shard(
            window_hashes(hashes, self.window, SECONDARY_HASH_MULTIPLIER)[starts]
        )
        window_doc_ids = np.concatenate([min_ids, max_ids[min_ids < max_ids]])
        return _pack_messages(
            shards,
            bundle["bundle"],
            fingerprints=fingerprints[starts],
            doc_ids=window_doc_ids,
        )

    def chain_and_cut(self, bundle: pa.Table, sources: pa.Table) -> pa.Table:
        """Merge overlapping windows that have an earlier source and remove them from the texts."""
        words, doc_ids, is_valid_start = self._read(bundle, self.window)
        _, fingerprints, source_ids = _unpack_messages(
            sources, "fingerprints", "doc_ids"
        )
        order = np.argsort(fingerprints)
        starts, indices = find_hashes(
            fingerprints[order],
            window_hashes(words.hashes(), self.window).view(np.int64),
        )
        source_ids = source_ids[order][indices]
        is_repeat = is_valid_start[starts] & (source_ids < doc_ids[starts])
        starts = starts[is_repeat]
        source_ids = source_ids[is_repeat]

        chains = overlap_group_offsets(starts, starts + self.window)
        span_starts = starts[chains[:-1]]
        span_ends = starts[chains[1:] - 1] + self.window
        span_offsets = np.searchsorted(span_starts, words.bounds)
        text_starts = np.repeat(words.bounds[:-1], np.diff(span_offsets))
        repeats = pa.StructArray.from_arrays(
            [
                span_starts - text_starts,
                span_ends - text_starts,
                np.minimum.reduceat(source_ids, chains[:-1]),
            ],
            ["first_word", "end_word", "source_id"],
        )
        return pa.table(
            {
                "version": bundle["version"],
                "row": bundle["row"],
                "n_words": words.counts,
                "n_removed": segment_sums(span_ends - span_starts, span_offsets),
                "repeats": pa.ListArray.from_arrays(span_offsets, repeats),
                "text": pa.array(
                    _remove_word_ranges(words, span_starts, span_ends, span_offsets),
                    pa.string(),
                ),
            }
        )

    def _read(
        self, bundle: pa.Table, window_size: int
    ) -> tuple[Words, np.ndarray, np.ndarray]:
        """Return the bundle's words, each word's document id, and a mask of valid window starts.

        A start is valid if ``window_size`` words fit there and its document has an id and at least ``self.window`` words.
        """
        words = Words(as_bytes(bundle["text"]))
        doc_ids = bundle["doc_id"]
        is_eligible = doc_ids.is_valid().to_numpy() & (words.counts >= self.window)
        is_valid_start = words.begins_window(window_size) & words.per_word(is_eligible)
        return words, words.per_word(doc_ids.fill_null(0).to_numpy()), is_valid_start

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build a key for the block-sized window at each word: its shard, 30 more hash bits and two clear flag bits."""
        probes = window_hashes(hashes, self.block)
        return self._shard(probes) << 32 | probes.view(np.int64) & (0xFFFFFFFF - _FLAGS)

    def _shard(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self.shards >> 32).view(np.int64)


def _find_anchors(shard: pa.Table) -> pa.Table:
    """Return each bundle's keys that match a repeated block. A hash collision only costs an unnecessary extension."""
    bundles, probes = _unpack_messages(shard, "keys")
    sorted_pairs = np.sort(probes.astype(np.int64) << 32 | bundles)
    probes = (sorted_pairs >> 32).astype(np.int32)
    bundles = sorted_pairs & 0xFFFFFFFF
    bounds = run_offsets(probes & ~_FLAGS)
    flags = np.bitwise_or.reduceat(probes, bounds[:-1])
    n_senders = np.diff(bounds)
    is_anchor = np.repeat(
        (flags & _IS_BLOCK > 0) & ((n_senders > 1) | (flags & _IS_REPEATED > 0)),
        n_senders,
    )
    return _pack_messages(bundles[is_anchor], shard["receiver"], keys=probes[is_anchor])


def _find_sources(shard: pa.Table) -> pa.Table:
    """Route each extension's earliest document id to the bundles that contain it in a later document."""
    bundles, fingerprints, doc_ids = _unpack_messages(shard, "fingerprints", "doc_ids")
    order = np.argsort(fingerprints)
    bounds = run_offsets(fingerprints[order])
    min_ids = np.repeat(
        np.minimum.reduceat(doc_ids[order], bounds[:-1]), np.diff(bounds)
    )
    is_repeat = doc_ids[order] > min_ids
    indices = order[is_repeat]
    return _pack_messages(
        bundles[indices],
        shard["receiver"],
        fingerprints=fingerprints[indices],
        doc_ids=min_ids[is_repeat],
    )


def _pack_messages(
    receivers: np.ndarray, group_key: pa.ChunkedArray, **fields: np.ndarray
) -> pa.Table:
    """Pack records into one row of arrays per receiver. The sender is the value of the ``group_key`` column."""
    order = np.argsort(receivers, kind="stable")
    bounds = run_offsets(receivers[order])
    arrays = {
        name: pa.ListArray.from_arrays(bounds, values[order])
        for name, values in fields.items()
    }
    receivers = receivers[order[bounds[:-1]]]
    return pa.table(
        {
            "receiver": receivers,
            "sender": pa.repeat(group_key[0], len(receivers)),
            **arrays,
        }
    )


def _unpack_messages(messages: pa.Table, *field_names: str) -> list[np.ndarray]:
    """Flatten the output of ``_pack_messages`` into the sender and the named fields of every record."""
    senders = np.repeat(
        messages["sender"].to_numpy(),
        pc.list_value_length(messages[field_names[0]]).to_numpy(),
    )
    return [
        senders,
        *(pc.list_flatten(messages[name]).to_numpy() for name in field_names),
    ]


def _remove_word_ranges(
    words: Words, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> list[bytes]:
    """Remove the word ranges ``starts[i]:ends[i]``. The ranges for text t are ``offsets[t]:offsets[t + 1]``."""
    byte_starts = words.starts[starts].tolist()
    byte_ends = np.append(words.starts, len(words.data))[ends].tolist()
    texts = []
    for (text_start, next_start), (lo, hi) in zip(
        itertools.pairwise(words.origins.tolist()), itertools.pairwise(offsets)
    ):
        retained_ranges = zip(
            [text_start, *byte_ends[lo:hi]], [*byte_starts[lo:hi], next_start - 1]
        )
        texts.append(
            b"".join(words.data[start:stop] for start, stop in retained_ranges)
        )
    return texts
