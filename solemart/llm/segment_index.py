"""Exhaustive stage of the Jaccard join: a sharded inverted index of segments and deletion variants.

Sets are hash-partitioned into shards of bounded size. Each set uses posting list lengths to select
its cheapest lookups, then probes only the shards with entries in those lists. Candidates are
verified within the shard, so only matching pairs are materialized as rows.

Input sets are grouped into clusters that are already known to be connected. A set only searches
for matches in clusters with a higher ``rank``. Large clusters rank highest, so a very large
cluster of near-duplicates issues no probes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.llm.arrays import find_in_sorted, concat_ranges, run_offsets
from solemart.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    stored,
    rebatch_by_text_size,
)
from solemart.llm.blocks import choose_bucket_count, repartition_by_bucket
from solemart.llm.segments import Similarity

# Bytes of text per shard. Building a shard's index takes tens of times this much memory.
SHARD_BYTES = 2 << 20

LINK_FIELDS = "doc_id long, other_id long, similarity double"

_FIRST_CANDIDATES = 4


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity, shard_bytes: int, *, every_link: bool
) -> DataFrame:
    """Find similar pairs across clusters in ``docs``, which has ``doc_id``, ``text`` and ``rank``.

    Unless ``every_link`` is set, each shard skips pairs whose clusters it has already connected.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = choose_bucket_count(docs, total_bytes, shard_bytes)
    docs = docs.select("doc_id", "text", "rank")
    build_df = docs.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(num_shards)))

    postings_df = stored(
        map_texts(
            build_df,
            partial(_build_postings, similarity),
            "list long, shard long, rank long",
        )
        .groupBy("list", "shard")
        .agg(F.count("*").alias("length"), F.max("rank").alias("top_rank")),
        "postings",
    )
    probe_df = (
        _select_probe_lists(docs, postings_df, similarity)
        .join(postings_df, "list")
        .filter("top_rank > rank")
        .groupBy("doc_id", "shard")
        .agg(F.collect_set("list").alias("lists"))
    )
    combined_df = build_df.unionByName(
        docs.join(probe_df, "doc_id"), allowMissingColumns=True
    )
    partitioned_df = (
        repartition_by_bucket(
            combined_df.withColumn("shard", F.col("shard").cast("int")),
            "shard",
            num_shards,
        )
        .withColumn("turn", 2 * F.col("shard") + F.col("lists").isNotNull().cast("int"))
        .sortWithinPartitions("turn")
    )
    return map_batches(
        partitioned_df, partial(_probe_shards, similarity, every_link), LINK_FIELDS
    )


def _build_postings(similarity: Similarity, rows: pa.RecordBatch) -> Columns:
    keys, row_indices = similarity.segments(similarity.sets(rows["text"])).indexed()
    return keys, rows["shard"].take(row_indices), rows["rank"].take(row_indices)


def _select_probe_lists(
    docs: DataFrame, postings_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the posting lists in each set's cheapest allocation that contain a higher-ranked set."""

    def generate_probe_keys(rows: pa.RecordBatch) -> Columns:
        keys, row_indices, _ = similarity.segments(
            similarity.sets(rows["text"])
        ).options()
        return keys, rows["doc_id"].take(row_indices), rows["rank"].take(row_indices)

    def select_cheapest_keys(rows: pa.RecordBatch) -> Columns:
        segments = similarity.segments(similarity.sets(rows["text"]))
        keys, row_indices, units = segments.options()
        cost_keys, lengths = (
            column.to_numpy() for column in rows["costs"].flatten().flatten()
        )
        cost_keys, first_indices = np.unique(cost_keys, return_index=True)
        has_postings, positions = find_in_sorted(cost_keys, keys)
        costs = np.zeros(len(keys))
        costs[has_postings] = lengths[first_indices][positions]
        is_selected = segments.allocate(units, costs) & has_postings
        return (
            keys[is_selected],
            rows["doc_id"].take(row_indices[is_selected]),
            rows["rank"].take(row_indices[is_selected]),
        )

    schema = "list long, doc_id long, rank long"
    list_stats_df = postings_df.groupBy("list").agg(
        F.sum("length").alias("length"), F.max("top_rank").alias("top_rank")
    )
    costs_df = (
        map_texts(docs, generate_probe_keys, schema)
        .join(list_stats_df, "list")
        .filter("top_rank > rank")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("list", "length")).alias("costs"))
    )
    return map_texts(docs.join(costs_df, "doc_id"), select_cheapest_keys, schema)


def _probe_shards(
    similarity: Similarity, every_link: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Index each shard's build-side rows, then stream its probe-side rows against the index."""
    batch_slices = (
        rows[start:stop]
        for rows in rebatch_by_text_size(batches)
        for start, stop in pairwise(run_offsets(rows["turn"].to_numpy()).tolist())
    )
    shard = None
    for phase, group in groupby(batch_slices, lambda rows: rows["turn"][0].as_py()):
        if phase % 2:
            yield from map(shard.links, group)
        else:
            shard = _ShardIndex(pa.concat_batches(list(group)), similarity, every_link)


class _ShardIndex:
    """Inverted index for one shard, with a union-find structure tracking connected clusters."""

    def __init__(
        self, build_rows: pa.RecordBatch, similarity: Similarity, every_link: bool
    ) -> None:
        self._similarity = similarity
        self._every_link = every_link
        self._ids = build_rows["doc_id"].to_numpy()
        self._ranks = build_rows["rank"].to_numpy()
        self._sets = similarity.sets(build_rows["text"])
        self._sizes = self._sets.sizes
        keys, row_indices = similarity.segments(self._sets).indexed()
        order = np.argsort(keys)
        self._lists = keys[order]
        self._members = row_indices[order]

        ranks, first_indices, cluster_indices = np.unique(
            self._ranks, return_index=True, return_inverse=True
        )
        self._parents = first_indices[cluster_indices]
        self._contacts = dict(zip(ranks.tolist(), first_indices.tolist(), strict=True))

    def links(self, probe_rows: pa.RecordBatch) -> Columns:
        """Probe the index and return the matching pairs as ``LINK_FIELDS`` columns."""
        sets = self._similarity.sets(probe_rows["text"])
        probe_indices = []
        build_indices = []
        similarities = []
        for probe_idx, rank in enumerate(probe_rows["rank"].to_pylist()):
            candidates = self._candidates(
                probe_rows["lists"][probe_idx].values.to_numpy(), rank, sets[probe_idx]
            )
            for build_idx, overlap in self._verified(candidates, rank, sets[probe_idx]):
                probe_indices.append(probe_idx)
                build_indices.append(build_idx)
                similarities.append(
                    overlap / (len(sets[probe_idx]) + self._sizes[build_idx] - overlap)
                )
        return (
            probe_rows["doc_id"].to_numpy()[probe_indices],
            self._ids[build_indices],
            similarities,
        )

    def _candidates(
        self, keys: np.ndarray, rank: int, shingles: np.ndarray
    ) -> np.ndarray:
        starts, ends = (
            np.searchsorted(self._lists, keys, side) for side in ("left", "right")
        )
        candidates = np.unique(self._members[concat_ranges(starts, ends - starts)])
        sizes = self._sizes[candidates]
        passes_size_filter = self._similarity.holds(
            np.minimum(sizes, len(shingles)), sizes, len(shingles)
        )
        return candidates[passes_size_filter & (self._ranks[candidates] > rank)]

    def _verified(
        self, candidates: np.ndarray, rank: int, shingles: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Verify candidates in growing batches, since one match can prune the rest of its cluster."""
        batch_size = _FIRST_CANDIDATES
        while len(candidates := self._unconnected(candidates, rank)):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 8 * batch_size
            overlaps = self._sets.overlaps(batch, shingles)
            is_similar = self._similarity.holds(
                overlaps, self._sizes[batch], len(shingles)
            )
            for build_idx, overlap in zip(
                batch[is_similar].tolist(), overlaps[is_similar], strict=True
            ):
                if self._every_link or self._connect(build_idx, rank):
                    yield build_idx, overlap

    def _unconnected(self, build_indices: np.ndarray, rank: int) -> np.ndarray:
        if self._every_link or rank not in self._contacts:
            return build_indices
        return build_indices[
            self._roots(build_indices) != self._roots([self._contacts[rank]])
        ]

    def _connect(self, build_idx: int, rank: int) -> bool:
        """Union the probe row's cluster with the build row's; return True if they were disjoint."""
        if rank not in self._contacts:
            self._contacts[rank] = build_idx
            return True
        low_root, high_root = sorted(self._roots([build_idx, self._contacts[rank]]))
        self._parents[high_root] = low_root
        return low_root != high_root

    def _roots(self, build_indices: np.ndarray | list[int]) -> np.ndarray:
        roots = self._parents[build_indices]
        while ((parents := self._parents[roots]) != roots).any():
            roots = parents
        self._parents[build_indices] = roots
        return roots
