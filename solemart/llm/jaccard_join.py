"""Exact Jaccard self-join on word shingles, and connected components of near-duplicates.

Uses the signatures from ``segments`` in stages of increasing cost. Each stage processes only what
the previous one left unresolved:

1. Deduplicate documents with identical sets, using the smallest id as the representative.
2. Prune sets with more unique segments than their budget. Such a set has a zero-cost allocation
   and therefore no match. This resolves most of a corpus.
3. Verify each remaining set against the leaders of a few of its posting lists. This connects
   almost all of a near-duplicate cluster, regardless of size, with a few edges per member.
4. Repeat step 2, treating segments shared only within a set's cluster as unique.
5. Run the remaining sets through the full index in ``segment_index``, which has no false negatives.

Text is split on ASCII whitespace, and A to Z are lowercased. Each text becomes a set of distinct
shingles, compared as 64-bit hashes. A text with too few words yields a single shingle. A null text
or one with no words yields an empty set, which matches nothing.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from solemart.llm.arrays import to_list_array, find_in_sorted, concat_ranges
from solemart.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    map_texts,
    stored,
    rebatch_by_text_size,
)
from solemart.llm.blocks import (
    ENTRY_DTYPE,
    coalesce_arrays,
    to_records,
    find_shared_key_entries,
)
from solemart.llm.groups import with_salted_aggregate
from solemart.llm.segment_index import SHARD_BYTES, find_similar_pairs
from solemart.llm.segments import Similarity
from solemart.operators.components import connected_components
from solemart.operators.dedup import first_per_key
from solemart.operators.joins import join_lookup

_LEADER_LISTS = 6

_SUMMARY_FIELDS = (
    "doc_id long, n_shingles long, fingerprint binary, "
    "cuts array<struct<tag: int, n_segments: int, budget: int>>"
)


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    The constructor runs the stages shared by ``pairs`` and ``components``. Rows with a null id
    match nothing. Rows that share an id are treated as one document with the matches of all its texts.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.75,
        shingle_words: int = 5,
        shard_bytes: int = SHARD_BYTES,
    ) -> None:
        self._similarity = Similarity(
            Fraction(threshold).limit_denominator(10_000), shingle_words
        )
        self._shard_bytes = shard_bytes
        texts = select_id_and_text(docs)
        self._summaries = stored(
            map_texts(
                texts,
                partial(_summarize_shingle_sets, self._similarity),
                _SUMMARY_FIELDS,
            ),
            "summaries",
        )
        valid_summaries = self._summaries.filter(
            "doc_id IS NOT NULL AND n_shingles > 0"
        )
        members = with_salted_aggregate(
            valid_summaries, "fingerprint", "representative_id", F.min("doc_id"), F.min
        )
        self._membership = stored(
            members.select("doc_id", "representative_id"), "membership"
        )

        texts = texts.filter("doc_id IS NOT NULL")
        candidate_ids = self._crowded(
            texts.withColumn("owner", F.col("doc_id")), valid_summaries
        ).join(
            self._membership.filter("doc_id = representative_id"), "doc_id", "left_semi"
        )
        self._sets = stored(
            texts.join(candidate_ids, "doc_id", "left_semi").distinct(), "sets"
        )

    def membership(self) -> DataFrame:
        """Map each matchable ``doc_id`` to ``representative_id``, the smallest id with the same set."""
        return self._membership

    def pairs(self) -> DataFrame:
        """Return all similar pairs of representatives as ``doc_id`` < ``other_id`` and ``similarity``.

        A cluster of n near-duplicates has up to n * n / 2 pairs; ``components`` avoids generating them.
        """
        sets = self._sets.withColumn("rank", F.col("doc_id"))
        return find_similar_pairs(
            sets, self._similarity, self._shard_bytes, every_link=True
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (smallest reachable id)."""
        clusters = _connect(self._leader_links()).toDF("doc_id", "owner")
        # Add the cluster roots, which have no rows of their own in ``clusters``.
        members = clusters.union(clusters.select("owner", "owner").distinct())
        members_with_size = with_salted_aggregate(
            members, "owner", "n", F.count("*"), F.sum
        )
        clustered = self._sets.join(
            stored(members_with_size, "clusters"), "doc_id", "left"
        ).withColumns(
            {"owner": F.coalesce("owner", "doc_id"), "n": F.coalesce("n", F.lit(1))}
        )
        candidate_ids = self._crowded(
            clustered, self._summaries.join(self._sets, "doc_id", "left_semi")
        )
        # Rank by approximate (log2) cluster size, breaking ties with a hash of the cluster id.
        rank_expr = "shiftleft(bigint(log2(n)), 57) | shiftrightunsigned(xxhash64(owner), 7) AS rank"
        candidates = clustered.join(candidate_ids, "doc_id", "left_semi")
        ranked = stored(candidates.selectExpr("doc_id", "text", rank_expr), "ranked")
        similar_pairs = find_similar_pairs(
            ranked, self._similarity, self._shard_bytes, every_link=False
        )
        duplicates = self._membership.filter("doc_id <> representative_id")
        # The pairs a shard skips depend on its row order. Materialize them to keep the output of
        # exactly one attempt per task; a shuffle could mix the output of two attempts.
        edges = (
            stored(similar_pairs.select("doc_id", "other_id"), "links")
            .union(clusters)
            .union(duplicates)
        )
        components = _connect(edges).toDF("doc_id", "component_id")
        return self._summaries.join(components, "doc_id", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )

    def _crowded(self, texts: DataFrame, summaries: DataFrame) -> DataFrame:
        """Return the ids of sets with too few segments unique to their ``owner`` to be pruned."""
        segmentations = summaries.select("doc_id", F.inline("cuts"))
        total_segments = segmentations.agg(F.sum("n_segments")).first()[0] or 0
        shared_entries = find_shared_key_entries(
            texts, partial(_generate_segment_entries, self._similarity), total_segments
        )
        return (
            segmentations.join(
                shared_entries.groupBy("doc_id", "tag").count(),
                ["doc_id", "tag"],
                "left",
            )
            .filter("n_segments - zeroifnull(count) <= budget")
            .select("doc_id")
        )

    def _leader_links(self) -> DataFrame:
        """Return verified edges from each set to the hash-selected leaders of its first posting lists."""
        get_postings = partial(_get_first_postings, self._similarity)
        postings = stored(
            map_texts(self._sets, get_postings, "list long, doc_id long"), "lists"
        )
        leader_agg = F.min(F.struct(F.xxhash64("doc_id", "list"), "doc_id"))
        pairs = stored(
            with_salted_aggregate(postings, "list", "leader", leader_agg, F.min)
            .withColumn("other_id", F.col("leader.doc_id"))
            .filter("doc_id <> other_id")
            # Deduplicate symmetric pairs so that mutual leaders are verified only once.
            .groupBy(F.least("doc_id", "other_id"), F.greatest("doc_id", "other_id"))
            .agg(F.min("other_id").alias("other_id"), F.max("doc_id").alias("doc_id"))
            .select("doc_id", "other_id"),
            "pairs",
        )
        other_texts = self._sets.toDF("other_id", "other_text")
        with_text = pairs.join(self._sets, "doc_id")
        text_pairs = join_lookup(
            with_text, other_texts, ["other_id"], spread_by=["doc_id"], profile=pairs
        )
        return map_texts(
            text_pairs,
            partial(_verify_candidate_pairs, self._similarity),
            "doc_id long, other_id long",
        )


def deduplicate_by_component(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep one row of ``docs`` per component, the one with the smallest id.

    Rows with a null id belong to no component and are all kept. Among rows that share an id, the
    one whose text sorts first is kept.
    """
    root_ids = components.filter("doc_id = component_id").select("doc_id")
    root_rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        root_ids, "doc_id", "left_semi"
    )
    deduplicated = first_per_key(root_rows, ["doc_id"], ["row.text"])
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def _summarize_shingle_sets(similarity: Similarity, rows: pa.RecordBatch) -> Columns:
    sets = similarity.sets(rows["text"])
    segments = similarity.segments(sets)
    segmentations = pa.StructArray.from_arrays(
        [segments.bands, np.diff(segments.offsets), segments.budgets],
        ["tag", "n_segments", "budget"],
    )
    return (
        rows["doc_id"],
        sets.sizes,
        [xxhash.xxh3_128_digest(sets[row].tobytes()) for row in range(len(rows))],
        to_list_array(
            segmentations, np.searchsorted(segments.sets, np.arange(len(rows) + 1))
        ),
    )


def _generate_segment_entries(
    similarity: Similarity, batches: Iterator[pa.RecordBatch]
) -> Iterator[np.ndarray]:
    for batch in rebatch_by_text_size(batches):
        segments = similarity.segments(similarity.sets(batch["text"]))
        signatures, segmentation_idx = segments.whole()
        owners, doc_ids = (
            batch[name].to_numpy()[segments.sets][segmentation_idx]
            for name in ("owner", "doc_id")
        )
        yield to_records(
            ENTRY_DTYPE, signatures, owners, doc_ids, segments.bands[segmentation_idx]
        )


def _get_first_postings(similarity: Similarity, rows: pa.RecordBatch) -> Columns:
    segments = similarity.segments(similarity.sets(rows["text"]))
    signatures, segmentation_idx = segments.whole()
    prefix_idx = concat_ranges(
        segments.offsets[:-1], np.minimum(np.diff(segments.offsets), _LEADER_LISTS)
    )
    return signatures[prefix_idx], rows["doc_id"].take(
        segments.sets[segmentation_idx[prefix_idx]]
    )


def _verify_candidate_pairs(similarity: Similarity, pairs: pa.RecordBatch) -> Columns:
    sets = similarity.sets(pairs["text"])
    other_sets = similarity.sets(pairs["other_text"])
    overlaps = np.array(
        [
            len(find_in_sorted(sets[row], other_sets[row])[1])
            for row in range(len(pairs))
        ]
    )
    matches = pairs.filter(similarity.holds(overlaps, sets.sizes, other_sets.sizes))
    return matches["doc_id"], matches["other_id"]


def _connect(edges: DataFrame) -> DataFrame:
    """Run ``connected_components`` after reducing each partition's edges to star graphs.

    The star edges are materialized before the shuffle because a retried task may produce different ones.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        F.least(*endpoint_cols).alias("low"), F.greatest(*endpoint_cols).alias("high")
    )
    star_edges = map_batches(
        edges.hint("rebalance", "low"),
        _compute_local_components,
        "node long, root long",
    )
    return connected_components(stored(star_edges, "stars"))


def _compute_local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for edges in coalesce_arrays(
        np.column_stack([batch["low"], batch["high"]]) for batch in batches
    ):
        nodes, endpoints = np.unique(edges, return_inverse=True)
        roots = np.arange(len(nodes))
        while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
            np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield nodes, nodes[roots]
