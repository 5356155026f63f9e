"""Best-fit packing of documents into training sequences, splitting only oversized documents.

``tokenize_into_pieces`` tokenizes and splits, ``assign_pieces_to_sequences`` assigns each piece a
sequence and offset, and ``assemble_sequences`` concatenates the token ids. Assignment needs only
lengths, so a caller that stores the token ids elsewhere can leave them out of the shuffle.
"""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from solemart.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from solemart.llm.batches import (
    Columns,
    arrow_schema,
    select_id_and_text,
    map_texts,
    stored,
)
from solemart.llm.cutting_plan import Configuration, plan_sequences
from solemart.llm.tokenization import ENCODING_SLICE_BYTES, make_encoder_factory
from solemart.operators.sizes import shuffle_partitions

_ID_BYTES = 4
_PIECE_FIELDS = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_FIELDS = (
    "length long, first_rank long, end_rank long, first_sequence long, offset long"
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Only documents over capacity are split, and only the first piece may be short. Each row has
    ``doc_id``, a zero-based ``piece``, ``start`` within the document, ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing only
    ``end_id``. Every input row is treated as a document, even if its id is null or duplicated.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, vocabulary)

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids, offsets = get_encoder().ids(batch["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_idx = offsets_to_parent_indices(counts_to_offsets(piece_counts))
        piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
        length = np.minimum(end, capacity)
        byte_offsets = (counts_to_offsets(length) * _ID_BYTES).astype(np.int32)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(token_ids.astype("<u4", copy=False)),
        ]
        packed_ids = pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers)
        return (
            batch["doc_id"].take(doc_idx),
            piece_idx,
            end - length,
            length,
            packed_ids,
        )

    return map_texts(
        select_id_and_text(docs),
        tokenize_and_split,
        _PIECE_FIELDS,
        ENCODING_SLICE_BYTES,
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add a zero-based ``sequence_id`` and an ``offset`` within it, based on each row's ``length``.

    The configuration linear program builds a packing plan from the length histogram, which has at
    most ``capacity`` rows. The n-th piece of each length is assigned the n-th slot of that length.
    Ranking is salted to handle skew, since most pieces may have the same length. Ties are
    broken by ``doc_id`` and ``piece``.
    """
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    plan = plan_sequences(dict(pieces.groupBy("length").count().collect()), capacity)

    salt = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shuffle_partitions(pieces)))
    salted = pieces.select("length", salt.alias("salt"), F.struct("*").alias("row"))
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    group_offsets = (
        salted.groupBy("length", "salt").count().withColumn("end", running_count)
    )
    group_window = Window.partitionBy("length", "salt").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = (
        salted.withColumn("place", F.row_number().over(group_window))
        .join(group_offsets, ["length", "salt"])
        .withColumn("rank", F.col("end") - F.col("place"))
    )
    return (
        ranked.join(F.broadcast(_build_slots(pieces.sparkSession, plan)), "length")
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr(
            "row.*", "first_sequence + rank - first_rank AS sequence_id", "offset"
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"), F.sum("length").alias("length"))
        .selectExpr(
            "sequence_id",
            "length",
            "aggregate(parts.ids, binary(''), (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def _build_slots(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Build one row per configuration slot, mapping a range of piece ranks to consecutive sequences."""
    slots = []
    next_rank = defaultdict(int)
    first_sequence = 0
    for lengths, num_sequences in sorted(plan.items(), reverse=True):
        for length, offset in zip(
            lengths, accumulate(lengths, initial=0), strict=False
        ):
            slots.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_sequences,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += num_sequences
        first_sequence += num_sequences
    rows = pa.array(slots, pa.struct(arrow_schema(_SLOT_FIELDS)))
    return spark.createDataFrame(pa.Table.from_struct_array(rows))
