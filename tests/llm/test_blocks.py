"""Tests for the block shuffle: shared-key detection and bucket routing."""

import numpy as np

from solemart.llm.arrays import mix64
from solemart.llm.blocks import (
    ENTRY_DTYPE,
    to_records,
    route_to_buckets,
    find_shared_key_entries,
)

NUM_BUCKETS = 16


def make_entries(keys, ids):
    return to_records(ENTRY_DTYPE, mix64(np.asarray(keys, np.uint64)), ids, ids, 0)


def hash_hot_keys(*keys):
    return np.sort(mix64(np.array(keys, np.uint64)))


def test_bucket_routing_is_deterministic_across_task_retries():
    rng = np.random.default_rng(1)
    entries = make_entries(rng.zipf(1.3, 5000), np.arange(-2500, 2500))
    _, original_buckets = route_to_buckets(
        entries.copy(), hash_hot_keys(1, 2), NUM_BUCKETS, task=3
    )
    for batch_indices in np.array_split(rng.permutation(len(entries)), 7):
        _, retry_buckets = route_to_buckets(
            entries[batch_indices], hash_hot_keys(1, 2), NUM_BUCKETS, task=3
        )
        assert retry_buckets.tolist() == original_buckets[batch_indices].tolist()


def test_hot_key_is_distributed_evenly_across_buckets():
    _, buckets = route_to_buckets(
        make_entries([7] * 8000, np.arange(8000)), hash_hot_keys(7), NUM_BUCKETS, task=0
    )
    assert np.bincount(buckets.astype(int)).max() < 1.3 * 8000 / NUM_BUCKETS


def test_row_duplicated_across_tasks_is_distributed_to_all_buckets():
    buckets = {
        route_to_buckets(make_entries([7], 1), hash_hot_keys(7), NUM_BUCKETS, task)[1][
            0
        ]
        for task in range(200)
    }
    assert len(buckets) == NUM_BUCKETS


def test_finds_hot_and_rare_shared_keys_and_excludes_single_document_keys(spark):
    hot_rows = [(1, doc_id) for doc_id in range(1000)]
    paired_rows = [(doc_id // 2, doc_id) for doc_id in range(1000, 2000)]
    unshared_rows = [(doc_id, doc_id) for doc_id in range(2000, 2100)] * 10
    df = spark.createDataFrame(
        hot_rows + paired_rows + unshared_rows, "key long, doc_id long"
    ).repartition(3)

    def extract_entries(batches):
        for batch in batches:
            keys, ids = (column.to_numpy() for column in batch.columns)
            yield to_records(ENTRY_DTYPE, mix64(keys.view(np.uint64)), ids, ids, 0)

    shared_df = find_shared_key_entries(df, extract_entries, expected=3000)
    assert sorted(row.doc_id for row in shared_df.collect()) == list(range(2000))
