import math
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import read_table_rows
from tillwatch.llm.jobs import shard_report
from tillwatch.llm.sharding import (
    CommunicationMatrix,
    sample_multivariate_hypergeometric,
    shuffle_into_shards,
    write_shards,
)


def test_matrix_preserves_marginal_totals_above_one_billion_rows():
    source_sizes = np.array([5, 0, 3 * 10**10, 7, 10**10])
    target_sizes = np.full(4, 10**10 + 3)
    matrix = np.array(
        [CommunicationMatrix(source_sizes, target_sizes, 1).row(i) for i in range(5)]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_sizes).all() and (
        matrix.sum(axis=0) == target_sizes
    ).all()


def test_counts_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    sizes = np.array([4, 3, 2])
    trials = 20_000
    frequencies = Counter(
        tuple(sample_multivariate_hypergeometric(rng, sizes, 4)) for _ in range(trials)
    )
    assert len(frequencies) == 11
    for counts, frequency in frequencies.items():
        probability = math.prod(map(math.comb, sizes, counts)) / math.comb(9, 4)
        assert frequency / trials == pytest.approx(probability, abs=0.01)


def test_row_assignments_are_uniformly_distributed():
    row_ids = np.array([0, 1, 1 << 33, 2 << 33])
    matrices = (
        CommunicationMatrix(np.array([2, 1, 1]), np.array([2, 2]), seed)
        for seed in range(3000)
    )
    frequencies = Counter(tuple(next(matrix.deal([row_ids]))) for matrix in matrices)
    assert len(frequencies) == 6 and all(
        430 < frequency < 570 for frequency in frequencies.values()
    )


@pytest.mark.parametrize(("rows", "shards"), [(3, 5), (1003, 4)])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, rows, shards):
    skewed_df = spark.range(0, 2 * rows, numPartitions=7).filter(f"id < {rows}")
    result = shuffle_into_shards(skewed_df, shards).collect()
    assert sorted(row.id for row in result) == list(range(rows))
    assert {(row.slot, row.shard) for row in result} == {
        divmod(i, shards) for i in range(rows)
    }


def test_shuffle_order_is_random_and_reproducible_by_seed(spark):
    def collect_shuffled_ids(seed):
        shuffled_df = shuffle_into_shards(
            spark.range(0, 2000, numPartitions=4), 2, seed
        )
        return [row.id for row in shuffled_df.orderBy("shard", "slot").collect()]

    shuffled_ids = collect_shuffled_ids(1)
    assert shuffled_ids == collect_shuffled_ids(1) != collect_shuffled_ids(2)
    assert abs(np.corrcoef(shuffled_ids, range(2000))[0, 1]) < 0.08
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.08


def test_output_is_partitioned_by_shard_and_sorted_by_slot(spark, tmp_path):
    assert (
        write_shards(shuffle_into_shards(spark.range(90), 3), str(tmp_path)).count()
        == 90
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in tmp_path.glob("*/shard=1/part*")
    ]
    assert all(slots == sorted(slots) for slots in slots_per_file)
    assert sorted(slot for slots in slots_per_file for slot in slots) == list(range(30))


def test_shard_report_has_document_metadata_and_balanced_shards(spark, sample_dir):
    report = shard_report(spark, sample_dir).collect()
    bytes_by_id = {
        row["doc_id"]: row["text"].encode() for row in read_table_rows(sample_dir)
    }
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in bytes_by_id.items()
    ]
    assert sorted(row[:4] for row in report) == sorted(expected)
    shard_sizes = Counter(row.shard for row in report)
    assert (
        set(shard_sizes) == set(range(40))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
