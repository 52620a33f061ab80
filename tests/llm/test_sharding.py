"""Tests that sharding produces a balanced, reproducible random permutation of the rows."""

import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from firstrung.llm.queries import SHARDS, shard_assignments
from firstrung.llm.sharding import (
    assign_shards,
    get_shard_and_slot,
    permute_index,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, read_sample_texts, table
from tests.results import get_query_plan, collect_sorted_rows


def round_robin_assignments(num_rows: int, num_shards: int) -> list[tuple[int, int]]:
    return sorted(
        (position % num_shards, position // num_shards) for position in range(num_rows)
    )


@pytest.mark.parametrize("count", [1, 2, 5, 64, 65, 1_090, 10_001])
def test_permute_index_is_bijective_for_any_range(spark, count):
    positions_df = spark.range(count).select(
        permute_index(col("id"), count, seed=3).alias("position")
    )
    assert collect_sorted_rows(positions_df) == list(zip(range(count)))


def test_permutation_decorrelates_adjacent_indices_at_trillion_row_scale(spark):
    num_rows = 10**12 + 7
    indices_df = spark.range(num_rows - 5_000, num_rows)
    _, positions = zip(
        *collect_sorted_rows(
            indices_df.withColumn("position", permute_index(col("id"), num_rows))
        )
    )
    assert (
        len(set(positions)) == 5_000
        and 0 <= min(positions)
        and max(positions) < num_rows
    )
    assert np.mean(positions) == pytest.approx(num_rows / 2, rel=0.05)
    assert abs(np.corrcoef(positions[:-1], positions[1:])[0, 1]) < 0.05


def test_assigns_each_document_a_unique_slot_without_python_udfs(
    spark, sample_dir, corpus
):
    texts = read_sample_texts(sample_dir)
    texts += [*EDGE_CASE_TEXTS, "é" * 1_000_000, *["copied"] * 500]
    assignments_df = shard_assignments(spark, corpus(documents=list(enumerate(texts))))
    assert not re.search("Python|Arrow|Pandas", get_query_plan(assignments_df))

    encoded = [(text or "").encode() for text in texts]
    expected = [
        (n, len(raw) + 8, zlib.crc32(raw), "rows", None)
        for n, raw in enumerate(encoded)
    ]
    assert (
        collect_sorted_rows(
            assignments_df, "doc_id", "size", "text_crc32", "law", "grown_shard"
        )
        == expected
    )
    assert collect_sorted_rows(
        assignments_df, "shard", "slot"
    ) == round_robin_assignments(len(texts), SHARDS)


def test_assignments_depend_on_seed_but_not_partitioning(spark):
    first_epoch_df = assign_shards(spark.range(500, numPartitions=1), 7, seed=1)
    assert collect_sorted_rows(
        assign_shards(spark.range(499, -1, -1).repartition(5), 7, seed=1)
    ) == collect_sorted_rows(first_epoch_df)

    shard, slot = get_shard_and_slot(col("row_number"), 500, 7, seed=2)
    next_epoch_rows = collect_sorted_rows(
        first_epoch_df.withColumns({"shard": shard, "slot": slot})
    )
    assert (
        next_epoch_rows
        == collect_sorted_rows(assign_shards(spark.range(500), 7, seed=2))
        != collect_sorted_rows(first_epoch_df)
    )


@pytest.mark.parametrize("keys", [None, ["doc_id"]])
def test_handles_nulls_ties_duplicate_rows_and_column_name_conflicts(spark, keys):
    rows = [(None, None), (None, "a"), (1, "a"), (1, "a"), (1, "b")]
    schema = (
        "doc_id int, text string, hash_range int, shard string, `a.b` map<int, int>"
    )
    input_df = table(spark, schema, [(*row, 9, "x", {1: 2}) for row in rows])
    assignments_df = assign_shards(input_df, 8, keys=keys)
    assert collect_sorted_rows(assignments_df, "doc_id", "text", "hash_range") == [
        (*row, 9) for row in rows
    ]
    assert collect_sorted_rows(
        assignments_df, "shard", "slot"
    ) == round_robin_assignments(5, 8)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(50), 2), f"{tmp_path}/out", rows_per_file=10)
    for shard in range(2):
        part_files = sorted((tmp_path / f"out/shard={shard}").glob("part=*/*.parquet"))
        slots = [
            pq.read_table(path, partitioning=None)["slot"].to_pylist()
            for path in part_files
        ]
        assert slots == [list(range(10)), list(range(10, 20)), list(range(20, 25))]


def test_empty_input_returns_no_rows(spark, corpus):
    assert collect_sorted_rows(shard_assignments(spark, corpus())) == []
