"""Tests that sequence packing preserves all tokens, uses best fit and has high utilization."""

import zlib
from itertools import groupby
from operator import itemgetter
from random import Random

import numpy as np
import pytest

from firstrung.llm.packing import CAPACITY, OpenBins, pack_documents, assemble_sequences
from firstrung.llm.queries import packed_pieces
from firstrung.session import overridden
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    generate_text,
    read_sample_texts,
    table,
)
from tests.results import LARGE_DATA_SETTINGS, collect_sorted_rows

SCHEMA = "doc_id bigint, token_ids binary"


def serialize_token_ids(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_packing_offsets(
    lengths: list[int], capacity: int, max_open_bins: int
) -> list[int]:
    """Compute each piece's best-fit offset with a linear scan of open bin fill levels."""
    fill_levels, offsets = [], []
    for length in lengths:
        offset = max(
            (level for level in fill_levels if level + length <= capacity), default=0
        )
        if offset:
            fill_levels.remove(offset)
        if offset + length < capacity:
            fill_levels.append(offset + length)
        if len(fill_levels) > max_open_bins:
            fill_levels.remove(max(fill_levels))
        offsets.append(offset)
    return offsets


def sequence_lengths(pieces) -> list[int]:
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = []
    for _, placements in groupby(
        collect_sorted_rows(pieces, "sequence_id", "offset", "length"), itemgetter(0)
    ):
        lengths.append(0)
        for _, offset, length in placements:
            assert offset == lengths[-1]
            lengths[-1] += length
    return lengths


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_bin_selection_matches_linear_scan(limit):
    lengths = Random(limit).choices(range(1, 101), k=2_000)
    bins = OpenBins(100, limit)
    assert [bins.place(length)[1] for length in lengths] == reference_packing_offsets(
        lengths, 100, limit
    )


def test_closes_fullest_bin_first():
    bins = OpenBins(capacity=10, limit=2)
    placements = [bins.place(length) for length in (6, 9, 7, 1, 4)]
    assert placements == [(0, 0), (1, 0), (2, 0), (2, 7), (0, 6)]


def test_packs_every_token_exactly_once(spark, sample_dir, corpus):
    boundary_texts = [
        " a" * (num_tokens - 1) for num_tokens in (2047, 2048, 2049, 4096, 4097)
    ]
    texts = read_sample_texts(sample_dir)
    texts += [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(0, 40_000)]
    expected = []
    for doc_id, text in enumerate(texts):
        ids = [*reference_token_ids(text), 0]
        for piece, end in enumerate(reversed(range(len(ids), 0, -CAPACITY))):
            start = max(end - CAPACITY, 0)
            expected.append(
                (
                    doc_id,
                    piece,
                    start,
                    end - start,
                    zlib.crc32(serialize_token_ids(ids[start:end])),
                )
            )

    pieces = packed_pieces(spark, corpus(documents=list(enumerate(texts)))).toArrow()
    assert (
        collect_sorted_rows(pieces, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == CAPACITY and np.mean(lengths) > 0.995 * CAPACITY


def test_parallel_packing_is_independent_of_input_partitioning(spark):
    rng = Random(0)
    encoded_rows = [
        (n, serialize_token_ids([n] * rng.randrange(25))) for n in range(400)
    ]
    documents_df = table(
        spark, SCHEMA, encoded_rows + [(7, serialize_token_ids([1]))] * 200
    )
    with overridden(
        spark, LARGE_DATA_SETTINGS | {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}
    ):
        pieces = pack_documents(
            documents_df.repartition(5), capacity=16, open_bins=8
        ).toArrow()
    assert collect_sorted_rows(pieces) == collect_sorted_rows(
        pack_documents(documents_df.coalesce(1), capacity=16, open_bins=8)
    )
    assert max(sequence_lengths(pieces)) == 16


def test_assembles_pieces_in_offset_order(spark):
    documents_df = table(
        spark,
        SCHEMA,
        [(1, serialize_token_ids([5])), (2, serialize_token_ids([6, 7, 8]))],
    )
    (sequence,) = assemble_sequences(
        pack_documents(documents_df, capacity=6, end_id=9)
    ).collect()
    assert sequence.token_ids == serialize_token_ids([6, 7, 8, 9, 5, 9])
    assert [tuple(piece) for piece in sequence.pieces] == [(0, 4, 2), (4, 2, 1)]


def test_handles_nulls_duplicate_rows_and_column_name_conflicts(spark):
    rows = [(None, serialize_token_ids([4]), 1, 2), (1, None, 1, 2), (1, None, 1, 2)]
    documents_df = table(spark, f"{SCHEMA}, lane int, length int", rows)
    placements = collect_sorted_rows(
        pack_documents(documents_df), "doc_id", "length", "offset"
    )
    assert placements == [(None, 2, 0), (1, 1, 2), (1, 1, 3)]
    assert collect_sorted_rows(
        pack_documents(documents_df, end_id=None), "doc_id", "length"
    ) == [(None, 1)]


def test_empty_input_returns_no_rows(spark, corpus):
    assert collect_sorted_rows(packed_pieces(spark, corpus())) == []
