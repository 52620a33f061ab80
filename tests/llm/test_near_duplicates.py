"""Tests that ball hashing finds the same groups as brute-force fingerprint comparison."""

import re
import string
from random import Random

import numpy as np
import pytest
import xxhash

from firstrung.llm.near_duplicates import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from firstrung.llm.queries import near_duplicate_components
from firstrung.llm.text import WORD
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    generate_text,
    read_sample_texts,
    reference_connected_components,
    table,
    replace_word,
)
from tests.results import collect_sorted_rows

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_simhash(text: str | None) -> int:
    words = re.findall(WORD, (text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = [
        " ".join(words[n : n + 3])
        for n in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def test_groups_match_reference_for_sample_edge_case_long_and_duplicate_texts(
    spark, sample_dir, corpus
):
    original = generate_text(0, 400)
    texts = read_sample_texts(sample_dir)
    texts += [
        *EDGE_CASE_TEXTS,
        "two WORDS",
        generate_text(1, 100_000),
        "la " * 70_000,
        *[original] * 400,
    ]
    texts += [replace_word(original, index) for index in range(200)]
    fingerprints = [reference_simhash(text) for text in texts]
    ids = list(range(len(texts)))
    groups = reference_connected_components(
        ids, lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    )

    result_df = near_duplicate_components(
        spark, corpus(documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(result_df) == [
        (n, f"{fingerprints[n]:016x}", groups[n]) for n in ids
    ]


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3, 4])
def test_near_duplicate_pairs_yield_same_components_as_brute_force(spark, max_distance):
    rng = Random(max_distance)
    values = [0, 0b111, 2**64 - 1, 2**61 - 1, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(250):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values = sorted({(value + 2**63) % 2**64 - 2**63 for value in values})

    fingerprints_df = table(spark, "fingerprint bigint", list(zip(values)))
    pairs = set(
        collect_sorted_rows(find_near_duplicate_pairs(fingerprints_df, max_distance))
    )
    components = reference_connected_components(
        values, lambda a, b: (a, b) in pairs or (b, a) in pairs
    )
    assert components == reference_connected_components(
        values, lambda a, b: hamming_distance(a, b) <= max_distance
    )


def test_handles_null_ids_duplicate_rows_and_column_name_conflicts(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (None, first),
        (5, first),
        (5, first),
        (5, second),
        (9, second.upper()),
        (None, third),
    ]
    documents_df = table(
        spark, "doc_id bigint, text string, fingerprint int, document int", rows
    )
    groups = collect_sorted_rows(
        near_duplicate_groups(documents_df), "doc_id", "component_id"
    )
    assert groups == [(None, None), (None, 5), (5, 5), (5, 5), (5, 5), (9, 5)]

    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, third),
        *sorted([(5, first), (5, second)]),
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    assert collect_sorted_rows(near_duplicate_components(spark, corpus())) == []
