"""Tests that line deduplication keeps one line per connected component and all other lines."""

from random import Random
from string import ascii_lowercase

import duckdb
import numpy as np
import pytest
from hypothesis import strategies as st
from firstrung.llm.line_dedup import dedup_lines
from firstrung.llm.queries import deduplicate_document_lines
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    table,
    replace_word,
)
from tests.results import collect_sorted_rows

SHORT_LINE_STRATEGY = st.text("ab ", max_size=40)


def to_int64_words(bits: int) -> list[int]:
    return [((bits >> shift) + 2**63) % 2**64 - 2**63 for shift in range(0, 256, 64)]


def test_removes_only_duplicate_lines(spark):
    paragraph = generate_text(0, 900)
    long_line = generate_text(1, 60_000)
    reordered = " ".join(reversed(paragraph.split()))
    cases = [
        (f"All rights reserved.\n\n{paragraph}\n---\nÉté à Paris\n東京、大阪", []),
        (
            f"{generate_text(2, 20)}\n  ALL rights,  reserved!\r\n\n---\nÉTÉ À PARIS\n東京 大阪。\n",
            [1, 4, 5],
        ),
        (f"{replace_word(paragraph, 400)}\n{reordered}", [0]),
        ("Echo\necho\nEcho\nEcho 2", [1, 2]),
        ("all rights reserved", [0]),
        ("Copyright 2023 by the authors\n12 345 6789", []),
        ("Copyright 1999 by the authors\n98 765 4321", [0]),
        (long_line, []),
        (f"inserted {long_line} appended\nlast line", [0]),
        ("", []),
    ]
    expected = [
        (
            doc_id,
            "\n".join(
                line for i, line in enumerate(text.split("\n")) if i not in removed
            ),
            removed,
        )
        for doc_id, (text, removed) in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(
            dedup_lines(make_documents_df(spark, [text for text, _ in cases]))
        )
        == expected
    )


def test_deduplicates_large_near_duplicate_group_and_keeps_unique_lines(spark, corpus):
    boilerplate = generate_text(0, 600)
    unique_lines = [
        f"{generate_text(n, 8)}\n{generate_text(-n - 10_000, 30)}"
        for n in range(1, 601)
    ]
    texts = [
        f"{lines}\n{replace_word(boilerplate, n)}"
        for n, lines in enumerate(unique_lines)
    ]
    result_df = deduplicate_document_lines(
        spark, corpus(documents=list(enumerate(texts)))
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == list(
        enumerate([texts[0], *unique_lines[1:]])
    )


def test_deduplicates_short_lines_with_one_word_changed_at_any_position(spark):
    rng = Random(0)

    def generate_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=6))

    originals, near_duplicates = [], []
    for length in (6, 8, 11, 17, 30):
        for index in range(length):
            originals.append(" ".join(generate_word() for _ in range(length)))
            near_duplicates.append(replace_word(originals[-1], index, generate_word()))
    texts = ["\n".join(originals), "\n".join(near_duplicates)]
    assert collect_sorted_rows(
        dedup_lines(make_documents_df(spark, texts)), "doc_id", "text"
    ) == [(0, texts[0]), (1, "")]


def test_handles_nulls_duplicate_rows_and_column_name_conflicts(spark):
    rows = [(None, "shared\nown"), (1, "shared"), (1, "shared"), (2, None)]
    rows += [(3, "x\nshared"), (3, "y")]
    schema = "doc_id bigint, text string, document int, removed int, removed_lines int"
    result_df = dedup_lines(table(spark, schema, [(*row, 7, 8, 9) for row in rows]))
    assert collect_sorted_rows(result_df) == [
        (None, "own", 7, 8, [0]),
        (1, "shared", 7, 8, []),
        (1, "shared", 7, 8, []),
        (2, None, 7, 8, []),
        (3, "x", 7, 8, [1]),
        (3, "y", 7, 8, []),
    ]


def test_empty_input_returns_no_rows(spark, corpus):
    assert collect_sorted_rows(deduplicate_document_lines(spark, corpus())) == []
