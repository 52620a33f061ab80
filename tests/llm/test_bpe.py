"""Tests that BPE encoding and decoding match the `tokenizers` library."""

import hashlib
import os
import sys
import weakref
from pathlib import Path
from random import Random
from threading import Event

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstrung.llm import bpe
from firstrung.llm.bpe import codec
from firstrung.llm.bpe.backtracking import BacktrackingEncoder
from firstrung.llm.bpe.reuse import borrowed_codec
from firstrung.llm.bpe.splitting import split_words
from firstrung.llm.queries import token_digests
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    library_tokenizer,
    generate_text,
    read_sample_texts,
    table,
)
from tests.results import get_query_plan, collect_sorted_rows

FRAGMENTS = "' 's 't 're 've 'm 'll 'd a S l e é 7 ² ! . 語 🙂 <|endoftext|>".split()
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*FRAGMENTS, *" \n\t\xa0\x1c"]), max_size=12
).map("".join)


def packed(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def reference_bpe_encode(word: bytes, vocabulary: bpe.Vocabulary) -> list[int]:
    ids = list(word)
    while candidate_merges := [
        (vocabulary.merges.index(pair), index)
        for index, pair in enumerate(zip(ids, ids[1:]))
        if pair in vocabulary.merges
    ]:
        _, index = min(candidate_merges)
        merged_token = vocabulary.tokens[ids[index]] + vocabulary.tokens[ids[index + 1]]
        ids[index : index + 2] = [vocabulary.tokens.index(merged_token)]
    return ids


@settings(max_examples=300, deadline=None, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(max_size=20), max_size=6))
def test_batch_encoding_matches_reference_tokenizer(vocabulary, texts):
    with borrowed_codec(vocabulary) as shared_codec:
        encoded = shared_codec.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [packed(reference_token_ids(text)) for text in texts]


def test_pre_tokenization_matches_reference_for_all_unicode_characters():
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    text = "".join(map(chr, code_points))
    words, _ = split_words(pa.array([text]))
    expected = library_tokenizer().pre_tokenizer.pre_tokenize_str(text)
    assert words.to_pylist() == [
        text[start:end].encode() for _, (start, end) in expected
    ]


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_reference_bpe_for_random_merge_orders(seed):
    rng = Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    mergeable_ids = list(b"ab")
    while len(merges) < 25:
        pair = rng.choice(mergeable_ids), rng.choice(mergeable_ids)
        merged_token = tokens[pair[0]] + tokens[pair[1]]
        if merged_token not in tokens and len(merged_token) <= 6:
            mergeable_ids.append(len(tokens))
            tokens.append(merged_token)
            merges.append(pair)
    vocabulary = bpe.Vocabulary(tuple(tokens), tuple(merges))
    encoder = BacktrackingEncoder(vocabulary)
    for length in range(60):
        word = bytes(rng.choices(b"ab", k=length))
        assert encoder.encode(word.decode()) == reference_bpe_encode(word, vocabulary)


def test_word_cache_eviction_does_not_change_results(vocabulary, monkeypatch):
    monkeypatch.setattr(codec, "REMEMBERED_WORDS", 8)
    small_cache_codec = codec.Codec(vocabulary)
    text = generate_text(0, 200)
    for _ in range(2):
        assert small_cache_codec.encode(pa.array([text])).to_pylist() == [
            packed(reference_token_ids(text))
        ]


def test_digests_match_reference_for_sample_edge_case_and_long_texts(
    spark, sample_dir, corpus
):
    long_texts = [
        "a" * 300_001,
        "0123456789" * 20_000,
        " " * 50_000,
        generate_text(1, 2_000) * 170,
    ]
    texts = read_sample_texts(sample_dir) + EDGE_CASE_TEXTS * 2 + long_texts
    expected = []
    for doc_id, text in enumerate(texts):
        ids = reference_token_ids(text)
        decoded = library_tokenizer().decode(ids, skip_special_tokens=False).encode()
        digests = (
            hashlib.sha256(value).hexdigest() for value in (packed(ids), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    result_df = token_digests(spark, corpus(documents=list(enumerate(texts))))
    assert get_query_plan(result_df).count("bpe(") == 1
    assert collect_sorted_rows(result_df) == expected


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark, vocabulary):
    partial_emoji_ids = reference_token_ids("🙂")[:1]
    id_sequences = [partial_emoji_ids + [64], [64, 99_999, 2**32 - 1, 50_256], []]
    values = [*map(packed, id_sequences), packed([64]) + b"\x01", None]
    encoded_df = table(spark, "n int, token_ids binary", list(enumerate(values)))
    decoded_df = bpe.decode(encoded_df, vocabulary)
    expected = [
        library_tokenizer().decode(ids, skip_special_tokens=False)
        for ids in id_sequences
    ]
    assert collect_sorted_rows(decoded_df, "n", "decoded") == list(
        enumerate([*expected, "a", ""])
    )


def test_overwrites_output_column_and_preserves_other_columns(spark, vocabulary):
    input_df = table(
        spark, "text string, token_ids int, `a.b` int", [("Hi there", 1, 2)] * 2
    )
    result_df = bpe.decode(bpe.encode(input_df, vocabulary), vocabulary)
    assert (
        collect_sorted_rows(result_df)
        == [("Hi there", packed(reference_token_ids("Hi there")), 2, "Hi there")] * 2
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        collect_sorted_rows(bpe.round_trip(make_documents_df(spark, []), vocabulary))
        == []
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json")


def test_codec_is_reused_and_released_after_idle_timeout(vocabulary):
    released = Event()
    with borrowed_codec(vocabulary, idle_seconds=60) as first:
        weakref.finalize(first, released.set)
    with borrowed_codec(vocabulary, idle_seconds=0.5) as second:
        assert second is first
        del first, second
        assert not released.is_set()
    assert released.wait(10)
