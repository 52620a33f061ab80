"""End-to-end tests that each pipeline stage's results propagate to the packed sequences."""

import numpy as np

import corpus_pipeline
from firstrung.llm.tables import SCHEMAS
from firstrung.sinks.tables import replace_table
from tests.llm.corpus import reference_token_ids, generate_text, table
from tests.results import collect_sorted_rows

FOOTER = "Subscribe to the newsletter."
FIRST = generate_text(1, 3_000)
SECOND = generate_text(2, 60)
LONG = generate_text(3, 30_000)
TEXTS = {
    1: f"{FIRST}\n{FOOTER}",
    2: f"{SECOND}\n{FOOTER}",
    # Same words with different line breaks, so only the near-duplicate stage detects it.
    3: FIRST.replace(" the ", "\nthe "),
    4: generate_text(4, 80).upper(),
    5: None,
    6: "",
    7: LONG,
}
EXPECTED_RETAINED_TEXTS = {1: TEXTS[1], 2: SECOND, 7: LONG}


def test_packed_pieces_reconstruct_retained_documents(spark, corpus):
    pieces_df = corpus_pipeline.run(spark, corpus(documents=list(TEXTS.items())))
    token_ids_by_doc = dict.fromkeys(EXPECTED_RETAINED_TEXTS, b"")
    for doc_id, _, token_ids in collect_sorted_rows(
        pieces_df, "doc_id", "piece", "token_ids"
    ):
        token_ids_by_doc[doc_id] += token_ids
    for doc_id, text in EXPECTED_RETAINED_TEXTS.items():
        assert np.frombuffer(token_ids_by_doc[doc_id], "<u4").tolist() == [
            *reference_token_ids(text),
            0,
        ]


def test_stages_preserve_schema_and_handle_duplicate_rows(spark, tmp_path):
    schema = f"{SCHEMAS['documents']}, kept int, removed_lines int, fingerprint int"
    documents_df = table(
        spark, schema, [(n, TEXTS[n], "en", None, -1, 7, 8, 9) for n in [*TEXTS, 2]]
    )
    expected_dtypes = documents_df.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        documents_df = replace_table(
            stage(spark, documents_df, str(tmp_path)), f"{tmp_path}/{name}"
        )
        assert documents_df.dtypes == expected_dtypes
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(documents_df, "doc_id")]
        )
    assert doc_ids_by_stage == [[1, 2, 2, 3, 7], [1, 2, 2, 3, 7], [1, 2, 7]]
    expected = [
        (n, text, "en", None, len(text), 7, 8, 9)
        for n, text in EXPECTED_RETAINED_TEXTS.items()
    ]
    assert collect_sorted_rows(documents_df) == expected


def test_empty_input_returns_no_rows(spark, corpus):
    assert collect_sorted_rows(corpus_pipeline.run(spark, corpus())) == []
