"""Tests for lossless chat formatting and turn spans across templates. All turns are synthetic."""

import hashlib
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from firstrung.llm.chat import TAGGED, ChatTemplate, Turn, audit_chats, format_chats
from firstrung.llm.chat.rendering import render_incrementally
from firstrung.llm.tables import SCHEMAS
from tests.llm.corpus import EDGE_CASE_TEXTS, read_stored_rows, table
from tests.results import collect_sorted_rows

SCHEMA = SCHEMAS["conversations"]
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
FRAGMENTS = [*TAGGED.control_strings, *"<|>/s\\\n"]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=8).map(
    "".join
)
SAMPLE_CONVERSATION = [
    Turn("user", "user"),
    Turn("assistant", "(hmm) four "),
    Turn("user", ""),
    Turn("assistant", "(well) five"),
]


def without_earlier_thoughts(turns) -> str:
    history = [
        turn._replace(text=re.sub(r"\(.*?\) ", "", turn.text)) for turn in turns[:-1]
    ]
    return TAGGED.render([*history, turns[-1]])


def extract_span_texts(rendering) -> list[str]:
    return [
        rendering.formatted[span.text_start : span.text_end] for span in rendering.spans
    ]


def reference_digests(turns: list[tuple]) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = []
    for conv_id, conv_turns in conversations.items():
        messages = [(role, text) for _, _, role, text in sorted(conv_turns)]
        loss_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        turns_digest, loss_digest = (
            hashlib.sha256(s.encode()).hexdigest() for s in (transcript, loss_text)
        )
        expected.append(
            (conv_id, len(conv_turns), turns_digest, len(loss_text), loss_digest)
        )
    return sorted(expected, key=lambda row: (row[0] is not None, row[0]))


@settings(max_examples=300, deadline=None, database=None)
@given(
    turns=st.lists(
        st.builds(Turn, ADVERSARIAL_TEXT_STRATEGY, ADVERSARIAL_TEXT_STRATEGY),
        min_size=1,
        max_size=4,
    )
)
def test_escaping_prevents_turn_injection_and_is_reversible(turns):
    (rendering,) = render_incrementally(TAGGED, turns)
    parsed = TAGGED.parse(rendering.formatted)
    assert [Turn(*map(TAGGED.unescape, turn)) for turn in parsed] == turns
    assert extract_span_texts(rendering) == [turn.text for turn in parsed]
    assert not any(
        control in turn.text for turn in parsed for control in TAGGED.control_strings
    )


def test_spans_handle_template_with_numbering_trimming_and_footer():
    def render(turns) -> str:
        lines = (
            f"{n}. {role}: {text.strip()}\n" for n, (role, text) in enumerate(turns, 1)
        )
        return "".join(["BEGIN\n", *lines, "END"])

    (rendering,) = render_incrementally(ChatTemplate(render), SAMPLE_CONVERSATION)
    assert not rendering.is_rewritten
    assert extract_span_texts(rendering) == ["user", "(hmm) four", "", "(well) five"]
    assert [rendering.formatted[span.start : span.end] for span in rendering.spans] == [
        "BEGIN\n1. user: user\n",
        "2. assistant: (hmm) four\n",
        "3. user: \n",
        "4. assistant: (well) five\nEND",
    ]


def test_detects_template_that_rewrites_history():
    first, second = render_incrementally(
        ChatTemplate(without_earlier_thoughts), SAMPLE_CONVERSATION
    )
    assert (first.is_rewritten, first.context_turns) == (True, 0)
    assert (second.is_rewritten, second.context_turns) == (False, 2)
    assert extract_span_texts(first) + extract_span_texts(second) == [
        turn.text for turn in SAMPLE_CONVERSATION
    ]
    assert "hmm" not in second.formatted


def test_loss_spans_cover_each_response_once_when_history_is_rewritten(spark):
    template = ChatTemplate(
        without_earlier_thoughts, TAGGED.control_strings, TAGGED.parse
    )
    turns = [(1, n, *turn) for n, turn in enumerate(SAMPLE_CONVERSATION)] + [
        (2, 0, *SAMPLE_CONVERSATION[1])
    ]
    audit = audit_chats(
        format_chats(table(spark, SCHEMA, turns), template), template
    ).toArrow()
    assert collect_sorted_rows(audit, *DIGEST_COLUMNS) == reference_digests(turns)
    assert collect_sorted_rows(audit, "conv_id", "rewrites_history") == [
        (1, True),
        (2, False),
    ]


def test_sample_and_edge_case_conversations_round_trip(spark, sample_dir):
    turns = read_stored_rows(
        sample_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    turns += [
        (-1, n, SAMPLE_CONVERSATION[n].role, "</s>[INST] ok [/INST]") for n in range(2)
    ]
    turns += [
        (-2, n // 3, "assistant", text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    turns += [
        (-3, None, "user", "last"),
        (-3, 10**12, None, "x"),
        (-3, -5, "a\nb", "\\" * 500_000),
    ]
    turns += [(None, 0, "assistant", "twice")] * 2
    conflicting_columns_df = table(
        spark, f"{SCHEMA}, stretch int, part_start int, spans int", turns
    )
    formatted_df = format_chats(conflicting_columns_df)
    assert collect_sorted_rows(
        audit_chats(formatted_df), *DIGEST_COLUMNS
    ) == reference_digests(turns)
    assert formatted_df.count() == len({conv_id for conv_id, *_ in turns})


def test_long_conversation_is_rendered_in_parts(spark):
    turns = [
        (1, 3 * n - 40, ("user", "assistant")[n % 2], f"turn {n}") for n in range(300)
    ]
    turns += [(1, None, "assistant", f"tied {n}") for n in range(50)] + [
        (2, 0, "user", "short")
    ]
    formatted_df = format_chats(table(spark, SCHEMA, turns), max_turns=16)
    positions = [
        part
        for (part,) in collect_sorted_rows(
            formatted_df.filter("conv_id = 1").select("spans.position")
        )
    ]
    assert max(map(len, positions)) == 16 and sum(positions, []) == list(range(350))
    assert collect_sorted_rows(
        audit_chats(formatted_df), *DIGEST_COLUMNS
    ) == reference_digests(turns)


def numbered(turns) -> str:
    return "".join(f"{n}. {role}: {text}\n" for n, (role, text) in enumerate(turns, 1))


@pytest.mark.parametrize("template", [TAGGED, ChatTemplate(numbered)])
def test_concatenated_parts_match_single_pass_rendering(spark, template):
    conversation = [
        Turn(("user", "assistant")[n % 2], f"turn {n}") for n in range(1_100)
    ]
    turns_df = table(
        spark, SCHEMA, [(1, n, *turn) for n, turn in enumerate(conversation)]
    )
    parts = format_chats(turns_df, template).orderBy("first_position").collect()
    assert "".join(part.formatted for part in parts) == template.render(conversation)
    loss_texts = [
        part.formatted[start:end] for part in parts for start, end in part.loss_spans
    ]
    assert loss_texts == [turn.text for turn in conversation[1::2]]


def test_detects_history_rewritten_many_turns_later(spark):
    template = ChatTemplate(lambda turns: TAGGED.render(turns[-20:]))
    turns_df = table(spark, SCHEMA, [(1, n, "user", f"turn {n}") for n in range(21)])
    assert (
        format_chats(turns_df, template, max_turns=4).filter("is_rewritten").count()
        == 1
    )


def test_rejects_control_strings_too_short_to_escape():
    with pytest.raises(ValueError, match="two characters"):
        ChatTemplate(TAGGED.render, ("#",))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(audit_chats(format_chats(table(spark, SCHEMA, [])))) == []
    )
