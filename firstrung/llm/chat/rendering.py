"""Find turn spans in rendered output, treating the template as a black box.

Each prefix of the conversation is rendered in order, and the difference from the previous output
is the new turn's span. The turn's text is located within it by rendering again with a placeholder.
A template rewrites history if a new output changes the text of an earlier turn.
"""

from collections.abc import Iterator, Sequence
from os.path import commonprefix
from typing import NamedTuple

from firstrung.llm.chat.templates import ChatTemplate, Turn

# Unicode private-use characters are unaffected by trimming and case conversion.
_PLACEHOLDER = "\ue000{}\ue001"


class Span(NamedTuple):
    """Zero-based code point offsets of a turn and its text in the rendered output."""

    position: int
    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    """Rendered text and turn spans. The first `context_turns` have spans in earlier renderings."""

    formatted: str
    context_turns: int
    spans: list[Span]
    is_rewritten: bool


def render_incrementally(
    template: ChatTemplate, turns: Sequence[Turn], first_position: int = 0
) -> Iterator[Rendering]:
    """Yield a rendering before each history rewrite, then a final rendering of all turns.

    Each turn therefore has a span in exactly one rendering, in its original context.
    """
    history, spans, prev_output = [], [], ""
    for position, (role, text) in enumerate(turns, first_position):
        history.append(Turn(template.escape(role), template.escape(text)))
        output = template.render(history)
        prefix_length = _common_prefix_length(prev_output, output)
        text_start, text_end = _find_last_text(template, history, output)
        start = min(prefix_length, text_start)
        if spans and start < spans[-1].text_end:
            yield Rendering(
                prev_output, spans[0].position - first_position, spans, True
            )
            spans, start = [], text_start
        elif spans:
            # A suffix emitted only after the last turn moves to the new one; this is not a rewrite.
            spans[-1] = spans[-1]._replace(end=start)
        spans.append(Span(position, role, start, len(output), text_start, text_end))
        prev_output = output
    yield Rendering(prev_output, len(history) - len(spans), spans, False)


def render_continuation(
    template: ChatTemplate, turns: Sequence[Turn], first_position: int
) -> Rendering:
    """Render only the text that later turns append to an additive template's output."""
    # Any turn works as dummy history, since an additive template appends the same text regardless.
    (rendering,) = render_incrementally(
        template, [turns[0], *turns], first_position - 1
    )
    history_span, *continuation_spans = rendering.spans
    spans = [
        Span(position, role, *(offset - history_span.end for offset in offsets))
        for position, role, *offsets in continuation_spans
    ]
    return Rendering(rendering.formatted[history_span.end :], 0, spans, False)


def _find_last_text(
    template: ChatTemplate, turns: list[Turn], output: str
) -> tuple[int, int]:
    """Return the offsets of the last turn's text, or an empty range if the template omits it."""
    placeholder = _PLACEHOLDER.format(len(output))
    probe = template.render([*turns[:-1], turns[-1]._replace(text=placeholder)])
    head, found, tail = probe.rpartition(placeholder)
    if not found:
        return len(output), len(output)
    start = _common_prefix_length(head, output)
    return start, len(output) - _common_prefix_length(tail[::-1], output[start:][::-1])


def _common_prefix_length(prefix: str, text: str) -> int:
    return len(prefix if text.startswith(prefix) else commonprefix([prefix, text]))
