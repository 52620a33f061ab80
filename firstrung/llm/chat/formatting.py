"""Apply a chat template to a DataFrame of conversation turns."""

from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_last,
    call_function,
    col,
    floor,
    isnull,
    lit,
    struct,
)

from firstrung.llm.chat.rendering import render_continuation, render_incrementally
from firstrung.llm.chat.templates import TAGGED, ChatTemplate, Turn
from firstrung.llm.tasks import map_rows
from firstrung.llm.text import sanitize_utf8
from firstrung.operators.joins import size_aware_join
from firstrung.operators.ranking import running_total
from firstrung.sinks.scratch import materialize

# Rendering every prefix is quadratic in the number of turns, so additive templates render in parts.
MAX_TURNS = 512

_SPAN = "struct<position bigint, role string, start int, end int, text_start int, text_end int>"
_RENDERING = (
    f"formatted string, context_turns int, spans array<{_SPAN}>, is_rewritten boolean"
)


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = TAGGED,
    loss_roles: Sequence[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Render the rows (`conv_id`, `turn`, `role`, `text`) of each conversation, in turn order.

    Returns `conv_id`, the `formatted` text, the turn `spans` starting at `first_position`, and the
    `loss_spans` (`start`, `end`) covering the text of `loss_roles`. Each conversation produces one
    row, flagged `is_whole`, with two exceptions that both preserve every turn:

    - If adding a turn makes the template change earlier text, the previous output is emitted as a
      separate row, flagged `is_rewritten`. The next row counts those turns as `context_turns`.
    - If the template `is_additive`, a conversation that reaches `max_turns` is split into parts
      that are distributed across tasks and concatenate to the full rendering. Non-additive
      templates render the full history at every turn, in a single task and in quadratic time.

    Null roles and texts are treated as empty strings. Null turns sort last, ties are broken by role
    and then text, and duplicate rows are kept as separate turns. Rows with a null `conv_id` form
    one conversation. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    chunk_size = max_turns if template.is_additive else None

    def render_parts(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, position), part in groupby(
            rows, itemgetter("conv_id", "part_start")
        ):
            while chunk := [
                Turn(row["role"], row["text"]) for row in islice(part, chunk_size)
            ]:
                is_single_chunk = position == 0 and len(chunk) != chunk_size
                if position == 0:
                    renderings = render_incrementally(template, chunk)
                else:
                    renderings = [render_continuation(template, chunk, position)]
                for rendering in renderings:
                    is_whole = is_single_chunk and len(rendering.spans) == len(chunk)
                    yield {
                        "conv_id": conv_id,
                        "is_whole": is_whole,
                        **rendering._asdict(),
                    }
                position += len(chunk)

    cleaned_df = turns_df.select(
        "conv_id",
        "turn",
        *(sanitize_utf8(name).alias(name) for name in ("role", "text")),
    )
    if template.is_additive:
        parts_df = _add_part_start(cleaned_df, max_turns)
    else:
        parts_df = cleaned_df.withColumn("part_start", lit(0))
    sorted_df = (
        parts_df.repartition("conv_id", "part_start")
        .sortWithinPartitions(
            "conv_id", "part_start", asc_nulls_last("turn"), "role", "text"
        )
        .select("conv_id", "part_start", "role", "text")
    )
    id_type = turns_df.schema["conv_id"].dataType.simpleString()
    loss_spans = F.filter("spans", lambda span: span["role"].isin(list(loss_roles)))
    loss_bounds = loss_spans["text_start"].alias("start"), loss_spans["text_end"].alias(
        "end"
    )
    schema = f"conv_id {id_type}, is_whole boolean, {_RENDERING}"
    return map_rows(sorted_df, render_parts, schema).withColumns(
        {
            "loss_spans": arrays_zip(*loss_bounds),
            "first_position": col("spans")[0]["position"],
        }
    )


def _add_part_start(turns_df: DataFrame, max_turns: int) -> DataFrame:
    """Add `part_start`, the first position of each turn's part (0 for unsplit conversations).

    Turns are counted per bucket of turn numbers, so no task has to sort a whole conversation.
    """
    bucket = call_function("div", col("turn").cast("bigint"), lit(max_turns))
    bucket_key = struct(
        "conv_id", isnull("turn").alias("is_last"), bucket.alias("number")
    )
    bucketed_df = turns_df.withColumn("stretch", bucket_key)
    preceding_count = running_total("count", "stretch", "stretch.conv_id") - col(
        "count"
    )
    part_window = Window.partitionBy(
        "stretch.conv_id", floor(col("before") / max_turns)
    )
    later_parts_df = (
        bucketed_df.groupBy("stretch")
        .count()
        .withColumn("before", preceding_count)
        .filter(col("before") >= max_turns)
        .select("stretch", F.min("before").over(part_window).alias("part_start"))
    )
    return size_aware_join(
        bucketed_df, materialize(later_parts_df), "stretch", "left"
    ).fillna(0, "part_start")
