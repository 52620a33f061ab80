"""Parse formatted conversations to verify that no turns or training text were lost."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from firstrung.llm.chat.templates import TAGGED, ChatTemplate
from firstrung.llm.tasks import map_rows

_DIGESTS = """
    digests struct<n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
                   formatted_chars bigint, rewrites_history boolean>
"""
_PART = """
    first_position bigint, formatted string, context_turns int, is_rewritten boolean,
    loss_spans array<struct<start int, end int>>
"""


def audit_chats(formatted_df: DataFrame, template: ChatTemplate = TAGGED) -> DataFrame:
    """Compute per-conversation digests and counts from the formatted text of `format_chats`.

        n_turns, turns_sha256      turns parsed by the template, each hashed as role, \\n, text, \\n
        loss_chars, loss_sha256    text in the loss spans, unescaped and joined without separators
        formatted_chars            output length in code points
        rewrites_history           whether the template changed earlier text

    Single-row conversations are hashed before the shuffle. Multi-row conversations are shuffled to
    one partition and sorted, since hashing is order-dependent, then streamed one row at a time.
    """
    if template.parse is None:
        raise ValueError("only a template that can parse its output can be audited")

    def compute_digests(parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        totals = {
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
            "rewrites_history": False,
        }
        for part in parts:
            output = part["formatted"]
            for turn in template.parse(output)[part["context_turns"] :]:
                turns_hash.update(
                    template.unescape(f"{turn.role}\n{turn.text}\n").encode()
                )
                totals["n_turns"] += 1
            for span in part["loss_spans"]:
                text = template.unescape(output[span["start"] : span["end"]])
                loss_hash.update(text.encode())
                totals["loss_chars"] += len(text)
            totals["formatted_chars"] += len(output)
            totals["rewrites_history"] |= part["is_rewritten"]
        return totals | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def hash_single_row_chats(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            yield (
                {"conv_id": row["conv_id"], "digests": compute_digests([row])}
                if row["is_whole"]
                else row
            )

    def hash_remaining_chats(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, precomputed_digests), parts in groupby(
            rows, itemgetter("conv_id", "digests")
        ):
            yield {
                "conv_id": conv_id,
                "digests": precomputed_digests or compute_digests(parts),
            }

    schema = (
        f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, {_DIGESTS}"
    )
    sorted_df = (
        map_rows(
            formatted_df.drop("spans"), hash_single_row_chats, f"{schema}, {_PART}"
        )
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_position")
    )
    return map_rows(sorted_df, hash_remaining_chats, schema).select(
        "conv_id", "digests.*"
    )
