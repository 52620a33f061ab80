"""Substring search for a table of terms, without a cross join between texts and terms.

Terms are indexed by their two-byte prefix (`lead`). Wherever a text contains an indexed prefix, a
window as long as that prefix's longest term is extracted, joined to its terms and verified. Only
these windows can be shuffled, never the full text.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    substring,
    transform,
    unhex,
    when,
)

from firstrung.functions.columns import with_column_once
from firstrung.functions.text import or_blank
from firstrung.operators.joins import size_aware_join
from firstrung.sinks.scratch import materialize

# Two bytes allow at most 65,536 prefixes, which bounds the broadcast size.
_PREFIX_BYTES = 2
# Sentinel that never occurs in UTF-8. Appended to every text, it acts as a term that all rows match.
_END_MARK = b"\xff" * _PREFIX_BYTES
_WORD_CHARACTERS = f"{string.ascii_letters}{string.digits}+#"


def count_mentions(
    df: DataFrame,
    text: Column,
    terms: DataFrame,
    by: Sequence[str],
    whole_words: bool = False,
) -> DataFrame:
    """Count the `rows` whose full text contains each term, grouped by `term` and the `by` columns.

    The null term holds each group's total row count, so computing shares needs no second scan.
    """
    mentions = find_mentions(df, text, terms, by, whole_words)
    return mentions.groupBy("term", *by).agg(count_distinct("row").alias("rows"))


def find_mentions(
    df: DataFrame,
    text: Column,
    terms: DataFrame,
    keep_cols: Sequence[str],
    whole_words: bool = False,
) -> DataFrame:
    """Return each occurrence of a `term`, with a generated `row` ID and that row's `keep_cols`.

    `terms` has one column of distinct, non-empty strings. Every row also matches a null term. With
    `whole_words`, no ASCII letter, digit, '+' or '#' may directly precede or follow a term.
    """
    term_index = materialize(_index_terms_by_prefix(terms))
    prefixes = term_index.groupBy("lead").agg(F.max(length("bytes")).alias("longest"))

    # Windows include one extra byte on each side, so pad the text with a space at both ends.
    padded = concat(lit(b" "), or_blank(text).cast("binary"), lit(b" " + _END_MARK))
    window = substring("text", col("place") - 1, col("longest") + 2)
    windows = (
        with_column_once(df, "text", padded)
        .select(*keep_cols, "text", monotonically_increasing_id().alias("row"))
        .withColumn("place", explode(sequence(lit(2), length("text") - 1)))
        .withColumn("lead", substring("text", col("place"), _PREFIX_BYTES))
        .join(broadcast(prefixes), "lead")
        .select(*keep_cols, "row", "lead", window.alias("window"))
    )
    term_length = length("bytes")
    is_mention = substring("window", 2, term_length) == col("bytes")
    if whole_words:
        for adjacent_byte in (
            substring("window", 1, 1),
            substring("window", term_length + 2, 1),
        ):
            is_mention &= ~adjacent_byte.cast("string").isin(*_WORD_CHARACTERS)
    mentions = size_aware_join(windows, term_index, "lead", "inner").filter(is_mention)
    return mentions.select("term", "row", *keep_cols)


def _index_terms_by_prefix(terms: DataFrame) -> DataFrame:
    """Index each `term` and its `bytes` by prefix. One-byte terms get every possible second byte."""
    null_term = terms.sparkSession.range(1).select(lit(None).cast("string"))
    term_bytes = coalesce(col("term").cast("binary"), lit(_END_MARK))
    next_bytes = sequence(
        lit(0), when(length(term_bytes) < _PREFIX_BYTES, 255).otherwise(0)
    )
    prefixes = transform(
        next_bytes,
        lambda byte: substring(
            concat(term_bytes, unhex(F.hex(byte))), 1, _PREFIX_BYTES
        ),
    )
    all_terms = terms.toDF("term").union(null_term)
    return all_terms.select(
        "term", term_bytes.alias("bytes"), explode(prefixes).alias("lead")
    )
