"""Spelling correction that maps likely typos to much more frequent words."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    length,
    lit,
    overlay,
    sequence,
    sort_array,
    split,
    transform,
)

from firstrung.operators.joins import lookup_join
from firstrung.operators.ranking import deduplicate_by_key

# A correction must be at least this many times as frequent as the misspelling.
MISSPELLING_ODDS = 20
# In shorter words, a transposition or single-letter edit often produces another valid word.
MIN_LETTERS_FOR_TRANSPOSITION = 4
MIN_LETTERS_FOR_ANY_EDIT = 8
# Longer tokens are not real words in any language, so they are left uncorrected.
_MAX_LETTERS = 64


def find_corrections(word_counts: DataFrame) -> DataFrame:
    """Return a correction (`meant`) for each likely misspelt `word`, given word counts in `rows`.

    Uses symmetric delete matching: two words match if deleting at most one letter from each, never
    the first, makes them equal. Each deletion variant keeps only its most frequent word, which
    avoids pairwise comparisons. Acronyms of up to three letters and words containing digits or
    symbols are never corrected.
    """
    word, correction = col("word"), col("meant")
    deletions = transform(
        sequence(lit(2), length(word) + 1),
        lambda position: overlay(word, lit(""), position, lit(1)),
    )
    is_eligible = word.rlike(
        rf"\A\p{{L}}{{{MIN_LETTERS_FOR_TRANSPOSITION},{_MAX_LETTERS}}}\z"
    )
    variants = word_counts.filter(is_eligible).select(
        word, "rows", explode(array_distinct(deletions)).alias("form")
    )
    order_cols = ["meant_rows", "meant"]
    candidates = variants.filter(col("rows") >= MISSPELLING_ODDS).toDF(
        "meant", "meant_rows", "form"
    )
    matches = lookup_join(
        variants, deduplicate_by_key(candidates, ["form"], order_cols), "form", "inner"
    ).filter(
        (col("meant_rows") >= col("rows") * MISSPELLING_ODDS)
        & (
            (length(correction) >= MIN_LETTERS_FOR_ANY_EDIT)
            | (_sorted_letters(word) == _sorted_letters(correction))
        )
    )
    return deduplicate_by_key(matches, ["word"], order_cols).select(word, correction)


def _sorted_letters(word: Column) -> Column:
    return sort_array(split(word, ""))
