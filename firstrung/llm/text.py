"""Column expressions shared by several operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    isnull,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    regexp_extract_all,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from firstrung.functions.columns import ColumnOrName
from firstrung.functions.text import or_blank

WORD = r"[^\x20\x09-\x0D]+"


def words(text: ColumnOrName) -> Column:
    """Split text into words on ASCII whitespace. Null text returns an empty array."""
    return regexp_extract_all(or_blank(text), lit(WORD), 0)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def sanitize_utf8(text: ColumnOrName) -> Column:
    """Replace null with '' and invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(or_blank(text))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a key that sorts documents by id, nulls last, and breaks ties by text hash."""
    return struct(
        isnull(id_col).alias("lacks_id"),
        col(id_col).alias("id"),
        xxhash64(text_col).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def all_columns(df: DataFrame) -> list[Column]:
    """Return all columns of `df`, quoting their names to handle dots and backticks."""
    return [col("`" + name.replace("`", "``") + "`") for name in df.columns]
