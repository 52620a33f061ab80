"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sha2,
    unhex,
)

from firstrung.functions.columns import ColumnOrName, as_column


def or_blank(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(as_column(text), lit(""))


def digest(*texts: ColumnOrName) -> Column:
    """Hash the full texts to 32 bytes so they can be compared without shuffling descriptions.

    Each text is length-prefixed before SHA-256 hashing, which distinguishes null from '' and
    ('ab', 'c') from ('a', 'bc').
    """
    parts = []
    for text in texts:
        parts += [coalesce(octet_length(text), lit(-1)).cast("string"), as_column(text)]
    return unhex(sha2(concat_ws(":", *parts), 256))


def words(text: ColumnOrName) -> Column:
    """Tokenize the text into lowercase words; '+' and '#' count as letters, as in C++ and C#."""
    return regexp_extract_all(lower(or_blank(text)), lit(r"[\p{L}\p{N}+#]++"), 0)
