"""Strict RFC 4180 parsing of individual CSV records.

Spark's CSV reader silently repairs malformed quoting and reads an empty cell as null. Ingestion
must report malformed quoting and distinguish an empty experience level ('') from a missing one
(null): staging drops only nulls, and about a quarter of all postings have an empty level.

None of the patterns backtrack into a cell, so records of any length are matched in linear time and
constant stack space.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from firstrung.functions.columns import ColumnOrName, as_column

_QUOTED_CONTENT = r'(?:[^"]+|"")*+'
_CELL = rf'(?>"{_QUOTED_CONTENT}"|[^",\r\n]*)'
_RECORD = rf"\A{_CELL}(?:,{_CELL})*+\z"
# Matches a comma and the following cell; group 1 is the cell without its outer quotes.
_NEXT_CELL = rf',"?+((?<="){_QUOTED_CONTENT}|[^,]*)"?+'
# Only a leading quote opens a quoted cell, so a stray quote corrupts only its own record.
_UNCLOSED_QUOTE = rf'\A(?:(?:"{_QUOTED_CONTENT}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT}\z'

_INTEGER = r"\A-?[0-9]++\z"
_DECIMAL = r"\A-?[0-9]++(?:\.[0-9]++)?\z"
# Any number of up to 18 digits fits in a bigint.
_FAST_PATH_CELL_PATTERNS = {
    "string": _CELL,
    "bigint": "[0-9]{0,18}+",
    "double": r"(?:[0-9]++(?:\.[0-9]++)?+)?+",
}


def split_cells(record: ColumnOrName) -> Column:
    """Split a record into cells, leaving inner quotes escaped; null if quoting is malformed."""
    record = as_column(record)
    cells = regexp_extract_all(concat(lit(","), record), lit(_NEXT_CELL), 1)
    can_split_on_commas = ~(record.contains('"') | has_line_break(record))
    return when(can_split_on_commas, split(record, ",")).when(
        record.rlike(_RECORD), cells
    )


def passes_fast_validation(record: ColumnOrName, data_types: Iterable[str]) -> Column:
    """Check that a record has exactly one cell per type, each matching its fast-path pattern.

    One regex match validates nearly all records without splitting them. Others may still be valid.
    """
    pattern = ",".join(_FAST_PATH_CELL_PATTERNS[data_type] for data_type in data_types)
    return as_column(record).rlike(rf"\A{pattern}\z")


def cell_text(cell: Column) -> Column:
    """Unescape the doubled quotes in a cell returned by `split_cells`."""
    return replace(cell, lit('""'), lit('"'))


def parse_cell(cell: Column, data_type: str) -> Column:
    """Parse a cell as a SQL type. Empty cells become '' for strings and null for numbers."""
    if data_type == "string":
        return cell_text(cell)
    return when(cell != "", cell.try_cast(data_type))


def is_invalid_number(cell: Column, data_type: str) -> Column:
    """Check whether a cell is non-null, non-empty and not a plain number of the given SQL type."""
    if data_type == "double":
        is_valid = cell.rlike(_DECIMAL)
    else:
        is_valid = cell.rlike(_INTEGER) & cell.try_cast(data_type).isNotNull()
    return cell.isNotNull() & (cell != "") & ~is_valid


def ends_inside_quotes(line: ColumnOrName, begins_inside: bool) -> Column:
    """Check whether a line ends inside a quoted cell, so its record continues on the next line."""
    line = as_column(line)
    normalized_line = concat(lit('"'), line) if begins_inside else line
    return when(line.contains('"'), normalized_line.rlike(_UNCLOSED_QUOTE)).otherwise(
        begins_inside
    )


def has_line_break(record: ColumnOrName) -> Column:
    """Check whether a record contains a CR or LF, quoted or not."""
    record = as_column(record)
    return record.contains("\n") | record.contains("\r")


def column_names(header: ColumnOrName) -> Column:
    """Parse a header into sanitized column names; null if it is empty or malformed.

    Every character other than ASCII letters and digits is replaced with an underscore.
    """
    header = as_column(header)
    names = transform(
        split_cells(header),
        lambda cell: regexp_replace(cell_text(cell), "[^A-Za-z0-9]", "_"),
    )
    return when(header != "", names)
