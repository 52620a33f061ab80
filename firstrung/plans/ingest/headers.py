"""Resolve columns by header name for CSV files whose layouts vary."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_size,
    col,
    get,
    lit,
    nullif,
    size,
    struct,
    when,
)

from firstrung.functions.columns import with_column_once
from firstrung.functions.csv_cells import column_names
from firstrung.operators.joins import size_aware_join
from firstrung.operators.ranking import deduplicate_by_key
from firstrung.plans.ingest.records import is_header, with_cells
from firstrung.sinks.scratch import materialize


def align_cells_to_header(
    records: DataFrame, header_by_column: Mapping[str, str]
) -> DataFrame:
    """Add the cells and per-file header layout required by `get_cell` and `misalignment_reason`."""
    headers = deduplicate_by_key(
        records.filter(is_header()), ["file_name"], ["record_id"], latest=False
    )
    positions = [
        (nullif(array_position("names", header), lit(0)) - 1).cast("int").alias(column)
        for column, header in header_by_column.items()
    ]
    layouts = with_column_once(headers, "names", column_names("record_text")).select(
        "file_name",
        array_size("names").alias("header_width"),
        struct(*positions).alias("positions"),
    )
    return with_cells(
        size_aware_join(records, materialize(layouts), "file_name", "left")
    )


def get_cell(column: str) -> Column:
    """Return a record's cell for `column`, or null if its file has no such column."""
    return get("cells", col("positions")[column])


def misalignment_reason() -> Column:
    """Return the reason a record cannot be aligned with its header, or null if it can.

    Callers can chain additional `when` clauses.
    """
    return (
        when(col("header_width").isNull(), "no_usable_header")
        .when(col("cells").isNull(), "broken_quoting")
        .when(size("cells") < col("header_width"), "short")
    )
