"""Small helpers for building column expressions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Return a Column given either a column or its name, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, however often later filters use it.

    Predicate pushdown through a projection inlines the projected expression at every reference in
    the filter. Spark cannot push the filter below a generator, and exploding a single-element
    array leaves the rows unchanged.
    """
    return df.withColumn(name, explode(array(expr)))


def sql_string(text: str) -> str:
    """Encode text as a SQL constant that is safe for quotes, backslashes and `${...}`."""
    return f"CAST(X'{text.encode().hex()}' AS STRING)"


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal in one JVM call rather than one per element."""
    return F.expr(f"CAST(array({', '.join(map(sql_string, values))}) AS ARRAY<STRING>)")
