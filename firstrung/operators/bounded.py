"""Size guards for collecting and broadcasting DataFrames."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, struct, to_json

MAX_BROADCAST_BYTES = 16 * 2**20


class TooManyRowsError(ValueError):
    """Raised when a DataFrame that is expected to be small exceeds its row limit."""


def collect_at_most(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect all rows, raising an error rather than truncating if `max_rows` is exceeded."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyRowsError(f"expected at most {max_rows} {description}")
    return rows


def is_broadcastable(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a materialized DataFrame is small enough to broadcast."""
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (size_bytes or 0) <= max_bytes
