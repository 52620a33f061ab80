"""Skew-tolerant many-to-one joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from firstrung.operators.bounded import MAX_BROADCAST_BYTES, is_broadcastable

_JOIN_KEY_COPY = "_echo_of_key"


def lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup` that has few rows per key, with the same result as a plain join.

    Adaptive query execution (AQE) splits skewed join partitions by their runtime size, but only if
    both sides come directly from a shuffle and no downstream operator reuses that partitioning. A
    lookup is usually aggregated by the join key, which prevents this. Also joining on a hash of the
    key preserves the matches and forces dedicated shuffles, at the cost of reshuffling the lookup.

    Optimiser rules still apply: filters are pushed down to the scan, and a left join to a lookup
    grouped by the key is eliminated if its columns are unused.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"the rows of a {how} join cannot be split")
    # Seed the hash with the lookup's column names so that consecutive joins do not share a shuffle.
    key_hash = F.hash(key, lit(" ".join([how, *lookup.columns])))
    joined = df.withColumn(_JOIN_KEY_COPY, key_hash).join(
        lookup.withColumn(_JOIN_KEY_COPY, key_hash), [key, _JOIN_KEY_COPY], how
    )
    return joined.drop(_JOIN_KEY_COPY)


def size_aware_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Use a broadcast join if the materialized lookup is small enough, otherwise `lookup_join`.

    Without the hint, Spark would only detect a small lookup after starting to shuffle `df`.
    """
    if is_broadcastable(lookup, max_bytes):
        return df.join(broadcast(lookup), key, how)
    return lookup_join(df, lookup, key, how)
