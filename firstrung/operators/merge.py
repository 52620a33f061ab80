"""Versioned upserts into a bucketed table that rewrite only the affected buckets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from firstrung.operators.joins import size_aware_join
from firstrung.operators.ranking import deduplicate_by_key
from firstrung.sinks.buckets import BucketedTable
from firstrung.sinks.scratch import materialize


def merge_versions(
    table: BucketedTable,
    changes: DataFrame,
    version_cols: Sequence[str],
    latest_wins: bool = True,
) -> None:
    """Upsert `changes`, replacing all of a key's stored rows when a version supersedes them.

    Versions are compared by `version_cols`: the latest wins, or the earliest if not `latest_wins`.
    Any versioned row supersedes unversioned stored rows. The merge is idempotent and independent of
    ordering and batching. It reads only the buckets of incoming keys and rewrites only changed ones.
    """
    incoming = deduplicate_by_key(changes, [table.key], version_cols, latest_wins)
    if not table.exists():
        table.create(materialize(incoming))
        return

    existing = table.read(table.buckets_of(changes))
    upserts = materialize(
        filter_superseding_rows(
            incoming, existing, table.key, version_cols, latest_wins
        )
    )
    if affected_buckets := table.buckets_of(upserts):
        unchanged = size_aware_join(
            table.read(affected_buckets),
            upserts.select(table.key),
            table.key,
            "left_anti",
        )
        table.replace(unchanged.unionByName(upserts), affected_buckets)


def filter_superseding_rows(
    incoming: DataFrame,
    existing: DataFrame,
    key: str,
    version_cols: Sequence[str],
    latest_wins: bool,
) -> DataFrame:
    """Return the incoming rows (one per key) that have no stored version or that supersede it."""
    version = struct(*version_cols)
    stored_version = col("held_version")
    versioned = existing.filter(col(version_cols[0]).isNotNull()).select(
        key, version.alias("held_version")
    )
    supersedes = version > stored_version if latest_wins else version < stored_version
    return (
        incoming.join(versioned, key, "left")
        .filter(stored_version.isNull() | supersedes)
        .drop(stored_version)
    )
