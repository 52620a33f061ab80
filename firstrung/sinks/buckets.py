"""Hash-bucketed Parquet tables that support overwriting individual buckets.

Rows are hash-partitioned by key into buckets of bounded size, so the cost of an update depends on
the affected buckets rather than the table size. Each bucket alternates between two directories
(slots). New data is written once, to the inactive slot, and committed atomically for all buckets by
writing a small manifest. A run that fails before the commit leaves the table unchanged. Concurrent
writers are not supported.
"""

import json
import math
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from firstrung.operators.bounded import collect_at_most
from firstrung.sinks import files
from firstrung.sinks.tables import replace_partitions

ROWS_PER_BUCKET = 500_000
MIN_BUCKETS = 8


class Manifest(NamedTuple):
    """Metadata for one table version.

    Bucket b is stored in the directory `slot=2b` or `slot=2b+1`; an empty bucket has no slot.
    """

    number: int = 0
    buckets: int = MIN_BUCKETS
    slots: Collection[int] = ()
    batch: int | None = None


@dataclass(frozen=True)
class BucketedTable:
    """A table at `path`, bucketed by `key`. Writes can record their streaming `batch` ID."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str

    def manifest(self) -> Manifest:
        """Return the latest of the two stored manifests, ignoring a partially written one."""
        manifests = [Manifest()]
        for path in files.matching(self.spark, f"{self.path}/_manifest-[01]"):
            with suppress(json.JSONDecodeError):
                manifests.append(
                    Manifest(**json.loads(files.read_text(self.spark, path)))
                )
        return max(manifests, key=lambda manifest: manifest.number)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.manifest().number > 0

    def buckets_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the buckets that the keys in `rows` hash to."""
        num_buckets = self.manifest().buckets
        bucket_ids_df = rows.select(self._bucket(num_buckets)).distinct()
        return {
            bucket
            for (bucket,) in collect_at_most(bucket_ids_df, num_buckets, "buckets")
        }

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default) without listing the files of other buckets."""
        slots = [
            slot
            for slot in self.manifest().slots
            if buckets is None or slot // 2 in buckets
        ]
        return self.spark.read.schema(self.schema).parquet(*map(self._folder, slots))

    def create(self, rows: DataFrame, batch: int | None = None) -> None:
        """Overwrite the whole table, recomputing the number of buckets."""
        num_buckets = _compute_bucket_count(rows)
        self._write(
            rows,
            range(num_buckets),
            self.manifest()._replace(buckets=num_buckets, slots=()),
            batch,
        )

    def replace(
        self, rows: DataFrame, buckets: Collection[int], batch: int | None = None
    ) -> None:
        """Overwrite the given buckets, and rebucket the table if its buckets grow too large."""
        old_manifest = self.manifest()
        unchanged_slots = [
            slot for slot in old_manifest.slots if slot // 2 not in buckets
        ]
        self._write(rows, buckets, old_manifest._replace(slots=unchanged_slots), batch)
        is_oversized = self.read([min(buckets)]).count() > 2 * ROWS_PER_BUCKET
        if (
            is_oversized
            and _compute_bucket_count(self.read()) > 2 * old_manifest.buckets
        ):
            self.create(self.read(), batch)

    def _write(
        self,
        rows: DataFrame,
        buckets: Collection[int],
        base: Manifest,
        batch: int | None,
    ) -> None:
        active_slots = set(self.manifest().slots)
        target_slots = {
            bucket: 2 * bucket + (2 * bucket in active_slots) for bucket in buckets
        }
        odd_slot_buckets = [bucket for bucket, slot in target_slots.items() if slot % 2]
        bucket = self._bucket(base.buckets)
        with_slot_df = rows.select(*self.schema.names).withColumn(
            "slot", 2 * bucket + bucket.isin(odd_slot_buckets).cast("int")
        )
        # Rebalance to split a hot key's skewed bucket across several tasks.
        sorted_df = with_slot_df.hint("rebalance", "slot").sortWithinPartitions(
            "slot", self.key
        )

        old_files = {slot: self._files(slot) for slot in target_slots.values()}
        replace_partitions(sorted_df, self.path, "slot")
        written_slots = [
            slot
            for slot in target_slots.values()
            if self._files(slot) != old_files[slot]
        ]
        new_manifest = Manifest(
            base.number + 1, base.buckets, sorted([*base.slots, *written_slots]), batch
        )
        manifest_json = json.dumps(new_manifest._asdict())
        files.write_text(
            self.spark,
            f"{self.path}/_manifest-{new_manifest.number % 2}",
            manifest_json,
        )

    def _bucket(self, count: int) -> Column:
        return pmod(xxhash64(self.key), lit(count))

    def _folder(self, slot: int) -> str:
        return f"{self.path}/slot={slot}"

    def _files(self, slot: int) -> list[str]:
        return files.matching(self.spark, f"{self._folder(slot)}/part-*")


def _compute_bucket_count(rows: DataFrame) -> int:
    return max(MIN_BUCKETS, math.ceil(rows.count() / ROWS_PER_BUCKET))
