"""Ghost rates per company, maintained incrementally from a stream of posting updates.

A new version of a job must retract the previous version's contribution, which may belong to another
company. The stream therefore stores each job's current contribution, bucketed by job, and each
company's totals, bucketed by company. A micro-batch reads and rewrites only the affected buckets.

Contributions are written last and the totals record their batch ID. This makes retries idempotent:
a replayed batch computes the same deltas but does not apply them twice.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when
from pyspark.sql.types import StructType

from firstrung.functions.numbers import rounded_percent, rounded_ratio, whole_number
from firstrung.functions.posting_terms import (
    has_applicant_count,
    is_ghost,
    is_reportable,
)
from firstrung.functions.title_rule import TitleRule, with_lowered_title
from firstrung.operators.concurrency import run_concurrently
from firstrung.operators.joins import lookup_join
from firstrung.operators.merge import filter_superseding_rows
from firstrung.operators.ranking import deduplicate_by_key
from firstrung.plans.warehouse.unified import is_tech_posting
from firstrung.sinks.buckets import BucketedTable
from firstrung.sinks.scratch import materialize
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.schemas import VERSION_ORDER
from firstrung.sources.tables import (
    read_table,
    read_title_rule,
    stream_table,
    get_source_version,
)
from firstrung.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    prepare_checkpoint_dir,
    run_stream,
)

TABLE = "ghost_postings"

_MEASURES = ("postings", "ghosts", "applicants")
_TOTALS_SCHEMA = (
    "company_name string, postings bigint, ghosts bigint, applicants decimal(38,0)"
)
_JOBS_SCHEMA = f"job_id bigint, seen_at timestamp, update_id bigint, {_TOTALS_SCHEMA}"
_MART_SCHEMA = """
    company_name string, total_tech_postings bigint, ghost_posting_count bigint,
    ghost_pct double, avg_applicants double
"""


def stream_ghost_mart(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Update each company's ghost rate, retracting the contributions of superseded versions.

    The mart is initialized from `postings`. When that table or the title rule changes, the state is
    rebuilt and all updates are replayed.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    tables = GhostTables.within(spark, warehouse)
    rule = read_title_rule(spark, source_dir)

    null_version_cols = {
        "seen_at": lit(None).cast("timestamp"),
        "update_id": lit(None).cast("bigint"),
    }
    postings = read_table(spark, source_dir, "postings").withColumns(null_version_cols)
    source_version = get_source_version(spark, source_dir, "postings", "title_rules")
    reset_state = partial(tables.start_from, _compute_contributions(postings, rule))
    checkpoint_dir = prepare_checkpoint_dir(
        spark, warehouse.state(TABLE), source_version, reset_state
    )

    updates = stream_table(
        spark, source_dir, "posting_updates", pace.max_files_per_batch
    )
    run_stream(
        _compute_contributions(updates, rule),
        tables.apply_versions,
        checkpoint_dir,
        pace,
    )
    return tables.mart.read()


@dataclass(frozen=True)
class GhostTables:
    """Per-job contributions, per-company totals, and the mart of companies with enough postings."""

    jobs: BucketedTable
    totals: BucketedTable
    mart: BucketedTable

    @classmethod
    def within(cls, spark: SparkSession, warehouse: Warehouse) -> "GhostTables":
        """Return the three tables for the given warehouse."""
        state_dir = warehouse.state(TABLE)
        return cls(
            BucketedTable(
                spark, f"{state_dir}/jobs", StructType.fromDDL(_JOBS_SCHEMA), "job_id"
            ),
            BucketedTable(
                spark,
                f"{state_dir}/totals",
                StructType.fromDDL(_TOTALS_SCHEMA),
                "company_name",
            ),
            BucketedTable(
                spark,
                warehouse.live(TABLE),
                StructType.fromDDL(_MART_SCHEMA),
                "company_name",
            ),
        )

    def start_from(self, contributions: DataFrame) -> None:
        """Rebuild all three tables. Rows with a null job ID are counted but cannot be updated."""
        in_scope = contributions.filter(col("postings") > 0)
        jobs = materialize(
            in_scope.groupBy("job_id", *VERSION_ORDER, "company_name").agg(
                *_sum_measures()
            )
        )
        totals = materialize(_aggregate_company_totals(jobs))
        run_concurrently(
            jobs.sparkSession,
            partial(self.jobs.create, jobs.filter(col("job_id").isNotNull())),
            partial(self.totals.create, totals),
            partial(self.mart.create, _build_mart_rows(totals)),
        )

    def apply_versions(self, versions: DataFrame, batch_id: int) -> None:
        """Upsert job versions newer than those stored and retract the superseded contributions."""
        latest = deduplicate_by_key(versions, ["job_id"], VERSION_ORDER)
        existing = self.jobs.read(self.jobs.buckets_of(versions))
        upserts = materialize(
            filter_superseding_rows(latest, existing, "job_id", VERSION_ORDER, True)
        )
        affected_buckets = self.jobs.buckets_of(upserts)
        if not affected_buckets:
            return

        stored = self.jobs.read(affected_buckets)
        job_ids = upserts.select("job_id")
        superseded = lookup_join(stored, job_ids, "job_id", "left_semi")
        retractions = superseded.withColumns({name: -col(name) for name in _MEASURES})
        self._add_to_companies(upserts.unionByName(retractions), batch_id)
        unchanged = lookup_join(stored, job_ids, "job_id", "left_anti")
        self.jobs.replace(unchanged.unionByName(upserts), affected_buckets)

    def _add_to_companies(self, contributions: DataFrame, batch_id: int) -> None:
        in_scope = contributions.filter(col("postings") != 0)
        deltas = materialize(in_scope.groupBy("company_name").agg(*_sum_measures()))
        affected_buckets = self.totals.buckets_of(deltas)
        if not affected_buckets:
            return
        if self.totals.manifest().batch != batch_id:
            totals = _aggregate_company_totals(
                self.totals.read(affected_buckets).unionByName(deltas)
            )
            self.totals.replace(totals, affected_buckets, batch_id)

        changed_companies = deltas.select(col("company_name").alias("changed"))
        is_changed = col("company_name").eqNullSafe(col("changed"))
        refreshed = _build_mart_rows(
            self.totals.read(affected_buckets).join(
                changed_companies, is_changed, "left_semi"
            )
        )
        affected_buckets = self.mart.buckets_of(deltas)
        unchanged = self.mart.read(affected_buckets).join(
            changed_companies, is_changed, "left_anti"
        )
        self.mart.replace(unchanged.unionByName(refreshed), affected_buckets)


def _compute_contributions(raw_df: DataFrame, rule: TitleRule) -> DataFrame:
    """Compute each raw row's contribution to its company's totals.

    Out-of-scope rows contribute 0 but still carry a version.
    """
    applicants = when(is_tech_posting(rule), whole_number("applies"))
    return (
        with_lowered_title(raw_df)
        .withColumn("applicant_count", applicants)
        .select(
            "job_id",
            *VERSION_ORDER,
            "company_name",
            has_applicant_count().cast("bigint").alias("postings"),
            is_ghost().eqNullSafe(True).cast("bigint").alias("ghosts"),
            coalesce("applicant_count", lit(0))
            .cast("decimal(38,0)")
            .alias("applicants"),
        )
    )


def _sum_measures() -> list[Column]:
    return [F.sum(name).alias(name) for name in _MEASURES]


def _aggregate_company_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("company_name").agg(*_sum_measures()).filter(col("postings") > 0)


def _build_mart_rows(totals: DataFrame) -> DataFrame:
    return totals.filter(is_reportable("postings")).select(
        "company_name",
        col("postings").alias("total_tech_postings"),
        col("ghosts").alias("ghost_posting_count"),
        rounded_percent("ghosts", "postings").alias("ghost_pct"),
        rounded_ratio("applicants", "postings").alias("avg_applicants"),
    )
