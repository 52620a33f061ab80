"""Persist the staging and unified models as views in the warehouse.

A stored view is a small JSON file with a model name and the directory of its raw tables. It holds
no data and needs no metastore: any session can load it from the warehouse path and read the current
contents of the raw tables.
"""

import json
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, lit

from firstrung.functions.numbers import sum_or_zero
from firstrung.operators.concurrency import run_concurrently
from firstrung.plans.ingest.postings import ingest_postings
from firstrung.plans.warehouse.staging import (
    stage_job_skills,
    stage_postings,
    stage_survey,
)
from firstrung.plans.warehouse.unified import jobs_unified
from firstrung.sinks import files
from firstrung.sinks.tables import read_stored_table, write_table
from firstrung.sinks.warehouse import Warehouse

VIEWS = {
    m.__name__: m
    for m in (stage_postings, stage_job_skills, stage_survey, jobs_unified)
}


def publish_views(spark: SparkSession, warehouse: Warehouse, raw_dir: str) -> None:
    """Write the definitions of the four views over `raw_dir` to the warehouse.

    The warehouse's own raw directory is stored as null, so the warehouse stays relocatable.
    """
    external_dir = (
        None
        if raw_dir == warehouse.raw_dir
        else files.qualify_path(spark, str(raw_dir))
    )
    for name in VIEWS:
        definition = {"model": name, "raw_dir": external_dir}
        files.write_text(spark, warehouse.view(name), json.dumps(definition))


def read_view(spark: SparkSession, warehouse_dir: str, name: str) -> DataFrame:
    """Read a view from the warehouse, regardless of which session published it."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    definition = json.loads(files.read_text(spark, warehouse.view(name)))
    return VIEWS[definition["model"]](spark, definition["raw_dir"] or warehouse.raw_dir)


def stored_views(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the views and report their row counts before and after loading the landed postings.

    The counts run in a separate session, and the views are not republished after the load.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    warehouse.adopt(
        spark, source_dir, "postings", "job_skills", "survey_responses", "title_rules"
    )
    publish_views(spark, warehouse, warehouse.raw_dir)
    reader_session = spark.newSession()

    def write_report(phase: str) -> DataFrame:
        count_fns = [
            partial(_counts, reader_session, warehouse, phase, name) for name in VIEWS
        ]
        report_df = reduce(
            DataFrame.union, run_concurrently(reader_session, *count_fns)
        )
        write_table(report_df, warehouse.report(f"views_{phase}"))
        return read_stored_table(
            spark, warehouse.report(f"views_{phase}"), report_df.schema
        )

    published_df = write_report("published")
    ingest_postings(spark, source_dir, warehouse.root)
    return published_df.union(write_report("reloaded"))


def _counts(
    spark: SparkSession, warehouse: Warehouse, phase: str, name: str
) -> DataFrame:
    view_df = read_view(spark, warehouse.root, name)
    null_bigint = lit(None).cast("bigint")
    tech_rows = (
        count_if("is_tech_role") if "is_tech_role" in view_df.columns else null_bigint
    )
    skill_total = (
        sum_or_zero("skill_count") if "skill_count" in view_df.columns else null_bigint
    )
    counts_df = view_df.agg(lit(phase), lit(name), count("*"), tech_rows, skill_total)
    return counts_df.toDF("phase", "view_name", "row_count", "tech_rows", "skill_total")
