"""Refresh a live warehouse from a download that may be incomplete."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from firstrung.operators.concurrency import run_concurrently
from firstrung.plans.ingest.companies import ingest_companies
from firstrung.plans.ingest.postings import ingest_postings
from firstrung.plans.ingest.records import is_data_record
from firstrung.plans.ingest.supplements import (
    INDUSTRIES_TABLE,
    SKILLS_TABLE,
    ingest_supplements,
)
from firstrung.plans.ingest.survey import (
    EXPECTED_YEARS,
    ingest_survey,
    read_survey_records,
)
from firstrung.plans.warehouse.build import build_marts
from firstrung.plans.warehouse.marts import MARTS
from firstrung.plans.warehouse.views import publish_views
from firstrung.sinks import files
from firstrung.sinks.scratch import materialize
from firstrung.sinks.tables import write_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.tables import read_table

logger = logging.getLogger(__name__)

_SUPPLEMENTS = (SKILLS_TABLE, INDUSTRIES_TABLE, "companies")
# The datasets that must have landed for each load. Supplements are only valid with their postings.
REQUIRED_DATASETS = {
    "postings": ("postings",),
    "supplements": ("postings", *_SUPPLEMENTS),
    "survey": tuple(f"survey_{year}" for year in EXPECTED_YEARS),
}


def refresh_what_landed(
    spark: SparkSession, lake_dir: str, warehouse_dir: str
) -> DataFrame:
    """Run the loads whose required datasets have all landed, leaving other tables unchanged.

    The marts are rebuilt whenever the postings load. Each missing dataset is logged and written to
    a report with the loads it blocked; rerun once it has landed. Returns one row per table with a
    `replaced` flag and its `row_count` after the refresh.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)
    blocked_loads = _find_blocked_loads(spark, lake_dir, warehouse)

    def load_postings_and_supplements() -> None:
        if "postings" not in blocked_loads:
            ingest_postings(spark, lake_dir, warehouse.root)
            warehouse.adopt(spark, lake_dir, "title_rules")
            build_marts(spark, warehouse.raw_dir, warehouse)
            publish_views(spark, warehouse, warehouse.raw_dir)
        if "supplements" not in blocked_loads:
            ingest_supplements(spark, lake_dir, warehouse.root)
            ingest_companies(spark, lake_dir, warehouse.root)

    def load_survey() -> None:
        if "survey" not in blocked_loads:
            ingest_survey(spark, lake_dir, warehouse.root)

    def summarize(name: str, path: str, load: str) -> DataFrame:
        table_df = spark.read.schema("row int").parquet(*files.matching(spark, path))
        return table_df.agg(lit(name), lit(load not in blocked_loads), count("*"))

    run_concurrently(spark, load_postings_and_supplements, load_survey)
    report_dfs = [
        summarize("postings", warehouse.raw("postings"), "postings"),
        *(
            summarize(name, warehouse.raw(name), "supplements")
            for name in (SKILLS_TABLE, INDUSTRIES_TABLE)
        ),
        summarize("survey_responses", warehouse.raw("survey_responses"), "survey"),
        *(
            summarize(mart.model, warehouse.mart(mart.name), "postings")
            for mart in MARTS
        ),
    ]
    return materialize(
        reduce(DataFrame.union, report_dfs).toDF("table_name", "replaced", "row_count")
    )


def _find_blocked_loads(
    spark: SparkSession, lake_dir: str, warehouse: Warehouse
) -> set[str]:
    """Log and report missing datasets, and return the loads they block.

    A dataset has landed if it has at least one data record, so each check stops at the first match.
    """
    supplements_df = read_table(spark, lake_dir, "supplement_csv")
    survey_df = read_survey_records(spark, lake_dir)
    datasets = {
        "postings": read_table(spark, lake_dir, "postings_csv"),
        **{
            name: supplements_df.filter(col("file_name").startswith(name))
            for name in _SUPPLEMENTS
        },
        **{
            f"survey_{year}": survey_df.filter(col("survey_year") == year)
            for year in EXPECTED_YEARS
        },
    }
    checks = (df.filter(is_data_record()).isEmpty for df in datasets.values())
    missing = [
        name
        for name, is_empty in zip(datasets, run_concurrently(spark, *checks))
        if is_empty
    ]

    blocked = [
        (name, load)
        for name in missing
        for load, deps in REQUIRED_DATASETS.items()
        if name in deps
    ]
    for dataset, load in blocked:
        logger.warning("%s has not landed, so the %s load is stopped", dataset, load)
    report_df = spark.createDataFrame(
        blocked, "missing_dataset string, stopped_load string"
    )
    write_table(report_df, warehouse.report("missing_datasets"))
    return {load for _, load in blocked}
