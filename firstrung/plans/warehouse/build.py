"""Build the warehouse from raw tables or landed files, and query its models.

Every step fully overwrites its output and never appends. Runs are therefore idempotent, and an
interrupted run is recovered by rerunning it.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from firstrung.functions.numbers import sum_or_zero
from firstrung.operators.concurrency import run_concurrently
from firstrung.plans.ingest.companies import ingest_companies
from firstrung.plans.ingest.postings import ingest_postings
from firstrung.plans.ingest.supplements import ingest_supplements
from firstrung.plans.ingest.survey import ingest_survey
from firstrung.plans.warehouse.marts import MART_INPUT_COLUMNS, MARTS
from firstrung.plans.warehouse.unified import read_tech_postings
from firstrung.plans.warehouse.views import VIEWS, publish_views, read_view
from firstrung.sinks.scratch import working_folder
from firstrung.sinks.tables import replace_table
from firstrung.sinks.warehouse import Warehouse
from firstrung.sources.tables import read_checked_table

_LAYER_BY_PREFIX = {"stage": "staging", "jobs": "intermediate", "mart": "mart"}
_STACKED_MART_COLUMNS = (
    "mart",
    "posted_date",
    "seniority_category",
    "company_name",
    "posting_count",
    "pct",
    "avg_applicants",
    "avg_days_listed",
)


def build_warehouse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build four views and three materialized marts from the raw tables, and return a report.

    The report has one row per model: its layer, row count and, for marts, the postings covered.
    """
    models = build_models(spark, source_dir, Warehouse.at(spark, warehouse_dir))
    coverage_exprs = {mart.model: sum_or_zero(mart.count_column) for mart in MARTS}
    report_dfs = [
        _build_report_row(name, df, coverage_exprs.get(name, lit(None)))
        for name, df in models.items()
    ]
    return reduce(DataFrame.unionByName, report_dfs)


def annual_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest a full download from the lake, rebuild the marts and return their union.

    Skills, industries and companies load only after the postings succeed, so that all come from the
    same download. The survey is independent and loads concurrently. `strict` is forwarded to the
    postings, supplements and survey loads.
    """
    warehouse = Warehouse.at(spark, warehouse_dir)

    def load_postings_then_supplements() -> None:
        ingest_postings(spark, source_dir, warehouse.root, strict)
        run_concurrently(
            spark,
            partial(ingest_supplements, spark, source_dir, warehouse.root, strict),
            partial(warehouse.adopt, spark, source_dir, "title_rules"),
        )

    load_survey = partial(ingest_survey, spark, source_dir, warehouse.root, strict)
    run_concurrently(spark, load_postings_then_supplements, load_survey)

    models, _ = run_concurrently(
        spark,
        partial(build_models, spark, warehouse.raw_dir, warehouse),
        partial(ingest_companies, spark, source_dir, warehouse.root),
    )
    mart_dfs = [
        models[mart.model]
        .withColumn("mart", lit(mart.name))
        .withColumnsRenamed(
            {mart.count_column: "posting_count", mart.pct_column: "pct"}
        )
        for mart in MARTS
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), mart_dfs
    )
    return combined_df.select(*_STACKED_MART_COLUMNS)


def build_models(
    spark: SparkSession, raw_dir: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Build the seven models in dependency order and register each as a temp view by name.

    Any failure aborts the build, so nothing downstream of a failed model is built.
    """
    tables = ("postings", "job_skills", "survey_responses")
    run_concurrently(
        spark, *(partial(read_checked_table, spark, raw_dir, name) for name in tables)
    )
    publish_views(spark, warehouse, raw_dir)
    views, marts = run_concurrently(
        spark,
        partial(_read_views, spark, warehouse),
        partial(build_marts, spark, raw_dir, warehouse),
    )
    return _get_published_models(views | marts)


def build_marts(
    spark: SparkSession, raw_dir: str, warehouse: Warehouse
) -> dict[str, DataFrame]:
    """Overwrite the three marts, but only after their input postings are fully materialized."""
    # A column-pruned snapshot gives all marts the same input and evaluates the title rule only once.
    with working_folder(spark) as temp_dir:
        tech_df = replace_table(
            read_tech_postings(spark, raw_dir).select(*MART_INPUT_COLUMNS), temp_dir
        )
        mart_dfs = run_concurrently(
            spark, *(partial(mart.store, tech_df, warehouse) for mart in MARTS)
        )
    return {mart.model: df for mart, df in zip(MARTS, mart_dfs)}


def query_warehouse(spark: SparkSession, warehouse_dir: str, sql: str) -> DataFrame:
    """Run Spark SQL against the seven models of an existing warehouse, without rebuilding them."""
    warehouse = Warehouse.at(spark, warehouse_dir)
    marts = {mart.model: mart.read(spark, warehouse) for mart in MARTS}
    _get_published_models(_read_views(spark, warehouse) | marts)
    return spark.sql(sql)


def _read_views(spark: SparkSession, warehouse: Warehouse) -> dict[str, DataFrame]:
    return {name: read_view(spark, warehouse.root, name) for name in VIEWS}


def _get_published_models(models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    for name, model_df in models.items():
        model_df.createOrReplaceTempView(name)
    return models


def _build_report_row(
    name: str, model_df: DataFrame, postings_covered: Column
) -> DataFrame:
    return model_df.agg(
        lit(name).alias("model"),
        lit(_LAYER_BY_PREFIX[name.partition("_")[0]]).alias("layer"),
        count("*").alias("row_count"),
        postings_covered.cast("bigint").alias("postings_covered"),
    )
