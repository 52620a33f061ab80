"""Load downloaded CSV files into the landing tables read by ingestion jobs and audits."""

from pyspark.sql import DataFrame, SparkSession

from firstrung.plans.audits.landing import landing_audit
from firstrung.sinks import files
from firstrung.sinks.tables import write_table
from firstrung.sources.csv_files import store_records
from firstrung.sources.default_rule import DEFAULT_KEYWORDS
from firstrung.sources.schemas import TITLE_RULES
from firstrung.sources.tables import table_path

FILE_PATTERNS = {
    "postings_csv": "postings*.csv*",
    "supplement_csv": "{job_skills,job_industries,companies}*.csv*",
    "survey_csv": "survey_*.csv*",
}


def land_files(spark: SparkSession, download_dir: str, lake_dir: str) -> DataFrame:
    """Overwrite the lake's landing tables with the downloaded records and return the landing audit.

    Writes the default title rule if the lake has none.
    """
    for table, pattern in FILE_PATTERNS.items():
        store_records(spark, download_dir, pattern, table_path(lake_dir, table))

    rules_path = table_path(lake_dir, "title_rules")
    if not files.exists(spark, rules_path):
        write_table(
            spark.createDataFrame(DEFAULT_KEYWORDS, TITLE_RULES).coalesce(1), rules_path
        )
    return landing_audit(spark, lake_dir)
