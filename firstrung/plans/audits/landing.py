"""Audits of landed files that have not been ingested yet."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    bit_count,
    bit_or,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    replace,
    shiftright,
    struct,
    when,
)

from firstrung.functions.columns import with_column_once
from firstrung.functions.csv_cells import column_names
from firstrung.functions.text import digest, or_blank
from firstrung.plans.ingest.companies import parse_companies
from firstrung.plans.ingest.postings import (
    select_accepted_postings,
    select_rejected_postings,
)
from firstrung.plans.ingest.records import is_data_record, is_header, select_rejected
from firstrung.plans.ingest.supplements import parse_supplements
from firstrung.plans.ingest.survey import parse_survey, read_survey_records
from firstrung.sinks.scratch import materialize
from firstrung.sources.schemas import POSTING_NUMERIC_COLUMNS, POSTING_STRING_COLUMNS
from firstrung.sources.tables import read_table

LANDED_SOURCES = ("postings_csv", "supplement_csv", "survey_csv")


def landing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit each landed file's header, record and physical line counts, size and sequence gaps.

    Record numbers are aggregated into 64-bit bitmaps. This gives an exact distinct count while
    shuffling 1/64 of the rows, without skew from large files.
    """
    sources = [
        read_table(spark, source_dir, name).withColumn("source", lit(name))
        for name in LANDED_SOURCES
    ]
    record_bytes = octet_length("record_text")
    embedded_newlines = record_bytes - octet_length(replace("record_text", lit("\n")))
    record_bit = when(col("record_no") >= 1, expr("shiftleft(1L, int(record_no % 64))"))
    block_stats = (
        reduce(DataFrame.unionByName, sources)
        .groupBy("source", "file_name", shiftright("record_no", 6).alias("block"))
        .agg(
            bool_or(is_header()).alias("has_header"),
            count_if(is_data_record()).alias("data_records"),
            F.sum(embedded_newlines + 1).alias("physical_lines"),
            F.sum(record_bytes + 1).alias("size_bytes"),
            bit_count(bit_or(record_bit.otherwise(0))).alias("numbers_taken"),
            greatest(F.max("record_no"), lit(0)).alias("last_number"),
        )
    )
    file_stats = block_stats.groupBy("source", "file_name").agg(
        bool_or("has_header").alias("has_header"),
        *(
            F.sum(name).alias(name)
            for name in ("data_records", "physical_lines", "size_bytes")
        ),
        (F.max("last_number") - F.sum("numbers_taken")).alias("missing_records"),
    )
    status = (
        when(~col("has_header"), "no_header")
        .when(col("data_records") == 0, "empty")
        .when(col("missing_records") > 0, "gaps")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)


def rejection_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the records that ingestion would quarantine, by file and reason, without loading any.

    `first_record_no` identifies the first record in the file rejected for that reason.
    """
    supplements = read_table(spark, source_dir, "supplement_csv")
    rejections = (
        (
            "postings_csv",
            select_rejected_postings(read_table(spark, source_dir, "postings_csv")),
        ),
        ("supplement_csv", select_rejected(parse_supplements(supplements))),
        ("supplement_csv", select_rejected(parse_companies(supplements))),
        (
            "survey_csv",
            select_rejected(parse_survey(read_survey_records(spark, source_dir))),
        ),
    )
    sources = [records.withColumn("source", lit(name)) for name, records in rejections]
    return (
        reduce(DataFrame.unionByName, sources)
        .groupBy("source", "file_name", "reason")
        .agg(count("*").alias("records"), F.min("record_no").alias("first_record_no"))
    )


def survey_header_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report column presence and position by survey year, to detect dropped or reordered columns."""
    header_texts = (
        read_survey_records(spark, source_dir)
        .filter(is_header())
        .groupBy("survey_year", "record_text")
        .agg(count("*").alias("files"))
    )
    parsed = with_column_once(header_texts, "names", column_names("record_text"))
    headers = materialize(parsed.filter(col("names").isNotNull()).drop("record_text"))

    position = array_position("names", col("column_name")).cast("int")
    observed = (
        headers.withColumn("column_name", explode(array_distinct("names")))
        .groupBy("survey_year", "column_name")
        .agg(
            F.sum("files").alias("files_with_column"),
            F.min(position).alias("min_position"),
            F.max(position).alias("max_position"),
        )
    )
    # Years have four digits, so the collected list is bounded regardless of the number of files.
    years = (
        headers.groupBy("survey_year")
        .agg(F.sum("files").alias("files"))
        .agg(collect_list(struct("survey_year", "files")))
    )
    expected = (
        observed.select("column_name")
        .distinct()
        .withColumn("years", years.scalar())
        .select("column_name", inline("years"))
    )
    in_every_file = col("files_with_column") == col("files")
    return (
        expected.join(observed, ["survey_year", "column_name"], "left")
        .fillna({"files_with_column": 0})
        .withColumn(
            "in_all_years", F.min(in_every_file).over(Window.partitionBy("column_name"))
        )
    )


def snapshot_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which jobs a new snapshot would add to, remove from or change in the raw table.

    A job is unchanged if both sides have the same set of distinct rows for it. Null and '' are
    treated as equal because CSV cannot distinguish them. Text columns are compared by digest, so
    they are never shuffled. There is no join, so a heavily duplicated job ID adds no extra cost.
    """
    existing = read_table(spark, source_dir, "postings")
    incoming = select_accepted_postings(read_table(spark, source_dir, "postings_csv"))
    content_cols = [
        *POSTING_NUMERIC_COLUMNS,
        digest(*map(or_blank, POSTING_STRING_COLUMNS)).alias("texts"),
    ]
    is_new = col("is_new")
    versions = (
        existing.select(*content_cols, lit(False).alias("is_new"))
        .unionByName(incoming.select(*content_cols, lit(True).alias("is_new")))
        .filter(col("job_id").isNotNull())
        .groupBy(*POSTING_NUMERIC_COLUMNS, "texts")
        .agg(count_if(~is_new).alias("old"), count_if(is_new).alias("new"))
    )
    change_type = (
        when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .when(F.min(least("old", "new")) > 0, "unchanged")
        .otherwise("changed")
    )
    return versions.groupBy("job_id").agg(
        change_type.alias("change"),
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
    )
