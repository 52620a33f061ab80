"""Explicit schemas for all source tables. Schema inference is not used."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def get_column_types(schema: StructType) -> dict[str, str]:
    """Map each column name to its SQL type, such as 'bigint'."""
    return {field.name: field.dataType.simpleString() for field in schema}


POSTINGS = build_schema(
    job_id=LongType(),
    company_id=LongType(),
    company_name=StringType(),
    title=StringType(),
    formatted_experience_level=StringType(),
    formatted_work_type=StringType(),
    remote_allowed=DoubleType(),
    location=StringType(),
    applies=DoubleType(),
    views=DoubleType(),
    description=StringType(),
    original_listed_time=DoubleType(),
    expiry=DoubleType(),
)

POSTING_UPDATES = StructType(
    build_schema(
        update_id=LongType(), seen_at=TimestampType(), arrived_at=TimestampType()
    ).fields
    + POSTINGS.fields
)

# A job's versions are ordered by event time, never by arrival time.
VERSION_ORDER = ("seen_at", "update_id")

JOB_SKILLS = build_schema(job_id=LongType(), skill_abr=StringType())

JOB_INDUSTRIES = build_schema(job_id=LongType(), industry_id=LongType())

COMPANIES = build_schema(
    company_id=LongType(),
    name=StringType(),
    company_size=IntegerType(),
    country=StringType(),
    city=StringType(),
)

SURVEY_RESPONSES = build_schema(
    response_id=LongType(),
    survey_year=IntegerType(),
    country=StringType(),
    years_code_pro=StringType(),
    main_branch=StringType(),
    language_have_worked_with=StringType(),
    webframe_have_worked_with=StringType(),
    ai_select=StringType(),
    ai_sent=StringType(),
    ai_tool_currently_using=StringType(),
)

TITLE_RULES = build_schema(
    keyword=StringType(), effect=StringType(), family=StringType()
)

# One row per record of a landed CSV file; record_no 1 is the file's header.
CSV_RECORDS = build_schema(
    record_id=LongType(),
    file_name=StringType(),
    record_no=LongType(),
    record_text=StringType(),
)

# One row per downloaded block of a raw file; `source` names the target landing table.
DOWNLOAD_BLOCKS = build_schema(
    block_id=LongType(),
    source=StringType(),
    file_name=StringType(),
    block_no=LongType(),
    content=BinaryType(),
)

SCHEMAS = {
    "postings": POSTINGS,
    "posting_updates": POSTING_UPDATES,
    "job_skills": JOB_SKILLS,
    "job_industries": JOB_INDUSTRIES,
    "companies": COMPANIES,
    "survey_responses": SURVEY_RESPONSES,
    "title_rules": TITLE_RULES,
    "postings_csv": CSV_RECORDS,
    "supplement_csv": CSV_RECORDS,
    "survey_csv": CSV_RECORDS,
    "download_blocks": DOWNLOAD_BLOCKS,
}

POSTING_TYPES = get_column_types(POSTINGS)
POSTING_STRING_COLUMNS = tuple(
    name for name, dtype in POSTING_TYPES.items() if dtype == "string"
)
POSTING_NUMERIC_COLUMNS = tuple(
    name for name, dtype in POSTING_TYPES.items() if dtype != "string"
)
