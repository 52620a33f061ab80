"""Helpers for building small source tables. All test data is synthetic."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from firstrung.functions.survey_answers import PROFESSIONAL
from firstrung.sources.schemas import SCHEMAS

RULES = [
    {"keyword": keyword, "effect": effect, "family": family}
    for keyword, effect, family in (
        ("software engineer", "include", "software"),
        ("data engineer", "include", "data"),
        ("javascript", "include", "web"),
        ("react", "include", "web"),
        ("react native", "include", "mobile"),
        (".net developer", "include", "language"),
        ("développeur", "include", "software"),
        (" java", "exclude", "non_software"),
        ("sales", "exclude", "non_software"),
    )
]


def to_epoch_millis(timestamp: str) -> float:
    """Convert an ISO 8601 date or timestamp, interpreted as UTC, to epoch milliseconds."""
    return (datetime.fromisoformat(timestamp) - datetime(1970, 1, 1)) / timedelta(
        milliseconds=1
    )


def make_posting(**overrides) -> dict:
    """Build an entry-level tech posting with ten applicants, listed for 30 days from 2024-03-01."""
    return {
        "job_id": 1,
        "company_id": 1,
        "company_name": "Acme",
        "title": "Software Engineer",
        "formatted_experience_level": "Entry level",
        "formatted_work_type": "Full-time",
        "remote_allowed": None,
        "location": "Springfield, XX",
        "applies": 10.0,
        "views": 100.0,
        "description": "Write code.",
        "original_listed_time": to_epoch_millis("2024-03-01"),
        "expiry": to_epoch_millis("2024-03-31"),
        **overrides,
    }


def update(update_id: int, hour: float, **overrides) -> dict:
    """Build an update event for a `make_posting` row, seen `hour` hours after 2024-05-01 00:00 UTC."""
    seen_at = datetime(2024, 5, 1, tzinfo=UTC) + timedelta(hours=hour)
    return {
        "update_id": update_id,
        "seen_at": seen_at,
        "arrived_at": seen_at,
        **make_posting(**overrides),
    }


def make_response(response_id: int, **answers) -> dict:
    """Build a professional developer's 2024 survey response, leaving other questions unanswered."""
    return {
        "response_id": response_id,
        "survey_year": 2024,
        "main_branch": PROFESSIONAL,
        **answers,
    }


def make_csv_records(
    files: dict[str, list[str | None]], first_id: int = 1
) -> list[dict]:
    """Build landing table rows from each file's record texts. None marks a missing record."""
    rows = [
        {"file_name": name, "record_no": record_no, "record_text": text}
        for name, texts in files.items()
        for record_no, text in enumerate(texts, 1)
        if text is not None
    ]
    return [
        {"record_id": record_id, **row} for record_id, row in enumerate(rows, first_id)
    ]


def write_tables(source_dir: Path, **tables: list[dict]) -> str:
    """Write all source tables. Omitted tables are empty, except `title_rules`, which uses `RULES`."""
    for name, rows in (
        dict.fromkeys(SCHEMAS, ()) | {"title_rules": RULES} | tables
    ).items():
        add_file(source_dir, name, rows)
    return str(source_dir)


def add_file(source_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append rows to a source table as a new Parquet part file."""
    table_dir = Path(source_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))
    # Parquet statistics exclude NaN, which would make DuckDB assume there are no NaN values.
    pq.write_table(table, temp_path, write_statistics=False)
    temp_path.rename(path)
