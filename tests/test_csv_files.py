"""CSV records round-trip regardless of input split boundaries. All test data is synthetic."""

import gzip
from random import Random

import pytest

from firstrung.session import overridden
from firstrung.sources.csv_files import store_records
from tests.results import collect_sorted_rows

# The last three have deliberately malformed quoting and must not merge with the next record.
RECORDS = [
    "1,plain",
    "",
    '2,"two\nlines",é😀',
    '3,"\n\n""\n,""\r\n",x',
    '4,"' + "a long cell, over many blocks\n" * 12 + '"',
    '"\n","\n"',
    '5,in"side',
    '6,"closed"late"',
    '7,"two\nlines"and"more',
]


@pytest.fixture
def land(spark, tmp_path):
    def land_files(files: dict[str, bytes], block_bytes: int = 2**20):
        for name, content in files.items():
            path = tmp_path / "download" / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(content)
        split_settings = {
            "spark.sql.files.maxPartitionBytes": block_bytes,
            "spark.sql.files.openCostInBytes": 1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 5,
        }
        with overridden(spark, split_settings):
            return store_records(
                spark, f"{tmp_path}/download", "*.csv*", f"{tmp_path}/records"
            )

    return land_files


@pytest.mark.parametrize(
    ("line_end", "block_bytes"), [("\n", 61), ("\r\n", 97), ("\n", 2**20)]
)
def test_records_round_trip(land, line_end, block_bytes):
    rng = Random(0)
    files = {
        name: rng.sample(RECORDS * 2, len(RECORDS) * 2) for name in ("a.csv", "b.csv")
    }
    landed_df = land(
        {
            name: (line_end.join(texts) + line_end).encode()
            for name, texts in files.items()
        },
        block_bytes,
    )
    expected = [
        (name, *record)
        for name, texts in files.items()
        for record in enumerate(texts, 1)
    ]
    assert collect_sorted_rows(landed_df) == [
        (record_id, *record) for record_id, record in enumerate(expected, 1)
    ]


def test_handles_gzip_bom_and_truncated_files(land):
    landed_df = land(
        {
            "deep/a.csv.gz": gzip.compress(b'id\n"x\ny"\n'),
            "b (1+2).csv": "\ufeffid\nno line end".encode(),
            "c.csv": b'id\nbad \xff byte\n1,"cut\noff',
            "notes.txt": b"not wanted",
        }
    )
    assert collect_sorted_rows(landed_df, "file_name", "record_no", "record_text") == [
        ("a.csv", 1, "id"),
        ("a.csv", 2, '"x\ny"'),
        ("b (1+2).csv", 1, "id"),
        ("b (1+2).csv", 2, "no line end"),
        ("c.csv", 1, "id"),
        ("c.csv", 2, "bad \ufffd byte"),
        ("c.csv", 3, '1,"cut\noff'),
    ]


def test_blocks_are_neither_collected_nor_passed_through_python(
    spark, land, monkeypatch
):
    names = ["100% é.csv", "z.csv"]
    with monkeypatch.context() as patch:
        for method in ("collect", "toArrow", "toLocalIterator", "mapInArrow"):
            patch.setattr(
                type(spark.range(0)), method, lambda *_: pytest.fail("rows left Spark")
            )
        landed_df = land(
            dict.fromkeys(names, "\n".join(RECORDS).encode()), block_bytes=13
        )
    expected = [(name, *record) for name in names for record in enumerate(RECORDS, 1)]
    assert collect_sorted_rows(landed_df) == [
        (record_id, *record) for record_id, record in enumerate(expected, 1)
    ]


def test_rejects_duplicate_file_names(land):
    with pytest.raises(ValueError, match="several files are named a.csv"):
        land({"2023/a.csv": b"id\n", "2024/a.csv": b"id\n"})
