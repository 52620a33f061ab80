"""Helpers to build and read small corpora. Generated texts, pages and chat turns are synthetic."""

import os
import string
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from firstrung.llm.bpe.vocabulary import DEFAULT_FILE
from firstrung.llm.tables import SCHEMAS

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two words",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ non\u00a0breaking wide\u3000space \x00 \x1c \x85 end",
    "日本語のテキスト 🙂👩‍👩‍👧 e\u0301",
    "it's we're I'LL 'tis''s <|endoftext|><|endoftext|> <|endoftext",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words unique to the seed, with a stop word in every third position."""
    rng = Random(seed)
    return " ".join(
        (
            rng.choice(["the", "of", "and", "to"])
            if index % 3 == 2
            else "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        )
        for index in range(num_words)
    )


def replace_word(text: str, index: int, replacement: str = "changed") -> str:
    words = text.split(" ")
    words[index] = replacement
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(schema, rows))


def make_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id bigint, text string", list(enumerate(texts)))


def write_corpus(source_dir: Path, **tables: list[tuple]) -> str:
    """Write a source directory. Omitted tables are empty and missing columns are null."""
    source_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, [])),
            source_dir / f"{name}.parquet",
        )
    return str(source_dir)


def read_stored_rows(source_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        f"{source_dir}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def read_sample_texts(sample_dir: str) -> list[str]:
    return [text for (text,) in read_stored_rows(sample_dir, "documents", "text")]


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE))


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def reference_connected_components(nodes: list, has_edge) -> dict:
    """Compute connected components by brute-force pairwise comparison."""
    labels = {node: node for node in nodes}
    for index, node in enumerate(nodes):
        for other in nodes[:index]:
            if labels[node] != labels[other] and has_edge(node, other):
                low, high = sorted((labels[node], labels[other]))
                labels = {
                    key: low if value == high else value
                    for key, value in labels.items()
                }
    return labels


def _to_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
