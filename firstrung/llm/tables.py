"""Schemas and read helpers for the corpus tables in a source directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from firstrung.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<double>",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_corpus_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting and casting columns to match its declared schema."""
    columns = (
        col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SCHEMAS[name])
    )
    return spark.read.parquet(table_path(source_dir, name)).select(*columns)


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame if it would leave at least half the cores idle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )
