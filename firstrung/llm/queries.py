"""Queries that run each operator on a source directory's full tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    exists,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
)

from firstrung.functions.text import or_blank
from firstrung.llm import bpe
from firstrung.llm.line_dedup import dedup_lines
from firstrung.llm.near_duplicates import near_duplicate_groups
from firstrung.llm.packing import pack_documents
from firstrung.llm.quality import evaluate_quality
from firstrung.llm.sharding import assign_shards
from firstrung.llm.tables import ensure_parallelism, read_corpus_table
from firstrung.llm.top_k import quantize, top_k
from firstrung.llm.url_filter import ALLOW, BLOCK, ListedRule, classify_urls
from firstrung.llm.url_rules import mine_rules
from firstrung.llm.warc import read_archives, resolve_revisits, write_archives
from firstrung.sinks.scratch import materialize, new_scratch_path

SHARDS = 24
NEIGHBOURS = 20
QUERY_EVERY = 20
VECTOR_SCALE = 64
LISTED_URL_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    encoded = bpe.encode(_read_documents(spark, source_dir), bpe.load_vocabulary())
    return with_checksum(pack_documents(encoded)).drop("token_ids")


def with_checksum(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32`, the CRC-32 of the token ids, to each packed piece."""
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        "length",
        checksum,
        "sequence_id",
        "offset",
        "token_ids",
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 neighbours by dot product for each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, source_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", VECTOR_SCALE).alias("vector")
    )
    return top_k(vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of both outputs."""
    return bpe.round_trip(
        _read_documents(spark, source_dir), bpe.load_vocabulary()
    ).select(
        "doc_id",
        bpe.token_count("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def evaluate_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evaluate document quality. `base_failed` flags documents that are too short or repetitive."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    base_failed = exists(
        "broken", lambda metric: metric.isin("n_words", "repeat_word_share")
    )
    evaluated = evaluate_quality(_read_documents(spark, source_dir))
    return evaluated.select(
        "doc_id", *count_columns, base_failed.alias("base_failed"), "kept", "broken"
    )


def deduplicate_document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return dedup_lines(_read_documents(spark, source_dir).select("doc_id", "text"))


def near_duplicate_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the first id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, source_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def archived_pages(
    spark: SparkSession, source_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to deduplicated WARC archives, then read back their record metadata.

    `archive_dir` defaults to a new directory under the shared scratch directory.
    """
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    write_archives(read_corpus_table(spark, source_dir, "pages"), archive_dir)
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    return resolve_revisits(
        materialize(read_archives(spark, archive_dir).select(*columns))
    )


def shard_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle documents into 24 shards balanced by row count, returning positions and sizes."""
    documents = read_corpus_table(spark, source_dir, "documents").select(
        "doc_id", "text"
    )
    text_bytes = or_blank("text").cast("binary")
    return assign_shards(documents, SHARDS, keys=["doc_id"]).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def classify_page_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, using static rules and rules mined from labels.

    Pages are joined to labels by id. Those labelled toxic or low quality are the bad examples.
    """
    pages = read_corpus_table(spark, source_dir, "pages").select("page_id", "url")
    labels = read_corpus_table(spark, source_dir, "labels").select(
        col("doc_id").alias("page_id"),
        ((col("quality") == 0) | (col("toxic") == 1)).alias("is_bad"),
    )
    return classify_urls(
        pages, mine_rules(pages.join(labels, "page_id")), LISTED_URL_RULES
    )


def _read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, source_dir, "documents"))
