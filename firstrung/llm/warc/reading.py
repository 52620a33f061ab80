"""Read WARC archives and resolve revisit records to their original responses."""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    substring_index,
    when,
)

from firstrung.llm.tasks import map_rows
from firstrung.llm.warc.records import (
    BLANK_LINE,
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    SUFFIX,
    payload_digest,
)
from firstrung.operators.joins import lookup_join
from firstrung.operators.ranking import deduplicate_by_key


class MalformedArchiveError(ValueError):
    """Raised when a file is not a sequence of complete WARC records."""


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the records from the `.warc.gz` files in a directory, streaming each file in one task.

    Returns `record_type`, `record_id`, `page_id`, `url`, `payload_digest`, `payload_bytes`,
    `payload` (without its HTTP header) and all header `fields`, keyed by lowercase name. The digest
    is computed from the payload. Revisit records use the digest in their header and have a null
    payload and size. A malformed record fails the job with an error that names the file.
    """
    # Spark splits the files on blank lines; the parser reassembles any payloads that get split.
    chunks = spark.read.text(
        path, lineSep=BLANK_LINE.decode(), pathGlobFilter=f"*{SUFFIX}"
    )
    chunks = chunks.select("_metadata.file_path", col("value").cast("binary"))
    parsed = map_rows(
        chunks, _parse_files, "fields map<string, string>, payload binary"
    )
    fields = col("fields")
    is_revisit = fields["warc-type"] == REVISIT
    payload = when(is_revisit, None).otherwise(col("payload"))
    header_digest = substring_index(fields["warc-payload-digest"], ":", -1)
    return parsed.select(
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        coalesce(payload_digest(payload), header_digest).alias("payload_digest"),
        octet_length(payload).cast("bigint").alias("payload_bytes"),
        payload.alias("payload"),
        "fields",
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and size from the response with the same digest.

    `refers_to` is that response's page id, or the largest one if several match. It is null for
    other record types and for revisits with no matching response. If only the headers are needed,
    drop `payload` first to avoid shuffling it.
    """
    payload_columns = [
        name for name in ("payload_bytes", "payload") if name in records.columns
    ]
    is_revisit = col("record_type").eqNullSafe(REVISIT)
    responses = records.filter(col("record_type") == RESPONSE).select(
        "payload_digest", col("page_id").alias("refers_to"), *payload_columns
    )
    originals = deduplicate_by_key(responses, ["payload_digest"], ["refers_to"])
    revisits = records.filter(is_revisit).drop("refers_to", *payload_columns)
    non_revisits = records.filter(~is_revisit).withColumn(
        "refers_to", lit(None).cast("bigint")
    )
    return non_revisits.unionByName(lookup_join(revisits, originals, "payload_digest"))


def _parse_files(pieces: Iterator[dict]) -> Iterator[dict]:
    for file_path, file_pieces in groupby(pieces, itemgetter("file_path")):
        for fields, block in _parse_records(
            file_path, map(itemgetter("value"), file_pieces)
        ):
            is_http = fields.get("content-type", "").startswith("application/http")
            payload = block.partition(BLANK_LINE)[2] if is_http else block
            yield {"fields": fields, "payload": payload}


def _parse_records(
    file_path: str, pieces: Iterator[bytes]
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and content block from a file split on blank lines."""
    for piece in pieces:
        if not piece.strip():
            continue
        version, *lines = piece.lstrip().decode(errors="replace").split("\r\n")
        header_parts = (line.partition(":") for line in lines)
        fields = {name.lower(): value.strip(" \t") for name, _, value in header_parts}
        if (
            not version.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise MalformedArchiveError(
                f"{file_path} has no record header at {piece[:40]!r}"
            )
        length = int(fields["content-length"])
        block = bytearray()
        while len(block) < length:
            next_piece = next(pieces, None)
            if next_piece is None:
                raise MalformedArchiveError(f"{file_path} ends within a record")
            block += next_piece + BLANK_LINE
        yield fields, bytes(block[:length])
