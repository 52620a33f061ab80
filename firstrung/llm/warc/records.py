"""Column expressions for serializing WARC records."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    conv,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    sha1,
    substring,
    translate,
)

from firstrung.functions.columns import ColumnOrName, as_column
from firstrung.llm.text import let

RESPONSE, REVISIT = "response", "revisit"
BLANK_LINE = b"\r\n\r\n"
SUFFIX = ".warc.gz"
# The WARC extension field that stores the page id.
PAGE_ID_FIELD = "Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = string.digits + string.ascii_uppercase[:22]
_BASE32_DIGITS = string.ascii_uppercase + "234567"


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the payload's SHA-1 in uppercase base32. Every 10 hex digits map to 8 in base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        groups = (
            conv(substring(hex_digest, start, 10), 16, 32) for start in range(1, 41, 10)
        )
        digits = concat(*(lpad(group, 8, "0") for group in groups))
        return translate(digits, _CONV_DIGITS, _BASE32_DIGITS)

    return let(sha1(as_column(payload)), hex_to_base32)


def record_id(record_key: Column) -> Column:
    """Generate a name-based UUID, so record ids are stable across task retries."""
    return regexp_replace(
        md5(record_key),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )


def target_uri(url: ColumnOrName) -> Column:
    """Percent-encode whitespace to prevent header injection; use `about:blank` if null or empty."""
    uri = coalesce(nullif(as_column(url), lit("")), lit("about:blank"))
    for character in " \t\r\n":
        uri = replace(uri, lit(character), lit(f"%{ord(character):02X}"))
    return uri


def response_record(capture: Column, date: str, payload: Column) -> Column:
    """Serialize a response record, including its payload."""
    return _build_record(RESPONSE, capture, date, {}, payload)


def revisit_record(capture: Column, date: str, original: Column) -> Column:
    """Serialize a revisit record with its HTTP header and a reference to the original payload."""
    fields = {
        "WARC-Profile": lit(_REVISIT_PROFILE),
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": original["uri"],
        "WARC-Refers-To-Date": lit(date),
        "WARC-Truncated": lit("length"),
    }
    return _build_record(REVISIT, capture, date, fields, lit(b""))


def _build_record(
    record_type: str,
    capture: Column,
    date: str,
    extra_fields: dict[str, Column],
    body: Column,
) -> Column:
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": capture["payload_bytes"],
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    fields = {
        "WARC-Type": lit(record_type),
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": lit(date),
        "WARC-Target-URI": capture["uri"],
        "WARC-Payload-Digest": concat(lit("sha1:"), capture["digest"]),
        **extra_fields,
        PAGE_ID_FIELD: capture["page_id"],
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_header) + octet_length(body),
    }
    return concat(_build_header("WARC/1.1", fields), http_header, body, lit(BLANK_LINE))


def _build_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Serialize a header block, omitting fields with null values."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n")).cast("binary")
