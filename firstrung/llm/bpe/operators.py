"""BPE encoding and decoding of DataFrame columns. All transformations are narrow (no shuffle)."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    floor,
    lit,
    octet_length,
    substring,
)

from firstrung.functions.columns import ColumnOrName
from firstrung.llm.bpe.codec import Codec
from firstrung.llm.bpe.reuse import borrowed_codec
from firstrung.llm.bpe.vocabulary import ID_BYTES, Vocabulary
from firstrung.llm.tasks import configure_worker_import_path, iter_chunks
from firstrung.llm.text import sanitize_utf8

_CHUNK_BYTES = 2 * 2**20


def encode(
    df: DataFrame, vocabulary: Vocabulary, text: str = "text", output: str = "token_ids"
) -> DataFrame:
    """Add a column of packed token ids for each full text, matching the `tokenizers` library.

    Special tokens are not added, but are recognised if they appear in the text. Null or empty text
    produces no ids. Duplicate rows are preserved, and time and memory are linear in text length.
    An existing `output` column is replaced, and empty input returns an empty DataFrame.
    """
    configure_worker_import_path(df.sparkSession)
    return df.withColumn(
        output, _apply_codec(Codec.encode, vocabulary, sanitize_utf8(text), "binary")
    )


def decode(
    df: DataFrame,
    vocabulary: Vocabulary,
    token_ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column of text decoded from packed token ids, including special tokens.

    Null decodes to ''. Unknown ids and a truncated trailing id are skipped, and an incomplete UTF-8
    character is replaced with U+FFFD.
    """
    configure_worker_import_path(df.sparkSession)
    complete_ids = substring(
        token_ids, 1, (token_count(token_ids) * ID_BYTES).cast("int")
    )
    decoded = _apply_codec(
        Codec.decode, vocabulary, coalesce(complete_ids, lit(b"")), "string"
    )
    return df.withColumn(output, decoded)


def round_trip(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Add `token_ids` and `decoded` columns, combining `encode` and `decode` in a single UDF."""

    def encode_and_decode(codec: Codec, texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts).cast(pa.binary())
        return pa.StructArray.from_arrays([ids, codec.decode(ids)], ["ids", "text"])

    configure_worker_import_path(df.sparkSession)
    result = _apply_codec(
        encode_and_decode,
        vocabulary,
        sanitize_utf8(text),
        "struct<ids: binary, text: string>",
    )
    return df.withColumns({"token_ids": result["ids"], "decoded": result["text"]})


def token_count(token_ids: ColumnOrName) -> Column:
    """Return the number of token ids in a packed binary value."""
    return floor(octet_length(token_ids) / ID_BYTES)


def _apply_codec(
    codec_fn: Callable[[Codec, pa.Array], pa.Array],
    vocabulary: Vocabulary,
    values: Column,
    return_type: str,
) -> Column:
    @arrow_udf(return_type)
    def bpe(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with borrowed_codec(vocabulary) as codec:
            for batch in batches:
                for chunk in iter_chunks(batch, pc.binary_length(batch), _CHUNK_BYTES):
                    yield codec_fn(codec, chunk)
        # The Python worker outlives this stage, so release memory for later stages.
        pa.default_memory_pool().release_unused()

    return bpe(values)
