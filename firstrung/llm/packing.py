"""Pack documents into training sequences using bounded-space best-fit bin packing.

Pieces are hash-partitioned into shards (the `lane` column), and each shard is packed online: a
piece goes into the best-fitting open sequence, or starts a new one. When too many are open, the
fullest is closed. Each shard is sorted longest first, which leaves about a tenth of the padding of
arrival order. The result depends only on the rows, not on how they are stored or partitioned.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    greatest,
    inline,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from firstrung.llm.bpe import ID_BYTES, token_count
from firstrung.llm.tasks import configure_worker_import_path

CAPACITY = 2048
MAX_OPEN_BINS = 1024


class OpenBins:
    """Track up to `limit` open sequences. Bit f of the bitset is set if any has f tokens free."""

    def __init__(self, capacity: int, limit: int) -> None:
        self._capacity, self._limit = capacity, limit
        self._bitset = 0
        self._bins_by_free: defaultdict[int, list[int]] = defaultdict(list)
        self._open = self._started = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting bin and return the bin id and the piece's offset."""
        candidate_bits = self._bitset >> length
        if candidate_bits:
            free_tokens = length + _lowest_bit(candidate_bits)
            bin_id = self._take(free_tokens)
        else:
            free_tokens = self._capacity
            bin_id = self._started
            self._started += 1
        if free_tokens > length:
            self._put(bin_id, free_tokens - length)
        if self._open > self._limit:
            self._take(_lowest_bit(self._bitset))
        return bin_id, self._capacity - free_tokens

    def _put(self, bin_id: int, free_tokens: int) -> None:
        self._bins_by_free[free_tokens].append(bin_id)
        self._bitset |= 1 << free_tokens
        self._open += 1

    def _take(self, free_tokens: int) -> int:
        bins = self._bins_by_free[free_tokens]
        if len(bins) == 1:
            self._bitset ^= 1 << free_tokens
        self._open -= 1
        return bins.pop()


def pack_documents(
    documents_df: DataFrame,
    capacity: int = CAPACITY,
    end_id: int | None = 0,
    open_bins: int = MAX_OPEN_BINS,
    doc_id: str = "doc_id",
    token_ids: str = "token_ids",
) -> DataFrame:
    """Pack tokenized documents, each followed by `end_id`, into sequences of `capacity` tokens.

    Only documents longer than `capacity` are split: the first piece holds the remainder and the
    rest are full. Returns one row per piece with `doc_id`, `piece` (zero-based), `start` (within
    the document), `length`, `token_ids`, `sequence_id` and `offset` (within the sequence, no gaps).

    Null token ids are treated as empty, so the document holds only `end_id`, or yields no pieces if
    `end_id` is None. Duplicate rows and rows with a null `doc_id` are packed normally, and pieces
    of equal length are packed in id order. Other columns are dropped, and empty input returns an
    empty DataFrame.
    """
    if capacity < 1 or open_bins < 1:
        raise ValueError("capacity and open_bins must be positive")
    # With two documents per open bin in each shard, few bins close before the short pieces arrive.
    num_shards = max(1, math.ceil(documents_df.count() / (2 * open_bins)))
    eos_bytes = b"" if end_id is None else end_id.to_bytes(ID_BYTES, "little")
    ids_with_eos = concat(coalesce(token_ids, lit(b"")), lit(eos_bytes))
    pieces_df = _split_into_pieces(
        documents_df.select(col(doc_id).alias("doc_id"), ids_with_eos.alias("ids")),
        capacity,
    )

    def pack_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for shard, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if shard != current_shard:
                    current_shard = shard
                    bins = OpenBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * num_shards + shard)
                offsets.append(offset)
            packed_batch = batch.drop_columns("lane").append_column(
                "sequence_id", pa.array(sequence_ids)
            )
            yield packed_batch.append_column("offset", pa.array(offsets))

    configure_worker_import_path(documents_df.sparkSession)
    placement_fields = [
        StructField(name, LongType()) for name in ("sequence_id", "offset")
    ]
    return (
        pieces_df.withColumn(
            "lane", pmod(xxhash64("doc_id", "piece", "token_ids"), lit(num_shards))
        )
        .repartition("lane")
        .sortWithinPartitions(
            "lane", desc("length"), "doc_id", "piece", "start", "token_ids"
        )
        .mapInArrow(pack_shards, StructType([*pieces_df.schema, *placement_fields]))
    )


def assemble_sequences(pieces_df: DataFrame) -> DataFrame:
    """Aggregate the output of `pack_documents` into `token_ids` and `pieces` per `sequence_id`.

    `pieces` lists each piece's `offset`, `length` and `doc_id` in order, for an attention mask.
    """
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "token_ids"))
    )

    def append_token_ids(acc: Column, piece: Column) -> Column:
        return concat(acc, piece["token_ids"])

    return pieces_df.groupBy("sequence_id").agg(
        aggregate(sorted_pieces, lit(b""), append_token_ids).alias("token_ids"),
        transform(sorted_pieces, lambda piece: piece.dropFields("token_ids")).alias(
            "pieces"
        ),
    )


def _split_into_pieces(documents_df: DataFrame, capacity: int) -> DataFrame:
    num_tokens = token_count("ids")
    first_end = pmod(num_tokens - 1, lit(capacity)) + 1
    end_offsets = when(num_tokens > 0, sequence(first_end, num_tokens, lit(capacity)))

    def build_piece(end: Column, index: Column) -> Column:
        start = greatest(end - capacity, lit(0))
        first_byte = start * ID_BYTES + 1
        num_bytes = (end - start) * ID_BYTES
        return struct(
            index.alias("piece"),
            start.alias("start"),
            (end - start).alias("length"),
            substring("ids", first_byte.cast("int"), num_bytes.cast("int")).alias(
                "token_ids"
            ),
        )

    return documents_df.select("doc_id", inline(transform(end_offsets, build_piece)))


def _lowest_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
