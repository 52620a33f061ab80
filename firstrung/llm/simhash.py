"""SimHash fingerprints, computed by bitwise majority vote over a text's feature hashes."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from firstrung.llm.tasks import configure_worker_import_path, iter_chunks

# Each 64-bit word of a fingerprint holds two blocks.
BLOCK_BITS = 32

_HASHES_PER_CHUNK = 2**16
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_MAX_BYTE = 255
# SplitMix64 increment and multipliers.
_STEP = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def simhash(spark: SparkSession, hashes: Column) -> Column:
    """Return a bigint of the bits set in more than half of `hashes`, or 0 for an empty array."""

    @arrow_udf("bigint")
    def simhash_udf(batch: pa.Array) -> pa.Array:
        return majority_vote(batch, width=1).flatten()

    configure_worker_import_path(spark)
    return simhash_udf(hashes)


def majority_vote(
    hashes: pa.ListArray, width: int, masked_blocks: np.ndarray | None = None
) -> pa.ListArray:
    """Compute a fingerprint of `width` 64-bit words for each list of hashes.

    The first word uses the original hashes, and each later word uses a remix of them.
    `masked_blocks` gives, for each hash, the index of the one block it does not contribute to.
    The out-of-range sentinel `2 * width` means the hash contributes to every block.
    """
    if masked_blocks is None:
        masked_blocks = np.full(len(hashes.values), 2 * width, np.uint8)
    chunks = iter_chunks(hashes, pc.list_value_length(hashes), _HASHES_PER_CHUNK)
    fingerprints = np.concatenate(
        [_compute_fingerprints(chunk, width, masked_blocks) for chunk in chunks]
    )
    return pa.ListArray.from_arrays(
        np.arange(len(hashes) + 1) * width, fingerprints.ravel()
    )


def _compute_fingerprints(
    hash_lists: pa.ListArray, width: int, all_masked_blocks: np.ndarray
) -> np.ndarray:
    hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    offsets = hash_lists.offsets.to_numpy()
    masked_blocks = all_masked_blocks[offsets[0] : offsets[-1]]
    local_offsets = offsets - offsets[0]
    # Row i flags the blocks that a hash contributes to when block i is masked.
    active_blocks = 1 - np.eye(2 * width + 1, 2 * width, dtype="<u4")
    masks = (active_blocks * (2**BLOCK_BITS - 1)).view("<u8")
    bin_ids = (
        np.repeat(
            np.arange(len(hash_lists)) * len(active_blocks), np.diff(local_offsets)
        )
        + masked_blocks
    )
    mask_counts = np.bincount(
        bin_ids, minlength=len(hash_lists) * len(active_blocks)
    ).reshape(len(hash_lists), -1)
    hashes_per_block = (mask_counts @ active_blocks).reshape(
        len(hash_lists), width, 2, 1
    )

    def compute_word(index: int) -> np.ndarray:
        masked_hashes = (_remix_hashes(hashes, index) if index else hashes) & masks[
            :, index
        ].take(masked_blocks)
        is_set = (
            2 * _count_set_bits(masked_hashes, local_offsets).reshape(-1, 2, BLOCK_BITS)
            > hashes_per_block[:, index]
        )
        return np.packbits(is_set.reshape(-1, 64), axis=1, bitorder="little").view(
            "<i8"
        )

    return np.hstack([compute_word(index) for index in range(width)])


def _count_set_bits(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the set bits at each bit position for each list of hashes.

    Each addition updates eight one-byte counters, over segments short enough to avoid overflow.
    """
    segment_offsets = np.union1d(offsets, np.arange(0, len(hashes), _MAX_BYTE))
    counts = np.zeros((len(segment_offsets), 8, 8), np.int64)
    for bit in range(8):
        sums = np.add.reduceat(
            (hashes >> np.uint64(bit)) & _LOW_BIT_OF_EACH_BYTE, segment_offsets[:-1]
        )
        counts[1:, :, bit] = sums.view(np.uint8).reshape(-1, 8)
    return np.diff(
        counts.reshape(-1, 64).cumsum(axis=0)[
            np.searchsorted(segment_offsets, offsets)
        ],
        axis=0,
    )


def _remix_hashes(hashes: np.ndarray, word_index: int) -> np.ndarray:
    mixed = hashes + np.uint64(word_index * _STEP % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(_FIRST_FACTOR)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(_SECOND_FACTOR)
    return mixed ^ (mixed >> 31)
