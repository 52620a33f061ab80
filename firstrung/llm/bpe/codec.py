"""BPE encoding and decoding of a single Arrow batch."""

import struct
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firstrung.llm.bpe.backtracking import BacktrackingEncoder
from firstrung.llm.bpe.splitting import split_words
from firstrung.llm.bpe.vocabulary import ID_BYTES, Vocabulary
from firstrung.llm.tasks import concat_runs, to_bytes_and_offsets

# Entry count and word length limits for each worker's token id cache (about 110 MB when full).
REMEMBERED_WORDS = 600_000
MAX_CACHED_WORD_BYTES = 32


class Codec:
    """Converts between arrays of texts and arrays of packed ids. Neither may contain nulls."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._known: dict[bytes, bytes] = {}
        # Concatenated token bytes with their offsets. The last entry is for unknown ids.
        self._offset_table = pa.array([*vocabulary.tokens, b""], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids. Special tokens in the text map to their own ids."""
        tokens = self._vocabulary.tokens
        special_ids = sorted(
            self._vocabulary.special_ids, key=lambda token: -len(tokens[token])
        )
        return self._encode_around(special_ids, texts.cast(pa.large_binary()))

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed ids to text. Unknown ids are skipped; invalid UTF-8 becomes U+FFFD."""
        data, offsets = to_bytes_and_offsets(packed_ids)
        ids = np.minimum(data.view("<u4"), len(self._offset_table) - 1)
        text_bytes = concat_runs(self._offset_table.take(ids), offsets // ID_BYTES)
        try:
            return text_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in text_bytes.to_pylist()]
            )

    def _encode_around(self, special_ids: list[int], texts: pa.Array) -> pa.Array:
        if not special_ids:
            return self._encode_plain(texts)
        special_id, *other_ids = special_ids
        parts = pc.split_pattern(texts, self._vocabulary.tokens[special_id])
        encoded = pa.ListArray.from_arrays(
            parts.offsets, self._encode_around(other_ids, parts.values)
        )
        return pc.binary_join(
            encoded, pa.scalar(_pack_ids([special_id]), pa.large_binary())
        )

    def _encode_plain(self, texts: pa.Array) -> pa.Array:
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known.get
        encoded = [
            get_cached(word) or self._encode_word(word) for word in distinct_words
        ]
        return concat_runs(
            pa.array(encoded, pa.large_binary()).take(words.indices), offsets
        )

    def _encode_word(self, word: bytes) -> bytes:
        packed_ids = _pack_ids(self._encoder.encode(word.decode("latin-1")))
        if len(word) <= MAX_CACHED_WORD_BYTES:
            if len(self._known) >= REMEMBERED_WORDS:
                # Common words tend to be cached early, so evict the newest entries.
                for _ in range(REMEMBERED_WORDS // 4):
                    self._known.popitem()
            self._known[word] = packed_ids
        return packed_ids

    @cached_property
    def _encoder(self) -> BacktrackingEncoder:
        return BacktrackingEncoder(self._vocabulary)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
