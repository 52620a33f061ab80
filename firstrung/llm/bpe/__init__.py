"""Byte-level BPE encoding and decoding.

Token ids are packed into one binary value of little-endian unsigned 32-bit integers. Spark can
copy, slice and hash it without processing each id. Read it with `numpy.frombuffer(ids, "<u4")`.
"""

from firstrung.llm.bpe.operators import decode, encode, round_trip, token_count
from firstrung.llm.bpe.vocabulary import ID_BYTES, Vocabulary, load_vocabulary

__all__ = [
    "ID_BYTES",
    "Vocabulary",
    "decode",
    "encode",
    "load_vocabulary",
    "round_trip",
    "token_count",
]
