r"""Vectorised pre-tokenization: split a batch of texts into the words that BPE merges apply to.

The output matches the standard byte-level regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Boundaries are found by comparing adjacent character classes, which avoids a Python object per word.
"""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firstrung.llm.tasks import from_bytes_and_offsets, to_bytes_and_offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Keeps lookahead past the last character in bounds.
_PADDING = "\0" * 3


def split_words(texts: pa.Array) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of all words in order, and the offsets delimiting each text's words."""
    data, text_byte_offsets = to_bytes_and_offsets(texts)
    char_byte_offsets, code_points = _decode_code_points(data)
    text_char_offsets = np.searchsorted(char_byte_offsets, text_byte_offsets)
    is_text_start = np.zeros(len(code_points), bool)
    is_text_start[text_char_offsets] = True

    char_classes = _build_char_class_table()[code_points]
    is_word_start = is_text_start.copy()
    is_word_start[1:] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word; if it is a space, it prefixes the word.
    is_space = char_classes == _SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_text_start[1:]
    is_word_start[:-1] |= is_last_space
    is_word_start[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_text_start[matches + offset]
            ]
        is_word_start[matches + 1] = False
        is_word_start[matches + len(contraction)] = True

    word_char_offsets = np.flatnonzero(is_word_start[: len(char_byte_offsets)])
    return from_bytes_and_offsets(
        data, char_byte_offsets[word_char_offsets]
    ), np.searchsorted(word_char_offsets, text_char_offsets)


def _decode_code_points(utf8: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte offsets of character boundaries and the code points, padded at the end."""
    byte_offsets = np.flatnonzero(np.append((utf8 & 0xC0) != 0x80, True))
    return byte_offsets, np.frombuffer(
        (str(utf8, "utf-8") + _PADDING).encode("utf-32-le"), "<u4"
    )


@cache
def _build_char_class_table() -> np.ndarray:
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "replace")
    )
    utf8 = np.frombuffer(all_chars.encode(), np.uint8)
    characters = from_bytes_and_offsets(utf8, _decode_code_points(utf8)[0]).cast(
        pa.large_string()
    )
    char_classes = np.full(len(characters), _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        char_classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow classifies the four information separators as whitespace; Unicode does not.
    char_classes[0x1C:0x20] = _OTHER
    return char_classes
