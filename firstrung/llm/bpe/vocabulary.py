"""Load a byte-level BPE vocabulary from a `tokenizer.json` file."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

ID_BYTES = 4
DEFAULT_FILE = "byte_bpe_50k.json"

# Bytes that the file stores as their own code points. The rest map to U+0100 and up, in order.
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


@dataclass(frozen=True, repr=False)
class Vocabulary:
    """Token bytes indexed by id, merge pairs in priority order, and special token ids."""

    tokens: tuple[bytes, ...]
    merges: tuple[tuple[int, int], ...]
    special_ids: tuple[int, ...] = ()


def load_vocabulary(path: str | Path | None = None) -> Vocabulary:
    """Load a vocabulary from `path`, which defaults to `$TOKENIZER_DIR/byte_bpe_50k.json`.

    Only the calling process reads the file. Raises `ValueError` for any tokenizer other than plain
    byte-level BPE, since its token ids would not be reproduced.
    """
    path = Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_FILE)
    config = json.loads(path.read_text("utf-8"))
    if not _is_plain_byte_level(config):
        raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")

    remapped_bytes = [byte for byte in range(256) if byte not in _VISIBLE_BYTES]
    byte_decoder = dict(enumerate(remapped_bytes, 0x100))
    token_to_id = config["model"]["vocab"]
    special_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    id_to_bytes = {
        token_to_id[token]: token.translate(byte_decoder).encode("latin-1")
        for token in token_to_id
    } | special_tokens
    merges = config["model"]["merges"]
    pairs = [merge.split(" ") if isinstance(merge, str) else merge for merge in merges]
    return Vocabulary(
        tuple(
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ),
        tuple((token_to_id[left], token_to_id[right]) for left, right in pairs),
        tuple(special_tokens),
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )
