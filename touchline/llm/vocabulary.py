"""A byte-level BPE vocabulary loaded from a ``tokenizers`` JSON file."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import to_list_array
from touchline.llm.pair_index import Merges
from touchline.llm.pre_tokenizer import PreTokenizer, PreTokens
from touchline.llm.text import to_bytes

# Byte-level BPE maps these bytes to themselves, and the rest to consecutive code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary:
    """A parsed tokenizer file that is serialized with tasks, so executors do not need the file.

    Options that would make the results differ from the ``tokenizers`` library's are rejected.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_supported(config)
        model = config["model"]
        vocab = config["model"]["vocab"]
        self._pre_tokenizer = PreTokenizer(config)
        self._specials = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }

        alphabet = sorted(_CHAR_TO_BYTE, key=_CHAR_TO_BYTE.get)
        suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._final_ids = np.array(
            [vocab[char + suffix] for char in alphabet], np.int32
        )
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )

        self._separator = b"" if config["decoder"] else b" "
        token_to_bytes = _token_to_bytes if config["decoder"] else str.encode
        bytes_by_id = {
            token_id: token_to_bytes(token)
            for token, token_id in (vocab | self._specials).items()
        }
        self._spellings = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )

    def split(self, texts: pa.Array) -> PreTokens:
        """Pre-tokenize a batch of texts."""
        return self._pre_tokenizer.split(texts)

    def pieces(self, pre_tokens: pa.Array) -> pa.ListArray:
        """Encode each pre-token as token ids. BPE merging treats a special token as one symbol."""
        special_indices = pc.index_in(
            pre_tokens, pa.array(list(self._specials), pa.string())
        )
        data, offsets = to_bytes(
            pc.if_else(special_indices.is_valid(), "?", pre_tokens)
        )
        symbols = self._inner_ids[data]
        last_positions = offsets[1:] - 1
        symbols[last_positions] = self._final_ids[data[last_positions]]
        special_ids = pa.array(self._specials.values(), pa.int32()).take(
            special_indices.drop_null()
        )
        symbols[last_positions[np.asarray(special_indices.is_valid())]] = special_ids
        return to_list_array(*self._merges.apply(symbols, offsets))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode each sequence of ids, including special tokens. An unknown id raises an error.

        If the file defines no decoder, the raw vocabulary tokens are joined with spaces.
        Invalid UTF-8 bytes are replaced with U+FFFD.
        """
        joined = pc.binary_join(
            to_list_array(self._spellings.take(ids), offsets), self._separator
        )
        return [text.decode(errors="replace") for text in joined.to_pylist()]


def _require_supported(config: dict) -> None:
    model = config["model"]
    decoder = config["decoder"]
    special_tokens = config["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_OPTIONS if model.get(option)]
    unsupported += [
        flag
        for flag in _UNSUPPORTED_TOKEN_FLAGS
        if any(t[flag] for t in special_tokens)
    ]
    if any(char.isspace() for token in special_tokens for char in token["content"]):
        unsupported.append("white space in a special token")
    if model["type"] != "BPE" or not _CHAR_TO_BYTE.keys() <= model["vocab"].keys():
        unsupported.append("a model that is not byte-level BPE")
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    if unsupported:
        raise ValueError(f"unsupported in a tokenizer file: {', '.join(unsupported)}")


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if set(token) <= _CHAR_TO_BYTE.keys()
        else token.encode()
    )
