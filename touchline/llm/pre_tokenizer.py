"""Normalise texts and split them into pre-tokens according to a ``tokenizers`` JSON config.

Texts are chunked before whitespace, and each distinct chunk in a block is split only once. Latin
letters are classified identically in all Unicode versions, so Latin chunks take a fast path here.
Other chunks fall back to the library, which is slower, but whose Unicode tables must determine
what counts as a letter.
"""

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Regex, Tokenizer, pre_tokenizers

from touchline.llm.arrays import to_list_array, dictionary_encode
from touchline.llm.text import from_bytes, to_bytes

# Block size in bytes. Each block shares one list of distinct pre-tokens and one pair index.
SPLIT_BYTES = 1 << 23

# The byte-level pre-tokenizer's built-in split pattern.
_BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NOT_LATIN = r"[^\t\n\r\x20-\x7e\xa0-\x{17f}]"
_PROBE_TEXT = "It's  one.\n\n Two,\r\n\t3 4 É!\n"


@dataclass(frozen=True)
class PreTokens:
    """A dictionary-encoded block of texts: ``distinct`` pre-tokens and each text's indices."""

    distinct: pa.StringArray
    numbers: np.ndarray
    bounds: np.ndarray


class PreTokenizer:
    """Normalise and split texts before BPE merging. Each special token is its own pre-token."""

    def __init__(self, config: dict):
        special_tokens = (token["content"] for token in config["added_tokens"])
        self._specials = sorted(special_tokens, key=len, reverse=True)
        self._pattern = _split_pattern(_steps(config["pre_tokenizer"], "pretokenizers"))
        self._normalizers = _steps(config["normalizer"], "normalizers")
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        self._library = json.dumps(
            {"normalizer": config["normalizer"], "model": empty_model}
        )

        probe_tokens = self.split(pa.array([_PROBE_TEXT]))
        if [probe_tokens.distinct.take(probe_tokens.numbers).to_pylist()] != list(
            self._by_library([_PROBE_TEXT])
        ):
            raise ValueError("pre-tokens must end where white space begins")
        if any(
            regex.findall(self._pattern, token) == [token] for token in self._specials
        ):
            raise ValueError("a special token must not look like an ordinary pre-token")

    def split(self, texts: pa.Array) -> PreTokens:
        """Split a block of texts into pre-tokens."""
        data, text_offsets = to_bytes(texts)
        is_boundary = np.append(_starts_white_space(data), True)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunk_indices, chunks = dictionary_encode(from_bytes(data, chunk_offsets))
        distinct, indices_by_chunk = self._split_chunks(chunks.cast(pa.string()))
        ordered_indices = indices_by_chunk.take(chunk_indices)
        offsets = ordered_indices.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return PreTokens(distinct, ordered_indices.values.to_numpy(), offsets)

    def _split_chunks(self, chunks: pa.Array) -> tuple[pa.Array, pa.ListArray]:
        """Return the distinct pre-tokens and, for each chunk, a list of indices into them."""
        fallback_pattern = "|".join([_NOT_LATIN, *map(re.escape, self._specials)])
        needs_fallback = np.asarray(pc.match_substring_regex(chunks, fallback_pattern))
        latin_chunks, fallback_chunks = (
            chunks.filter(mask).to_pylist()
            for mask in (~needs_fallback, needs_fallback)
        )
        pre_tokens, offsets = [], [0]
        for chunk_tokens in chain(
            self._directly(latin_chunks), self._by_library(fallback_chunks)
        ):
            pre_tokens += chunk_tokens
            offsets.append(len(pre_tokens))
        indices, distinct = dictionary_encode(pa.array(pre_tokens, pa.string()))
        original_order = (
            np.where(
                needs_fallback,
                len(latin_chunks) + needs_fallback.cumsum(),
                (~needs_fallback).cumsum(),
            )
            - 1
        )
        return distinct, to_list_array(indices, np.array(offsets)).take(original_order)

    def _directly(self, chunks: list[str]) -> Iterator[list[str]]:
        text = "\0".join(chunks)
        for step in self._normalizers:
            match step:
                case {"type": "Lowercase"}:
                    text = text.lower()
                case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
                    text = re.sub(r"\s+", " ", text)
                case {"type": step_type} if step_type != "NFC":
                    raise ValueError(f"unsupported normalizer: {step}")
        return map(
            regex.compile(self._pattern).findall, text.split("\0")[: len(chunks)]
        )

    def _by_library(self, chunks: list[str]) -> Iterator[list[str]]:
        normalizer = Tokenizer.from_str(self._library).normalizer
        normalize = normalizer.normalize_str if self._normalizers else str
        pre_tokenize = pre_tokenizers.Split(
            Regex(self._pattern), "removed", invert=True
        ).pre_tokenize_str
        special_pattern = "|".join(map(re.escape, self._specials)) or "(?!)"
        split_on_specials = re.compile(f"({special_pattern})").split

        def split_part(part: str) -> list[str]:
            return (
                [part]
                if part in self._specials
                else [token for token, _ in pre_tokenize(normalize(part))]
            )

        return (
            list(chain.from_iterable(map(split_part, split_on_specials(chunk))))
            for chunk in chunks
        )


def _steps(section: dict | None, steps_key: str) -> list[dict]:
    return section.get(steps_key, [section]) if section else []


def _split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return _BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


def _starts_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and line feeds that follow a known non-whitespace character.

    In UTF-8, non-ASCII whitespace is two bytes starting with C2 or three starting with E1, E2 or
    E3. Skipping the boundary after any such sequence is safe, as it only makes a chunk longer.
    """
    is_start = (data == ord(" ")) | (data == ord("\n"))
    is_start[1:] &= data[:-1] > 0x20
    is_start[2:] &= data[:-2] != 0xC2
    is_start[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_start
