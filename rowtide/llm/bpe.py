"""Byte-level BPE with separate pre-tokenization, so merges run once per distinct pre-token."""

from __future__ import annotations

import json
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowtide.llm.arrays import (
    lengths_to_offsets,
    to_binary_array,
    flatten_bytes,
    ranges,
    run_sums,
)
from rowtide.llm.words import EncodedWords

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_LETTER, _DIGIT, _OTHER, _SPACE, _SPECIAL, _UNSEEN = range(6)
# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def read_tokenizer(path: str | None = None) -> str:
    """Read and validate a tokenizer definition, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    Tasks receive the JSON rather than the path, so the file only needs to exist on the driver.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER), "rb"
    ) as file:
        definition = file.read().decode()
    config = json.loads(definition)
    pre_tok = config["pre_tokenizer"] or {}
    is_standard = (
        pre_tok.get("type") == "ByteLevel"
        and pre_tok["use_regex"]
        and not pre_tok["add_prefix_space"]
    )
    has_match_flags = any(
        t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]
    )
    if (
        not is_standard
        or has_match_flags
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise ValueError(
            "only byte-level BPE with the standard split and no normalizer works"
        )
    return definition


@cache
def load_tokenizer(definition: str) -> ByteLevelBpe:
    """Build a tokenizer from its JSON definition, cached per process."""
    return ByteLevelBpe(Tokenizer.from_str(definition))


class ByteLevelBpe:
    """Batch encoder whose token IDs match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = tokenizer.model.tokenize
        # The model maps printable bytes to themselves and the rest to code points from U+0100 up.
        unprintable = [
            byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
        ]
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[unprintable] = np.arange(256, 256 + len(unprintable))
        added = tokenizer.get_added_tokens_decoder()
        self._specials = {
            token.content.encode(): token_id for token_id, token in added.items()
        }
        longest_first = sorted(self._specials, key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = np.full(0x110000, _UNSEEN, np.uint8)
        self._byte_classes = self._classify(np.arange(128)).tobytes() + bytes(128)

    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        """Split texts into UTF-8 encoded pre-tokens, whose boundaries BPE merges never cross.

        A pre-token is a run of letters, digits or symbols with an optional leading space; a run
        of whitespace; a contraction suffix such as ``'ll``; or a special token.
        """
        data, offsets = flatten_bytes(texts)
        raw = data.tobytes()
        classes = np.frombuffer(bytearray(raw.translate(self._byte_classes)), np.uint8)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._classify(code_points)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]

        # Split rules never cross a text or special-token boundary.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        if self._special.search(raw):
            for text_start, text_end in zip(
                offsets[:-1].tolist(), offsets[1:].tolist()
            ):
                for match in self._special.finditer(raw, text_start, text_end):
                    is_boundary[list(match.span())] = True
                    classes[match.start() : match.end()] = _SPECIAL

        is_split = is_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]
        # Split off the last whitespace character before a word. If a space, attach it to the word.
        last_space = np.flatnonzero(
            (classes[:-1] == _SPACE) & is_split[1:-1] & ~is_boundary[1:-1]
        )
        is_split[last_space[data[last_space] == 32] + 1] = False
        for _ in range(3):
            last_space -= (data[last_space] & 0xC0) == 0x80
        is_split[last_space] = True
        for start in np.flatnonzero(
            (data == 39) & is_split[:-1] & (classes == _OTHER)
        ).tolist():
            match = _CONTRACTION.match(raw, start)
            if match and not is_boundary[start + 1 : match.end()].any():
                is_split[start + 1], is_split[match.end()] = False, True

        splits = np.flatnonzero(is_split)
        return EncodedWords.encode(
            to_binary_array(data, splits), np.diff(np.searchsorted(splits, offsets))
        )

    def piece_counts(self, pre_tokens: pa.Array) -> list[int]:
        """Return the number of BPE tokens in each pre-token."""
        specials = self._spelled_specials()
        return [
            1 if s in specials else len(self._merge(s))
            for s in self._spelled(pre_tokens)
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count per text."""
        words = self.pre_tokens(texts)
        specials = self._spelled_specials()
        ids = []
        ends = []
        for pre_token in self._spelled(words.vocabulary):
            if pre_token in specials:
                ids.append(specials[pre_token])
            else:
                ids += [token.id for token in self._merge(pre_token)]
            ends.append(len(ids))
        counts = np.diff(np.array(ends, np.int64), prepend=0)
        indices = ranges(lengths_to_offsets(counts)[words.codes], counts[words.codes])
        return np.array(ids, np.uint32)[indices], run_sums(
            counts[words.codes], words.lengths
        )

    def _spelled(self, pre_tokens: pa.Array) -> list[str]:
        data, offsets = flatten_bytes(pre_tokens)
        text = self._spelling[data].tobytes().decode("utf-16-le")
        return [
            text[start:end]
            for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist())
        ]

    def _spelled_specials(self) -> dict[str, int]:
        tokens = self._spelled(pa.array(list(self._specials), pa.binary()))
        return dict(zip(tokens, self._specials.values()))

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify each code point once, using the tokenizer to avoid Unicode version mismatch."""
        for code_point in np.unique(
            code_points[self._classes[code_points] == _UNSEEN]
        ).tolist():
            class_matches = [
                len(self._split(sample + chr(code_point))) == 1 for sample in "a1!"
            ]
            self._classes[code_point] = [*class_matches, True].index(True)
        return self._classes[code_points]
