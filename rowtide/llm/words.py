"""Word tokenization for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowtide.llm.arrays import to_binary_array, flatten_bytes

_PUNCTUATION_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words for a batch of texts.

    ``codes`` are indices into ``vocabulary``, and ``lengths`` holds each text's word count.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def encode(cls, words: pa.Array, lengths: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        return cls.encode(*split_words(texts))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and each text's word count."""
    trimmed = pc.ascii_trim_whitespace(texts)
    non_empty = pc.binary_length(trimmed).to_numpy() > 0
    word_lists = pc.ascii_split_whitespace(trimmed.filter(non_empty))
    lengths = np.zeros(len(texts), np.int64)
    lengths[non_empty] = word_lists.value_lengths().to_numpy()
    return word_lists.flatten(), lengths


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace all but letters, digits and combining marks with spaces."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7f\pL\pN\pM]", " "
    )
    data, offsets = flatten_bytes(lowercased)
    normalized = np.frombuffer(
        data.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    return to_binary_array(normalized, offsets).view(pa.string())


def join_with_offsets(words: pa.Array) -> tuple[bytes, np.ndarray]:
    """Concatenate words, each followed by a space, and return the bytes and word offsets.

    ``joined[offsets[i] : offsets[j] - 1]`` gives words ``i`` to ``j - 1`` separated by spaces.
    """
    joined, offsets = flatten_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    return joined.tobytes(), offsets
