"""Vectorised word tokenization that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from marketlens.llm.arrays import to_binary_array, flatten_bytes

WHITESPACE_BYTES = b" \t\n\x0b\x0c\r"
SPACE = ord(" ")


class Words(NamedTuple):
    """Words in one buffer, each followed by a single space."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray) -> "Words":
        """Create an instance from a buffer of space-terminated words."""
        return cls(data, np.concatenate([[0], np.flatnonzero(data == SPACE) + 1]))

    def array(self) -> pa.Array:
        """Return the words as an Arrow binary array, including trailing spaces."""
        return to_binary_array(self.data, self.offsets)

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words in order of appearance and each word's dictionary index."""
        encoded = self.array().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE_BYTES
) -> tuple[Words, np.ndarray]:
    """Tokenize the texts, lowercasing A-Z, and return the words and the word count per text."""
    data, offsets = flatten_bytes(texts)
    translation_table = bytes(
        SPACE if code in separators else code for code in range(256)
    ).lower()
    normalised = (
        np.insert(data, offsets[1:], SPACE).tobytes().translate(translation_table)
    )
    data = np.frombuffer(normalised, np.uint8)
    in_word = data != SPACE
    follows_word = np.roll(in_word, 1)
    word_ends = np.flatnonzero(follows_word & ~in_word)
    counts = np.diff(np.searchsorted(word_ends, offsets + np.arange(len(offsets))))
    return Words.of(data[in_word | follows_word]), counts
