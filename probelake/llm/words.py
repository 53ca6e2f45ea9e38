"""Word splitting and dictionary encoding, so costly work runs once per distinct word in a slice."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from probelake.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    to_list_array,
    get_list_offsets,
    sizes_to_offsets,
)


class IndexedWords(NamedTuple):
    """Dictionary-encoded texts: ``indices`` into ``distinct`` words, delimited by ``offsets``."""

    distinct: pa.Array
    indices: np.ndarray
    offsets: np.ndarray

    def spelled(self, encodings: pa.ListArray) -> pa.ListArray:
        """Concatenate the per-word ``encodings`` into one list per text."""
        encoded_words = encodings.take(self.indices)
        return to_list_array(
            encoded_words.values, encoded_words.offsets.to_numpy()[self.offsets]
        )


def dictionary_encode_words(words: pa.Array, offsets: np.ndarray) -> IndexedWords:
    """Dictionary-encode the flattened ``words`` of a batch of texts."""
    encoded = words.dictionary_encode()
    return IndexedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened non-empty words and per-text offsets."""
    parts = pc.ascii_split_whitespace(texts)
    words = parts.flatten()
    offsets = get_list_offsets(parts)
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    if is_nonempty.all():
        return words, offsets
    return words.filter(is_nonempty), sizes_to_offsets(is_nonempty)[offsets]


def pretokenize(texts: pa.Array) -> IndexedWords:
    """Split texts losslessly before spaces that follow a visible character.

    No subword token spans such a boundary, so the parts can be encoded independently.
    """
    data, offsets = get_binary_buffers(texts)
    spaces = np.flatnonzero(data == ord(" "))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # All non-ASCII whitespace and the word boundary marker U+2581 start with byte C2, E1, E2 or E3.
    follows_visible = (
        (prev1 > ord(" ")) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces[follows_visible]] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return dictionary_encode_words(
        to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
    )
