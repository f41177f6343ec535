"""Convert texts to sets of word shingles, each represented as a 64-bit hash."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from roadpace.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    split_words,
)


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts. Text `i` has `hashes[offsets[i]:offsets[i + 1]]`, in ascending order."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.offsets)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest per text. Identical shingle sets have identical digests."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.offsets.tolist())
        ]


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash and deduplicate each text's `width`-word shingles after ASCII lowercasing.

    A text shorter than `width` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )
    lengths = words.lengths
    starts = lengths_to_offsets(np.maximum(lengths, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes[words.ids]
    window_hashes = padded
    for shift in range(1, width):
        window_hashes = splitmix64(window_hashes[:-1]) + padded[shift:]
    counts = np.where(lengths > 0, np.maximum(lengths - width + 1, 1), 0)
    hashes = window_hashes[concat_ranges(starts[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = hashes[1:] != hashes[:-1]
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return ShingleSets(
        hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
    )
