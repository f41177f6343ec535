"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_ROW_BYTES = 1024


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert contiguous segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given contiguous segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the exact integer sum of each segment delimited by `offsets`. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


class Groups:
    """In-memory group-by on an integer key.

    `keys` holds the distinct keys in ascending order, `sizes` the row counts, and `member` one row index per group.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self._runs = run_offsets(keys[self._order])
        self.member = self._order[self._runs[:-1]]
        self.keys = keys[self.member]
        self.sizes = np.diff(self._runs)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Return the exact integer sum for each group."""
        return segment_sums(values[self._order], self._runs)

    def maxima(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value for each group."""
        return np.maximum.reduceat(values[self._order], self._runs[:-1])

    def numbers(self) -> np.ndarray:
        """Return the group index of each row."""
        group_indices = np.empty_like(self._order)
        group_indices[self._order] = owners(self.sizes)
        return group_indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers uniformly with the bijective SplitMix64 finalizer."""
    values = values.view(np.uint64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split consecutive items into (start, end) ranges that exceed `limit` by at most the size of their last item."""
    return pairwise(run_offsets(lengths_to_offsets(sizes)[:-1] // limit).tolist())


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield whole rows in slices of about `SLICE_BYTES` of text, to keep task memory independent of batch size."""
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), _ROW_BYTES
        )
        for start, end in split_by_size(sizes, SLICE_BYTES):
            yield batch.slice(start, end - start)


def rows_to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """Convert tuples to a record batch with the given schema."""
    return pa.RecordBatch.from_struct_array(pa.array(rows, pa.struct(schema)))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text `i` is `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def respelled(self, replacements: pa.Array) -> "Words":
        """Return a copy with each vocabulary entry mapped to its replacement, which may have zero or more words."""
        new_words = split_words(replacements)
        counts = new_words.lengths[self.ids]
        ids = new_words.ids[concat_ranges(new_words.offsets[self.ids], counts)]
        return Words(
            new_words.vocabulary, ids, lengths_to_offsets(counts)[self.offsets]
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts on ASCII whitespace. Null text yields no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_nonempty],
        lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
    )
