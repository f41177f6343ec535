"""Find the training documents that contain benchmark items.

Every passage of every document is a query against a BM25 index of the questions. Passages overlap, and questions
are indexed in chunks no longer than that overlap, so a copied chunk always falls within one passage. BM25 ignores
word order, so each candidate item is then verified by its word n-gram overlap with the document.
A long quotation may span two chunks without covering either, so quotations use a separate exact n-gram lookup.

The index is loaded by the tasks that scan the documents, so documents are never shuffled. A large benchmark is split
into shards of bounded size. Each task indexes one shard using global term statistics and writes it to shared storage.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    isnotnull,
    least,
    length,
    lit,
    pmod,
    size,
    split,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from roadpace.llm.arrays import (
    Words,
    rows_to_batch,
    lengths_to_offsets,
    owners,
    concat_ranges,
    splitmix64,
    split_words,
    slice_text_batches,
)
from roadpace.llm.corpus import (
    broadcast_if_small,
    document_key,
    map_batches,
    read_corpus,
    drop_rejected,
)
from roadpace.llm.wand import BlockMaxIndex, CollectionStatistics
from roadpace.llm.warc import resolve_file_system
from roadpace.sources.folders import Folder
from roadpace.sources.scratch import materialize, materialized, create_scratch_folder

PASSAGE_STEP = 64
CHARACTERS_PER_SHARD = 4_000_000
_WORDS_TYPE = pa.list_(pa.string())
_ITEMS_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("item_id", pa.int64()),
        ("pieces", pa.list_(_WORDS_TYPE)),
        ("answer", _WORDS_TYPE),
    ]
)
_OVERLAPS_SCHEMA = pa.schema(
    [
        ("key", pa.int64()),
        ("item_id", pa.int64()),
        ("bm25", pa.float64()),
        ("question_overlap", pa.float64()),
        ("answer_overlap", pa.float64()),
        ("quoted", pa.bool_()),
    ]
)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    A passage must score at least `min_bm25` relative to an exact copy. Overlap is the fraction of a question's or
    answer's words covered by n-grams of length `run_words` that also occur in the document. Question and answer must
    each reach `min_overlap`, or the question must reach `question_alone`. A question shorter than `min_words` is
    concatenated with its answer; if still too short, it is indistinguishable from ordinary text and never matches.

    An exact match of `quote_words` consecutive question words is sufficient, regardless of question length.
    """

    min_bm25: float = 0.45
    run_words: int = 4
    min_overlap: float = 0.5
    question_alone: float = 0.8
    min_words: int = 5
    quote_words: int = 50


def find_leaked_items(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per matching document `key` and `item_id`, with `bm25`, `question_overlap` and `answer_overlap`.

    `items` has an integer `item_id`, a `question` and an `answer`. Case, punctuation and Unicode form are ignored.
    An item without an answer is matched on its question only, and its `answer_overlap` is null. Null and empty texts
    never match. Duplicate documents or items produce one row with the maximum of each metric. `bm25` is null for a
    quotation match where no passage reaches `min_bm25`.
    """
    texts = docs.select(document_key().alias("key"), "text")
    schema = from_arrow_schema(_OVERLAPS_SCHEMA)
    scans = [
        map_batches(texts, partial(_find_overlaps, address), schema)
        for address in _write_shard_indexes(items, criteria)
    ]
    candidates = reduce(
        DataFrame.union, scans or [docs.sparkSession.createDataFrame([], schema)]
    )
    # `least` skips nulls, so a missing answer does not affect the check.
    has_enough_overlap = (
        least("question_overlap", "answer_overlap") >= criteria.min_overlap
    ) | (col("question_overlap") >= criteria.question_alone)
    max_metrics = (F.max(name).alias(name) for name in _OVERLAPS_SCHEMA.names[2:-1])
    return (
        candidates.where(has_enough_overlap | col("quoted"))
        .groupBy("key", "item_id")
        .agg(*max_metrics)
    )


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return `doc_id`, `contaminated`, `n_items` and the metrics of the highest-overlap item for each input row.

    Ties are broken by the largest `item_id`. Rows with the same `doc_id` get the same result.
    """
    best_match = F.max(
        struct("question_overlap", "answer_overlap", "item_id", "bm25")
    ).alias("best")
    leaks = materialize(
        find_leaked_items(docs, items, criteria)
        .groupBy("key")
        .agg(count("*").alias("n_items"), best_match)
    )
    return (
        docs.select("doc_id", document_key().alias("key"))
        .join(broadcast_if_small(leaks), "key", "left")
        .select(
            "doc_id",
            isnotnull("best").alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the uncontaminated rows of `docs` unchanged. Rows with the same `doc_id` are kept or dropped together."""
    return drop_rejected(docs, find_leaked_items(docs, items, criteria))


def parse_benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Split each `text` into `question` and `answer` at the first "Answer:"; if absent, the whole text is the question."""
    parts = split("text", r"(?i)\banswer\s*:", 2)
    return benchmark.select(
        "item_id", get(parts, 0).alias("question"), get(parts, 1).alias("answer")
    )


def _write_shard_indexes(
    items: DataFrame, criteria: ContaminationCriteria
) -> list[str]:
    """Write one index per shard and return their addresses. Only totals and addresses are collected to the driver."""
    items = items.select(col("item_id").cast("long"), "question", "answer")
    n_chars = (
        items.agg(F.sum(length(concat_ws(" ", "question", "answer")) + 1)).first()[0]
        or 1
    )
    n_shards = math.ceil(n_chars / CHARACTERS_PER_SHARD)
    items = items.distinct().withColumn(
        "shard", pmod(xxhash64("item_id", "question"), lit(n_shards))
    )
    index_dir = Folder(
        items.sparkSession, create_scratch_folder(items.sparkSession, "benchmark")
    ).address()
    with materialized(
        map_batches(
            items,
            partial(_tokenize_items, criteria.min_words),
            from_arrow_schema(_ITEMS_SCHEMA),
        )
    ) as tokenized:
        n_entries, n_words = tokenized.agg(
            F.sum(size("pieces")), F.sum(size(flatten("pieces")))
        ).first()
        shard_key = col("shard").alias("home")
        chunk_terms = flatten(transform("pieces", lambda chunk: array_distinct(chunk)))
        # Answer words also need term IDs, but they are not indexed and add nothing to document frequency.
        terms = (
            tokenized.select(
                shard_key, explode(chunk_terms).alias("term"), lit(1).alias("count")
            )
            .union(tokenized.select(shard_key, explode("answer"), lit(0)))
            .groupBy("home", "term")
            .agg(F.sum("count").alias("count"))
            .select(
                "home",
                "term",
                F.sum("count").over(Window.partitionBy("term")).alias("holders"),
            )
        )

        def write_index(shard_items: pa.Table, shard_terms: pa.Table) -> pa.Table:
            shard_terms = shard_terms.sort_by("term")
            global_stats = CollectionStatistics(
                n_entries, n_words, dict(enumerate(shard_terms["holders"].to_pylist()))
            )
            index = _BenchmarkIndex(
                shard_items.sort_by("item_id"),
                shard_terms["term"].combine_chunks(),
                global_stats,
                criteria,
            )
            address = f"{index_dir}/{uuid4().hex}.index"
            fs, path = resolve_file_system(address)
            fs.create_dir(path.rpartition("/")[0])
            with fs.open_output_stream(path) as stream:
                cloudpickle.dump(index, stream)
            return pa.table({"address": [address]})

        # Both sides derive from `tokenized`, so re-alias the columns to avoid ambiguous references.
        by_shard = (
            tokenized.toDF(*tokenized.columns)
            .groupBy("shard")
            .cogroup(terms.groupBy("home"))
        )
        return [
            row.address
            for row in by_shard.applyInArrow(write_index, "address string").collect()
        ]


def _tokenize_items(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and chunk items into `_ITEMS_SCHEMA` batches, dropping items that are too short to match."""
    for batch in batches:
        words = _normalize_words(pa.concat_arrays([batch["question"], batch["answer"]]))
        tokens = words.vocabulary.take(words.ids).to_pylist()
        texts = [tokens[start:end] for start, end in pairwise(words.offsets)]
        item_keys = zip(
            batch["shard"].to_pylist(), batch["item_id"].to_pylist(), strict=True
        )
        rows = []
        for item_key, question, answer in zip(
            item_keys, texts, texts[len(batch) :], strict=False
        ):
            if len(question) < min_words:
                question, answer = question + answer, []
            if len(question) >= min_words:
                chunks = np.array_split(
                    np.array(question, object), math.ceil(len(question) / PASSAGE_STEP)
                )
                rows.append((*item_key, [chunk.tolist() for chunk in chunks], answer))
        yield rows_to_batch(rows, _ITEMS_SCHEMA)


def _find_overlaps(
    address: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, path = resolve_file_system(address)
    with fs.open_input_stream(path) as stream:
        index = cloudpickle.loads(stream.read())
    return index.overlaps(batches)


class _BenchmarkIndex:
    """Search index over one shard of `_ITEMS_SCHEMA` rows, with words encoded as indices into the vocabulary."""

    def __init__(
        self,
        items: pa.Table,
        vocabulary: pa.Array,
        whole: CollectionStatistics,
        criteria: ContaminationCriteria,
    ) -> None:
        self._run_words = criteria.run_words
        self._terms = vocabulary
        term_to_id = {
            term: term_id for term_id, term in enumerate(vocabulary.to_pylist())
        }
        self._items = []
        self._item_of_entry = []
        entries = []
        for item in items.to_pylist():
            *chunks, answer = (
                [term_to_id[word] for word in text]
                for text in [*item["pieces"], item["answer"]]
            )
            entries += chunks
            self._item_of_entry += [len(self._items)] * len(chunks)
            self._items.append(
                (item["item_id"], list(chain.from_iterable(chunks)), answer)
            )
        self._index = BlockMaxIndex(entries, len(vocabulary), criteria.min_bm25, whole)
        self._quotes = _QuestionNgramIndex(
            [question for _, question, _ in self._items], criteria.quote_words
        )

    def overlaps(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Match `key` and `text` rows to items by BM25 or exact quotation, yielding `_OVERLAPS_SCHEMA` batches."""
        for batch in slice_text_batches(batches):
            words = _normalize_words(batch["text"])
            term_ids = (
                pc.index_in(words.vocabulary, self._terms)
                .fill_null(-1)
                .to_numpy()[words.ids]
            )
            passage_to_doc, passages = _split_passages(term_ids, words.offsets)
            candidates = defaultdict(dict)
            for passage_idx, entry_idx, score in self._index.search(*passages):
                scores = candidates[passage_to_doc[passage_idx]]
                item_idx = self._item_of_entry[entry_idx]
                scores[item_idx] = max(score, scores.get(item_idx, 0.0))
            quote_matches = self._quotes.find(term_ids, words.offsets)
            for doc_idx, item_idx in quote_matches:
                candidates[doc_idx].setdefault(item_idx, None)
            rows = []
            for doc_idx, scores in candidates.items():
                ngrams = _DocumentNgrams(
                    term_ids[
                        words.offsets[doc_idx] : words.offsets[doc_idx + 1]
                    ].tolist(),
                    self._run_words,
                )
                for item_idx, score in scores.items():
                    item_id, question, answer = self._items[item_idx]
                    metrics = score, ngrams.cover(question), ngrams.cover(answer)
                    rows.append(
                        (
                            batch["key"][doc_idx].as_py(),
                            item_id,
                            *metrics,
                            (doc_idx, item_idx) in quote_matches,
                        )
                    )
            yield rows_to_batch(rows, _OVERLAPS_SCHEMA)


class _QuestionNgramIndex:
    """Index of all word n-grams in the questions, sorted by checksum for binary search."""

    def __init__(self, questions: Sequence[Sequence[int]], ngram_size: int) -> None:
        self._terms = np.fromiter(chain.from_iterable(questions), np.int64)
        self._length = ngram_size
        ngrams = self._stretches(
            self._terms, lengths_to_offsets(np.fromiter(map(len, questions), np.int64))
        )
        self._sums, self._questions, self._starts = ngrams[:, np.argsort(ngrams[0])]

    def find(self, term_ids: np.ndarray, offsets: np.ndarray) -> set[tuple[int, int]]:
        """Return the (document index, question index) pairs that share an exact n-gram."""
        checksums, doc_indices, starts = self._stretches(term_ids, offsets)
        lower_bounds, upper_bounds = (
            np.searchsorted(self._sums, checksums, side) for side in ("left", "right")
        )
        matches = set()
        for doc_idx, start, lo, hi in np.stack(
            [doc_indices, starts, lower_bounds, upper_bounds], 1
        )[lower_bounds < upper_bounds].tolist():
            ngram = term_ids[start : start + self._length]
            for question_idx, offset in zip(
                self._questions[lo:hi].tolist(), self._starts[lo:hi], strict=True
            ):
                if (doc_idx, question_idx) not in matches and np.array_equal(
                    ngram, self._terms[offset : offset + self._length]
                ):
                    matches.add((doc_idx, question_idx))
        return matches

    def _stretches(self, term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the checksum, text index and start offset of each n-gram with no out-of-vocabulary terms."""
        ngram_counts = np.maximum(np.diff(offsets) - self._length + 1, 0)
        starts = concat_ranges(offsets[:-1], ngram_counts)
        oov_prefix_sums = lengths_to_offsets(term_ids < 0)
        starts = starts[
            oov_prefix_sums[starts + self._length] == oov_prefix_sums[starts]
        ]
        hash_prefix_sums = lengths_to_offsets(
            splitmix64(term_ids.astype(np.int64)).view(np.int64)
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        return np.stack(
            [
                hash_prefix_sums[starts + self._length] - hash_prefix_sums[starts],
                text_indices,
                starts,
            ]
        )


class _DocumentNgrams:
    """A document's word n-grams, computed lazily and cached by size."""

    def __init__(self, term_ids: list[int], ngram_size: int) -> None:
        self._terms = term_ids
        self._length = ngram_size
        self._by_length = {}

    def cover(self, query: Sequence[int]) -> float | None:
        """Return the fraction of `query` words covered by shared n-grams. A query shorter than n must match in full."""
        ngram_size = min(self._length, len(query))
        if not ngram_size:
            return None
        if ngram_size not in self._by_length:
            self._by_length[ngram_size] = set(_ngrams(self._terms, ngram_size))
        starts = (
            i
            for i, ngram in enumerate(_ngrams(query, ngram_size))
            if ngram in self._by_length[ngram_size]
        )
        return len(
            {start + offset for start in starts for offset in range(ngram_size)}
        ) / len(query)


def _ngrams(term_ids: Sequence[int], ngram_size: int) -> Iterator[tuple[int, ...]]:
    return zip(*(term_ids[offset:] for offset in range(ngram_size)), strict=False)


def _normalize_words(texts: pa.Array) -> Words:
    words = split_words(texts)
    lowercased = pc.utf8_lower(pc.utf8_normalize(words.vocabulary, "NFKC"))
    return words.respelled(
        pc.replace_substring_regex(
            pc.replace_substring(lowercased, "ß", "ss"), r"[^\pL\pM\pN]+", " "
        )
    )


def _split_passages(
    term_ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """Return each passage's document index and distinct known terms. Passages span two strides of `PASSAGE_STEP`."""
    passage_counts = np.maximum(-(-np.diff(offsets) // PASSAGE_STEP) - 1, 1)
    known_positions = np.flatnonzero(term_ids >= 0)
    doc_indices = owners(np.diff(np.searchsorted(known_positions, offsets)))
    stride_indices = (known_positions - offsets[doc_indices]) // PASSAGE_STEP
    packed_pairs = (
        lengths_to_offsets(passage_counts)[doc_indices] + stride_indices
    ) << 32 | term_ids[known_positions]
    pairs = np.sort(
        np.concatenate(
            [
                packed_pairs[stride_indices < passage_counts[doc_indices]],
                packed_pairs[stride_indices > 0] - (1 << 32),
            ]
        )
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return owners(passage_counts), (
        pairs & 0xFFFFFFFF,
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=passage_counts.sum())),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus and flag each document that contains a benchmark item."""
    return flag_contaminated(
        read_corpus(spark, data_dir),
        parse_benchmark_items(read_corpus(spark, data_dir, "benchmark")),
    )
