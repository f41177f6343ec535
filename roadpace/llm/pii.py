"""Detect and mask personally identifiable information (PII).

Regex patterns with validation detect email addresses, IP addresses, card numbers and international phone numbers.
A semi-Markov CRF predicts entity boundaries and types over all candidate segments. It adds names, addresses, birth
dates and national IDs, as well as formats of the first four types that the patterns miss.
"""

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2, size
from pyspark.sql.pandas.types import from_arrow_type

from roadpace.llm.arrays import slice_text_batches
from roadpace.llm.corpus import map_batches, read_corpus, format_spans
from roadpace.llm.pii_spans import (
    KINDS,
    PATTERN_KINDS,
    CandidateGroup,
    Screen,
    is_valid_candidate,
    generate_candidates,
    find_pattern_spans,
)
from roadpace.llm.pii_training import LabelledText, generate_weak_examples
from roadpace.llm.semi_crf import Example, SemiCRF, fit

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "start": pa.int64(),
            "end": pa.int64(),
            "kind": pa.string(),
            "by_pattern": pa.bool_(),
        }
    )
)
Finding = tuple[int, int, str, bool]


def train_pii_model(labelled_texts: Iterable[LabelledText]) -> SemiCRF:
    """Train the model on short labelled texts, skipping spans that are not candidates or overlap an earlier span."""
    examples = []
    for text, spans in labelled_texts:
        gold_labels = {
            (span.start, span.end): 1 + KINDS.index(span.kind) for span in spans
        }
        for segments, offsets in generate_candidates(text):
            labels, prev_end = {}, 0
            for index, char_span in enumerate(offsets):
                if char_span in gold_labels and char_span[0] >= prev_end:
                    labels[index], prev_end = gold_labels[char_span], char_span[1]
            if labels or not any(
                a < end and start < b for a, b in gold_labels for start, end in offsets
            ):
                examples.append(Example(segments, labels))
    return fit(examples, 1 + len(KINDS))


def find_personal_data(
    docs: DataFrame, model: SemiCRF, mask: bool = False
) -> DataFrame:
    """Return `doc_id` and PII `spans` per input row. With `mask`, add `masked_text` with spans replaced by `[KIND]`.

    Each span has zero-based code point offsets `start` and `end` (exclusive), a `kind`, and a `by_pattern` flag.
    Spans are sorted by start, then by the order of `KINDS`. Pattern spans are always retained and may overlap each
    other; model spans never overlap any span. Null and empty texts produce no spans and an empty masked text. Each
    text is processed independently, without a shuffle.
    """

    def detect_pii(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefilter = Screen(model)
        for batch in slice_text_batches(batches):
            texts = batch["text"].fill_null("").to_pylist()
            findings = [
                _detect_spans(text, generate_candidates(text, prefilter), model)
                for text in texts
            ]
            result = batch.drop_columns("text").append_column(
                "spans", pa.array(findings, _SPANS_TYPE)
            )
            yield (
                result.append_column(
                    "masked_text", pa.array(map(_mask_text, texts, findings))
                )
                if mask
                else result
            )

    schema = f"{docs.select('doc_id').schema.toDDL()}, spans {from_arrow_type(_SPANS_TYPE).simpleString()}"
    return map_batches(
        docs.select("doc_id", "text"),
        detect_pii,
        schema + ", masked_text string" * mask,
    )


def _detect_spans(
    text: str, groups: Iterable[CandidateGroup], model: SemiCRF
) -> list[Finding]:
    pattern_spans = sorted(find_pattern_spans(text))
    max_ends = list(accumulate((span.end for span in pattern_spans), max, initial=0))
    findings = [(*span, True) for span in pattern_spans]
    prev_end = 0
    for segments, offsets in groups:
        for index, label in sorted(model.decode(segments).items()):
            start, end = offsets[index]
            if max(
                prev_end, max_ends[bisect_left(pattern_spans, (end,))]
            ) <= start and is_valid_candidate(KINDS[label - 1], text[start:end]):
                findings.append((start, end, KINDS[label - 1], False))
                prev_end = end
    return sorted(findings, key=lambda finding: (finding[0], KINDS.index(finding[2])))


def _mask_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for start, end, kind, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans for each document, along with counts and a SHA-256 digest of its pattern spans."""
    docs = read_corpus(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(
        docs, train_pii_model(generate_weak_examples(docs))
    ).select(
        "doc_id",
        *map(count_spans, PATTERN_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        size("spans").cast("long").alias("n_spans"),
    )
