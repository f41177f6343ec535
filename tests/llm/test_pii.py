"""Tests for PII patterns against reference regexes and for the CRF against brute force. All PII is synthetic."""

import hashlib
import re
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadpace.llm.corpus import read_corpus
from roadpace.llm.pii import find_personal_data, personal_data_spans, train_pii_model
from roadpace.llm.pii_spans import (
    PATTERN_KINDS,
    Screen,
    generate_candidates,
    find_pattern_spans,
)
from roadpace.llm.pii_training import generate_weak_examples
from roadpace.llm.semi_crf import OUTSIDE_LABEL, Segment, SemiCRF
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, table

TEXT_FRAGMENTS = [
    *"a_@.+1 -()٣",
    "b.c",
    "25",
    "256",
    "007",
    "1.2.",
    "4111 1111",
    "11111111",
]


def find_reference_spans(text):
    def is_valid(kind, match):
        digits = [int(digit) for digit in re.findall("[0-9]", match)]
        luhn = sum(digits[-1::-2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, match.split("."))) <= 255
        if kind == "card":
            return 14 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+){3}",
        r"[0-9]([ -]?[0-9])+",
        r"\+[0-9][ ().0-9-]+[0-9]",
    ]
    rules = zip(PATTERN_KINDS, patterns, strict=True)
    return [
        (*m.span(), kind)
        for kind, pattern in rules
        for m in re.finditer(pattern, text)
        if is_valid(kind, m[0])
    ]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == find_reference_spans(text)


def test_sample_corpus_keeps_pattern_spans_with_few_extra_detections(spark, medium_dir):
    texts = table(medium_dir, "documents").set_index("doc_id").text
    extra_span_count = 0
    rows = personal_data_spans(spark, medium_dir).collect()
    for row in rows:
        expected = sorted(
            find_reference_spans(texts[row.doc_id]),
            key=lambda span: (span[0], PATTERN_KINDS.index(span[2])),
        )
        formatted_spans = [f"{kind}:{start}:{end}" for start, end, kind in expected]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[2] == kind for span in expected) for kind in PATTERN_KINDS
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        extra_span_count += row.n_spans - len(formatted_spans)
    assert len(rows) == len(texts)
    assert extra_span_count <= 0.005 * len(rows)


@pytest.mark.parametrize("seed", range(10))
def test_crf_decoding_and_marginals_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    spans = [(0, 1), (0, 2), (1, 3), (2, 3), (3, 6), (5, 6)]
    transitions = rng.normal(size=(3, 3))
    transitions[OUTSIDE_LABEL, OUTSIDE_LABEL] = 0
    model = SemiCRF({str(n): n for n in range(6)}, rng.normal(size=(6, 3)), transitions)
    scores = {}
    for labels in product(range(3), repeat=len(spans)):
        entities = [(*spans[n], label) for n, label in enumerate(labels) if label]
        adjacent_pairs = list(
            pairwise([(-1, -1, OUTSIDE_LABEL), *entities, (9, 9, OUTSIDE_LABEL)])
        )
        if all(a[1] <= b[0] for a, b in adjacent_pairs):
            paths = (
                (a[2], b[2]) if a[1] == b[0] else (a[2], OUTSIDE_LABEL, b[2])
                for a, b in adjacent_pairs
            )
            transition_scores = (
                transitions[label_pair]
                for path in paths
                for label_pair in pairwise(path)
            )
            scores[labels] = sum(transition_scores) + sum(
                model.weights[n, label] for n, label in enumerate(labels) if label
            )
    expected_marginals = np.zeros((6, 3))
    for labels, score in scores.items():
        expected_marginals[range(6), labels] += np.exp(
            score - np.logaddexp.reduce(list(scores.values()))
        )

    segments = [Segment(*span, [str(n), "unknown"]) for n, span in enumerate(spans)]
    assert model.decode(segments) == {
        n: label for n, label in enumerate(max(scores, key=scores.get)) if label
    }
    np.testing.assert_allclose(
        model.marginals(segments)[0][:, 1:], expected_marginals[:, 1:]
    )


@pytest.fixture(scope="module")
def model(spark, medium_dir):
    return train_pii_model(
        generate_weak_examples(read_corpus(spark, medium_dir).filter("doc_id % 2 = 0"))
    )


def test_detects_held_out_entities_with_exact_boundaries(spark, medium_dir, model):
    examples = generate_weak_examples(
        read_corpus(spark, medium_dir).filter("doc_id % 2 = 1"), count=500, seed=1
    )
    expected = {
        (doc_id, *span)
        for doc_id, example in enumerate(examples)
        for span in example.spans
    }
    rows = find_personal_data(
        documents(spark, [example.text for example in examples]), model
    ).collect()
    predicted = {(row.doc_id, *span[:3]) for row in rows for span in row.spans}
    assert len(predicted & expected) >= 0.9 * max(len(predicted), len(expected))


def test_masks_entities_from_both_model_and_patterns(spark, model):
    cases = {
        "𝒸 my name is Laura Weber and I live at 42 Maple Street.": "𝒸 my name is [NAME] and I live at [ADDRESS].",
        "call (212) 555-0147 or mail kim [at] post [dot] org today": "call [PHONE] or mail [EMAIL] today",
        "she was born on 1984-03-12, SSN 078-05-1120": "she was born on [BIRTH_DATE], SSN [NATIONAL_ID]",
        "pay 4111 1111 1111 1111 from 10.0.0.1": "pay [CARD] from [IP]",
        "under the General Public License, version 3, since 1999-06-21": None,
    }
    masked = (
        find_personal_data(documents(spark, cases), model, mask=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.masked_text for row in masked] == [
        expected or text for text, expected in cases.items()
    ]


def test_detects_names_without_two_capitalized_words(spark, model):
    # These names are fictional.
    cases = {
        "my name is Laura": "my name is [NAME]",
        "name: JOHN SMITH": "name: [NAME]",
        "patient john smith": "patient [NAME]",
        "signed, J. Smith": "signed, [NAME]",
        "The patient was sent home. Nothing is signed yet. READ THIS FIRST": None,
    }
    masked = (
        find_personal_data(documents(spark, cases), model, mask=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.masked_text for row in masked] == [
        expected or text for text, expected in cases.items()
    ]


def test_decodes_all_entities_in_long_dense_text(spark, model):
    (row,) = find_personal_data(
        documents(spark, ["SSN 078-05-1120, " * 3_000]), model
    ).collect()
    assert [span[:3] for span in row.spans] == [
        (17 * n + 4, 17 * n + 15, "national_id") for n in range(3_000)
    ]


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, model):
    expected = [(doc_id, [], text or "") for doc_id, text, *_ in EDGE_CASE_ROWS]
    assert sort_rows(
        find_personal_data(odd_docs, model, mask=True).collect()
    ) == sort_rows(expected)
    adversarial_texts = ["a" * 200_000 + "@", "1" * 200_000, "0" * 5_000 + ".1.1.1"]
    assert [len(find_pattern_spans(text)) for text in adversarial_texts] == [0, 0, 1]
    assert find_personal_data(documents(spark, adversarial_texts), model).count() == 3
    assert len(generate_weak_examples(odd_docs, count=50)) == 50
    assert find_personal_data(
        no_docs, train_pii_model(generate_weak_examples(no_docs, count=50))
    ).isEmpty()


def test_prunes_only_groups_that_decode_to_no_entities(model):
    # Synthetic test data.
    text = "The road was wet. Then it dried. My name is Laura Gomes, born 1984-03-12. It rained again. We left at noon."
    groups = [segments for segments, _ in generate_candidates(text)]
    results = list(
        zip(model.may_hold_entities(groups), map(model.decode, groups), strict=True)
    )
    assert all(is_candidate for is_candidate, entities in results if entities)
    assert {bool(is_candidate) for is_candidate, _ in results} == {True, False}


def test_screen_keeps_same_groups_as_full_feature_check(no_docs, model):
    # Synthetic test data.
    clean_text = (
        "The road was wet. Then it dried. It rained again. We left at noon. " * 5
    )
    examples = [
        example.text for example in generate_weak_examples(no_docs, count=300, seed=2)
    ]
    screen = Screen(model)
    for text in [
        *examples,
        clean_text.join(examples),
        "ſIGNED, john smith",
        "İİ Hİ laura",
    ]:
        groups = list(generate_candidates(text))
        keep_mask = model.may_hold_entities([segments for segments, _ in groups])
        assert list(generate_candidates(text, screen)) == [
            group for group, keep in zip(groups, keep_mask, strict=True) if keep
        ]
    assert len(list(generate_candidates(clean_text, screen))) < len(
        list(generate_candidates(clean_text))
    )
