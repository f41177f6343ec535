"""Tests for the secret scanner against reference Python regexes. All credentials are synthetic."""

import hashlib
import re
from random import Random

from roadpace.llm.secret_scan import scan_secrets, secret_findings
from tests.llm.samples import EDGE_CASE_ROWS, documents, sort_rows, table

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]+", 0, 32),
]
TEXT_FRAGMENTS = [
    "token",
    "Secret",
    "API_KEY",
    "paſſwd",
    ": ",
    "AKIA",
    "B7Q2X9",
    "0a1b2c3d" * 2,
    *'=" \n𝒸z',
]


def find_reference_spans(text):
    spans = [
        (match.start(), rank, match.end(), kind)
        for rank, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans)]


def test_base_spans_match_reference_regexes(spark, medium_dir, tmp_path):
    rng = Random(1)
    texts = [
        *table(medium_dir, "documents").text,
        None,
        "token=secret: abcdefghij",
        "token=12345678a " * 20_000,
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(1500)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(secret_findings(spark, str(tmp_path)).collect())
    for row, text in zip(rows, texts, strict=True):
        spans = find_reference_spans(text)
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span.startswith(rule[0]) for span in spans) for rule in REFERENCE_RULES
        )
    assert all(sum(row[column] for row in rows) > 20 for column in (1, 2, 3))


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_secret = "Zq7Lm2Xv9Rt4Kp8Wn3Jd6Hs1Fb"
    live_secret = "Yc5Gu0Ta8Ne2Vi7Qo4Mx9Bz3Lr"
    shared_secret = "k3J9x7Qm2v"
    rows = [
        (
            n,
            f"use {example_secret} and token={example_secret}x",
            f"owner{n}",
            f"repo{n}",
        )
        for n in range(6)
    ]
    rows += [(n, f"key {live_secret}", "careless", f"repo{n}") for n in range(10, 17)]
    rows += [(n, f"db://app:{shared_secret}@host", f"owner{n}", None) for n in (20, 21)]
    rows += [(30, "password = your_password_here " + "-" * 30, None, None)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, account string, project string"
    )
    findings_by_doc = {
        doc_id: [
            (finding.kind, finding.verdict, finding.owners, finding.repositories)
            for finding in findings
        ]
        for doc_id, findings in scan_secrets(docs, "account", "project").collect()
    }
    assert findings_by_doc[0] == [("assign", "example", 6, 6)]
    assert findings_by_doc[10] == [("random_token", "live", 1, 7)]
    assert findings_by_doc[20] == [("url_password", "shared", 2, 2)]
    assert findings_by_doc[30] == [("assign", "placeholder", 1, 1)]


def test_duplicate_rows_get_identical_findings_and_count_once(spark):
    docs = documents(spark, ["token=k3J9x7Qm2v"])
    first, second = scan_secrets(docs.union(docs)).collect()
    assert first == second
    assert [
        (finding.start, finding.end, finding.repositories) for finding in first.findings
    ] == [(0, 16, 1)]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert sort_rows(scan_secrets(odd_docs).collect()) == sort_rows(
        (row[0], []) for row in EDGE_CASE_ROWS
    )
    assert scan_secrets(no_docs).isEmpty()
