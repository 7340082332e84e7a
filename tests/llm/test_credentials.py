"""Test secret scanning against reference regular expressions. All credentials here are fake."""

import random
import re
from hashlib import sha256

import pytest

from barloom.llm import credentials, queries
from tests.llm.support import (
    CLASHING_COLUMNS,
    TEXT_SCHEMA,
    table,
    make_text_df,
    with_clashing_columns,
)
from tests.support import make_df, get_physical_plan, collect_rows

pytestmark = pytest.mark.concurrent

ACCESS_ID = "AKIA" + "MADEUP00" * 2
MIXED_KEY = "MadeUp/key0" * 4

ASSIGNMENT_PATTERN = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
STRONG_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN, 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def strong_spans(text, group=1):
    spans = [
        (kind, *match.span(group))
        for kind, (pattern, min_length) in STRONG_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_spans(spark, texts, **options):
    rows = (
        credentials.scan_secrets(make_text_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [[tuple(span) for span in row.spans] for row in rows]


def test_strong_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        "'",
        '"',
        "\n",
        "😀",
    ]
    fragments += [
        "abc",
        "0123456789ab",
        "AKIA",
        "MADEUP00",
        "token=",
        "secret: ",
        "://",
        "@",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(600)]
    texts += [
        f"😀{ACCESS_ID}x{ACCESS_ID[:-1]} token: token: abcdefgh",
        "token=" + "0f" * 12,
    ]
    actual = [
        [span for span in spans if span[0] in STRONG_PATTERNS]
        for spans in scan_spans(spark, texts)
    ]
    assert actual == list(map(strong_spans, texts))


def test_weak_candidates_require_nearby_complementary_match_in_same_scope(spark):
    login = [("identifier", "ann"), ("password", "x1")]
    cases = {
        MIXED_KEY: [],
        f"{ACCESS_ID}\n{MIXED_KEY}": [("access", ACCESS_ID), ("key", MIXED_KEY)],
        f"{ACCESS_ID}\n \n{MIXED_KEY}": [("access", ACCESS_ID)],
        f"{MIXED_KEY} pwd=x1": [],
        "user=ann, see https://docs.invalid/login": [],
        "user=ann\npassword: x1": login,
        "user=ann\n[other]\npassword: x1": [],
        "user=ann" + " " * 96 + "pwd=x1": login,
        "user=ann" + " " * 97 + "pwd=x1": [],
        "db://ann:x1@db.invalid:5432/app": [*login, ("endpoint", "db.invalid:5432")],
        "host = https://a.invalid; token=madeup": [
            ("endpoint", "a.invalid"),
            ("assign", "madeup"),
        ],
    }
    for (text, expected), spans in zip(
        cases.items(), scan_spans(spark, cases, reach=100)
    ):
        assert [(kind, text[start:end]) for kind, start, end in spans] == expected


def test_scan_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        *[(3, "token=madeup")] * 2,
        (3, "none"),
        (None, "é token=madeup"),
    ]
    docs = with_clashing_columns(
        make_df(spark, TEXT_SCHEMA, [*rows, (4, "user=a pwd=b " * 10_000)])
    )
    findings_df = credentials.scan_secrets(docs)
    assert collect_rows(
        findings_df.selectExpr("doc_id", "size(spans)", "get(spans, 0).start")
    ) == [
        *[(None, 1, 8), (1, 0, None), (2, 0, None), (3, 0, None)],
        *[(3, 1, 6), (3, 1, 6), (4, 20_000, 5)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_spans(spark, []) == []
    assert credentials.redact_secrets(make_text_df(spark, [])).isEmpty()


def test_redaction_merges_overlapping_spans(spark):
    cases = {
        None: None,
        "nothing here": "nothing here",
        ACCESS_ID: "[SECRET]",
        f"\ufeff{ACCESS_ID}\ufeff\x00{ACCESS_ID}\ufffe": "\ufeff[SECRET]\ufeff\x00[SECRET]\ufffe",
        f'😀 token = "x{"0f" * 12}x" and\n\n{ACCESS_ID}.': '😀 token = "[SECRET]" and\n\n[SECRET].',
    }
    redacted = credentials.redact_secrets(
        with_clashing_columns(make_text_df(spark, cases))
    )
    assert collect_rows(redacted) == [
        (*row, *CLASHING_COLUMNS) for row in enumerate(cases.values())
    ]


def test_redacts_long_text_with_many_secrets(spark):
    log = "".join(f"é😀 commit {i:040x} done\n" for i in range(60_000))
    (redacted,) = credentials.redact_secrets(make_text_df(spark, [log])).collect()
    assert redacted.text == "é😀 commit [SECRET] done\n" * 60_000


def test_plan_has_no_python_udfs_or_nested_loop_or_cartesian_joins(spark):
    corroborated_df = credentials._corroborate_weak_candidates(
        credentials._find_candidates(make_text_df(spark, ["text"])), 256
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(corroborated_df)
    )


def test_assignment_findings_start_at_key_name(spark, tmp_path):
    text = f'😀 Token = "{"0f" * 12}" {ACCESS_ID}'
    make_text_df(spark, [text]).write.parquet(f"{tmp_path}/documents.parquet")
    serialized = "assign:2:35,hex:11:35,access:37:57"
    assert collect_rows(queries.secret_findings(spark, str(tmp_path))) == [
        (0, 1, 1, 1, sha256(serialized.encode()).hexdigest(), serialized)
    ]


def test_secret_findings_query_matches_reference(spark, sample_dir):
    expected = []
    for doc_id, text in collect_rows(table(sample_dir, "documents"), "doc_id", "text"):
        spans = strong_spans(text, group=0)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in STRONG_PATTERNS]
        expected.append(
            (doc_id, *counts, sha256(serialized.encode()).hexdigest(), serialized)
        )
    assert any(row[-1] for row in expected)
    assert collect_rows(queries.secret_findings(spark, sample_dir)) == expected
