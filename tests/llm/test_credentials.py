"""Tests for detecting, linking and redacting credential parts. All credentials here are fake."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from quayside.llm import queries
from quayside.llm.credentials import find_credentials, redact_credentials
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_corpus_df,
    sort_rows,
)
from tests.support import collect_as_dicts, tuples

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_TOKEN = "q7Zk2LmX9vB4nT1sW8yHd3Rf"
CASES = {
    f"only {HIGH_ENTROPY_TOKEN} here": [],
    "user=ann host=db.example.com": [],
    f"😀 {FAKE_ACCESS_KEY} with {HIGH_ENTROPY_TOKEN}": [
        ("access", FAKE_ACCESS_KEY, 0),
        ("random", HIGH_ENTROPY_TOKEN, 0),
    ],
    f"{FAKE_ACCESS_KEY}\n\n{HIGH_ENTROPY_TOKEN}": [("access", FAKE_ACCESS_KEY, None)],
    f"{FAKE_ACCESS_KEY}{' ' * 200}{HIGH_ENTROPY_TOKEN}": [
        ("access", FAKE_ACCESS_KEY, 0),
        ("random", HIGH_ENTROPY_TOKEN, 0),
    ],
    f"{FAKE_ACCESS_KEY}{' ' * 201}{HIGH_ENTROPY_TOKEN}": [
        ("access", FAKE_ACCESS_KEY, None)
    ],
    f"see https://example.com/{HIGH_ENTROPY_TOKEN}": [],
    "db://ann:s3!@db.example.com:5432/x": [
        ("url_user", "ann", 0),
        ("url_password", "s3!", 0),
        ("url_host", "db.example.com:5432", 0),
    ],
    "[a]\nuser=ann\npwd=x!z\n[b]\nhost=h\n[c]\nPassword: abcdef\nserver=s": [
        ("user", "user=ann", 0),
        ("passphrase", "pwd=x!z", 0),
        ("assign", "Password: abcdef", 1),
        ("host", "server=s", 1),
    ],
    f"{LONG_TEXT} {FAKE_ACCESS_KEY}": [("access", FAKE_ACCESS_KEY, None)],
}


def test_low_confidence_matches_require_nearby_complementary_part(spark):
    texts = list(CASES)
    results = collect_as_dicts(
        find_credentials(create_corpus_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS]))
    )
    assert len(results) == len(texts) + len(EDGE_CASE_ROWS)
    for row in results:
        text = texts[row["doc_id"]] if row["doc_id"] in range(len(texts)) else ""
        actual = [
            (f["kind"], text[f["start"] : f["end"]], f["credential"])
            for f in row["findings"]
        ]
        assert actual == CASES.get(text, [])


def find_high_confidence_spans(text):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([\w+/.=-]+)"""
    rules = [
        ("assign", f"(?ai){assign_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
    ]
    rules.append(("hex", "[0-9a-f]+", 0, 24))
    spans = [
        (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
        for rule_idx, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for _, _, span in sorted(spans)]


def test_high_confidence_findings_match_regex_reference(spark, sample_dir, tmp_path):
    fragments = [
        "token",
        "TOKEN",
        "toKen",
        "ſecret",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é",
    ]
    fragments += [
        "AKIA",
        FAKE_ACCESS_KEY,
        "0123456789ab",
        "0123456789ab",
        "user",
        HIGH_ENTROPY_TOKEN,
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=30)) for seed in range(400)
    ] + [None]
    texts += pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(table, tmp_path / "documents.parquet")
    for row in collect_as_dicts(queries.leaked_credentials(spark, str(tmp_path))):
        expected = find_high_confidence_spans(texts[row["doc_id"]])
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span in expected
        ] == expected
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)


def test_overlapping_findings_are_redacted_once(spark):
    docs = create_corpus_df(
        spark, [(1, f"é token={'ab' * 12} and {FAKE_ACCESS_KEY}."), *EDGE_CASE_ROWS]
    )
    redacted = redact_credentials(docs, "*")
    assert tuples(redacted, "doc_id", "text") == sort_rows(
        [(1, "é * and *."), *EDGE_CASE_ROWS]
    )
    assert_columns_preserved(redacted, docs)


def test_empty_input_returns_no_rows(spark):
    assert find_credentials(create_corpus_df(spark, [])).collect() == []
