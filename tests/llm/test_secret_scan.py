"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re

from tallyhouse.llm import jobs, jobs_sql
from tallyhouse.llm.secret_rules import Rule
from tallyhouse.llm.secret_scan import LEDGER_SCHEMA, scan_secrets
from tallyhouse.storage.table import Table
from tests.llm.corpora import LONG_TEXT, EDGE_CASE_ROWS, make_df, write_table
from tests.support.compare import assert_matches_sql, assert_same_rows

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def reference_scan(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(span for _, _, span in findings)
    counts = [
        sum(finding[1] == rule_index for finding in findings) for rule_index in range(3)
    ]
    return doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans


def test_counts_match_sql(spark, sample_dir):
    counts_df = jobs.secret_scan(spark, sample_dir).drop("base_sha256", "spans")
    assert_matches_sql(counts_df, jobs_sql.SECRET_COUNTS, sample_dir)


def test_spans_match_reference_scan(spark, chance, data_dir, as_on_a_cluster):
    fragments = [
        "token",
        "ApiKey",
        "=",
        ": '",
        "AKIA",
        "0123456789",
        "abcdef",
        "ZZZZ",
        " ",
        "😀",
        "é",
    ]
    texts = [
        "".join(chance.choices(fragments, k=chance.randrange(60))) for _ in range(400)
    ]
    texts += [None, "token=token: abcdefghijklm", f"{LONG_TEXT} {'0' * 50_000}"]
    texts += [f"{'f' * 16} " * 5000, *["Secret = 'not-a-real-secret'"] * 200]
    write_table(data_dir, "documents", doc_id=range(len(texts)), text=texts)
    expected = [reference_scan(doc_id, text) for doc_id, text in enumerate(texts)]
    assert_same_rows(jobs.secret_scan(spark, data_dir), expected)


def test_detects_known_credential_formats(spark):
    marker = "-----{} TEST PRIVATE KEY-----"
    samples = {
        "private_key": f"{marker.format('BEGIN')}\nXXXX\n{marker.format('END')}",
        "jwt": ".".join(["eyJ" + "X" * 10] * 3),
        "bearer": "Bearer " + "X" * 24,
        "url_password": "://nobody:nothing@",
        "github": "ghp_" + "X" * 36,
        "slack": "xoxb-" + "X" * 12,
    }
    docs_df = make_df(
        spark, [(doc_id, f"é {text} é") for doc_id, text in enumerate(samples.values())]
    )
    expected = [(kind, 2, 2 + len(text)) for kind, text in samples.items()]
    assert_same_rows(scan_secrets(docs_df).selectExpr("inline(spans)"), expected)


def test_ledger_skips_previously_scanned_content(spark, tmp_path):
    ledger = Table(spark, str(tmp_path / "ledger"), LEDGER_SCHEMA)
    pin_rule = Rule("pin", r"\d{4}")
    word_rule = Rule("word", "sesame")
    updated_pin_rule = Rule("pin", r"\d{5}")
    history = [("a", 1, "1234"), ("a", 2, "clean"), ("b", 2, "1234")]

    def scan(rules):
        versions_df = make_df(spark, history, "path string, commit int, text string")
        findings_df = scan_secrets(
            versions_df, ledger.path, rules, keys=["path", "commit"]
        )
        scan_count = ledger.read().selectExpr("explode(rule_versions)").count()
        return scan_count, sorted(
            findings_df.selectExpr("path", "commit", "inline(spans)").collect()
        )

    initial_findings = [("a", 1, "pin", 0, 4), ("b", 2, "pin", 0, 4)]
    assert (
        scan([pin_rule, word_rule])
        == scan([pin_rule, word_rule])
        == (4, initial_findings)
    )
    history += [("c", 3, "1234"), ("b", 3, "sesame 12345")]
    new_findings = [
        ("b", 3, "pin", 7, 11),
        ("b", 3, "word", 0, 6),
        ("c", 3, "pin", 0, 4),
    ]
    assert scan([pin_rule, word_rule]) == (6, initial_findings + new_findings)
    assert scan([updated_pin_rule, word_rule]) == (
        9,
        [("b", 3, "pin", 7, 12), ("b", 3, "word", 0, 6)],
    )


def test_returns_one_row_per_input_row_for_edge_cases(odd_docs, no_docs):
    assert_same_rows(scan_secrets(odd_docs), [(row[0], ()) for row in EDGE_CASE_ROWS])
    assert scan_secrets(no_docs).isEmpty()
