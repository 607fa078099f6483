"""All credentials in this module are synthetic test data."""

import random
import string

import pyarrow as pa
import pytest

from debtdrift.llm.secret_candidates import dictionary_coverage, find_candidates
from debtdrift.llm.secret_scan import fit_secret_filter, scan_secrets
from tests.llm.corpus import make_text, table, words

DICTIONARY = frozenset(words(300, "dictionary"))
FINDINGS_SCHEMA = "text string, path string, start long, end long, is_secret boolean"
DOCUMENTS_SCHEMA = "doc_id long, text string, path string"


def make_findings(count: int, seed: int) -> list[tuple]:
    """Build labelled findings; each false positive type differs from a secret in one respect."""
    rng, rows = random.Random(seed), []
    for n in range(count):
        random_value = "".join(rng.choices(string.ascii_lowercase, k=25)) + "7"
        dictionary_value = "".join(rng.sample(sorted(DICTIONARY), 5)) + "7"
        prefix, value, path = (
            ("commit ", random_value, "app/main.py"),
            ("token = ", dictionary_value, "app/main.py"),
            ("token = ", random_value, "tests/main.py"),
            ("token = ", random_value, "app/main.py"),
        )[min(n % 5, 3)]
        prefix = f"{make_text(3, rng.random())} {prefix}"
        rows.append(
            (f"{prefix}{value} end", path, len(prefix), len(prefix + value), n % 5 >= 3)
        )
    return rows


@pytest.fixture(scope="module")
def secret_filter(spark):
    invalid_rows = [
        (None, None, 0, 3, True),
        ("abc", "", 2, 9, True),
        ("abc", "", 0, 3, None),
    ]
    labelled_df = table(
        spark, make_findings(500, seed=0) + invalid_rows, FINDINGS_SCHEMA
    )
    return fit_secret_filter(labelled_df, DICTIONARY, max_rows=400, trees=30)


@pytest.mark.parametrize(
    ("lead", "rule", "value", "tail"),
    [
        (
            "-----BEGIN PRIVATE KEY-----\n",
            "private_key",
            "bWFkZSB1cA" * 5 + "\nAA==",
            "\n-----END",
        ),
        ("key: ", "vendor_token", "ghp_" + "made0up" * 3, "."),
        ("db://me:", "url_password", "made!up", "@host/x"),
        ('😀 "Password": "', "assignment", "made-üp", '",'),
        (
            "see ",
            "long_string",
            "0a1b2c3d4e5f6a7b8c9d",
            " and Unverhaeltnismaessigkeiten",
        ),
    ],
)
def test_each_rule_yields_exactly_one_candidate(lead, rule, value, tail):
    matches = [
        candidate[2:] for candidate in find_candidates(pa.array([lead + value + tail]))
    ]
    assert matches == [(rule, len(lead), len(lead + value))]


def test_dictionary_coverage_prefers_long_words():
    assert dictionary_coverage("xPassWord_9q", {"pass", "password", "sword"}) == 8 / 12


def test_secret_filter_rejects_false_positives_on_holdout_set(spark, secret_filter):
    holdout = make_findings(300, seed=1)
    docs_df = table(
        spark,
        [(n, text, path) for n, (text, path, *_) in enumerate(holdout)],
        DOCUMENTS_SCHEMA,
    )
    findings = sorted(scan_secrets(docs_df, secret_filter).collect())
    assert [(row.start, row.end) for row in findings] == [row[2:4] for row in holdout]
    assert sum(
        row.is_secret == holdout[row.doc_id][4] for row in findings
    ) >= 0.97 * len(holdout)


def test_scan_handles_null_empty_duplicate_and_large_documents(spark, secret_filter):
    secret = make_findings(4, seed=2)[3][0]
    rows = [
        (1, None, "a"),
        (2, "", None),
        (None, secret, None),
        *[(4, secret, "app/main.py")] * 2,
    ]
    rows += [
        (5, f"{make_text(300_000, 0)}\n{secret}", "app/main.py"),
        (None, secret, ""),
    ]
    findings = scan_secrets(
        table(spark, rows, DOCUMENTS_SCHEMA), secret_filter
    ).collect()
    assert [row.doc_id for row in findings] == [None, 4, 4, 5, None]
    assert findings[0] == findings[-1] and all(row.is_secret for row in findings[1:-1])
    assert {len(row.hint) for row in findings} == {4}
    assert (
        scan_secrets(table(spark, [], DOCUMENTS_SCHEMA), secret_filter).collect() == []
    )


@pytest.mark.parametrize("count", [0, 3])
def test_filter_trained_without_both_classes_keeps_all_candidates(spark, count):
    noop_filter = fit_secret_filter(
        table(spark, make_findings(count, seed=0), FINDINGS_SCHEMA), DICTIONARY
    )
    assert (
        scan_secrets(
            table(spark, [(1, "pwd=madeup", "")], DOCUMENTS_SCHEMA), noop_filter
        )
        .first()
        .is_secret
    )
