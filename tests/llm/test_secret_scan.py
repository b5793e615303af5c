"""Tests for secret scanning and its trigram index. All credentials are fake."""

import random
import re

import pytest

from deedmill.llm import queries, trigrams
from deedmill.llm.secret_scan import RULES, SecretRule, find_secrets
from deedmill.llm.trigrams import MATCH_ALL, AllOf, AnyOf, build_trigram_query
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df


def _collect_secret_spans(findings_df) -> list[tuple]:
    return findings_df.selectExpr("doc_id", "inline(secrets)").collect()


def test_base_rule_spans_match_brute_force_scan(spark, corpus, corpus_texts):
    scanned_df = queries.secret_scan(spark, corpus)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(scanned_df))
    assert_same_rows(scanned_df.drop("spans"), brute_force.redact_secrets(corpus_texts))


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("AKIA[A-Z0-9]+", AllOf(("aki", "kia"))),
        ("ab(c|d)", AnyOf(("abc", "abd"))),
        ("abc.*xyz", AllOf(("abc", "xyz"))),
        ("ab_?c", AnyOf((AllOf(("ab_", "b_c")), "abc"))),
        ("a{3,}", "aaa"),
        *[
            (p, MATCH_ALL)
            for p in ("[0-9a-f]{24,}", "abc|d", "(abc)*", r"\p{L}abc", "[a[b]]cd")
        ],
    ],
)
def test_trigram_query_contains_only_required_trigrams(pattern, query):
    assert build_trigram_query(pattern) == query


def _matches_query(query, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        _matches_query(part, text) for part in query.parts
    )


def test_trigram_query_has_no_false_negatives():
    rng = random.Random(1)
    atoms = [
        "a",
        "b",
        "B",
        "ab",
        "bab",
        "[ab]",
        "[^a]",
        ".",
        "(ab|ba)",
        "(a|)",
        "(?!a)b",
        "é",
    ]
    texts = ["".join(rng.choices("aabbBé", k=rng.randrange(9))) for _ in range(300)]
    for _ in range(500):
        quantifiers = ["", "", "", "?", "*", "+", "{2}", "{1,2}?"]
        pattern = "".join(
            f"(?:{rng.choice(atoms)}){rng.choice(quantifiers)}" for _ in range(4)
        )
        query = build_trigram_query(pattern)
        assert all(
            _matches_query(query, text) for text in texts if re.search(pattern, text)
        ), pattern


def test_detects_token_formats_beyond_base_rules(spark):
    secrets_by_kind = {
        "pem": "-----BEGIN EC PRIVATE KEY-----",
        "github": "ghp_" + "Z" * 36,
        "slack": "xoxb-" + "Z" * 10,
        "google": "AIza" + "Z" * 35,
        "jwt": "eyJZZZZZZZZ.eyJZZZZZZZZ.ZZZZZZZZ",
        "url": "://user:word@",
    }
    docs = create_documents_df(
        spark, enumerate(f"😀 {text} end" for text in secrets_by_kind.values())
    )
    expected = [
        (i, kind, 2, 2 + len(text))
        for i, (kind, text) in enumerate(secrets_by_kind.items())
    ]
    assert_same_rows(_collect_secret_spans(find_secrets(docs)), expected)


def test_stored_index_restricts_indexed_rules_to_candidate_documents(spark, tmp_path):
    text = f"pin-1234 {'f' * 24}"
    trigrams.build_index(
        create_documents_df(spark, [(1, text), (2, "")])
    ).write.parquet(f"{tmp_path}/index")
    rules = [SecretRule("pin", r"pin-\d+"), RULES[2]]
    index_df = spark.read.parquet(f"{tmp_path}/index")
    findings_df = find_secrets(
        create_documents_df(spark, [(1, text), (2, text)]), rules, index_df
    )
    assert_same_rows(
        _collect_secret_spans(findings_df),
        [(1, "pin", 0, 8), (1, "hex", 9, 33), (2, "hex", 9, 33)],
    )


def test_breaks_ties_by_rule_order_and_scans_duplicate_rows_and_null_ids(spark):
    rules = [SecretRule("long", "abcd"), SecretRule("brief", "abc")]
    findings_df = find_secrets(
        create_documents_df(spark, [(1, "abcd"), (1, "abcd"), (None, "abcd")]), rules
    )
    expected = [(doc_id, ["long", "brief"]) for doc_id in (1, 1, None)]
    assert_same_rows(findings_df.select("doc_id", "secrets.kind"), expected)
