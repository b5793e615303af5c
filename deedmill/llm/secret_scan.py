"""Detect credentials in documents using regular expressions prefiltered by a trigram index."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    flatten,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from deedmill.llm import trigrams
from deedmill.llm.bloom import join_annotations
from deedmill.llm.text import bind_once, select_texts


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as the leftmost, non-overlapping Java regex matches.

    A match is dropped if its capture ``group`` is shorter than ``min_length``. The pattern must
    not produce empty matches.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Assignments to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Published formats for private keys, service tokens and passwords embedded in URLs.
FORMAT_RULES = (
    SecretRule("pem", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url", r"://[^\s:/@]+:[^\s:/@]+@"),
)
RULES = BASE_RULES + FORMAT_RULES


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling, since appending one element at a time is quadratic."""

    def add_shifted(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(acc, lambda x, i: x + coalesce(get(acc, i - stride), lit(0)))

    exponents = sequence(lit(0), log2(size(values) + 1).cast("int"))
    return aggregate(exponents, values, add_shifted)


def _find_match_spans(text: Column, rule: SecretRule, rule_idx: int) -> Column:
    """Return the rule's match spans, deriving offsets from the lengths of matches and gaps."""

    def get_group_lengths(group: int) -> Column:
        captures = regexp_extract_all(text, lit(rule.pattern), group)
        return transform(captures, lambda match: length(match))

    def build_span(match: Column, end: Column) -> Column:
        fields = {"start": end - match["whole"], "rank": lit(rule_idx), "end": end}
        span = struct(*[value.alias(name) for name, value in fields.items()])
        return when(match["checked"] >= rule.min_length, span)

    def locate_matches(matches: Column) -> Column:
        offset_deltas = transform(
            matches, lambda match: length(match["gap"]) + match["whole"]
        )
        return array_compact(
            zip_with(matches, bind_once(offset_deltas, _prefix_sums), build_span)
        )

    matches = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        get_group_lengths(0).alias("whole"),
        get_group_lengths(rule.group).alias("checked"),
    )
    return bind_once(matches, locate_matches)


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, as ``(kind, start, end)`` in code points.

    A rule runs only on the candidate documents for its trigram query, or on all documents if it
    has no required trigram. ``index`` may be a saved :func:`~deedmill.llm.trigrams.build_index`
    result for the same documents. Spans are sorted by start offset, then by rule order; spans of
    different kinds may overlap. Null or empty text yields no spans.
    """
    queries = {rule: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in rules if queries[rule] != trigrams.MATCH_ALL]
    texts_df, text = select_texts(docs), col("text")
    if indexed_rules:
        index = trigrams.build_index(docs) if index is None else index
        texts_df = join_annotations(
            texts_df,
            trigrams.find_candidates(index, [queries[rule] for rule in indexed_rules]),
        )

    def apply_rule(rule_idx: int, rule: SecretRule) -> Column:
        has_match = text.rlike(rule.pattern)
        if rule in indexed_rules:
            has_match = (
                array_contains("queries", indexed_rules.index(rule)).eqNullSafe(True)
                & has_match
            )
        return when(has_match, _find_match_spans(text, rule, rule_idx)).otherwise(
            array()
        )

    def label_span(span: Column) -> Column:
        kind = lit([rule.kind for rule in rules])[span["rank"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = flatten(
        array(*[apply_rule(rule_idx, rule) for rule_idx, rule in enumerate(rules)])
    )
    return texts_df.select(
        "doc_id", transform(sort_array(spans), label_span).alias("secrets")
    )
