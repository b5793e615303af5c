"""Detect license names and notices using n-gram diagonal voting.

Each word n-gram shared by a document and a template votes for a diagonal: its position in the
document minus its position in the template. A verbatim copy puts all its votes on one diagonal, and
each inserted or deleted word shifts subsequent votes to an adjacent one.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    count,
    expr,
    greatest,
    inline,
    isnull,
    lag,
    lit,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from deedmill.llm.bloom import join_annotations
from deedmill.llm.license_templates import TEMPLATES, LicenseTemplate
from deedmill.llm.text import (
    DOCUMENT_KEY,
    ascii_lower,
    select_keyed_texts,
    bind_once,
    select_texts,
)

# A word is a run of ASCII letters, digits and non-ASCII characters. Separators are listed
# individually because Java regexes use a lookup table for single characters but test ranges in turn.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"
# Templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000


def _words(text: Column) -> Column:
    return regexp_extract_all(ascii_lower(text), lit(_WORD_PATTERN), 0)


def _ngrams(words: Column, k: Column) -> Column:
    """Return the n-grams of ``k`` words as space-separated strings, in order."""
    starts = sequence(lit(1), greatest(size(words) - k + 1, lit(1)))
    return transform(starts, lambda start: array_join(F.slice(words, start, k), " "))


def _hash_ngrams(df: DataFrame, ngram_lengths: Sequence[int]) -> DataFrame:
    """Return one row per ``position`` in ``words`` and length ``k``, with the hash in ``gram``."""
    exploded_df = df.select("*", posexplode_outer("words").alias("position", "word"))
    word_exprs = [
        "word",
        *[f"get(words, position + {i})" for i in range(1, max(ngram_lengths))],
    ]
    stack_args = ", ".join(
        f"{k}, xxhash64({k}, {', '.join(word_exprs[:k])})" for k in ngram_lengths
    )
    return exploded_df.selectExpr(
        "*", f"stack({len(ngram_lengths)}, {stack_args}) AS (k, gram)"
    )


def _get_ngram_lengths(templates: Sequence[LicenseTemplate], k: int) -> list[int]:
    """Return each template's n-gram length; those under ``k`` words use the minimum word count."""
    n_words = [len(re.findall(_WORD_PATTERN, template.text)) for template in templates]
    if not n_words or not min(n_words) or sum(n_words) > MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"templates need a word each, and at most {MAX_TEMPLATE_WORDS} together"
        )
    return [k if n >= k else min(n_words) for n in n_words]


def _build_template_df(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_lengths: Sequence[int],
    min_coverage: float,
) -> DataFrame:
    columns = {
        "template": list(range(len(templates))),
        "label": [template.label for template in templates],
        "text": [template.text for template in templates],
        "exact": [template.exact for template in templates],
        "needed": [
            1.0 if template.exact else float(min_coverage) for template in templates
        ],
        "own_k": list(ngram_lengths),
    }
    zipped = arrays_zip(*[lit(values).alias(name) for name, values in columns.items()])
    templates_df = spark.range(1, numPartitions=1).select(inline(zipped))
    return templates_df.withColumn("words", _words(col("text"))).drop("text")


def _count_diagonal_votes(
    docs: DataFrame, templates_df: DataFrame, ngram_lengths: Sequence[int]
) -> DataFrame:
    """Return the vote count and word span for each document, template and diagonal."""
    template_ngrams_df = (
        _hash_ngrams(templates_df, ngram_lengths)
        .filter("k = own_k AND position + k <= size(words)")
        .selectExpr("gram", "template", "exact", "position AS offset")
    )
    tokenized_df = select_keyed_texts(docs).select(
        *DOCUMENT_KEY, _words(col("text")).alias("words")
    )
    return (
        _hash_ngrams(tokenized_df, ngram_lengths)
        .join(broadcast(template_ngrams_df), "gram")
        .groupBy(
            *DOCUMENT_KEY,
            "template",
            "exact",
            expr("position - offset").alias("diagonal"),
        )
        .agg(
            count("*").alias("votes"),
            F.min("position").alias("start"),
            F.max(expr("position + k")).alias("end"),
        )
    )


def _merge_adjacent_diagonals(diagonals_df: DataFrame, max_drift: int) -> DataFrame:
    """Merge diagonals at most ``max_drift`` apart into bands, except for exact templates."""
    window_spec = Window.partitionBy(*DOCUMENT_KEY, "template").orderBy("diagonal")
    drift = col("diagonal") - lag("diagonal").over(window_spec)
    is_band_start = when(~col("exact") & (drift <= max_drift), 0).otherwise(1)
    return (
        diagonals_df.withColumn("opens_band", is_band_start)
        .withColumn("band", F.sum("opens_band").over(window_spec))
        .groupBy(*DOCUMENT_KEY, "template", "band")
        .agg(
            F.sum("votes").alias("votes"),
            F.min("start").alias("start"),
            F.max("end").alias("end"),
        )
    )


def _verify_match(words: Column, band: Column) -> Column:
    """Verify a hash-matched band against the document's words, returning a match struct or null."""

    def compute_coverage(span: Column) -> Column:
        template_ngrams = array_distinct(_ngrams(band["words"], band["own_k"]))
        coverage = size(
            array_intersect(template_ngrams, _ngrams(span, band["own_k"]))
        ) / size(template_ngrams)
        return when(band["exact"], (span == band["words"]).cast("double")).otherwise(
            coverage
        )

    def build_match(coverage: Column) -> Column:
        fields = [
            band[name].alias(name) for name in ("start", "end", "template", "label")
        ]
        return when(
            coverage >= band["needed"], struct(*fields, coverage.alias("coverage"))
        )

    span = F.slice(words, band["start"] + 1, band["end"] - band["start"])
    return bind_once(bind_once(span, compute_coverage), build_match)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    k: int = 4,
    max_drift: int = 6,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words`` and matched ``licenses``, ordered by position.

    Each match has ``start`` and exclusive ``end`` word offsets, the ``template`` index, the
    ``label``, and the ``coverage``: the fraction of the template's ``k``-word n-grams found in the
    span. An exact template matches wherever its words appear consecutively. A notice matches when
    coverage is at least ``min_coverage``, tolerating edits of up to ``max_drift`` words each.
    Matches may overlap. ASCII case and punctuation are ignored; a null or empty text has no words.
    """
    ngram_lengths = _get_ngram_lengths(templates, k)
    templates_df = _build_template_df(
        docs.sparkSession, templates, ngram_lengths, min_coverage
    )
    band = struct(
        "start", "end", "template", "label", "exact", "needed", "own_k", "words"
    )
    candidates_df = (
        _merge_adjacent_diagonals(
            _count_diagonal_votes(docs, templates_df, sorted(set(ngram_lengths))),
            max_drift,
        )
        .join(broadcast(templates_df), "template")
        .filter("votes >= needed * (size(words) - own_k + 1)")
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list(band)).alias("bands"))
    )

    def verify_bands(words: Column) -> Column:
        return array_compact(
            transform("bands", lambda band: _verify_match(words, band))
        )

    text = col("text")
    matches = when(isnull("bands"), array()).otherwise(
        bind_once(_words(text), verify_bands)
    )
    return join_annotations(select_texts(docs), candidates_df).select(
        "doc_id",
        regexp_count(text, lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
        matches.alias("licenses"),
    )
