"""Queries that run each operator on a directory's full ``documents`` table, with audit digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    inline,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from deedmill.llm import license_templates
from deedmill.llm.decontamination import find_contamination
from deedmill.llm.exact_dedup import find_duplicate_groups
from deedmill.llm.license_scan import find_licenses
from deedmill.llm.line_dedup import drop_common_lines
from deedmill.llm.packing import pack_documents
from deedmill.llm.quality import QualityModel, fit_quality, score_quality
from deedmill.llm.secret_scan import BASE_RULES, find_secrets
from deedmill.llm.sharding import assign_shards
from deedmill.llm.simhash import find_near_duplicate_groups
from deedmill.llm.suffix_dedup import remove_repeated_spans
from deedmill.llm.tables import read_table
from deedmill.llm.tokenizing import TOKEN_ID_DTYPE
from deedmill.workspace import materialize_as_parquet

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1

_PIECE_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
]


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def _array_size(values: Column) -> Column:
    return size(values).cast("bigint")


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base-rule match counts and digest, plus all its secret spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[_array_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in base_kinds],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest ID in its near-duplicate group."""
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups_df = find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.select("doc_id", fingerprint, "component_id")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word overlap with the benchmark and a digest of the matched items."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size(col("item_ids")).alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is retained."""
    return find_duplicate_groups(_read_documents(spark, data_dir)).select(
        "doc_id",
        "keep_id",
        "group_size",
        expr("doc_id <=> keep_id").alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def _is_held_out() -> Column:
    """Flag the deterministic 20% of documents whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality model on the ``labels`` table in ``data_dir``, excluding held-out labels."""
    labels_df = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality(docs, labels_df.filter(~_is_held_out()))


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    docs = _read_documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte count in repeated substrings and a digest of the remaining text."""
    return remove_repeated_spans(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        _array_size(col("spans")).alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards clustered by language, source and size."""
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    metadata_df = _read_documents(spark, data_dir).select(
        "doc_id",
        "lang",
        "source",
        (length(text_bytes).cast("bigint") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        materialize_as_parquet(metadata_df), ["lang", "source", "size"], n_shards=16
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's boilerplate line count and a digest of the remaining lines."""
    return drop_common_lines(_read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document names a common license, and the labels of all its matches."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    name_matches = F.filter(
        "licenses",
        lambda match: match["template"] < len(license_templates.NAME_TEMPLATES),
    )
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        _array_size(name_matches).alias("n_base"),
        array_min(name_matches["start"]).cast("bigint").alias("first_word"),
        array_max(name_matches["start"]).cast("bigint").alias("last_word"),
        format_labels(name_matches).alias("base_labels"),
        format_labels(col("licenses")).alias("labels"),
        coalesce(array_max("licenses.coverage"), lit(0.0)).alias("score"),
    )


def build_packed_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack ``docs`` and return one row per piece, with its token ``ids`` and their checksum.

    ``tokenizer_dir`` holds the vocabulary and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    token_bytes = TOKEN_ID_DTYPE.itemsize
    piece_token_ids = expr(
        f"substring(ids, int({token_bytes} * offset + 1), int({token_bytes} * length))"
    )
    return (
        pack_documents(docs, tokenizer_path, END_OF_DOCUMENT_ID)
        .select("*", inline("pieces"))
        .withColumn("ids", piece_token_ids)
        .withColumn("ids_crc32", crc32("ids"))
        .select(*_PIECE_COLUMNS, "tier", "step", "rank", "ids")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token ID checksum."""
    return build_packed_pieces(_read_documents(spark, data_dir)).drop("ids")
