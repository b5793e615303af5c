"""Tests for exact deduplication and the Bloom filters that let most rows skip its shuffle."""

from pyspark.sql.functions import col, spark_partition_id, xxhash64

from deedmill.llm import queries
from deedmill.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicate_groups,
    build_duplicate_filter,
)
from deedmill.session import session_options
from deedmill.workspace import checkpoint
from tests.compare import LARGE_DATA_CONF, assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import create_documents_df


def test_exact_dedup_matches_brute_force(spark, corpus, corpus_texts):
    assert_same_rows(
        queries.exact_dedup(spark, corpus),
        brute_force.find_exact_duplicates(corpus_texts),
    )


def test_bloom_filter_flags_all_duplicates_and_most_unique_rows_skip_shuffle(spark):
    df = spark.range(0, 50_500, numPartitions=7).select(
        (col("id") % 50_000).alias("value")
    )
    key = xxhash64("value")
    candidates_df, unique_df = build_duplicate_filter(df, key).split(df, key)
    assert candidates_df.filter("value < 500").count() == 1_000
    assert unique_df.count() > 0.99 * 49_500
    assert "Exchange hashpartitioning" not in get_physical_plan(unique_df)


def test_groups_are_exact_with_single_word_bloom_filter(spark):
    docs = create_documents_df(
        spark, [(doc_id, str(doc_id % 150)) for doc_id in range(200)]
    )
    groups = find_duplicate_groups(docs, max_filter_words=1).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(groups, [(i, i % 150, 1 + (i % 150 < 50)) for i in range(200)])


def test_skewed_group_is_spread_across_partitions(spark):
    text_expr = "if(id % 3 = 0, 'hot', string(id)) AS text"
    docs = spark.range(0, 60_000, numPartitions=16).selectExpr(
        "id AS doc_id", text_expr
    )
    parallelism_conf = {
        "spark.sql.files.maxPartitionBytes": "256k",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_options(spark, LARGE_DATA_CONF | parallelism_conf):
        groups = checkpoint(
            find_duplicate_groups(docs).withColumn("task", spark_partition_id())
        )
    partition_sizes = [
        row[1] for row in groups.filter("keep_id = 0").groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 5_000


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    unique_rows = [(1, "a b"), (3, " a b"), (4, None), (6, "twice"), (None, "no id")]
    duplicate_rows = [(2, "a\t\n b"), (5, ""), (6, "twice")]
    assert_same_rows(
        drop_exact_duplicates(create_documents_df(spark, duplicate_rows + unique_rows)),
        create_documents_df(spark, unique_rows),
    )
