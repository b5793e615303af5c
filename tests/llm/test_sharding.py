"""Tests for Hilbert curve indexing and the shard assignment based on it."""

import re
import zlib
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, shiftright

from deedmill.llm import queries
from deedmill.llm.ordering import with_global_positions
from deedmill.llm.sharding import assign_shards, with_hilbert_index, write_shards
from deedmill.session import session_options
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpora import create_documents_df

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_shards_are_balanced_curve_ranges_with_consecutive_slots(
    spark, corpus, corpus_texts
):
    sharded_df = queries.hilbert_sharding(spark, corpus)
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop", get_physical_plan(sharded_df)
    )
    rows = sorted(sharded_df.collect(), key=lambda row: row[4:6])
    slots_by_shard = defaultdict(list)
    encoded_texts = {
        doc_id: (text or "").encode() for doc_id, text in corpus_texts.items()
    }
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "rows")
        for doc_id, data in encoded_texts.items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert rows == sorted(rows, key=lambda row: (row.curve_index, row.doc_id))
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    shard_sizes = [len(slots_by_shard[shard]) for shard in range(16)]
    assert sum(shard_sizes) == len(rows) and max(shard_sizes) - min(shard_sizes) <= 1
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, n_axes, bits):
    axis_cols = {
        f"x{axis}": shiftright("id", axis * bits) % 2**bits for axis in range(n_axes)
    }
    grid_df = (
        spark.range(2 ** (n_axes * bits))
        .withColumns(axis_cols)
        .withColumn("cell", array(*axis_cols))
    )
    curve = sorted(
        with_hilbert_index(grid_df, list(axis_cols), bits)
        .select("curve_index", "cell")
        .collect()
    )
    assert [index for index, _ in curve] == list(range(len(curve)))
    for (_, cell), (_, next_cell) in pairwise(curve):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell, strict=True)) == 1


def test_manifest_supports_file_skipping_on_either_dimension(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id",
        "format_string('s%02d', id div 32) AS source",
        "exp(id % 32) AS size",
    )
    manifest_df = write_shards(grid_df, f"{tmp_path}/shards", ["source", "size"])
    for col_name, filter_value in {"source": "'s13'", "size": "exp(9)"}.items():
        matching_files_df = manifest_df.where(
            f"{filter_value} BETWEEN {col_name}.min AND {col_name}.max"
        )
        assert matching_files_df.agg(F.sum("n_rows")).first()[0] == 1024 / 4


def test_shards_stay_balanced_with_skew_duplicates_and_nulls(spark):
    docs = create_documents_df(
        spark, [(doc_id, None) for doc_id in [*range(0, 600, 6), 0, 0, None]]
    )
    with session_options(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(docs, ["lang", "source", "n_chars"], n_shards=4)
    assert_same_rows(
        sharded_df.groupBy("shard").count(), [(0, 26), (1, 26), (2, 26), (3, 25)]
    )
    assert_same_rows(
        sharded_df.drop("curve_index", "shard", "slot"), docs.drop("shard", "slot")
    )


def test_global_positions_accumulate_weights_across_range_partitions(spark):
    with session_options(spark, NO_COALESCE_CONF):
        positions_df = with_global_positions(
            spark.range(100).repartition(3), ["id"], weight="id"
        )
    expected = [(i, sum(range(i)), 4950) for i in range(100)]
    assert_same_rows(positions_df.select("id", "position", "total"), expected)
