"""Tests for entity resolution of apartment complex names. All names and sales are synthetic."""

import random
import re
import unicodedata
from collections import Counter

from deedmill.models import identity, queries
from deedmill.operators.components import connected_components
from deedmill.operators.sql import clean_items_sql, text
from tests import feed
from tests.compare import assert_same_rows, collect_rows, run_sql
from tests.feed import make_trade

NAMED_ITEMS_SQL = f"""
    SELECT item_id, lawd_cd, umd_name, apt_name, {text("aptseq")} FROM {clean_items_sql("raw_items")}
    WHERE umd_name IS NOT NULL AND apt_name IS NOT NULL"""


def _find_connected_components(edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in set(edges):
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def _normalize_name(name: str) -> bytes:
    return re.sub(rb"\s", b"", unicodedata.normalize("NFKC", name).encode().lower())


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    chain = rng.sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *[(999, leaf) for leaf in range(500, 900)],
    ]
    edges += [
        (rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)
    ] + [(7, 7)]
    expected = [
        (node, min(component))
        for node, component in _find_connected_components(edges).items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a int, b int")), expected
    )


def test_identity_groups_match_reference_implementation(spark, data_dir):
    min_item_ids, edges = {}, []
    for item_id, region, district, name, code in sorted(
        collect_rows(run_sql(NAMED_ITEMS_SQL, data_dir))
    ):
        spelling = (region, district, name)
        min_item_ids.setdefault(spelling, item_id)
        edges.append((spelling, (region, district, _normalize_name(name))))
        if code:
            edges.append((spelling, (region, code)))
    components = _find_connected_components(edges)
    group_ids = {
        s: min(min_item_ids[other] for other in components[s] & min_item_ids.keys())
        for s in min_item_ids
    }
    group_sizes = Counter(group_ids.values())
    expected = [
        (*spelling, group_id, group_sizes[group_id])
        for spelling, group_id in group_ids.items()
    ]
    assert_same_rows(queries.complex_identity_groups(spark, data_dir), expected)


def _build_trades(
    name: str, year: int, areas=(59.91, 84.97), **overrides
) -> list[dict]:
    dates = [f"{year}-02-01", f"{year}-11-01"]
    return [
        make_trade(date, apt_name=name, exclusive_area=a, **overrides)
        for date in dates
        for a in areas
    ]


def test_links_spelling_variants_typos_and_renames_but_not_similar_complexes(spark):
    sales = [
        *_build_trades("솔빛주공", 2021),
        *_build_trades("늘봄 센트럴파크", 2023),
        *_build_trades("늘봄센트럴파크", 2024) * 2,
        *_build_trades("늘봄센트랄파크", 2023, areas=[84.97]),
        *_build_trades("늘봄센트럴파크", 2020, umd_name="결새리"),
        *[
            sale
            for phase in "12"
            for sale in _build_trades(f"한들마을{phase}단지", 2022, areas=[70.1, 99.2])
        ],
        *_build_trades("들꽃연립", 2021, areas=[33.3, 44.4], deal_amount=9_000),
        *_build_trades("하늘타워", 2024, areas=[33.3, 44.4], deal_amount=90_000),
    ]
    matched_df = identity.resolve_current_names(
        feed.make_df(spark, "curated_trades", sales)
    )
    assert_same_rows(
        matched_df.filter("relation != 'current'").select(
            "apt_name", "current_name", "relation"
        ),
        [
            ("솔빛주공", "늘봄센트럴파크", "former"),
            ("늘봄 센트럴파크", "늘봄센트럴파크", "spelling"),
            ("늘봄센트랄파크", "늘봄센트럴파크", "variant"),
        ],
    )


def test_every_name_is_matched_once(spark, odd_dir):
    expected_sql = """SELECT sgg_code, umd_name, apt_name, count(*) FROM curated_trades
        WHERE sgg_code || umd_name || apt_name IS NOT NULL GROUP BY ALL"""
    matched_df = queries.match_renamed_complexes(spark, odd_dir)
    counts_df = matched_df.select("sgg_code", "umd_name", "apt_name", "n_deals")
    assert_same_rows(counts_df, run_sql(expected_sql, odd_dir))


def test_match_precision_and_recall_against_held_out_complex_codes(spark, large_dir):
    items = collect_rows(run_sql(NAMED_ITEMS_SQL, large_dir))
    true_components = _find_connected_components(
        (item[1:4], (item[1], item[4])) for item in items if item[4]
    )
    matches = queries.match_renamed_complexes(spark, large_dir).collect()
    predicted_components = _find_connected_components(
        (row[:3], (*row[:2], row.current_name)) for row in matches
    )
    common_nodes = predicted_components.keys() & true_components.keys()
    predicted_pairs, true_pairs = (
        {(a, b) for a in common_nodes for b in components[a] & common_nodes if a < b}
        for components in (predicted_components, true_components)
    )
    assert len(predicted_pairs & true_pairs) >= 0.95 * len(predicted_pairs)
    assert len(predicted_pairs & true_pairs) >= 0.9 * len(true_pairs)
