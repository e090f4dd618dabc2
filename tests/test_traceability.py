"""Connected components and genealogy checked against reference results, plus hand-calculated production cases."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tallybook.operators import position, production, traceability
from tallybook.scale.graphs import connected_components
from tallybook.sources.inputs import load_source
from tests.helpers import TODAY, to_multiset, count, make_move, table


def reference_connected_components(
    links_by_member: dict[str, set], should_count_link
) -> list[tuple]:
    """Return each member with its component's minimum member, size and number of links matching the predicate."""
    members_by_link = defaultdict(set)
    for member, links in links_by_member.items():
        for link in links:
            members_by_link[link].add(member)
    rows, visited = [], set()
    for start in links_by_member:
        if start in visited:
            continue
        component, links, stack = {start}, set(), [start]
        while stack:
            for link in links_by_member[stack.pop()] - links:
                links.add(link)
                stack += members_by_link[link] - component
                component |= members_by_link[link]
        visited |= component
        summary = (min(component), len(component), sum(map(should_count_link, links)))
        rows += [(member, *summary) for member in component]
    return rows


def test_recall_groups_match_reference(setting):
    log_df = load_source(*setting, "stock_log")
    links_by_item = defaultdict(set)
    for row in log_df.filter("inventory_id IS NOT NULL").collect():
        values = {
            column: (row[column] or "").lower()
            for column in ("lot_number", "tote_number")
        }
        links_by_item[row.inventory_id.lower()] |= {
            link for link in values.items() if link[1] not in ("", "na")
        }
    assert to_multiset(traceability.recall_groups(log_df)) == to_multiset(
        reference_connected_components(
            links_by_item, lambda link: link[0] == "lot_number"
        )
    )


def test_product_families_match_reference(setting):
    product_map_df = load_source(*setting, "product_map")
    skus_by_gtin = defaultdict(set)
    for gtin, *skus in product_map_df.filter("gtin IS NOT NULL").collect():
        skus_by_gtin[gtin.lower()] |= set(skus) - {None}
    assert to_multiset(traceability.product_families(product_map_df)) == to_multiset(
        reference_connected_components(skus_by_gtin, lambda link: True)
    )


def test_connected_components_merges_long_chains_and_hubs_across_partitions(
    strained_spark,
):
    chain_edges_df = strained_spark.range(2000).selectExpr(
        "string(id) AS a", "string(id + 2) AS b"
    )
    hub_edges_df = strained_spark.range(1000).selectExpr(
        "concat('spoke', id) AS a", "'hub' AS b"
    )
    component_sizes_df = (
        connected_components(chain_edges_df.union(hub_edges_df))
        .groupBy("component")
        .agg(F.count("*"))
    )
    assert sorted(size for _, size in component_sizes_df.collect()) == [
        1001,
        1001,
        1001,
    ]


def test_genealogy_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [count(f"c{step}", note=f"From C{step - 1}; sifted") for step in range(70)]
    notes = {
        "self": "from self",
        "x": "from y",
        "y": "from z",
        "z": "from x",
        "tail": "from x",
        "lone": "not from c1",
    }
    log_df = table(
        spark,
        "stock_log",
        *chain,
        *[count(item, note=note) for item, note in notes.items()],
    )
    actual = {
        row.inventory_id: (row.root_id, row.depth)
        for row in production.build_item_genealogy(log_df).collect()
    }
    expected = {f"c{step}": ("c0", step) for step in range(70)} | dict.fromkeys(
        notes, (None, None)
    )
    assert actual == expected | {"lone": ("lone", 0)}


def make_mill_and_pack_scenario(spark):
    """Build the stock log and moves for a 1,000 g harvest milled into 380 g, partly used in two runs of ten packs."""
    counts = [
        count("harvest", calculation_method="gross", quantity_gram=1000),
        count(
            "milled", note="From HARVEST; sifted", number_of_unit=4, quantity_gram=380
        ),
        count("packs-1", note="from milled"),
        count("packs-2", note="from milled", status="OutsideLP"),
        count("packs-2", "2025-02-20", status="Closed", quantity_gram=0),
        count("loop", note="from loop", status=None),
    ]
    moves = [
        make_move("harvest", 0, -1, -400),
        make_move("harvest", 0, None, 50),
        make_move("milled", -0.5),
        make_move("milled", 0, -2.5),
    ]
    moves += [
        make_move("harvest", 0, None, -99, time)
        for time in ("2024-12-01", "2025-01-01 08:00", None)
    ]
    return table(spark, "stock_log", *counts), table(spark, "stock_moves", *moves)


def test_production_yield_reports_waste_and_unexplained_gains(spark):
    assert to_multiset(
        production.compute_production_yield(*make_mill_and_pack_scenario(spark))
    ) == to_multiset(
        [("harvest", 1, 400, 380, 20, 0.95), ("milled", 2, 50, 70, -20, 1.4)]
    )


def test_trace_materials_aggregates_remaining_stock_by_root_material(spark):
    log_df, moves_df = make_mill_and_pack_scenario(spark)
    traced_df = production.trace_materials(
        log_df, position.stock_position(log_df, moves_df, TODAY)
    )
    assert to_multiset(traced_df) == to_multiset(
        [("harvest", 3, 2, 650 + 377.5 + 35, 35, 0), (None, 1, None, 0, 0, 1)]
    )
