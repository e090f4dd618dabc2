"""Skew-handling utilities: correctness against reference results and distribution of work across tasks."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    last,
    lit,
    spark_partition_id,
    xxhash64,
)

from tallybook.books import InventoryReports
from tallybook.operators import tiers
from tallybook.operators.ledger import MAX_JOINED_COUNTS, move_totals
from tallybook.scale import joins
from tallybook.scale.joins import (
    HotKeys,
    build_skewed_key_filter,
    likely_listed,
    lookup,
)
from tallybook.scale.running import (
    SLICE_COLUMN,
    RunningMin,
    RunningLast,
    HotKeyPartitioner,
    RunningSum,
    as_of_join,
)
from tallybook.scale.sizing import TASK_ROWS_SETTING
from tallybook.scale.sorting import sort_evenly
from tests.helpers import TODAY, to_multiset, count, make_move, table


def make_skewed_df(session, num_rows: int):
    """Build a DataFrame where a third of the keys are ``hot``, a third are null, and most values are null."""
    return session.range(num_rows, numPartitions=4).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 200) END AS key",
        "id * 7919 % 100003 AS time",
        "if(id % 97 < 3, id % 11 - 5, NULL) AS value",
    )


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("exclusive", [False, True])
def test_partitioned_scan_matches_window_functions(strained_spark, exclusive, reverse):
    df = make_skewed_df(strained_spark, 3000)
    partitioner = HotKeyPartitioner("key", ["time"], df)
    assert set(partitioner.hot_keys) == {"hot", None}

    aggregates = {
        "sum": RunningSum("value"),
        "least": RunningMin("value"),
        "nearest": RunningLast("value"),
    }
    actual_df = partitioner.scan(
        df, aggregates, exclusive=exclusive, reverse=reverse
    ).drop(SLICE_COLUMN)
    order = desc("time") if reverse else asc("time")
    window = (
        Window.partitionBy("key")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -exclusive)
    )
    window_columns = [
        function.over(window)
        for function in (F.sum("value"), F.min("value"), last("value", True))
    ]
    assert to_multiset(actual_df) == to_multiset(df.select("*", *window_columns))


def test_partitioner_limits_slice_size(strained_spark):
    df = make_skewed_df(strained_spark, 90_000)
    slice_sizes_df = (
        HotKeyPartitioner("key", ["time"], df)
        .cut(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 90_000 / 32


def test_partitioner_splits_ties_by_input_partition(strained_spark):
    df = make_skewed_df(strained_spark, 90_000).withColumn("time", lit(0))
    partitioner = HotKeyPartitioner("key", ["time"], df)
    slice_sizes_df = (
        partitioner.cut(df, spread_ties=True)
        .filter("key = 'hot'")
        .groupBy(SLICE_COLUMN)
        .count()
    )
    assert partitioner.has_heavy_ties
    assert slice_sizes_df.count() == 4


def test_small_table_has_no_hot_keys(spark):
    assert (
        HotKeyPartitioner("key", ["time"], make_skewed_df(spark, 3000)).hot_keys == []
    )


@pytest.mark.parametrize("later", [False, True])
@pytest.mark.parametrize("times", [4, 1000], ids=["heavy ties", "few ties"])
def test_as_of_join_matches_inequality_join(strained_spark, later, times):
    rng = random.Random(times)

    def sample_key_and_time():
        return rng.choice(["hot", "hot", "a", "b", "c", None]), rng.choice(
            [None, *range(times)]
        )

    left = [sample_key_and_time() for _ in range(400)]
    right = [(*sample_key_and_time(), rng.randrange(9)) for _ in range(200)]
    right_by_key = defaultdict(list)
    for key, time, value in right:
        if time is not None:
            right_by_key[key].append((time, value))
    expected = []
    for key, time in left:
        if None not in (key, time):
            matches = [
                value
                for right_time, value in right_by_key[key]
                if (right_time > time if later else right_time < time)
            ]
            expected.append((key, time, sum(matches) if matches else None))

    actual_df = as_of_join(
        strained_spark.createDataFrame(left, "key string, time int"),
        strained_spark.createDataFrame(right, "key string, time int, value int"),
        "key",
        "time",
        {"sum": RunningSum("value")},
        later,
    )
    assert to_multiset(actual_df) == to_multiset(expected)


def test_move_totals_avoids_join_explosion_when_both_inputs_are_skewed(strained_spark):
    num_rows = 200_000
    events_df = strained_spark.range(num_rows).selectExpr(
        "'hot' AS inventory_id",
        "timestamp_ntz'2024-01-01' + make_dt_interval(0, 0, 0, id) AS time",
        *[
            f"1.0 AS quantity_change_{name}"
            for name in ("unit", "net_weight", "gross_weight")
        ],
    )
    assert (
        move_totals(events_df, events_df).first().unit_change
        == num_rows * (num_rows - 1) // 2
    )


@pytest.mark.parametrize(
    "key_classes", [1, joins.KEY_CLASSES], ids=["all sorted", "the crowded sorted"]
)
def test_move_totals_join_and_sort_strategies_match(spark, monkeypatch, key_classes):
    monkeypatch.setattr(joins, "KEY_CLASSES", key_classes)
    sizes = {
        "once": 1,
        "most": MAX_JOINED_COUNTS,
        "more": MAX_JOINED_COUNTS + 1,
        "many": 25,
        None: 25,
    }
    counts = [
        count(item, f"2025-01-{day + 1:02}")
        for item, size in sizes.items()
        for day in range(size)
    ]
    moves = [
        make_move(item, day, time=f"2025-01-{day:02}")
        for item in sizes
        for day in (1, 5, 30)
    ]
    totals_df = move_totals(
        table(spark, "stock_moves", *moves), table(spark, "stock_log", *counts)
    )
    expected = [
        (item, 5 * min(size, 4) + 30 * size) for item, size in sizes.items() if item
    ]
    assert to_multiset(totals_df.select("inventory_id", "unit_change")) == to_multiset(
        expected
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_lookup_is_correct_and_balanced_without_aqe(spark, how):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(TASK_ROWS_SETTING, "2000")
    df = make_skewed_df(session, 9000)
    key_counts_df = df.groupBy("key").count()
    hot_keys = HotKeys(df, "key", spread_by="time")
    joined_df = hot_keys.lookup(df, key_counts_df, how)
    assert len(hot_keys.salts) == 2
    assert to_multiset(joined_df) == to_multiset(df.join(key_counts_df, "key", how))
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id(), "count").collect()
    )
    assert max(partition_sizes.values()) < 9000 / 10


@pytest.mark.parametrize(
    "most_keys",
    [1, joins.MAX_SALTED_KEYS],
    ids=["some busy items listed", "all listed"],
)
def test_bulk_move_totals_matches_default_mode(strained_spark, monkeypatch, most_keys):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", most_keys)
    sizes = {
        "calm": (1, 2),
        "busy": (2, 20),
        "Busier": (1, 28),
        "many": (12, 20),
        "unknown": (0, 9),
        None: (1, 9),
    }
    counts = [
        count(item, f"2025-01-{day + 1:02}")
        for item, (size, _) in sizes.items()
        for day in range(size)
    ]
    moves = [
        make_move(item, day, time=f"2025-01-{day + 1:02}")
        for item, (_, size) in sizes.items()
        for day in range(size)
    ]
    inputs = table(strained_spark, "stock_moves", *moves), table(
        strained_spark, "stock_log", *counts
    )
    bulk_totals = to_multiset(move_totals(*inputs, in_bulk=True))
    assert len(bulk_totals) == 4
    assert bulk_totals == to_multiset(move_totals(*inputs))


def test_bulk_move_totals_shuffles_each_input_once(strained_spark, capsys):
    inputs = table(strained_spark, "stock_moves", make_move("a", 1)), table(
        strained_spark, "stock_log", count("a")
    )
    move_totals(*inputs, in_bulk=True).explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_membership_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(-500, 500).selectExpr("int(id * 10) AS id")
    matched_ids = {
        row.id
        for row in likely_listed(spark.range(-5000, 5000), keys_df, "id").collect()
    }
    assert matched_ids >= set(range(-5000, 5000, 10))
    assert len(matched_ids) < 1010


def test_tier_join_filters_other_tiers_before_shuffle(strained_spark, capsys):
    report_df = strained_spark.range(100).toDF(tiers.SKU)
    product_map_df = table(
        strained_spark,
        "product_map",
        {"gtin": "01", "cansku_bulk": 1, "cansku_labelled": 2},
    )
    items_df = tiers.join_tier_skus(report_df, product_map_df, [tiers.BULK])
    items_df.explain()
    plan = capsys.readouterr().out
    assert (
        plan.index("Exchange hashpartitioning")
        < plan.find("LeftSemi")
        < plan.index("Range")
    )
    assert to_multiset(items_df) == {(1, "01", "bulk"): 1}


def test_skewed_key_filter_matches_only_keys_above_limit(spark):
    df = make_skewed_df(spark, 3000)
    is_skewed = build_skewed_key_filter(df, "key", limit=5)
    assert to_multiset(df.filter(is_skewed).select("key")) == {("hot",): 1000}
    assert df.filter(~is_skewed).count() == 2000
    assert build_skewed_key_filter(df, "key", limit=1000) is None


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_lookup_handles_hash_collisions(request, session):
    keys = [(1, None), (None, 1), (1, 1)]
    df = request.getfixturevalue(session).createDataFrame(keys, "a int, b int")
    assert df.select(xxhash64("a", "b")).distinct().count() == 2
    lookup_df = df.withColumn("found", col("a"))
    assert to_multiset(
        lookup(df, lookup_df, "a", "b", how="inner", nulls_match=True)
    ) == to_multiset((a, b, a) for a, b in keys)
    assert to_multiset(lookup(df, lookup_df, "a", "b", how="inner")) == {(1, 1, 1): 1}


def test_aqe_splits_skewed_partition_in_lookup_against_aggregate(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    df = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    key_counts_df = df.groupBy("key").count()
    result_df = (
        lookup(df, key_counts_df, "key")
        .groupBy("key")
        .agg(F.sum(col("id") * col("count")))
    )
    assert len(result_df.collect()) == 60_001
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_demand_plan_scans_moves_once_and_prunes_unused_columns(
    spark, sample_inputs, capsys
):
    InventoryReports(spark, sample_inputs, TODAY).demand_vs_stock.explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert sum("quantity_change_unit" in scan for scan in scans) == 1
    assert not any("note" in scan or "lot_number" in scan for scan in scans)


def test_stock_totals_avoids_sort_for_unskewed_items(spark, sample_inputs, capsys):
    InventoryReports(spark, sample_inputs, TODAY).stock_totals.explain()
    plan = capsys.readouterr().out
    assert "Sort" not in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_sort_evenly_distributes_duplicate_rows_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    sorted_df = sort_evenly(
        session.range(8000, numPartitions=8).selectExpr("id % 2 AS key"), "key"
    )
    key_partition_pairs = sorted_df.select("key", spark_partition_id()).collect()
    assert [key for key, _ in key_partition_pairs] == [0] * 4000 + [1] * 4000
    assert len(set(key_partition_pairs)) >= 8
