"""Detect anomalous stock movements, such as data entry errors and unexplained losses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnull,
    least,
    lit,
    negative,
    sqrt,
    struct,
    when,
)

from tallybook.functions.quantities import null_to_zero
from tallybook.models.fitting import build_histogram, compute_quartiles
from tallybook.models.unit_weights import grams_per_unit
from tallybook.operators.ledger import (
    DELTAS,
    GROSS_DELTA,
    NET_DELTA,
    UNIT_DELTA,
    item_join_key,
    salted_join_items,
    with_item_key,
)
from tallybook.operators.position import is_weighed
from tallybook.operators.tiers import SKU
from tallybook.scale.joins import lookup
from tallybook.scale.running import RunningSum, running
from tallybook.session import materialize

# Minimum log-scale spread for each movement feature. Unit weights barely vary, so without
# this floor a rounding difference would score higher than a misplaced decimal point.
MIN_SPREAD = {"size": 0.4, "net_per_unit": 0.15, "gross_per_unit": 0.15}
# Relative bin width of the feature histograms.
TOLERANCE = 0.05
# Weight of the category prior, as an equivalent number of the SKU's own movements.
CATEGORY_PRIOR_WEIGHT = 0.25
# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349
ANOMALY_THRESHOLD = 3.5
# Fixed scores for the two rule-based checks, which need no baseline. Unknown ids rank last.
SIGN_CONFLICT_SCORE = 10.0
UNKNOWN_ITEM_SCORE = ANOMALY_THRESHOLD


def _items(log: DataFrame) -> DataFrame:
    """Return each item's latest SKU, and whether it is ``weighed`` or counted in units."""
    latest = F.max(struct("time", SKU, is_weighed().eqNullSafe(True).alias("weighed")))
    return log.groupBy(item_join_key()).agg(
        latest[SKU].alias(SKU), latest["weighed"].alias("weighed")
    )


def _movement_features() -> dict[str, Column]:
    """Return feature expressions for movement size and per-unit weights. All are null for unknown items."""
    weighed = col("weighed")
    size = when(weighed, col(GROSS_DELTA).cast("double")).when(
        ~weighed, col(UNIT_DELTA).cast("double")
    )
    return {
        "size": F.abs(size),
        "net_per_unit": when(~weighed, F.abs(grams_per_unit(NET_DELTA, UNIT_DELTA))),
        "gross_per_unit": when(
            ~weighed, F.abs(grams_per_unit(GROSS_DELTA, UNIT_DELTA))
        ),
    }


def _compute_feature_stats(
    bins: DataFrame, keys: list[str], output_col: str
) -> DataFrame:
    """Compute each feature's log median, spread and count, grouped by ``keys``, as the struct ``output_col``."""
    stats = struct(
        F.log("median").alias("centre"),
        (F.log(col("high") / col("low")) / NORMAL_IQR).alias("spread"),
        "observed",
    )
    aggs = [
        F.max(when(col("trait") == feature, stats)).alias(feature)
        for feature in MIN_SPREAD
    ]
    return (
        compute_quartiles(bins, [*keys, "trait"], "value")
        .groupBy(*keys)
        .agg(struct(*aggs).alias(output_col))
    )


def _blend_stats(sku_stats: Column, category_stats: Column) -> tuple[Column, Column]:
    """Return the centre and spread of the SKU/category mixture; the SKU's weight grows with its movement count."""
    n_observations = null_to_zero(sku_stats["observed"])
    base_stats = coalesce(sku_stats, category_stats)
    weight = n_observations / (n_observations + CATEGORY_PRIOR_WEIGHT)
    diff = category_stats["centre"] - base_stats["centre"]
    variance = weight * base_stats["spread"] ** 2 + (1 - weight) * (
        category_stats["spread"] ** 2 + weight * diff**2
    )
    return base_stats["centre"] + (1 - weight) * diff, sqrt(variance)


def _compute_item_baselines(log: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute each feature's centre and spread per item, blending its SKU's statistics with the category prior."""
    items = materialize(_items(log))
    features = salted_join_items(
        with_item_key(movements), items, how="inner"
    ).withColumns(_movement_features())
    observations = features.unpivot(
        [SKU, "weighed"], list(MIN_SPREAD), "trait", "value"
    )
    bins = materialize(
        build_histogram(observations, [SKU, "weighed", "trait"], "value", TOLERANCE)
    )
    category_bins = build_histogram(
        bins, ["weighed", "trait"], "value", TOLERANCE, times=col("in_bin")
    )
    # Safe to broadcast: there are two categories (weighed and counted), so at most two rows.
    category_stats = broadcast(
        _compute_feature_stats(category_bins, ["weighed"], "of_kind")
    )

    baselines = []
    for feature, min_spread in MIN_SPREAD.items():
        centre, spread = _blend_stats(
            col(f"of_sku.{feature}"), col(f"of_kind.{feature}")
        )
        baselines += [
            centre.alias(f"{feature}_centre"),
            greatest(spread, lit(min_spread)).alias(f"{feature}_spread"),
        ]
    item_stats = lookup(
        items, _compute_feature_stats(bins, [SKU, "weighed"], "of_sku"), SKU, "weighed"
    ).join(category_stats, "weighed", "left")
    return item_stats.select(*items.columns, *baselines)


def score_movements(log: DataFrame, movements: DataFrame) -> DataFrame:
    """Assign each movement an anomaly ``score`` relative to its product's baseline, and the main ``reason``.

    Each feature is scored by its robust z-score. Baselines use medians and quartiles, so the outliers themselves
    do not shift them. Movements are never flagged for being small, since every item ends with a remainder.
    For manual review, ``usual_size`` is the product's typical movement size, and ``expected_net`` and
    ``expected_gross`` are the expected weights for the recorded unit count.
    """
    z_scores = {
        name: (F.log(feature) - col(f"{name}_centre")) / col(f"{name}_spread")
        for name, feature in _movement_features().items()
    }
    deltas = [col(delta).cast("double") for delta in DELTAS]
    outbound = least(*deltas) < 0
    inbound = greatest(*deltas) > 0
    # If net and gross weight deviate in the same direction, the unit count is the likely error.
    weight_z_scores = z_scores["net_per_unit"], z_scores["gross_per_unit"]
    both_deviate = (weight_z_scores[0] * weight_z_scores[1] > 0) & (
        least(*map(F.abs, weight_z_scores)) >= ANOMALY_THRESHOLD
    )
    unit_count_reason = when(both_deviate, "unit_count_misfit")
    checks = [
        (lit(0.0), "usual"),
        (
            z_scores["size"],
            when(outbound, "large_withdrawal").otherwise("large_receipt"),
        ),
        (
            F.abs(z_scores["net_per_unit"]),
            unit_count_reason.otherwise("net_weight_misfit"),
        ),
        (
            F.abs(z_scores["gross_per_unit"]),
            unit_count_reason.otherwise("gross_weight_misfit"),
        ),
        (when(outbound & inbound, SIGN_CONFLICT_SCORE), "sign_conflict"),
        (when(isnull("weighed"), UNKNOWN_ITEM_SCORE), "unknown_item"),
    ]
    main_reason = coalesce(
        *[when(score == col("score"), reason) for score, reason in checks]
    )
    reference_cols = [
        F.round(exp("size_centre"), 2).alias("usual_size"),
        F.round(col(UNIT_DELTA) * exp("net_per_unit_centre"), 2).alias("expected_net"),
        F.round(col(UNIT_DELTA) * exp("gross_per_unit_centre"), 2).alias(
            "expected_gross"
        ),
    ]
    return (
        salted_join_items(
            with_item_key(movements), _compute_item_baselines(log, movements)
        )
        .withColumn("score", greatest(*[score for score, _ in checks]))
        .select(
            "inventory_id",
            "time",
            SKU,
            *DELTAS,
            "score",
            main_reason.alias("reason"),
            *reference_cols,
        )
    )


def movement_anomaly_scores(
    log: DataFrame, movements: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank the movements that score at least ``threshold``, highest score first.

    Duplicate entries are collapsed into one row, with their count in ``entries``.
    """
    scored = score_movements(log, movements).filter(col("score") >= threshold)
    anomalies = materialize(
        scored.groupBy(*scored.columns).agg(count("*").alias("entries"))
    )
    # The global ranking uses a constant partition key, which is split into slices like any other hot key.
    keyed = anomalies.withColumns(
        {"list": isnull("score"), "descending": negative("score")}
    )
    ranked = running(
        keyed,
        "list",
        ["descending", "inventory_id", "time", *DELTAS],
        {"anomaly_rank": RunningSum(lit(1))},
    )
    return ranked.select("anomaly_rank", *anomalies.columns)
