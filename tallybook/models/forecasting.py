"""Forecast each product's ordered units for the next quarter."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    sequence,
)

from tallybook.functions.columns import prevent_inlining
from tallybook.functions.dates import months_until, parse_ship_date
from tallybook.functions.quantities import from_hundredths, to_hundredths, total, units
from tallybook.functions.text import fold
from tallybook.models.fitting import fit_ridge
from tallybook.operators.orders import CUSTOMER_SKU_KEY, with_customer_sku_key
from tallybook.scale.joins import lookup
from tallybook.session import materialize

MONTHS_PER_QUARTER = 3
QUARTERS_PER_YEAR = 4
# L2 regularization strength. Shrinks the forecast toward the previous quarter's units when training data is scarce.
RIDGE_PENALTY = 3.0


def _aggregate_quarterly_orders(
    shipments: DataFrame, catalogue: DataFrame, cutoff: date
) -> DataFrame:
    """Aggregate units (in hundredths) and line counts by customer SKU and quarter, and join the product GTIN.

    ``quarters_ago`` is 1 for the quarter immediately before the cutoff.
    """
    products = (
        with_customer_sku_key(catalogue)
        .groupBy(CUSTOMER_SKU_KEY)
        .agg(F.max(fold("productgtin")).alias("productgtin"))
    )
    quarters_ago = ceil(col("months_ago") / MONTHS_PER_QUARTER)
    quarterly_orders = (
        with_customer_sku_key(shipments.filter(col("quantity_unit") > 0))
        .withColumn("day", prevent_inlining(parse_ship_date(col("po_shipdate"))))
        .withColumn("months_ago", months_until(cutoff, "day"))
        .filter(col("months_ago") > -MONTHS_PER_QUARTER)
        .groupBy(CUSTOMER_SKU_KEY, quarters_ago.alias("quarters_ago"))
        .agg(
            F.sum(to_hundredths("quantity_unit")).alias("hundredths"),
            count("*").alias("lines"),
            F.max("months_ago").alias("months_ago"),
        )
    )
    return lookup(quarterly_orders, products.dropna(), CUSTOMER_SKU_KEY, how="inner")


def _build_order_histories(quarterly_orders: DataFrame) -> DataFrame:
    """Build each product's order history and next-quarter actuals as of the cutoff and every earlier quarter."""
    lag = col("quarters_ago") - col("origin")
    in_past_year = lag.between(1, QUARTERS_PER_YEAR)
    unit_filters = {
        "actual": lag == 0,
        "previous": lag == 1,
        "year": in_past_year,
        "all": lag >= 1,
    }
    unit_totals = {
        name: total("hundredths", condition) for name, condition in unit_filters.items()
    }
    line_filters = {
        "quarter": lag == 1,
        "half_year": lag.between(1, 2),
        "year": in_past_year,
        "same_season": lag == QUARTERS_PER_YEAR,
        "all": lag >= 1,
    }
    return (
        quarterly_orders.withColumn("origin", explode(sequence(lit(0), "quarters_ago")))
        .groupBy("productgtin", "origin")
        .agg(
            *[
                units(from_hundredths(hundredths)).alias(f"{name}_units")
                for name, hundredths in unit_totals.items()
            ],
            *[
                total("lines", condition).alias(f"{name}_lines")
                for name, condition in line_filters.items()
            ],
            F.max(col("months_ago") - col("origin") * MONTHS_PER_QUARTER).alias(
                "months_sold"
            ),
        )
        .filter(col("months_sold") >= 1)
    )


def _build_features() -> list[Column]:
    """Build log-scaled order frequency and order size features over several lookback windows."""
    frequency = log1p(col("year_lines") / QUARTERS_PER_YEAR)
    line_size = log1p(col("all_units") / col("all_lines"))
    lifetime_frequency = log1p(
        col("all_lines")
        * MONTHS_PER_QUARTER
        / greatest("months_sold", lit(MONTHS_PER_QUARTER))
    )
    lookback_cols = (
        "previous_units",
        "year_units",
        "quarter_lines",
        "half_year_lines",
        "same_season_lines",
    )
    quadratic_terms = [frequency * frequency, frequency * line_size]
    return [
        *map(log1p, lookback_cols),
        lifetime_frequency,
        frequency,
        line_size,
        *quadratic_terms,
    ]


def demand_forecast(
    shipments: DataFrame, catalogue: DataFrame, cutoff: date
) -> DataFrame:
    """Predict each product's units for the three months from ``cutoff``, which is the first of a month.

    Most products are ordered too rarely for a model of their own, so one regression is learned across all of
    them and all past quarters. It corrects the last quarter's log units, which so stand where there is nothing to
    learn from. Lines dated from the cutoff on appear in ``actual_units``, for comparison, and nowhere else.
    """
    if cutoff.day != 1:
        raise ValueError(f"a forecast starts on the first of a month, not on {cutoff}")
    histories = materialize(
        _build_order_histories(
            _aggregate_quarterly_orders(shipments, catalogue, cutoff)
        )
    )
    examples = histories.filter(col("origin") > 0)
    log_previous = log1p("previous_units")
    log_units = log_previous + fit_ridge(
        examples, _build_features(), log1p("actual_units") - log_previous, RIDGE_PENALTY
    )
    # Cap the prediction because the quadratic terms extrapolate poorly for products far above the training range.
    upper_bound = log1p(col("all_units") * MONTHS_PER_QUARTER)
    predicted = expm1(least(greatest(log_units, lit(0.0)), upper_bound))
    return histories.filter(col("origin") == 0).select(
        "productgtin",
        "previous_units",
        "actual_units",
        predicted.alias("predicted_units"),
    )
