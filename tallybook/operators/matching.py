"""Suggest products for order lines that have no match in the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, struct, when

from tallybook.functions.text import fold, normalize_column
from tallybook.operators.quality import find_unmapped_lines
from tallybook.scale.joins import lookup
from tallybook.scale.similarity import fuzzy_join
from tallybook.session import materialize


def suggest_order_products(
    orders: DataFrame, catalogue: DataFrame, forecast: DataFrame
) -> DataFrame:
    """Match each product name on open lines with an unknown SKU to the closest product name in the forecast.

    The maximum edit distance is two, and ties go to the lowest barcode. Unmatched names are still returned.
    Most names match exactly, so only the remainder go through the fuzzy join.
    """
    forecast_products = (
        forecast.dropna(subset=["product_name", "product_gtin"])
        .groupBy(fold("product_name").alias("planned_name"))
        .agg(F.min("product_gtin").alias("gtin"))
    )
    product_names = materialize(
        find_unmapped_lines(orders, catalogue)
        .filter(isnotnull("product_name"))
        .groupBy(normalize_column("product_name"))
        .agg(count("*").alias("line_count"))
        .join(
            forecast_products.toDF("product_name", "exact_gtin"), "product_name", "left"
        )
    )
    unmatched_names = product_names.filter(isnull("exact_gtin")).select("product_name")
    best_matches = (
        lookup(
            fuzzy_join(unmatched_names, forecast_products.select("planned_name")),
            forecast_products,
            "planned_name",
        )
        .groupBy("product_name")
        .agg(F.min(struct("distance", "gtin")).alias("nearest"))
    )
    return product_names.join(best_matches, "product_name", "left").select(
        "product_name",
        "line_count",
        coalesce("exact_gtin", "nearest.gtin").alias("suggested_gtin"),
        when(isnotnull("exact_gtin"), 0)
        .otherwise(col("nearest.distance"))
        .alias("distance"),
    )
