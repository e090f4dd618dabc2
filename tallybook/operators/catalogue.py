"""Data quality checks on master data: the barcodes, customer SKUs and labels used as join and grouping keys."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    trim,
    when,
)

from tallybook.functions.quantities import null_to_zero, units
from tallybook.functions.text import fold, normalize_column
from tallybook.scale.joins import lookup
from tallybook.session import materialize

# Valid GTIN lengths, in digits.
GTIN_LENGTHS = (8, 12, 13, 14)

# Manually entered columns that reports filter or group by.
LABEL_COLUMNS = {
    "stock_log": ("status", "calculation_method", "stage", "location", "unit"),
    "supply_log": ("status", "calculation_method", "ncsku", "category", "location"),
    "shipments": (
        "status",
        "distributor_stream",
        "product_name",
        "excisedfor",
        "shipto",
    ),
}


def _is_valid_gtin(barcode: Column) -> Column:
    """Validate the format and GS1 checksum: digits weighted 1, 3, 1, ... from the right sum to a multiple of ten."""
    weighted_digits = transform(
        split(reverse(barcode), ""),
        lambda digit, i: digit.cast("int") * (1 + i % 2 * 2),
    )
    is_well_formed = barcode.rlike(r"\A[0-9]+\z") & length(barcode).isin(*GTIN_LENGTHS)
    return when(
        is_well_formed,
        aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0,
    ).otherwise(False)


def find_barcode_problems(
    catalogue: DataFrame, forecast: DataFrame, product_map: DataFrame
) -> DataFrame:
    """Return barcodes that are malformed or that leave a product without stock in the demand plan.

    Spreadsheets parse barcodes as numbers, dropping leading zeros or writing ``1.2E+13``. If the product map
    has the same number with different zero padding, ``suggested_barcode`` holds the product map's value.
    """
    barcode_sources = [
        ("customer_skus", "productgtin", catalogue),
        ("customer_skus", "casegtin", catalogue),
        ("forecast", "product_gtin", forecast),
        ("product_map", "gtin", product_map),
    ]
    barcode_dfs = [
        df.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS barcode",
        )
        for table, column, df in barcode_sources
    ]
    barcode = col("barcode")
    unpadded_barcode = regexp_replace(fold(barcode), r"\A0+", "").alias("number")
    barcode_counts = (
        reduce(DataFrame.union, barcode_dfs)
        .groupBy(*barcode_dfs[0].columns)
        .agg(count("*").alias("row_count"))
    )
    mapped_barcodes = product_map.select(col("gtin").alias("barcode"))
    exact_lookup = mapped_barcodes.select(
        fold(barcode).alias("spelling"), lit(True).alias("is_mapped")
    ).distinct()
    unpadded_lookup = mapped_barcodes.groupBy(unpadded_barcode).agg(
        F.min(barcode).alias("mapped_as")
    )

    suggested_barcode = when(fold("mapped_as") != fold(barcode), col("mapped_as"))
    problem = (
        when(barcode.isNull() | (trim(barcode) == ""), "missing")
        .when(barcode.rlike(r"\A[0-9.]+[eE][+]?[0-9]+\z"), "scientific_notation")
        .when(suggested_barcode.isNotNull(), "leading_zeros")
        .when(~_is_valid_gtin(barcode), "not_a_gtin")
        .when(
            isnull("is_mapped") & (col("column_name") != "casegtin"),
            "not_in_product_map",
        )
    )
    joined = lookup(
        barcode_counts.select("*", unpadded_barcode, fold(barcode).alias("spelling")),
        exact_lookup,
        "spelling",
    )
    return (
        lookup(joined, unpadded_lookup, "number")
        .select(
            *barcode_counts.columns,
            problem.alias("problem"),
            suggested_barcode.alias("suggested_barcode"),
        )
        .filter(isnotnull("problem"))
    )


def find_catalogue_conflicts(orders: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return customer SKUs duplicated in the catalogue, with the open units the order summary overcounts."""
    duplicate_skus = (
        catalogue.filter(isnotnull("customersku"))
        .groupBy(normalize_column("customersku"))
        .agg(
            count("*").alias("catalogue_rows"),
            count_distinct(fold("productgtin")).alias("product_count"),
        )
        .filter(col("catalogue_rows") > 1)
    )
    order_totals = orders.groupBy(normalize_column("customersku")).agg(
        F.sum("quantity_unit").alias("ordered")
    )
    open_units = units(null_to_zero("ordered"))
    return duplicate_skus.join(order_totals, "customersku", "left").select(
        *duplicate_skus.columns,
        open_units.alias("open_units"),
        units(open_units * (col("catalogue_rows") - 1)).alias("overcounted_units"),
    )


def find_label_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return labels that differ only in case or spaces from a more common spelling in the same column.

    Reports ignore case but not spaces. ``splits_reports`` flags the variants they treat as a distinct value:
    for example, an item with the status ``Active`` and a trailing space is reported as an error.
    """
    unpivoted_dfs = [
        df.unpivot([], list(LABEL_COLUMNS[name]), "column_name", "label").withColumn(
            "table_name", lit(name)
        )
        for name, df in tables.items()
    ]
    group_cols = ("table_name", "column_name", "plain")
    label_counts = (
        reduce(DataFrame.union, unpivoted_dfs)
        .filter(isnotnull("label"))
        .groupBy("table_name", "column_name", "label")
        .agg(count("*").alias("row_count"))
    )
    normalized = materialize(
        label_counts.withColumn("plain", regexp_replace(trim(fold("label")), " +", " "))
    )
    most_common = F.min(struct(-col("row_count"), "label"))["label"]
    return (
        lookup(
            normalized,
            normalized.groupBy(*group_cols).agg(most_common.alias("usual_label")),
            *group_cols,
            how="inner",
        )
        .filter("label != usual_label")
        .select(
            *label_counts.columns,
            "usual_label",
            (fold("label") != fold("usual_label")).alias("splits_reports"),
        )
    )
