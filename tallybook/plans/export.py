"""Export the stock reports as CSV files for spreadsheet users."""

from __future__ import annotations

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, count, length, lit

from tallybook.functions.quantities import grams, total, units
from tallybook.operators import position, tiers
from tallybook.plans.refresh import TIER_REPORTS
from tallybook.schemas import PUBLISHED_SCHEMAS
from tallybook.session import run_concurrently, materialized
from tallybook.sources.inputs import Sources
from tallybook.sources.published import CsvTable

EXPORTED_REPORTS = ("stock_report", *TIER_REPORTS)


def get_export_table(spark: SparkSession, location: str, name: str) -> CsvTable:
    """Return the CSV table for the named report under ``location``."""
    return CsvTable(spark, f"{location}/{name}", PUBLISHED_SCHEMAS[name])


def _read_export_totals(spark: SparkSession, location: str, name: str) -> DataFrame:
    df = get_export_table(spark, location, name).read()
    all_text = concat_ws(
        "", *[column for column, data_type in df.dtypes if data_type == "string"]
    )
    return df.agg(
        lit(name).alias("report_name"),
        count("*").alias("row_count"),
        units(total("quantity_unit")).alias("unit_total"),
        grams(total("net_weight")).alias("net_total"),
        total(length(all_text)).alias("text_length"),
    )


def export_stock_reports(
    sources: Sources, output_path: str, report_date: date
) -> DataFrame:
    """Overwrite the item report and the six tier reports under ``output_path``, one folder per report.

    Reading a report's files in filename order preserves its row order. Returns control totals read back
    from the files, including the total text length to detect characters lost during export.
    """
    spark = sources.spark
    product_map = sources["product_map"]
    current_position = position.stock_position(
        sources["stock_log"], sources["stock_moves"], report_date
    )
    with materialized(position.stock_report(current_position)) as report:
        reports = {"stock_report": report}
        for tier in tiers.TIERS:
            reports[f"{tier}_details"] = tiers.tier_details(
                report, product_map, tier, report_date
            )
            reports[f"{tier}_summary"] = tiers.tier_summary(report, product_map, tier)
        run_concurrently(
            spark,
            [
                partial(
                    get_export_table(spark, output_path, name).replace, reports[name]
                )
                for name in reports
            ],
        )
    return reduce(
        DataFrame.union,
        [_read_export_totals(spark, output_path, name) for name in EXPORTED_REPORTS],
    )
