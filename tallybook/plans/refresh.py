"""Refresh jobs that publish eighteen stock, supply and demand tables from the eight inputs.

Each job validates its inputs before writing. Upstream tables are published first and read back, so the
movements are scanned once regardless of the number of reports. Every job returns control totals computed
from the tables it wrote. Site-specific log columns are passed through to the stock and supply positions.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StructType

from tallybook.functions.columns import quote_identifier
from tallybook.functions.quantities import grams, total
from tallybook.operators import demand, orders, position, supplies, tiers
from tallybook.operators.ledger import STOCK, SUPPLY, Ledger, move_totals
from tallybook.schemas import INPUT_SCHEMAS, PUBLISHED_SCHEMAS
from tallybook.session import run_concurrently, materialized
from tallybook.sources.folders import Folder
from tallybook.sources.inputs import Sources
from tallybook.sources.published import PublishedTable, get_published_table

JOB_INPUTS = {
    "stock": ("stock_log", "stock_moves", "product_map"),
    "supply": ("supply_log", "supply_moves"),
    "demand": ("shipments", "customer_skus", "forecast", "product_map"),
}
JOBS = tuple(JOB_INPUTS)

TIER_REPORTS = tuple(
    f"{tier}_{kind}" for tier in tiers.TIERS for kind in ("details", "summary")
)
JOB_TABLES = {
    "stock": (
        "stock_move_totals",
        "stock_position",
        "stock_report",
        "stock_errors",
        *TIER_REPORTS,
    ),
    "supply": (
        "supply_move_totals",
        "supply_position",
        "supply_report",
        "supply_summary",
    ),
    "demand": ("open_orders", "order_summary", "order_details", "demand_vs_stock"),
}

# A table's unit and net totals each sum the first listed column that is present in its schema.
_UNIT_COLUMNS = (
    "unit_change",
    "unit_rt",
    "quantity_unit",
    "po_qty_unit",
    "number_of_unit",
)
_NET_COLUMNS = (
    "net_weight_sum",
    "net_weight_rt",
    "net_weight",
    "quantity_gram_or_unit",
)
_STOCK_COLUMNS = tuple(f"inventory_{tier}_unit" for tier in tiers.TIERS)

FINISHED_RUNS = "_finished_runs"


def _with_site_columns(
    df: DataFrame, schema: StructType
) -> tuple[DataFrame, StructType]:
    """Flatten a position's ``site`` struct between its log and live columns, skipping names already in ``schema``."""
    if "site" not in df.columns:
        return df, schema
    site_fields = [
        field
        for field in df.schema["site"].dataType
        if field.name.lower() not in schema.names
    ]
    insert_index = schema.names.index("unit_rt")
    flattened_df = df.select(
        *schema.names,
        *[col("site")[field.name].alias(field.name) for field in site_fields],
    )
    return flattened_df, StructType(
        [*schema.fields[:insert_index], *site_fields, *schema.fields[insert_index:]]
    )


class _Publisher:
    """Publishes the tables of one run at one location, skipping those that the run has already written."""

    def __init__(self, spark: SparkSession, location: str, run: str | None = None):
        self.spark = spark
        self.location = location
        self.run = run or uuid.uuid4().hex[:8]

    def is_due(self, name: str) -> bool:
        return (
            get_published_table(self.spark, self.location, name).last_tag() != self.run
        )

    def one(self, name: str, builder: Callable[[], DataFrame]) -> DataFrame:
        table = get_published_table(self.spark, self.location, name)
        if self.is_due(name):
            df, schema = _with_site_columns(builder(), table.schema)
            PublishedTable(self.spark, table.path, schema).replace(df, self.run)
        return table.read()

    def many(self, builders: dict[str, Callable[[], DataFrame]]) -> list[DataFrame]:
        return run_concurrently(
            self.spark,
            [partial(self.one, name, builder) for name, builder in builders.items()],
        )


def _publish_summaries(
    publisher: _Publisher, report: DataFrame, product_map: DataFrame
) -> None:
    """Publish the three tier summaries in a single pass over the report."""
    if any(publisher.is_due(f"{tier}_summary") for tier in tiers.TIERS):
        with materialized(tiers.compute_tier_totals(report, product_map)) as totals:
            publisher.many(
                {
                    f"{tier}_summary": partial(tiers.summary_of, totals, tier)
                    for tier in tiers.TIERS
                }
            )


def _publish_totals(
    sources: Sources, publisher: _Publisher, log: DataFrame, ledger: Ledger
) -> DataFrame:
    """Publish a ledger's movement totals and return them with a shuffle hash hint to avoid sorting wide log rows."""
    builder = partial(move_totals, sources[ledger.moves], log, ledger, in_bulk=True)
    return publisher.one(f"{ledger.name}_move_totals", builder).hint("shuffle_hash")


def _publish_stock(
    sources: Sources,
    publisher: _Publisher,
    report_date: date,
    summaries_only: bool = False,
) -> None:
    log = sources.with_site_columns("stock_log")
    product_map = sources["product_map"]
    totals = _publish_totals(sources, publisher, log, STOCK)
    stock_position = publisher.one(
        "stock_position", lambda: position.live_stock(log, totals, report_date)
    )
    report = position.stock_report(stock_position)
    detail_builders = {
        "stock_report": lambda: report,
        "stock_errors": partial(position.stock_errors, stock_position),
    }
    for tier in tiers.TIERS:
        detail_builders[f"{tier}_details"] = partial(
            tiers.tier_details, report, product_map, tier, report_date
        )
    summary_task = partial(_publish_summaries, publisher, report, product_map)
    run_concurrently(
        sources.spark,
        [
            summary_task,
            partial(publisher.many, {} if summaries_only else detail_builders),
        ],
    )


def _publish_supply(sources: Sources, publisher: _Publisher) -> None:
    log = sources.with_site_columns("supply_log")
    totals = _publish_totals(sources, publisher, log, SUPPLY)
    supply_position = publisher.one(
        "supply_position", lambda: position.compute_live_supplies(log, totals)
    )
    publisher.many(
        {
            "supply_report": partial(position.supply_report, supply_position),
            "supply_summary": partial(supplies.supply_summary, supply_position),
        }
    )


def _publish_orders(sources: Sources, publisher: _Publisher) -> DataFrame:
    """Publish the three order tables, which do not depend on stock, and return the order summary."""
    order_lines = publisher.one(
        "open_orders", partial(orders.open_orders, sources["shipments"])
    )
    order_summary, _ = publisher.many(
        {
            "order_summary": partial(
                orders.order_summary, order_lines, sources["customer_skus"]
            ),
            "order_details": partial(orders.order_details, order_lines),
        }
    )
    return order_summary


def _read_published_stock(spark: SparkSession, location: str) -> DataFrame:
    summaries = {
        tier: get_published_table(spark, location, f"{tier}_summary").read()
        for tier in tiers.TIERS
    }
    return reduce(
        DataFrame.union,
        [tiers.totals_from_summary(df, tier) for tier, df in summaries.items()],
    )


def _publish_plan(
    sources: Sources,
    publisher: _Publisher,
    order_summary: DataFrame,
    stock_totals: DataFrame,
) -> None:
    builder = partial(
        demand.demand_vs_stock,
        order_summary,
        sources["forecast"],
        sources["product_map"],
        stock_totals,
    )
    publisher.one("demand_vs_stock", builder)


def compute_control_totals(
    spark: SparkSession, locations: Mapping[str, str]
) -> DataFrame:
    """Return the row count and quantity totals of every table that each job published at its location."""
    dfs = []
    for job, location in locations.items():
        for name in JOB_TABLES[job]:
            has_column = PUBLISHED_SCHEMAS[name].names.__contains__
            metric_exprs = {
                "row_count": "1",
                "unit_total": next(filter(has_column, _UNIT_COLUMNS)),
                "net_total": next(filter(has_column, _NET_COLUMNS), "0"),
                "stock_unit_total": " + ".join(
                    [
                        "0",
                        *(
                            f"nvl({column}, 0)"
                            for column in filter(has_column, _STOCK_COLUMNS)
                        ),
                    ]
                ),
            }
            label_exprs = (f"'{job}' AS job", f"'{name}' AS table_name")
            cast_exprs = [
                f"CAST({expr} AS decimal(18,2)) AS {metric}"
                for metric, expr in metric_exprs.items()
            ]
            dfs.append(
                get_published_table(spark, location, name)
                .read()
                .selectExpr(*label_exprs, *cast_exprs)
            )

    # Add a placeholder row with null metrics for each table so that empty tables still appear in the result.
    values_sql = ", ".join(
        f"('{job}', '{name}')" for job in locations for name in JOB_TABLES[job]
    )
    placeholder_df = spark.sql(f"VALUES {values_sql} AS tables (job, table_name)")
    return (
        reduce(DataFrame.union, dfs)
        .unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("job", "table_name")
        .agg(
            count("row_count").alias("row_count"),
            *[
                grams(total(name)).alias(name)
                for name in ("unit_total", "net_total", "stock_unit_total")
            ],
        )
    )


def refresh_stock(sources: Sources, output: str, report_date: date) -> DataFrame:
    """Overwrite the ten stock tables at ``output``."""
    sources.check(JOB_INPUTS["stock"])
    _publish_stock(sources, _Publisher(sources.spark, output), report_date)
    return compute_control_totals(sources.spark, {"stock": output}).drop(
        "job", "stock_unit_total"
    )


def refresh_tier_summaries(sources: Sources, output: str, report_date: date) -> None:
    """Overwrite only the three tier summaries, which the demand job reads, and their upstream stock tables."""
    sources.check(JOB_INPUTS["stock"])
    _publish_stock(
        sources, _Publisher(sources.spark, output), report_date, summaries_only=True
    )


def refresh_supply(sources: Sources, output: str) -> DataFrame:
    """Overwrite the four supply tables at ``output``."""
    sources.check(JOB_INPUTS["supply"])
    _publish_supply(sources, _Publisher(sources.spark, output))
    return compute_control_totals(sources.spark, {"supply": output}).drop(
        "job", "stock_unit_total"
    )


def refresh_demand(sources: Sources, stock_location: str, output: str) -> DataFrame:
    """Overwrite the four demand tables at ``output``, using the tier summaries published at ``stock_location``."""
    sources.check(JOB_INPUTS["demand"])
    stock_totals = _read_published_stock(sources.spark, stock_location)
    publisher = _Publisher(sources.spark, output)
    _publish_plan(sources, publisher, _publish_orders(sources, publisher), stock_totals)
    return compute_control_totals(sources.spark, {"demand": output}).drop(
        "job", "net_total"
    )


def refresh_all(
    sources: Sources,
    output: str,
    report_date: date | None = None,
    stock_only: bool = False,
) -> DataFrame:
    """Overwrite all eighteen tables in the ``stock``, ``supply`` and ``demand`` subdirectories of ``output``.

    A run that is interrupted, or stopped early by ``stock_only``, can be resumed: rerunning with the same
    report date and unchanged inputs writes only the missing tables. If either has changed, or the previous
    run finished, all tables are rebuilt, so a finished run never mixes different versions of the inputs.
    """
    spark = sources.spark
    report_date = report_date or date.today()
    sources.check(INPUT_SCHEMAS)
    finished_runs = Folder(spark, f"{output}/{FINISHED_RUNS}")
    run = f"run{finished_runs.size() + 1}-{report_date}-{sources.fingerprint(INPUT_SCHEMAS)}"
    stock_publisher, supply_publisher, demand_publisher = (
        _Publisher(spark, f"{output}/{job}", run) for job in JOBS
    )

    if stock_only:
        _publish_stock(sources, stock_publisher, report_date)
    else:
        independent_tasks = [
            partial(_publish_stock, sources, stock_publisher, report_date),
            partial(_publish_supply, sources, supply_publisher),
            partial(_publish_orders, sources, demand_publisher),
        ]
        *_, order_summary = run_concurrently(spark, independent_tasks)
        _publish_plan(
            sources,
            demand_publisher,
            order_summary,
            _read_published_stock(spark, stock_publisher.location),
        )
        finished_runs.mark(run)
    locations = {job: f"{output}/{job}" for job in (["stock"] if stock_only else JOBS)}
    return compute_control_totals(spark, locations).drop(
        "net_total", "stock_unit_total"
    )


def create_views(spark: SparkSession, output: str, database: str | None = None) -> None:
    """Register a SQL view of the same name for each table published under ``output``.

    The views are temporary by default. If ``database`` is given, they persist in the catalog for other tools to read.
    """
    for job, table_names in JOB_TABLES.items():
        for name in table_names:
            table = get_published_table(spark, f"{output}/{job}", name)
            view_clause = (
                f"VIEW {quote_identifier(database)}.{name}"
                if database
                else f"TEMPORARY VIEW {name}"
            )
            if table.exists():
                quoted_uri = quote_identifier(Folder(spark, table.path).uri())
                spark.sql(
                    f"CREATE OR REPLACE {view_clause} AS SELECT * FROM parquet.{quoted_uri}"
                )
