"""Input tables and the derived views shared by most reports."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tallybook.operators import demand, ledger, orders, position, tiers
from tallybook.sources.inputs import Locations, Sources


class InventoryReports(Sources):
    """A manufacturer's inventory views for a report date, which defaults to today.

    Each view is a DataFrame. Building one opens its inputs and samples ledger ids to detect hot keys; all other
    work is deferred until an action runs.

    >>> reports = InventoryReports(spark, "hdfs:///inventory/inputs", date(2025, 3, 1))
    >>> reports.stock_report.where("product_status = 'in-vault'").show()
    """

    def __init__(
        self, spark: SparkSession, location: Locations, report_date: date | None = None
    ):
        super().__init__(spark, location)
        self.report_date = report_date or date.today()

    @property
    def stock_ledger(self) -> list[DataFrame]:
        """The stock log and the stock movements."""
        return self.open("stock_log", "stock_moves")

    @property
    def supply_ledger(self) -> list[DataFrame]:
        """The supply log and the supply movements."""
        return self.open("supply_log", "supply_moves")

    @cached_property
    def _stock_openings(self) -> ledger.OpeningCounts:
        return ledger.OpeningCounts(self["stock_log"])

    def _live(self, log: DataFrame) -> DataFrame:
        return position.live_stock(
            log, self.stock_totals, self.report_date, self._stock_openings.is_even
        )

    @cached_property
    def stock_totals(self) -> DataFrame:
        """Movement totals for each stock item since its opening count."""
        _, moves = self.stock_ledger
        return self._stock_openings.totals(moves)

    @cached_property
    def live_stock(self) -> DataFrame:
        """The stock position, including all stock log columns."""
        log, _ = self.stock_ledger
        return self._live(log)

    @cached_property
    def stock_position(self) -> DataFrame:
        """The current units, weights and status of every open stock item."""
        return position.select_position_columns(self.live_stock)

    @cached_property
    def stock_report(self) -> DataFrame:
        """The stock position with its published column names."""
        return position.stock_report(self.stock_position)

    def tier_position(self, tier: str) -> DataFrame:
        """Return the stock position for one tier's SKUs. The log is filtered before the position is computed."""
        log, _, product_map = self.open("stock_log", "stock_moves", "product_map")
        return position.select_position_columns(
            self._live(tiers.filter_by_tier(log, product_map, tier))
        )

    def tier_details(self, tier: str) -> DataFrame:
        """Return one tier's items with their product barcodes."""
        report = position.stock_report(self.tier_position(tier))
        return tiers.tier_details(report, self["product_map"], tier, self.report_date)

    def tier_summary(self, tier: str) -> DataFrame:
        """Return one tier's stock aggregated by SKU."""
        return tiers.tier_summary(
            position.stock_report(self.tier_position(tier)), self["product_map"], tier
        )

    @cached_property
    def supply_totals(self) -> DataFrame:
        """Movement totals for each supply item since its opening count."""
        log, moves = self.supply_ledger
        return ledger.move_totals(moves, log, ledger.SUPPLY)

    @cached_property
    def supply_position(self) -> DataFrame:
        """The current units, quantity and status of every open supply item."""
        return position.supply_position(*self.supply_ledger)

    @cached_property
    def open_orders(self) -> DataFrame:
        """The order lines that have not been started."""
        return orders.open_orders(self["shipments"])

    @cached_property
    def order_summary(self) -> DataFrame:
        """Open orders aggregated by product name and case barcode."""
        return orders.order_summary(self.open_orders, self["customer_skus"])

    @cached_property
    def consolidated_demand(self) -> DataFrame:
        """Ordered and forecast units per product."""
        return demand.consolidate_demand(
            demand.stack_demand(self.order_summary, self["forecast"])
        )

    @cached_property
    def demand_vs_stock(self) -> DataFrame:
        """Each product's demand compared with its stock in the three tiers."""
        other_tables = ("stock_log", "stock_moves", "shipments", "customer_skus")
        forecast, product_map, *_ = self.open("forecast", "product_map", *other_tables)
        totals = tiers.compute_tier_totals(self.stock_report, product_map)
        return demand.demand_vs_stock(self.order_summary, forecast, product_map, totals)
