"""Default dates for the built-in reports."""

from datetime import date

REPORT_DATE = date(2025, 3, 1)
YEAR_END = date(2024, 12, 31)
YEAR_START = date(2025, 1, 1)
# Predictions start one forecast horizon before the report date so that they can be compared with actuals.
FORECAST_START = date(2024, 12, 1)
DEPLETION_START = date(2025, 1, 29)
