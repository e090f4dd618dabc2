"""Generate small, random, synthetic inputs that are far dirtier than production data.

Values have low cardinality, so ties, exact zeros and duplicate keys are common. Each key column is skewed,
with one hot key holding a third of the rows. Any cell may be null, and any row may be duplicated.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import datetime, timedelta

from tallybook.schemas import INPUT_SCHEMAS, SHEET_NAMES

EDGE_TIMES = [
    "2024-11-29 23:59:59",
    "2024-11-30 00:00:00",
    "2024-12-31 23:59:59.999999",
    "2025-01-01 00:00:00",
    "2025-01-28 23:59:59",
    "2025-01-29 00:00:00",
    "2025-02-28 23:59:59",
    "2025-03-01 00:00:00",
    "2026-02-01 09:00:00",
]
PACK_DATES = ["2024-1-5", "2024/12/31", "2025/1/1", "2025-03-01", "2025/3/2"]
BAD_PACK_DATES = ["2024-02-30", "2024/1-5", "NA", "", "24/1/5"]
SHIP_DATES = [
    "2024-10-05",
    "2025-02-28",
    "2025-03-01",
    "2025-03-02",
    "2025-03-03",
    "2025-13-45",
    "2025-3-1",
    "TBD",
    "",
]
LABELS = [
    "Vault A",
    "vault a",
    "Vault A ",
    "Séchée",
    "SÉCHÉE",
    'box 12"',
    "a,b",
    "two\nlines",
    "NA",
    " ",
    "",
]
NAMES = [
    "Tea",
    "tea",
    "Tea ",
    "Tea1",
    "Thé vert",
    "The vert",
    "Mint leaves 30g",
    "Mint laeves 30g",
    "",
]
# Deliberately corrupted cells and records.
BAD_CELLS = [
    "#REF!",
    "12g",
    "1,250.5",
    " 7.25 ",
    "1e3",
    "+3",
    ".5",
    "999999999.95",
    "2025/2/3 7:05",
    "2025-02-30",
    " ",
]
BAD_RECORDS = [
    None,
    "",
    " , ,",
    "too,few",
    'cut,"off',
    'stray"quote,,,,',
    '"x"y,,,,',
    "bare\nbreak,,,,",
]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Return all ten input tables as lists of rows, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_key(prefix: str, cardinality: int) -> str:
        number = 0 if rng.random() < 1 / 3 else rng.randrange(cardinality)
        return choice([prefix, prefix, prefix.upper()]) + str(number)

    def random_sku() -> int:
        return int(random_key("", 14)) + 5

    def random_timestamp(start_day: int, end_day: int) -> str:
        timestamp = datetime(2024, 10, 1) + timedelta(
            hours=12 * rng.randrange(2 * start_day, 2 * end_day)
        )
        return choice(EDGE_TIMES) if rng.random() < 0.15 else str(timestamp)

    def make_opening_balance() -> dict:
        units = choice([0, 0, 1, 2, 6, 30, 70])
        return {
            "time": random_timestamp(0, 100),
            "number_of_unit": units,
            "gross_weight": units * 4,
            "status": choice(
                ["Active"] * 6
                + ["ACTIVE", "OutsideLP", "outsidelp", "Closed", "closed "]
            ),
            "calculation_method": choice(
                ["net"] * 4 + ["Net", "gross", "GROSS", "each"]
            ),
            "pack_on_date": choice(PACK_DATES + BAD_PACK_DATES),
            "lot_number": choice([random_key("l", 90), random_key("l", 90), "NA", ""]),
            **{
                name: choice(LABELS)
                for name in ("stage", "location", "product_description", "unit")
            },
        }

    def make_stock_count() -> dict:
        row = make_opening_balance()
        return row | {
            "inventory_id": random_key("b-", 120),
            "quantity_gram": row["number_of_unit"] * choice([3.5, 3.5, 3.25]),
            "tare_weight": row["number_of_unit"] * 0.5,
            "internal_cansku": random_sku(),
            "note": choice(
                [
                    f"From {random_key('b-', 130)}",
                    f"from b-{rng.randrange(120)}; sifted",
                    choice(LABELS),
                ]
            ),
            "bag_number": choice("123"),
            "tote_number": choice([f"l{rng.randrange(200)}", "na", ""]),
        }

    def make_supply_count() -> dict:
        row = make_opening_balance()
        return row | {
            "nc_inventory_id": random_key("nc-", 60),
            "quantity_gram_or_unit": row["number_of_unit"] * 3.5,
            "ncsku": random_key("box", 8),
            "category": choice(LABELS),
            "net_qty_per_unit": choice([0.01, 0.02, -3.5, 950]),
            "note": choice(LABELS),
        }

    def make_movement() -> dict:
        units = choice([-6, -2, -1, -1, 0, 1, 2, 6])
        return {
            "time": random_timestamp(20, 160),
            "quantity_change_unit": units,
            "quantity_change_net_weight": units * 3.5,
            "quantity_change_gross_weight": units * choice([4, 4, 3.5]),
        }

    def make_order_line() -> dict:
        cases = choice([-1, 0, 0.5, 1, 2, 5])
        case_size = choice([6, 12])
        return {
            "po_number": random_key("po-", 70),
            "status": choice(
                ["not started"] * 4
                + ["Not Started", "not started ", "Shipped", "cancelled"]
            ),
            "po_shipdate": choice(SHIP_DATES),
            "customersku": random_key("c", 24),
            "product_name": choice(NAMES),
            "quantity_unit": cases * case_size + choice([0, 0, 0, 1]),
            "unitpercase": case_size,
            "cases": cases,
            **{
                name: choice(LABELS[:5])
                for name in (
                    "sales_stream",
                    "distributor_stream",
                    "excisedfor",
                    "shipto",
                )
            },
        }

    def make_catalogue_entry() -> dict:
        barcodes = {
            "productgtin": random_key("0g", 12),
            "casegtin": choice(["1", "11", "x2", "X2", ""]),
        }
        return {
            "customersku": random_key("c", 20),
            **barcodes,
            "case_size": choice([6, 12, 24]),
        }

    def make_forecast_threshold() -> dict:
        return {
            "product_gtin": random_key("0g", 14),
            "product_name": choice(NAMES[3:]),
            "qty": choice([-5, 40, 900]),
        }

    def make_product_mapping() -> dict:
        return {
            "gtin": random_key("0g", 12),
            "cansku_labelled": random_sku(),
            "cansku_packaged": random_sku() + 9,
            "cansku_bulk": random_sku() - 4,
        }

    table_specs = {
        "stock_log": (220, make_stock_count),
        "stock_moves": (
            500,
            lambda: make_movement() | {"inventory_id": random_key("b-", 130)},
        ),
        "supply_log": (100, make_supply_count),
        "supply_moves": (
            400,
            lambda: make_movement()
            | {"ncinventory_id": random_key("nc-", 66), "stage_change": choice(LABELS)},
        ),
        "shipments": (300, make_order_line),
        "customer_skus": (36, make_catalogue_entry),
        "forecast": (20, make_forecast_threshold),
        "product_map": (22, make_product_mapping),
    }

    def make_row(table_name: str) -> dict:
        return {
            column: None if rng.random() < 0.06 else value
            for column, value in table_specs[table_name][1]().items()
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    def make_csv_record(sheet: str) -> str | None:
        if sheet not in SHEET_NAMES or rng.random() < 0.15:
            return choice(BAD_RECORDS)
        row = make_row(sheet)
        cells = [
            choice(BAD_CELLS) if rng.random() < 0.05 else row[name]
            for name in INPUT_SCHEMAS[sheet].names
        ]
        buffer = io.StringIO()
        csv.writer(buffer, quoting=choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])).writerow(
            cells
        )
        return buffer.getvalue().removesuffix("\r\n")

    tables = {
        name: add_duplicates([make_row(name) for _ in range(row_count)])
        for name, (row_count, _) in table_specs.items()
    }
    tables["sheet_rows"] = add_duplicates(
        [
            {
                "export_id": export_id,
                "row_no": row_no,
                "sheet": sheet,
                "csv_text": make_csv_record(sheet),
            }
            for export_id, sheet in enumerate(
                [*SHEET_NAMES, "Stock_Log", "to do: 50%+", *SHEET_NAMES]
            )
            for row_no in range(1, 40)
        ]
    )
    reasons = ["sale", "sale", "Sale", "sale ", "processing", "", None]
    tables["move_reasons"] = [
        {
            "entry_id": entry_id,
            "inventory_id": movement["inventory_id"],
            "time": movement["time"],
            "reason": choice(reasons),
        }
        for entry_id, movement in enumerate(rng.choices(tables["stock_moves"], k=700))
    ]
    return tables
