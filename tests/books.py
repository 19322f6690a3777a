"""Builders for small test datasets. All shops, entries and malformed values are synthetic."""

import random
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from balancete.sources.tables import SCHEMAS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}

_ids = count(1_000_000)


def append_rows(data_dir: Path, table: str, rows: Iterable[dict]) -> None:
    """Append one Parquet file to a table. Dates may be ISO strings; `entry_id`, `shop_id`, `saved_at` have defaults."""
    column_types = dict(column.split() for column in SCHEMAS[table].split(", "))
    records = []
    for row in rows:
        row = {
            "entry_id": next(_ids),
            "shop_id": 1,
            "saved_at": row.get("data_mov") or "2025-01-01",
            **row,
        }
        for name, value in row.items():
            if column_types.get(name) == "timestamp_ntz" and isinstance(value, str):
                row[name] = datetime.fromisoformat(value)
        records.append(row)
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    )
    path = Path(data_dir) / f"{table}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    # Write to a temporary file and rename it so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), path / "_arriving")
    (path / "_arriving").rename(path / f"{uuid.uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Unspecified tables are written empty."""
    for table in SCHEMAS:
        append_rows(data_dir, table, tables.get(table, ()))
    return str(data_dir)


def purchase(
    entry_date, total, category=None, item=None, quantity=None, **overrides
) -> dict:
    return {
        "data_mov": entry_date,
        "total": total,
        "tipo": category,
        "itens": item,
        "quantidade": quantity,
        **overrides,
    }


def entry(entry_date, amount, label=None, **overrides) -> dict:
    """Build a row for any sheet table except purchases."""
    return {
        "data_mov": entry_date,
        "valor": amount,
        "total": amount,
        "tipo": label,
        "fonte": label,
        **overrides,
    }


def edge_case_tables() -> dict[str, list[dict]]:
    """Return one full and one simple book, small enough to verify by hand. Each row covers a specific case."""
    return {
        "compras": [
            purchase(
                "2023-04-10", None, "Bebidas", "Café", 1
            ),  # the month's only row has a null amount
            purchase("2024-12-02", 20, "Padaria", "Pão", 10),  # ISO week 49
            purchase("2024-12-30", 80, "Bebidas", "Café", 2),  # ISO week 1, in December
            purchase(
                "2025-04-22", 30, "Bebidas", "Leite", 6
            ),  # before the range, but in its first week
            purchase(
                "2025-04-24", 160, "Bebidas", "Café", 4
            ),  # exactly at the range start
            purchase(
                "2025-04-27", 40, "Padaria", "Pão", 6
            ),  # a Sunday; ties with Leite in quantity
            purchase("2025-04-28", 50, "Bebidas", "Café ", 1),  # trailing whitespace
            purchase("2025-04-30", 20, None, "Gelo", 2),  # null category
            purchase(
                "2025-05-02", 1200.5, "Frios", "Queijo", 3
            ),  # its week spans a month boundary
            purchase("2025-05-17", 10, "Padaria", "Pão", 5),  # exactly at the range end
            purchase(
                "2025-05-17 15:00", 15, "Padaria", "Pão", 5
            ),  # on the last day, but after the end timestamp
            purchase(None, 5, "Mercearia", "Sal ↪", 1),  # null date
        ],
        "custos": [
            entry(
                "2025-04-21", "500.00", "Aluguel"
            ),  # before the range, but in its first week
            entry("2025-04-25", "100.00", "Luz"),
            entry("2025-05-06", "74.50", "Gás"),  # a week without purchases
            entry("2025-07-01", "500.00", "Aluguel"),  # a month without purchases
            entry("2026-01-05", "90.00", "Luz"),  # a year without purchases
        ],
        "recebimentos": [
            entry("2025-04-26", 600, "Pix"),
            entry("2025-04-29", 300, "Cartão"),  # makes April's balance zero
            entry("2025-05-18", 1000, "Pix"),  # after the range, but in its last week
            entry("2025-07-10", 650, "Pix"),
        ],
        "vendas": [
            entry("2025-04-26", "1500.00"),
            entry("2025-05-03", "1500.00"),  # ties with April
            entry("2025-05-04", "pendente"),
            entry("2025-06-01", "700.00"),  # a month with only sales
        ],
        "gastos": [
            entry("2025-04-26", 100, shop_id=2),
            entry("2025-04-27", 40, shop_id=2),
        ],
        "vendas_simples": [
            entry("2025-04-27", 90, shop_id=2),
            entry("2025-05-04", 30, shop_id=2),
        ],
    }


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate random tables from a small pool of edge cases, producing many ties, zero sums, nulls and duplicates."""
    choice = random.Random(seed).choice
    shop_ids = [1] * 10 + list(range(2, 22))
    boundary_dates = [
        *(
            "2020-12-31",
            "2021-01-01",
            "2021-01-03",
            "2024-02-29",
            "2024-12-29",
            "2024-12-30",
            "2025-01-01",
        ),
        *(
            "2025-04-21",
            "2025-04-23 23:59:59",
            "2025-04-24",
            "2025-04-27",
            "2025-05-17",
            "2025-05-17 00:00:01",
        ),
        *("2025-05-18", "2025-07-01", "2024-09-08 00:30", "2025-09-07 00:00"),
    ]
    dates = [
        None,
        *map(datetime.fromisoformat, boundary_dates),
        *(datetime(2024, month, 5) for month in range(1, 13)),
    ]
    delays = [
        timedelta(hours=hours) for hours in (0, 0, 0.0001, 5, 168, 168.001, 744, 4000)
    ]
    numeric_amounts = [
        10.0,
        10.0,
        -10.0,
        0.0,
        None,
        0.125,
        -0.004,
        2.675,
        1234.5,
        50.0,
        float("nan"),
        float("inf"),
        1e17,
    ]
    string_amounts = [
        "10",
        " +10.00 ",
        "-1e1",
        "0",
        None,
        "",
        "\t",
        "1,50",
        "NaN",
        ".5",
        "5.",
        "0.005",
        "7\n",
        "1E+16",
    ]
    categories = [
        None,
        "",
        " ",
        "Luz",
        "luz ",
        "Gás",
        "Ga\N{COMBINING ACUTE ACCENT}s",
        "*",
        "☕",
        "\uff21",
    ]
    items = [
        None,
        "",
        "\N{NO-BREAK SPACE}",
        "Café",
        "Café\t",
        "CAFE",
        "Pão  doce",
        "Pão\ndoce",
        "🧾",
        "\uff21",
    ]
    cities = [None, " ", "São  Luís", "sao luis", "*"]

    def make_entry(**fields) -> dict:
        entry_date = choice(dates)
        return {
            "shop_id": choice(shop_ids),
            "data_mov": entry_date,
            "saved_at": (entry_date or dates[1]) + choice(delays),
            **fields,
        }

    def make_purchase() -> dict:
        quantity = choice([1.0, 1.0, 2.0, 0.0005, 0.0, -1.25, None])
        return make_entry(
            total=choice(numeric_amounts),
            tipo=choice(categories),
            itens=choice(items),
            quantidade=quantity,
        )

    purchases = [make_purchase() for _ in range(900)]
    purchases += [
        {**row, "saved_at": row["saved_at"] + choice(delays)}
        for row in purchases[:60] * 3
    ]
    edits = [
        {
            **make_purchase(),
            "edit_id": edit_id,
            "entry_id": choice(range(1000, 1120)),
            "edit_kind": choice(["insert", "update", "update", "delete", "Delete"]),
            "edited_at": choice(dates[-3:]),
            "received_at": choice(dates[1:]),
        }
        for edit_id in range(300)
    ]
    return {
        "compras": [
            {**row, "entry_id": entry_id} for entry_id, row in enumerate(purchases)
        ],
        "custos": [
            make_entry(valor=choice(string_amounts), tipo=choice(categories))
            for _ in range(700)
        ],
        "recebimentos": [
            make_entry(valor=choice(numeric_amounts), fonte=choice(categories))
            for _ in range(500)
        ],
        "vendas": [make_entry(total=choice(string_amounts)) for _ in range(40)],
        "gastos": [make_entry(valor=choice(numeric_amounts)) for _ in range(80)],
        "vendas_simples": [
            make_entry(valor=choice(numeric_amounts)) for _ in range(80)
        ],
        "compra_edits": edits + edits[:40],
        "sheet_rows": _generate_dirty_exports(choice, string_amounts, items),
        "shops": [
            {
                "shop_id": shop_id,
                "city": choice(cities),
                "parent_id": choice([None, *shop_ids]),
            }
            for shop_id in range(1, 20)
        ],
        "report_requests": [
            {
                "request_id": request_id,
                "shop_id": choice([99, *shop_ids]),
                "report": choice(["range", "range", "dashboard", "Range"]),
                "ano": choice([None, 2020, 2022, 2025]),
                "range_start": choice(dates),
                "range_end": choice(dates),
                "requested_at": dates[1],
            }
            for request_id in range(400)
        ],
        "report_runs": [
            {
                "run_id": 1,
                "shop_id": choice([99, *shop_ids]),
                "report": choice(["monthly", "monthly", "annual", "weekly"]),
                "ano": choice([None, 2024, 2024, 2025]),
                "mes": choice([None, 0, 2, 4, 5, 12, 13]),
                "outcome": choice(["ok", "ok", "error", "OK"]),
                "logged_at": choice(dates[1:]) + choice(delays),
            }
            for _ in range(400)
        ],
    }


def _generate_dirty_exports(choice, amounts: list, labels: list) -> list[dict]:
    dates = [
        *(
            "2025-03-04",
            " 2025-03-04T10:20:30\t",
            "2024-09-08 00:30:00",
            "3/4/2025",
            "13/04/2025",
            "04/13/2025",
        ),
        *(
            "4/4/2025",
            "2025-02-30",
            "2025-3-4",
            "2025-03-04 24:00:00",
            "2025-03-04 10:20",
            "3/4/25",
            "",
            None,
        ),
    ]
    layouts = [
        (
            "compras da semana",
            ["TOTAL", " Data\t", "Itens", None, "tipo", "QUANTIDADE"],
        ),
        ("compras da semana", ["Data", "Itens", "tipo", "TOTAL"]),
        ("CUSTOS ", ["data", "DATA", "TIPO", "VALOR", "obs", " obs"]),
        ("CUSTOS", ["DATA", "TIPO", "VALOR"]),
        ("Recebimentos", ["Data", "Fonte", "VALOR", "VALOR "]),
        ("VENDAS ", ["", "Data", "TOTAL", " "]),
        ("Gastos", ["data", "valor"]),
        ("Vendas", []),
    ]
    rows = []
    for sheet_id, (name, headers) in enumerate(layouts * 3):
        sheet = {
            "sheet_id": sheet_id,
            "sheet_name": name,
            "day_first": choice([True, False, None]),
        }
        if sheet_id != 6:
            rows.append({**sheet, "row_no": 1, "cells": headers})
        for row_no in range(2, 40):
            cells = [
                choice(dates if "data" in str(header).lower() else amounts + labels)
                for header in headers
            ]
            rows.append(
                {
                    **sheet,
                    "row_no": row_no,
                    "cells": [*cells, "extra"][: choice([0, 2, 9, 9, 9])],
                }
            )
    return rows + rows[:50]
