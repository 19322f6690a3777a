"""Test the Excel workbook jobs against a reference reader, using sample and edge-case uploads."""

import random
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from balancete.analysis.history import workbook_version_diff
from balancete.jobs import workbooks as jobs
from balancete.sources import xlsx
from balancete.sources.sheets import (
    ALL_SHEETS,
    CASH_SHEETS,
    COSTS,
    FULL_BOOK,
    PROFIT_SHEETS,
    PURCHASES,
    SIMPLE_BOOK,
)
from balancete.sources.tables import SourceError, read_table
from balancete.sources.workbooks import ERROR_KINDS
from balancete.streaming.corrections import stream_workbook_uploads
from tests.books import append_rows, write_tables
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.excel import ReferenceWorkbook, RawCell, workbook

APRIL = datetime(2025, 4, 7)
MAY = datetime(2025, 5, 2, 10, 20, 30)
HEADERS = ["Data", "Itens", "tipo", "QUANTIDADE", "TOTAL"]
SAMPLE_WORKBOOK = {
    "compras da semana": [
        ["TOTAL", None, " Data\t", "tipo", "Itens", "QUANTIDADE", "obs"],
        [2.675, "x", APRIL, "Bebidas ", " Café ↪", 1.0005],
        [
            RawCell("><v>2.6749999999999998</v>"),
            "x",
            APRIL,
            "Bebidas ",
            " Café ↪",
            1.0005,
        ],
        [],
        [
            RawCell("><f>1+2</f><v>3</v>"),
            None,
            " 5/2/2025 ",
            " ",
            "Pão\ndoce",
            "meia dúzia",
        ],
        [" +7.00 ", None, None, "Frios", "Café ↪"],
        [RawCell('t="e"><v>#REF!</v>'), None, None, None, None, None, "not an entry"],
        ["1,50", None, "2024-09-08T00:30:00", RawCell('t="str"><f>A1</f><v>Frios</v>')],
    ],
    "CUSTOS ": [
        ["DATA", "TIPO", "VALOR"],
        [MAY, "Luz", 100],
        [45839, "", "-5", 7],
        [datetime(2026, 1, 5), "Luz", 9],
    ],
    "Recebimentos": [["Data", "Fonte", "VALOR"], [APRIL, "Pix", 600]],
    "VENDAS ": [["Data", "TOTAL"], [APRIL, 1500]],
}
# Synthetic uploads as (shop ID, upload day, file bytes); several are intentionally invalid.
EDGE_CASE_UPLOADS = [
    (1, 1, workbook(SAMPLE_WORKBOOK)),
    (1, 2, workbook(SAMPLE_WORKBOOK, date1904=True, inline=True)),
    (
        1,
        2,
        workbook(
            {
                **SAMPLE_WORKBOOK,
                "compras da semana": SAMPLE_WORKBOOK["compras da semana"][:2]
                + [[1, None, MAY]],
            }
        ),
    ),
    (2, 1, workbook(SAMPLE_WORKBOOK)),
    (2, 9, workbook(SAMPLE_WORKBOOK)[:300]),
    (3, 1, None),
    (3, 2, b"Data;Itens"),
    (
        4,
        1,
        workbook(
            {
                **SAMPLE_WORKBOOK,
                "VENDAS ": [["Data", "TOTAL"], [APRIL, 5], ["ontem", 1]],
            }
        ),
    ),
    (4, 9, workbook({**SAMPLE_WORKBOOK, "compras da semana": [HEADERS]})),
    (5, 1, workbook({"Lembretes": [], "compras da semana": [HEADERS, ["31/01/2025"]]})),
    (
        6,
        1,
        workbook(
            {
                **SAMPLE_WORKBOOK,
                "compras da semana": [HEADERS, [1e30]],
                "CUSTOS ": [["DATA", "VALOR", "VALOR "]],
            }
        ),
    ),
    (
        7,
        1,
        workbook(
            {
                **SAMPLE_WORKBOOK,
                "Recebimentos": [
                    ["Data", "Fonte", "VALOR", "Fonte"],
                    ["2025-02-30", "Pix", 1],
                ],
            }
        ),
    ),
    (
        8,
        1,
        workbook(
            {
                "Gastos": [["data", "valor"], [APRIL, 4]],
                "Vendas": [[], ["data", "valor"]],
            }
        ),
    ),
    (
        9,
        1,
        workbook(
            {
                "Planilha1": [HEADERS]
                + [[APRIL, f"item {n % 7}", None, 1, n] for n in range(2500)]
            }
        ),
    ),
    (
        99,
        1,
        workbook(
            {
                **SAMPLE_WORKBOOK,
                "compras da semana": [HEADERS] + [[APRIL]] * 1500 + [["bad"]],
            }
        ),
    ),
]


def make_upload_row(
    workbook_id: int, shop_id: int, day: int, content: bytes | None
) -> dict:
    return {
        "workbook_id": workbook_id,
        "shop_id": shop_id,
        "file_path": f"{workbook_id}.xlsx",
        "uploaded_at": datetime(2025, 6, day),
        "file_bytes": content,
    }


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory) -> str:
    shops = [
        {"shop_id": shop_id, "layout": {8: "simple", 1: "full"}.get(shop_id)}
        for shop_id in range(1, 12)
    ]
    uploads = [
        make_upload_row(workbook_id, *upload)
        for workbook_id, upload in enumerate(EDGE_CASE_UPLOADS)
    ]
    return write_tables(
        tmp_path_factory.mktemp("uploads"), workbooks=uploads, shops=shops
    )


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def uploads(data_dir) -> list[SimpleNamespace]:
    rows = pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    rows.sort(key=lambda row: (row["uploaded_at"], row["workbook_id"]))
    return [
        SimpleNamespace(
            **row, id=row["workbook_id"], book=ReferenceWorkbook(row["file_bytes"])
        )
        for row in rows
    ]


def total(entries) -> Decimal:
    return sum((entry[4] or 0 for entry in entries), Decimal(0))


def group_entries_by_month(upload, sheet) -> str | dict[str, list]:
    entries = upload.book.entries(sheet.name, sheet.only("date", "amount").headers)
    if isinstance(entries, str):
        return entries
    entries_by_month = defaultdict(list)
    for entry in entries.values():
        if entry[0]:
            entries_by_month[f"{entry[0]:%Y-%m}"].append(entry)
    return dict(entries_by_month)


def iter_valid_sheets(uploads, sheets=ALL_SHEETS):
    for upload in uploads:
        for sheet in sheets:
            entries = upload.book.entries(sheet.name, sheet.headers)
            if not isinstance(entries, str):
                yield upload, sheet, entries


def iter_cells(upload, tab):
    cells = (upload.book.tabs or {}).get(tab, {})
    for (row, col), value in cells.items():
        if row > 1 and value != "":
            values = (
                (value, None, None) if isinstance(value, str) else (None, value, None)
            )
            if (tab, row, col) in upload.book.date_styled:
                values = (None, None, upload.book.moment(value))
            yield row, col, upload.file_path, cells.get((1, col)) or None, *values


def get_first_tab(upload) -> str | None:
    return next(iter(upload.book.tabs or ()), None)


def test_scan_named_sheet(spark, data_dir, uploads):
    expected = [
        (upload.id, *cell)
        for upload in uploads
        for cell in iter_cells(upload, COSTS.name)
    ]
    assert_rows_equal(jobs.scan_named_sheet(spark, data_dir), expected)


def test_scan_first_sheet(spark, data_dir, uploads):
    expected = [
        (u.id, get_first_tab(u), *cell)
        for u in uploads
        for cell in iter_cells(u, get_first_tab(u))
    ]
    assert_rows_equal(jobs.scan_first_sheet(spark, data_dir), expected)


def test_ingest(spark, data_dir, uploads):
    expected = [
        (upload.id, sheet.name, row_no, upload.shop_id, sheet.kind, *entry)
        for upload, sheet, entries in iter_valid_sheets(uploads)
        for row_no, entry in entries.items()
    ]
    assert_rows_equal(jobs.ingest_workbooks(spark, data_dir), expected)


def test_sheet_tables_contain_latest_valid_sheets(spark, data_dir, uploads, tmp_path):
    latest = {
        (sheet.table, u.shop_id): (u.uploaded_at, entries)
        for u, sheet, entries in iter_valid_sheets(uploads)
    }
    expected = [
        (*key, uploaded_at, *entry)
        for key, (uploaded_at, entries) in latest.items()
        for entry in entries.values()
    ]
    assert_rows_equal(
        jobs.workbooks_to_sheet_tables(spark, data_dir, tmp_path), expected
    )
    entry_ids = collect_sorted_rows(read_table(spark, tmp_path, "compras"), "entry_id")
    assert len(set(entry_ids)) == len(entry_ids)


def test_source_check(spark, data_dir, uploads):
    def validate_sheet(book, sheet):
        if book.tabs is None or sheet.name not in book.tabs:
            return book.entries(sheet.name, {}), None
        counts = {
            header: len(book.columns(sheet.name, header))
            for header in sorted(sheet.headers.values())
        }
        missing = ",".join(header for header, count in counts.items() if count == 0)
        repeated = ",".join(header for header, count in counts.items() if count > 1)
        return (
            ("missing_header", missing)
            if missing
            else ("repeated_header", repeated) if repeated else ("ok", None)
        )

    expected = []
    for shop in pq.read_table(f"{data_dir}/shops.parquet").to_pylist():
        shop_uploads = [
            upload for upload in uploads if upload.shop_id == shop["shop_id"]
        ]
        for sheet in SIMPLE_BOOK if shop["layout"] == "simple" else FULL_BOOK:
            results = [(u.id, validate_sheet(u.book, sheet)) for u in shop_uploads] or [
                (None, ("no_file", None))
            ]
            expected += [
                (shop["shop_id"], id_, sheet.name, sheet.name != "VENDAS ", *result)
                for id_, result in results
            ]
    assert_rows_equal(jobs.source_check(spark, data_dir), expected)


def test_annual_report(spark, data_dir, uploads):
    expected = []
    for upload in {upload.shop_id: upload for upload in uploads}.values():
        sheets = [group_entries_by_month(upload, sheet) for sheet in CASH_SHEETS]
        if errors := [error for error in ERROR_KINDS if error in sheets]:
            expected.append(
                (upload.shop_id, 0, 0, upload.id, errors[0], None, None, None, None)
            )
            continue
        years = {month[:4] for month in sheets[0]}
        for period in years | {
            month for sheet in sheets for month in sheet if month[:4] in years
        }:
            purchases, costs, receipts = (
                sum(total(sheet[m]) for m in sheet if m.startswith(period))
                for sheet in sheets
            )
            year, month = int(period[:4]), int(period[5:] or 0)
            expected.append(
                (
                    upload.shop_id,
                    year,
                    month,
                    upload.id,
                    "ok",
                    purchases,
                    costs,
                    receipts,
                    receipts - purchases - costs,
                )
            )
    assert_rows_equal(jobs.workbooks_to_annual_report(spark, data_dir), expected)


def test_profit_with_optional_sales(spark, data_dir, uploads):
    expected = []
    for upload in uploads:
        purchases, costs, sales = (
            group_entries_by_month(upload, sheet) for sheet in PROFIT_SHEETS
        )
        if isinstance(purchases, str) or isinstance(costs, str):
            continue
        sales_available = not isinstance(sales, str)
        for month in purchases:
            p, c, s = (
                total(sheet.get(month, ()))
                for sheet in (purchases, costs, sales if sales_available else {})
            )
            expected.append(
                (upload.id, month, upload.shop_id, sales_available, p, c, s, s - p - c)
            )
    assert_rows_equal(
        jobs.workbooks_to_profit_optional_sales(spark, data_dir), expected
    )


def test_first_sheet_spend(spark, data_dir, uploads):
    expected = []
    for upload in uploads:
        tab = get_first_tab(upload)
        entries = upload.book.entries(
            tab, PURCHASES.only("category", "item", "amount").headers
        )
        if isinstance(entries, str):
            expected.append((upload.id, "rejected", 1, tab, None, None))
            continue
        expected.append((upload.id, "total", 1, tab, None, total(entries.values())))
        sections = {"category": Counter(), "item": Counter()}
        for _, category, item, _, amount in entries.values():
            sections["category"][category] += amount or 0
            sections["item"][item and item.strip()] += amount or 0
        for section, totals in sections.items():
            ranked = sorted(
                (-amount, label) for label, amount in totals.items() if label
            )
            expected += [
                (upload.id, section, seq, tab, label, -neg_amount)
                for seq, (neg_amount, label) in enumerate(ranked, 1)
            ]
    assert_rows_equal(jobs.first_sheet_to_overall_spend(spark, data_dir), expected)


def test_resubmitted_workbooks(spark, data_dir, uploads):
    latest = {
        (upload.shop_id, sheet.name): (upload.id, len(entries), total(entries.values()))
        for upload, sheet, entries in iter_valid_sheets(uploads)
    }
    assert_rows_equal(
        jobs.replace_resubmitted_books(spark, data_dir),
        [key + value for key, value in latest.items()],
    )


def test_version_diff(spark, data_dir, uploads):
    expected, previous_by_shop = [], {}
    for upload, _, entries in iter_valid_sheets(uploads, [PURCHASES]):
        new = Counter(entries.values())
        if upload.shop_id in previous_by_shop:
            old_id, old = previous_by_shop[upload.shop_id]
            counts = (new & old).total(), (new - old).total(), (old - new).total()
            expected.append(
                (
                    upload.id,
                    upload.shop_id,
                    old_id,
                    *counts,
                    total(new.elements()) - total(old.elements()),
                )
            )
        previous_by_shop[upload.shop_id] = upload.id, new
    assert_rows_equal(workbook_version_diff(spark, data_dir), expected)


def test_streamed_uploads(spark, data_dir, uploads):
    latest = {
        u.shop_id: u
        for u in uploads
        if not isinstance(group_entries_by_month(u, PURCHASES), str)
    }
    expected = [
        (shop_id, month, upload.id, len(entries), total(entries))
        for shop_id, upload in latest.items()
        for month, entries in group_entries_by_month(upload, PURCHASES).items()
    ]
    assert_rows_equal(stream_workbook_uploads(spark, data_dir), expected)


def test_ingest_is_idempotent_and_records_quarantine_reasons(spark, odd_dir, tmp_path):
    first_run_rows = collect_sorted_rows(
        jobs.ingest_workbooks(spark, odd_dir, tmp_path)
    )
    assert (
        collect_sorted_rows(jobs.ingest_workbooks(spark, odd_dir, tmp_path))
        == first_run_rows
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantined_sheets"))
    errors = collect_sorted_rows(
        quarantine_df, "workbook_id", "sheet_name", "fault", "detail"
    )
    assert (7, "VENDAS ", "bad_date", "row 3: ontem") in errors
    assert (10, "CUSTOS ", "bad_header", "TIPO,VALOR") in errors
    assert {row[0] for row in errors if row[2] == "unreadable"} == {4, 5, 6}


def test_annual_report_writes_success_and_error_logs(spark, odd_dir, tmp_path):
    jobs.workbooks_to_annual_report(spark, odd_dir, tmp_path)
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "success_log")), "shop_id", "period"
    ) == [(1, "2025")]
    errors_by_shop = dict(
        collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "error_log")), "shop_id", "cause"
        )
    )
    assert errors_by_shop[7] == "11.xlsx: bad_date: 'Recebimentos' row 2: 2025-02-30"
    assert set(errors_by_shop) == {2, 3, 5, 6, 7, 8, 9, 99}


def test_resubmission_is_idempotent_and_does_not_affect_other_shops(spark, tmp_path):
    def make_workbook(amount):
        return workbook({"Gastos": [["data", "valor"], [APRIL, amount]]})

    output_dir = tmp_path / "out"
    first_dir = write_tables(
        tmp_path / "a",
        workbooks=[
            make_upload_row(1, 1, 5, make_workbook(1)),
            make_upload_row(2, 2, 5, make_workbook(2)),
        ],
    )
    second_dir = write_tables(
        tmp_path / "b",
        workbooks=[
            make_upload_row(3, 1, 6, make_workbook(3)),
            make_upload_row(4, 2, 1, make_workbook(4)),
        ],
    )
    for data_dir in (first_dir, second_dir, second_dir):
        result_df = jobs.replace_resubmitted_books(
            spark, data_dir, output_dir, batches=1
        )
    assert_rows_equal(result_df, [(1, "Gastos", 3, 1, 3), (2, "Gastos", 2, 1, 2)])
    assert len(list((output_dir / "current_ledger").rglob("*-changes"))) == 2


def test_stream_resumes_and_keeps_latest_valid_upload(spark, tmp_path):
    def process_upload(workbook_id, day, *rows):
        append_rows(
            tmp_path,
            "workbooks",
            [
                make_upload_row(
                    workbook_id, 1, day, workbook({PURCHASES.name: [HEADERS, *rows]})
                )
            ],
        )
        return collect_sorted_rows(
            stream_workbook_uploads(spark, tmp_path, tmp_path / "out"),
            "period",
            "workbook_id",
        )

    assert process_upload(1, 5, [APRIL], [MAY]) == [("2025-04", 1), ("2025-05", 1)]
    assert process_upload(2, 6, [MAY]) == [("2025-05", 2)]
    assert process_upload(3, 1, [APRIL]) == [("2025-05", 2)]
    assert process_upload(4, 7, ["ontem"]) == [("2025-05", 2)]
    assert process_upload(5, 8) == []


def test_corrupt_sheet_does_not_invalidate_workbook_or_other_sheets(spark, tmp_path):
    # Intentional corruption after many valid rows: a malformed numeric cell and an out-of-range shared string index.
    sales = [["Data", "TOTAL", "tipo", "Itens"], *[[APRIL, 1]] * 1500]
    bad_number_rows, bad_index_rows = (
        [*sales, [APRIL, RawCell(cell)]] for cell in ("><v>1x</v>", 't="s"><v>9999</v>')
    )
    files = [
        workbook({"VENDAS ": []} | SAMPLE_WORKBOOK | {"VENDAS ": rows})
        for rows in (bad_number_rows, bad_index_rows)
    ]
    data_dir = write_tables(
        tmp_path,
        workbooks=[
            make_upload_row(n, n, 1, content) for n, content in enumerate(files)
        ],
    )
    april_df = jobs.workbooks_to_profit_optional_sales(spark, data_dir).filter(
        "period = '2025-04'"
    )
    assert collect_sorted_rows(april_df, "workbook_id", "sales_available", "sales") == [
        (0, True, 1500),
        (1, False, 0),
    ]
    assert set(
        collect_sorted_rows(
            jobs.ingest_workbooks(spark, data_dir).filter("kind = 'sale'"),
            "workbook_id",
        )
    ) == {(0,)}
    assert set(
        collect_sorted_rows(jobs.scan_first_sheet(spark, data_dir), "workbook_id")
    ) == {(0,)}
    spend_df = jobs.first_sheet_to_overall_spend(spark, data_dir)
    assert collect_sorted_rows(spend_df, "workbook_id", "section", "amount") == [
        (0, "total", 1500),
        (1, "rejected", None),
    ]


def test_large_sheet_is_split_into_multiple_record_batches(monkeypatch):
    monkeypatch.setattr(xlsx, "ROWS_PER_BATCH", xlsx.ROWS_PER_BLOCK)
    batch = pa.record_batch(
        {"workbook_id": [1], "file_bytes": [workbook({"s": [["h"], *[[1]] * 2500]})]}
    )
    assert [
        len(chunk["rows"].flatten())
        for chunk in xlsx.unpack_batches([batch], ["s"], False)
    ] == [1000, 1000, 500]


def test_accepts_directory_of_xlsx_files(spark, tmp_path):
    (tmp_path / "17").mkdir()
    (tmp_path / "17" / "livro caixa.xlsx").write_bytes(workbook(SAMPLE_WORKBOOK))
    (tmp_path / "solto.xlsx").write_bytes(b"not a workbook")
    (tmp_path / "notes.txt").write_text("ignored")
    report_df = jobs.workbooks_to_annual_report(spark, tmp_path).filter("month = 0")
    assert collect_sorted_rows(report_df, "year", "status", "balance") == [
        (0, "unreadable", None),
        (2024, "ok", 0),
        (2025, "ok", Decimal("496.64")),
    ]
    assert {row.shop_id for row in report_df.filter("status = 'ok'").collect()} == {17}


def test_directory_without_uploads_raises_source_error(spark, tmp_path):
    with pytest.raises(SourceError, match="xlsx"):
        jobs.ingest_workbooks(spark, tmp_path)


def test_unpack_does_not_require_package_on_executors(tmp_path):
    pickled_task = cloudpickle.dumps((xlsx.unpack, workbook(SAMPLE_WORKBOOK)))
    script = "import pickle, sys; unpack, content = pickle.load(sys.stdin.buffer); print(*unpack(content, ['*']))"
    worker = subprocess.run(
        [sys.executable, "-I", "-c", script],
        input=pickled_task,
        cwd=tmp_path,
        capture_output=True,
    )
    assert b"Bebidas" in worker.stdout, worker.stderr


def test_corrupt_files_do_not_fail_task():
    # Intentionally corrupt one random byte in each file.
    rng, files = random.Random(0), []
    for _ in range(2000):
        corrupted = bytearray(EDGE_CASE_UPLOADS[0][2])
        corrupted[rng.randrange(len(corrupted))] = rng.randrange(256)
        files.append(bytes(corrupted))
    batch = pa.record_batch({"workbook_id": range(len(files)), "file_bytes": files})
    blocks = pa.Table.from_batches(
        xlsx.unpack_batches([batch], [PURCHASES.name], False)
    )
    assert set(blocks["workbook_id"].to_pylist()) == set(range(len(files)))


def test_unpack_handles_escapes_booleans_and_phonetic_hints():
    cells = [
        "a_x000D_b_x005F_x0041_",
        RawCell('t="b"><v>1</v>'),
        RawCell('t="inlineStr"><is><t>東京</t><rPh><t>トウキョウ</t></rPh></is>'),
    ]
    _, block = xlsx.unpack(workbook({"s": [["h"], cells]}), ["s"])
    assert [cell[0] for _, cell in block["rows"][0][1]] == [
        "a\rb_x0041_",
        "TRUE",
        "東京",
    ]
