"""Test report jobs with custom grouping keys, such as shops rolled up by owner or split by outlet."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from balancete import cli
from balancete.catalog import get_module_queries
from balancete.jobs import publishing, reports
from balancete.sources.tables import SourceError
from tests.books import entry, generate_dirty_tables, purchase, write_tables
from tests.compare import assert_matches_sql, collect_sorted_rows

JOBS = get_module_queries(reports)
NO_OWNER_ID = -1


@pytest.fixture(scope="module")
def folders(tmp_path_factory):
    """Return two data directories: the original tables, and a copy with each owner's shops merged into one."""
    tables = generate_dirty_tables()
    owner_by_shop = {shop["shop_id"]: shop["parent_id"] for shop in tables["shops"]}
    merged = {
        table: [
            {**row, "shop_id": owner_by_shop.get(row.get("shop_id", 1)) or NO_OWNER_ID}
            for row in rows
        ]
        for table, rows in tables.items()
    }
    return [
        write_tables(tmp_path_factory.mktemp("books"), **dataset)
        for dataset in (tables, merged)
    ]


@pytest.fixture(scope="module")
def outcomes(spark, folders):
    data_dir, merged_dir = folders

    def check_job(job):
        by_owner = job(spark, data_dir, by=["parent_id"]).fillna(
            NO_OWNER_ID, ["parent_id"]
        )
        assert not by_owner.isEmpty()
        assert_matches_sql(
            by_owner.withColumnRenamed("parent_id", "shop_id"), job, merged_dir
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check_job, job) for name, job in JOBS.items()}


@pytest.mark.parametrize(
    "job", [publishing.regenerate_all_reports, publishing.print_report]
)
def test_reports_by_owner_match_reports_for_merged_shops(spark, folders, job):
    data_dir, merged_dir = folders
    by_owner = job(spark, data_dir, by=["parent_id"]).fillna(NO_OWNER_ID, ["parent_id"])
    assert (
        collect_sorted_rows(by_owner)
        == collect_sorted_rows(job(spark, merged_dir))
        != []
    )


def test_outlet_column_may_be_missing_from_older_files_and_other_sheets(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        compras=[purchase("2025-01-05", 10)],
        recebimentos=[entry("2025-01-06", 25)],
    )
    outlet_df = spark.read.parquet(f"{data_dir}/compras.parquet").withColumn(
        "outlet", F.lit("kiosk")
    )
    outlet_df.write.mode("append").parquet(f"{data_dir}/compras.parquet")
    annual_totals = reports.report_annual(
        spark, data_dir, by=["shop_id", "outlet"]
    ).filter("month = 0")
    assert collect_sorted_rows(annual_totals, "shop_id", "outlet", "balance") == [
        (1, None, 15),
        (1, "kiosk", -10),
    ]


def test_report_by_city_is_stored_and_logged_separately_from_shop_reports(
    spark, tmp_path
):
    purchases = [purchase("2025-01-05", 10 * shop, shop_id=shop) for shop in (1, 2, 4)]
    shops = [{"shop_id": shop, "city": "Natal"} for shop in (1, 2)]
    data_dir = write_tables(tmp_path / "in", compras=purchases, shops=shops)
    out = tmp_path / "out"
    for options in ([], ["--year", "2025", "--by", "city"]):
        assert (
            cli.main(
                ["report_annual", "--input", data_dir, "--output", str(out), *options]
            )
            == 0
        )
    assert (
        cli.main(
            [
                "print_report",
                "--input",
                data_dir,
                "--output",
                str(out),
                "--year",
                "2025",
                "--by",
                "city",
            ]
        )
        == 0
    )

    def read_output(table):
        return spark.read.parquet(str(out / table))

    assert collect_sorted_rows(
        read_output("report_annual").filter("month = 0"), "shop_id"
    ) == [(1,), (2,), (4,)]
    by_city = read_output("report_annual_by_city").filter("month = 0")
    assert collect_sorted_rows(by_city, "city", "purchases") == [
        (None, 40),
        ("Natal", 30),
    ]
    assert collect_sorted_rows(
        read_output("success_log").filter("shop_id IS NULL"), "report", "period"
    ) == [("annual_by_city", "2025")]
    assert (
        "Total Comprado: R$ 30,00"
        in read_output("pages_2025_by_city").filter("city = 'Natal'").first().text
    )


def test_rejects_invalid_grouping_columns(spark, tmp_path):
    data_dir = write_tables(tmp_path)
    with pytest.raises(SourceError, match="region"):
        reports.report_overall_spend(spark, data_dir, by=["city", "region"])
    for by in ([], "city", ["../city"]):
        with pytest.raises(ValueError, match="plain column names"):
            reports.report_overall_spend(spark, data_dir, by=by)
