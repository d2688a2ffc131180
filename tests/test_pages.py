"""The build of all report pages from the stored model."""

from __future__ import annotations

from basketlens.plans import pages, reports
from basketlens.plans.pages import PAGES, report_pages_build
from basketlens.sources.sinks import published_tables, read_model_table
from tests.compare import diff, spark_rows
from tests.conftest import data_dir


def test_page_tables_equal_their_reports_and_reuse_the_stored_model(spark, tmp_path):
    root, places = data_dir("sf0.001"), [str(tmp_path / x) for x in ("model", "aux", "pages")]
    first = report_pages_build(spark, root, *places).collect()
    assert len(first) == 27 and {r["Page"] for r in first} == set(PAGES)
    runs = [published_tables(spark, p).select("run_id").distinct().collect() for p in places]
    for r in first:
        stored = spark_rows(read_model_table(spark, places[2], r["table_name"]))
        assert len(stored[1]) == r["row_count"]
        assert diff(stored, spark_rows(getattr(reports, r["table_name"])(spark, root))) is None, r["table_name"]
    assert sorted(report_pages_build(spark, root, *places).collect()) == sorted(first)
    again = [published_tables(spark, p).select("run_id").distinct().collect() for p in places]
    assert again[:2] == runs[:2] and again[2] != runs[2]


def test_sums_behind_several_page_tables_are_taken_once(spark, tmp_path, monkeypatch, capsys):
    plans = {}

    def write(session, tables, out_dir):
        for name, table in tables.items():
            capsys.readouterr()
            table.explain("simple")
            plans[name] = capsys.readouterr().out
        return session.createDataFrame([(name, 0) for name in tables], "table_name string, row_count bigint")

    monkeypatch.setattr(pages, "write_tables", write)
    report_pages_build(spark, data_dir("sf0.001"), *(str(tmp_path / x) for x in ("model", "aux", "pages")))
    shared = ["kpis_spend_trends", "weekly_sales", "kpis_categories", "department_sales_y2", "spend_by_income", "sales_decomposition", "campaign_metrics"]
    assert not [name for name in shared if "fact_transactions" in plans[name]]
