"""Streaming jobs equal their batch counterparts and survive a stop and restart."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketlens.plans import reports, tables
from basketlens.streaming import ingest, trend
from tests.conftest import data_dir


def split_source(spark, tmp_path, parts=4):
    """The sample line items as several files, latest days first, so lines arrive late."""
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/transaction_data.parquet")
    source = tmp_path / "source"
    bucket = F.pmod(F.col("DAY"), F.lit(parts))
    for i in range(parts):
        lines.filter(bucket == parts - 1 - i).orderBy(F.col("DAY").desc()).coalesce(1).write.parquet(
            str(source / f"part{i}")
        )
    files = sorted(source.rglob("*.parquet"))
    flat = tmp_path / "flat"
    flat.mkdir()
    for i, f in enumerate(files):
        (flat / f"lines-{i:02d}.parquet").write_bytes(f.read_bytes())
    return str(flat)


def test_ingest_survives_restart(spark, tmp_path):
    source = split_source(spark, tmp_path)
    out = str(tmp_path / "ingest")
    q = ingest.start_fact_ingest(spark, source, out, available_now=False, max_files_per_trigger=1, processing_time="1 second")
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    partial = ingest.read_ingested_fact(spark, out).count()
    q = ingest.start_fact_ingest(spark, source, out, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    result = ingest.read_ingested_fact(spark, out)
    expected = tables.fact_transactions(spark, data_dir("sf0.001"))
    assert partial <= expected.count()
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_trend_stream_survives_restart(spark, tmp_path):
    source = split_source(spark, tmp_path)
    out = str(tmp_path / "trend")
    q = trend.start_trend_stream(spark, source, out, available_now=False, max_files_per_trigger=1, processing_time="1 second")
    while q.lastProgress is None:
        q.awaitTermination(0.5)
    q.stop()
    q = trend.start_trend_stream(spark, source, out, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    result = trend.current_trends(spark, out)
    assert result.count() == result.select("household_key").distinct().count()
    expected = reports.household_y1_vs_y2(spark, data_dir("sf0.001"))
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_streams_follow_a_replaced_or_longer_input(spark, tmp_path, monkeypatch):
    root = str(tmp_path / "data")
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/transaction_data.parquet")

    def results(rows, mode):
        rows.coalesce(1).write.mode(mode).parquet(f"{root}/transaction_data.parquet")
        return trend.household_trend_stream(spark, root), ingest.transactions_stream_ingest(spark, root).count()

    def runs():
        return len(list(tmp_path.rglob("household_trend_stream/*/*/checkpoint")))

    for module in (trend, ingest):
        monkeypatch.setattr(module, "job_dir", lambda spark, root, job: f"{tmp_path}/work/{job}")
    few = lines.where("household_key % 2 = 0 AND DAY < 300")
    more = lines.where("household_key % 2 = 0 AND DAY >= 300")
    trends, ingested = results(few, "overwrite")
    assert ingested == few.count() and trends.count() == few.select("household_key").distinct().count() and runs() == 1
    # A further file: the streams go on where they were.
    trends, ingested = results(more, "append")
    expected = reports.household_y1_vs_y2(spark, root)
    assert ingested == few.count() + more.count() and runs() == 1
    assert trends.exceptAll(expected).isEmpty() and expected.exceptAll(trends).isEmpty()
    # Other files in their place: the streams start anew.
    trends, ingested = results(lines.where("household_key % 2 = 1"), "overwrite")
    assert ingested == lines.where("household_key % 2 = 1").count() and runs() == 2
    assert trends.where("household_key % 2 = 0").isEmpty() and not trends.isEmpty()
