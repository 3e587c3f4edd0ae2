"""Raw CSV line decoding: what is valid, what is rejected and why."""

import pytest
from shoplens.sources.tables import RAW_LOG_LINES


def raw(spark, lines):
    return spark.createDataFrame([(f, i, line) for i, (f, line) in enumerate(lines, 1)],
                                 RAW_LOG_LINES)


B = "behavior/2026-03-02/part-0.csv"


def test_ingest_rerun_adds_no_duplicates(spark, tmp_path):
    from shoplens.plans import sinks
    first = raw(spark, [(B, "1,2,3,pv,5"), (B, "bad"), ("orders/o.csv", "5,create,,100")])
    out = str(tmp_path / "ingest")
    sinks.write_ingest(first, out)
    sinks.write_ingest(first, out)
    assert sinks.read_ingested(spark, out, "behavior").count() == 1
    assert sinks.read_ingested(spark, out, "quarantine").count() == 1
    other = raw(spark, [("receipts/r.csv", "tx,card,7")])
    sinks.write_ingest(other, out)
    assert sinks.read_ingested(spark, out, "behavior").count() == 1
    assert sinks.read_ingested(spark, out, "orders").count() == 1
    assert sinks.read_ingested(spark, out, "receipts").count() == 1


def test_csv_round_trip_and_strict_mode(spark, sf001, tmp_path):
    from shoplens.sources import csvfiles
    from shoplens.sources.tables import read_table
    orders = read_table(spark, sf001, "order_events")
    out = str(tmp_path / "orders")
    csvfiles.write_log_csv(orders, out, "order_events")
    back = csvfiles.read_log_csv(spark, out, "order_events")
    cols = csvfiles.CSV_LAYOUTS["order_events"]
    want = orders.select(*cols).na.fill("", ["tx_id"]).collect()
    got = back.na.fill("", ["tx_id"]).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))
    bad = tmp_path / "bad"
    bad.mkdir()
    (bad / "part.csv").write_text("1,create,,10\nx,pay,t,11\n")
    read = csvfiles.read_log_csv(spark, str(bad), "order_events")
    for evaluate in (read.collect, read.count, read.select("event_type").collect):
        with pytest.raises(Exception, match="malformed order_events line: x,pay"):
            evaluate()


def test_corrected_file_loses_its_rejects(spark, tmp_path):
    from shoplens.plans import sinks
    # Made-up log lines; the first version of the file is deliberately broken.
    load = lambda line: sinks.write_ingest(spark.createDataFrame(
        [("orders/a.csv", 1, line)], "file_name string, line_no bigint, line string"), out)
    out = str(tmp_path / "ingested")
    load("x,pay,t,11")
    assert sinks.read_ingested(spark, out, "quarantine").count() == 1
    load("7,pay,t,11")
    assert sinks.read_ingested(spark, out, "quarantine").count() == 0
    assert sinks.read_ingested(spark, out, "orders").count() == 1


def test_failed_load_keeps_the_old_table(spark, tmp_path):
    from pyspark.sql import functions as F
    from shoplens.plans import sinks
    path = str(tmp_path / "table")
    sinks.write_whole(spark.range(3), path)
    with pytest.raises(Exception):
        sinks.write_whole(spark.range(5).where(
            F.when(F.col("id") == 4, F.raise_error(F.lit("bad"))).isNull()), path)
    assert spark.read.parquet(path).count() == 3
