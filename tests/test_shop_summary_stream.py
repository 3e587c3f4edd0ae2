"""The hourly summary as a stream started from the command line: made-up log
lines land in several steps, and the job is stopped and started in between."""

from shoplens.operators.summary import shop_summary
from shoplens.plans import streams
from shoplens.sources.tables import RAW_LOG_LINES
from shoplens.streaming.summary import read_shop_summary

HOUR = 3600
START = 1_772_409_600  # an hour's start in March 2026


def test_summary_stays_current_over_restarts(spark, tmp_path, capsys):
    steps = [
        [("behavior/a.csv", 1, f"7,1,1,pv,{START + 5}"), ("behavior/a.csv", 2, f"7,1,1,pv,{START + 9}"),
         ("orders/a.csv", 1, f"1,create,,{START + HOUR}"), ("receipts/a.csv", 1, "broken")],
        # The first hour changes again, after lines of the second.
        [("behavior/b.csv", 1, f"+7,2,1,pv,{START + 6}"), ("behavior/b.csv", 2, f"8,1,1,pv,{START}"),
         ("orders/b.csv", 1, f"1,pay,t1,{START + 2 * HOUR - 1}"),
         ("receipts/b.csv", 1, f"t1,card,{START * 1000}")],
        [("behavior/c.csv", 1, f"9,1,1,cart,{START + 3 * HOUR}")],
    ]
    landing = tmp_path / "data" / "raw_log_lines.parquet"
    output = str(tmp_path / "output")
    arguments = ["shop_summary", "--data", str(tmp_path / "data"), "--output", output,
                 "--checkpoint", str(tmp_path / "checkpoint"), "--delay", "1 day", "--once"]
    for i, rows in enumerate(steps):
        lines = spark.createDataFrame(rows, RAW_LOG_LINES)
        lines.coalesce(1).write.mode("append").parquet(str(landing))
        streams.main(arguments)
        seen = spark.createDataFrame(sum(steps[:i + 1], []), RAW_LOG_LINES)
        assert (sorted(map(tuple, read_shop_summary(spark, output).collect()))
                == sorted(map(tuple, shop_summary(seen).collect())))
    got = sorted(tuple(row)[1:] for row in read_shop_summary(spark, output).collect())
    assert got == [(0, 0, 0, 0, 0), (0, 0, 1, 1, 0), (4, 2, 0, 0, 0)]
    bad = spark.read.parquet(f"{output}/quarantine").collect()
    assert sorted((row["file_name"], row["reason"]) for row in bad) == [
        ("receipts/a.csv", "field_count"), ("receipts/b.csv", "bad_time")]
    streams.main(["--list"])
    assert "shop_summary" in capsys.readouterr().out
