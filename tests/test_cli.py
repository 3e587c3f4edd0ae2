"""The command line writes a job's result, one folder per status where the
result has one."""

import os

from shoplens.plans import cli, jobs


def test_writes_plain_and_status_results(spark, sf001, tmp_path, capsys):
    cli.main(["--list"])
    assert "hot_items" in capsys.readouterr().out
    out = str(tmp_path / "page_views")
    cli.main(["page_views", "--data", sf001, "--output", out])
    assert spark.read.parquet(out).count() == jobs.page_views(spark, sf001).count()
    out = str(tmp_path / "order_timeouts")
    cli.main(["order_timeouts", "--data", sf001, "--output", out])
    folders = {p.name for p in os.scandir(out) if p.is_dir()}
    assert folders == {"status=success", "status=timeout"}
    assert spark.read.parquet(out).count() == jobs.order_timeouts(spark, sf001).count()
