"""The command-line entry point runs the batch job and shows the history."""

from __future__ import annotations

from tallyspark.__main__ import main
from tallyspark.sources import tables as T
from tests.fixtures import sample


def test_run_and_history(spark, capsys):
    database = T.fresh_database(spark)
    T.write_table(sample(spark), f"{database}.raw")
    target = f"{database}.sales"
    assert main(["run", "--source", f"{database}.raw", "--target", target]) == 0
    assert spark.table(target).count() == 10
    assert spark.catalog.tableExists(f"{target}__sales_by_country")
    assert main(["history", "--target", target]) == 0
    out = capsys.readouterr().out
    assert "source_rows" in out and "WRITE" in out
