"""The command line runs a named report and writes its result."""

from rivulet.__main__ import main
from rivulet.plans import JOBS


def test_list_and_run(spark, small_tables, scratch, capsys):
    assert main(["list"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(JOBS)
    assert main(["run", "daily_active_users", "--tables", small_tables, "--output", f"{scratch}/dau"]) == 0
    written = spark.read.parquet(f"{scratch}/dau")
    assert written.columns == ["day", "sessions", "users"] and written.count() > 0
