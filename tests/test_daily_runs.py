"""Daily jobs from the command line, runs of whole numbers, and totals with one dominant shop."""

import datetime as dt

from tidepool.__main__ import main
from tidepool.operators import members as M


def test_two_days_from_the_command_line_fill_one_table(spark, sf_dir, tmp_path):
    path = str(tmp_path / "lost")
    for day in ("2024-04-20", "2024-04-29", "2024-04-29"):
        main(["lost_members", sf_dir, "--date", day, "--table", path])
    stored = spark.read.parquet(path)
    assert sorted(r.dt for r in stored.collect()) == [dt.date(2024, 4, 20), dt.date(2024, 4, 29)]


def test_runs_of_successive_years(spark):
    # made-up titles: team a wins 2001-2003 (2002 listed twice) and 2006, team b 1999-2000
    rows = [("a", y) for y in (2003, 2001, 2002, 2002, 2006)] + [("b", 1999), ("b", 2000), ("b", None)]
    runs = M.consecutive_runs(spark.createDataFrame(rows, "team string, year int"), "team", "year", min_len=2)
    assert sorted(tuple(r) for r in runs.collect()) == [("a", 2001, 3), ("b", 1999, 2)]
