"""Run one ready-made job: ``python -m tidepool <job> <base_dir> [--date DAY] [--table PATH] [--out PATH] [--show N]``."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from tidepool.plans.registry import JOBS
from tidepool.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tidepool", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("--date", type=dt.date.fromisoformat, help="day that a daily job reports on; yesterday (UTC) if not given")
    parser.add_argument("--table", help="table that a daily job writes its partition to")
    parser.add_argument("--out", help="write the result as Parquet to this path")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    known = inspect.signature(JOBS[args.job]).parameters
    options = {}
    for option, value, name in (("--date", args.date, "as_of"), ("--table", args.table, "table_path")):
        if value and name not in known:
            parser.error(f"{args.job} takes no {option}")
        if value:
            options[name] = value
    if "as_of" in known:
        options.setdefault("as_of", dt.datetime.now(dt.timezone.utc).date() - dt.timedelta(days=1))
    spark = build_session(args.master)
    result = JOBS[args.job](spark, args.base_dir, **options)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
