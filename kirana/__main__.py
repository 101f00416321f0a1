"""Command line: ``python -m kirana <command> ...``.

    python -m kirana list
    python -m kirana run <job> --source DIR [--out DIR] [--show N]
    python -m kirana ingest --source DIR --out DIR
    python -m kirana refresh --source DIR --root DIR --run-date YYYY-MM-DD
    python -m kirana forecast --source DIR --out DIR
"""

from __future__ import annotations

import argparse
import datetime as dt


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kirana")
    parser.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and print or write its result")
    run.add_argument("job")
    run.add_argument("--source", required=True, help="folder holding the raw tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20)
    ing = sub.add_parser("ingest", help="write the sales fact and the quarantine")
    ing.add_argument("--source", required=True)
    ing.add_argument("--out", required=True)
    ref = sub.add_parser("refresh", help="nightly load and rebuild of the dashboard tables")
    ref.add_argument("--source", required=True)
    ref.add_argument("--root", required=True)
    ref.add_argument("--run-date", required=True, type=dt.date.fromisoformat)
    fc = sub.add_parser("forecast", help="monthly backtest, model choice and published forecast")
    fc.add_argument("--source", required=True)
    fc.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    from kirana.registry import JOBS
    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return

    from kirana.session import build_session, ensure_checkpoint_dir
    spark = build_session(args.master)
    ensure_checkpoint_dir(spark)
    if args.command == "run":
        df = JOBS[args.job](spark, args.source)
        if args.out:
            from kirana.sources.writers import replace_table
            print(replace_table(df, args.out))
        else:
            df.show(args.show, truncate=False)
    elif args.command == "ingest":
        from kirana.plans.ingest import run_ingest
        run_ingest(spark, args.source, f"{args.out}/fact", f"{args.out}/quarantine")
    elif args.command == "refresh":
        from kirana.plans.refresh import run_refresh
        run_refresh(spark, args.source, args.root, args.run_date).show(truncate=False)
    elif args.command == "forecast":
        from kirana.plans.forecast import run_monthly_forecast
        print(run_monthly_forecast(spark, args.source, args.out))


if __name__ == "__main__":
    main()
