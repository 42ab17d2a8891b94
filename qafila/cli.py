"""Command line: run the daily refresh.

    python -m qafila.cli daily-refresh --source <exports> --root <run folder> [--now ISO-8601]

Exits with status 1 when the health verdict is FAIL (after every table is
written), 0 on PASS.
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="qafila")
    sub = parser.add_subparsers(dest="command", required=True)
    daily = sub.add_parser("daily-refresh", help="bronze, silver, gold and health checks, end to end")
    daily.add_argument("--source", required=True, help="folder of <table>.parquet snapshot and feed exports")
    daily.add_argument("--root", required=True, help="run folder for bronze/silver/gold/reports")
    daily.add_argument("--now", default=None, help="run time, ISO-8601 (default: the current time)")
    daily.add_argument("--jdbc-url", default=None,
                       help="read the database snapshots over JDBC instead of from --source")
    daily.add_argument("--jdbc-properties", default=None,
                       help="file of key=value JDBC options (driver, user, password, ...)")
    daily.add_argument("--jdbc-partitions", type=int, default=8, help="parallel id ranges per table")
    daily.add_argument("--landing", default=None,
                       help="folder with one landing subfolder per feed (<landing>/<feed>/year=/month=/day=/...), "
                            "ingested from files instead of --source")
    daily.add_argument("--landing-feeds", default=None,
                       help="comma-separated feeds that --landing holds (default: all); a missing one is an error")
    daily.add_argument("--metrics", default=None, help="table of rule counts to keep across runs (default: in --root)")
    args = parser.parse_args(argv)

    from qafila.operators.cleaners import SNAPSHOTS
    from qafila.plans.refresh import RunFailed, run_daily
    from qafila.session import build_session
    from qafila.sources.snapshots import jdbc_snapshots, read_exported

    spark = build_session()
    now = args.now or _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0).isoformat()

    def exported(name):
        return read_exported(spark, args.source, name)

    source = exported
    if args.jdbc_url:
        source = jdbc_snapshots(spark, args.jdbc_url, {n: spec.key for n, spec in SNAPSHOTS.items()},
                                _read_properties(args.jdbc_properties), args.jdbc_partitions, exported)
    landing = landing_folders(spark, args.landing, args.landing_feeds) if args.landing else {}
    try:
        verdict = run_daily(spark, source, args.root, now, fail_on_critical=True, landing=landing, metrics=args.metrics)
        verdict.show(truncate=False)
        return 0
    except RunFailed as failed:
        print(str(failed), file=sys.stderr)
        return 1


def landing_folders(spark, landing: str, feeds: str | None = None) -> dict:
    """The landing folder of each named feed, on any file system that Spark reads."""
    from qafila.operators.cleaners import FEEDS

    names = [f.strip() for f in feeds.split(",")] if feeds else list(FEEDS)
    if unknown := set(names) - set(FEEDS):
        raise ValueError(f"unknown feeds: {', '.join(sorted(unknown))}")
    folders = {name: f"{landing.rstrip('/')}/{name}" for name in names}
    for folder in folders.values():
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
            raise FileNotFoundError(f"no landing folder {folder}")
    return folders


def _read_properties(path: str | None) -> dict:
    if not path:
        return {}
    props = {}
    with open(path, encoding="utf-8") as handle:
        for line in handle:
            line = line.strip()
            if line and not line.startswith("#") and "=" in line:
                key, value = line.split("=", 1)
                props[key.strip()] = value.strip()
    return props


if __name__ == "__main__":
    sys.exit(main())
