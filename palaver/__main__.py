"""Run one named job over a folder of chat tables and write its result as Parquet.

    python -m palaver thread_rollup /data/chat /out/thread_stats [--master local[8]] [--param now=1777593600]
"""

from __future__ import annotations

import argparse
import importlib

MODULES = ("statistics", "history", "queue", "staffing", "tracking", "lifecycle", "requests", "ingest", "upkeep")


def find_job(name: str):
    for module in MODULES:
        mod = importlib.import_module(f"palaver.plans.{module}")
        job = getattr(mod, name, None)
        if callable(job):
            return job
    raise SystemExit(f"unknown job {name!r}")


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="palaver", description=__doc__.splitlines()[0])
    parser.add_argument("job")
    parser.add_argument("folder")
    parser.add_argument("out")
    parser.add_argument("--master", default=None)
    parser.add_argument("--param", action="append", default=[], help="name=value passed to the job")
    args = parser.parse_args(argv)
    from pyspark.sql import SparkSession

    from palaver.session import build_session
    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    params = dict(p.split("=", 1) for p in args.param)
    df = find_job(args.job)(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    df.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
