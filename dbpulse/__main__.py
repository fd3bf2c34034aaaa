"""Run one report over a telemetry folder: ``python -m dbpulse <report> <folder> [--set NAME=VALUE] [--out DIR]``.

Without ``--out`` the first rows are shown; with it the report is written
as Parquet (overwriting that folder).
"""

from __future__ import annotations

import argparse
import inspect

from dbpulse import runners
from dbpulse.session import build_session


def _reports() -> list[str]:
    return sorted(n for n, f in inspect.getmembers(runners, inspect.isfunction)
                  if f.__module__ == runners.__name__ and not n.startswith("_"))


def _parameter(text: str) -> tuple[str, object]:
    """``name=value``; commas make a tuple, and whole numbers are read as such, but for statement ids."""
    name, _, value = text.partition("=")
    if name == "sql_ids":
        return name, tuple(value.split(","))
    parts = [int(v) if name != "sql_id" and v.lstrip("-").isdigit() else v for v in value.split(",")]
    return name, parts[0] if len(parts) == 1 else tuple(parts)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dbpulse", description=__doc__)
    parser.add_argument("report", choices=_reports())
    parser.add_argument("folder", help="folder holding the telemetry tables")
    parser.add_argument("--out", help="write the report here as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--set", action="append", default=[], type=_parameter, metavar="NAME=VALUE",
                        help="a parameter of the report, such as period=2026-03-02,2026-03-04")
    args = parser.parse_args(argv)
    spark = build_session()
    df = getattr(runners, args.report)(spark, args.folder, **dict(args.set))
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.rows, truncate=60)


if __name__ == "__main__":
    main()
