"""Collect what is known about statements: ``python -m dbpulse.jobs.dossier <folder> <out> <sql_id>...``.

Writes the overview, plan texts, mean cost per plan and captured bind values
as Parquet, each to its own folder below ``out``.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from dbpulse.jobs.digest import write_reports
from dbpulse.operators import tuning, workload
from dbpulse.plans import listing
from dbpulse.session import build_session
from dbpulse.sources.tables import Telemetry


def write_dossier(spark: SparkSession, base_dir: str, out_dir: str, sql_ids: Sequence[str]) -> DataFrame:
    """Write the statements' overview, plans, plan costs and binds to ``out_dir`` and list what was written."""
    t = Telemetry(spark, base_dir)
    return write_reports(spark, {
        "overview": tuning.statement_dossier(t.session_samples, t.sqlstat_deltas, t.sql_texts, t.db_objects, sql_ids),
        "plan_texts": listing.plan_listing(tuning.of_statements(t.plan_lines, sql_ids)),
        "plan_costs": workload.plan_history(tuning.of_statements(t.sqlstat_deltas, sql_ids), t.snap_calendar),
        "binds": workload.bind_history(tuning.of_statements(t.bind_captures, sql_ids)),
    }, out_dir)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dbpulse.jobs.dossier", description=__doc__)
    parser.add_argument("folder", help="folder holding the telemetry tables")
    parser.add_argument("out", help="folder to write to; earlier reports there are replaced")
    parser.add_argument("sql_id", nargs="+", help="statements to look up")
    args = parser.parse_args(argv)
    write_dossier(build_session(), args.folder, args.out, args.sql_id).show(truncate=False)


if __name__ == "__main__":
    main()
