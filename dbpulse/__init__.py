"""dbpulse: database-workload analytics on Spark.

Reports over exported database telemetry (activity samples, statement
statistics, plans, bind captures, wait histograms, undo and segment
statistics, catalog and live-session captures). Every report is a lazy
DataFrame transformation: it takes the telemetry DataFrames plus plain
parameters and returns a DataFrame that Catalyst plans and Spark executes.
"""

from dbpulse.session import build_session, ensure_checkpoint_dir
from dbpulse.sources.tables import Telemetry, read_table

__all__ = ["build_session", "ensure_checkpoint_dir", "Telemetry", "read_table"]
