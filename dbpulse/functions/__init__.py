"""Column expressions shared by the reports (all native Spark expressions)."""

from dbpulse.functions.expressions import (
    BLANKS, blank_to_null, elapsed_seconds, hour_floor, in_period, keep_null_greatest,
    round_ratio, scaled_ratio, stddev_or_zero, text_prefix, trim_blanks, ts_lit,
)
