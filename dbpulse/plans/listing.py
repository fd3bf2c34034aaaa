"""Plan listings and cardinality misestimates from stored plan lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def plan_listing(plan_lines: DataFrame, sql_id: str | None = None,
                 plan_hash_value: int | None = None) -> DataFrame:
    """One indented plan text per source, statement, plan and child cursor.

    Each line reads ``id``, a space, two spaces per depth level, the
    operation, then the options and the object name when present.  Lines
    are ordered by id inside the group with ``array_sort`` over collected
    (id, text) pairs; a plan's line count is bounded by the plan's size, not
    by the data volume.  Stored plans hold each line once, so lines are
    not de-duplicated.
    """
    df = plan_lines
    if sql_id is not None:
        df = df.where(F.col("sql_id") == sql_id)
    if plan_hash_value is not None:
        df = df.where(F.col("plan_hash_value") == plan_hash_value)
    text = F.concat(
        F.col("id").cast("string"), F.lit(" "),
        F.repeat(F.lit(" "), (F.coalesce(F.col("depth"), F.lit(0)) * 2).cast("int")),
        F.col("operation"),
        F.when(F.col("options").isNotNull(), F.concat(F.lit(" "), F.col("options"))).otherwise(F.lit("")),
        F.when(F.col("object_name").isNotNull(), F.concat(F.lit(" "), F.col("object_name")))
        .otherwise(F.lit("")))
    keys = ["plan_source", "sql_id", "plan_hash_value", "child_number"]
    lines = df.select(*keys, F.struct("id", text.alias("t")).alias("l"))
    g = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"),
                                 F.array_sort(F.collect_list("l")).alias("ls"))
    return g.select(*keys, "lines", F.array_join(F.transform("ls", lambda x: x["t"]), "\n")
                    .alias("plan_text")).orderBy(*keys)


def plan_misestimates(plan_lines: DataFrame, min_ratio: float = 10) -> DataFrame:
    """Cached plan lines whose actual rows and estimated rows times starts differ by a factor.

    Both sides are floored at 1; ``direction`` is 'under' when the actual
    rows exceed the estimate, else 'over'.
    """
    df = plan_lines.where((F.col("plan_source") == "cursor") & F.col("cardinality").isNotNull()
                          & F.col("last_starts").isNotNull() & F.col("last_output_rows").isNotNull())
    est = F.greatest(F.col("cardinality") * F.col("last_starts"), F.lit(1))
    act = F.greatest(F.col("last_output_rows"), F.lit(1))
    d = df.select("sql_id", "plan_hash_value", "child_number", "id", "operation", "options",
                  "object_name", est.cast("long").alias("est_rows"), act.cast("long").alias("actual_rows"))
    ratio = (F.greatest("est_rows", "actual_rows").cast("double")
             / F.least("est_rows", "actual_rows").cast("double"))
    d = d.withColumn("ratio", ratio)
    return d.where(F.col("ratio") >= F.lit(float(min_ratio))).withColumn(
        "direction", F.when(F.col("actual_rows") > F.col("est_rows"), F.lit("under")).otherwise(F.lit("over"))
    ).orderBy(F.col("ratio").desc(), "sql_id", "plan_hash_value", "child_number", "id")
