"""Data quality: typed load with key counts, and the declared-constraint check.

Each rule is a column predicate evaluated in one pass per table; key and reference rules are
aggregations and anti-joins. Violations come out as (table_name, row_id, rule, column_name).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.sources.schemas import KEYS, NULLABLE, SCHEMAS, SNAPSHOT_TABLES
from gigspark.sources.tables import load_table

# Maximum lengths (in code points) declared by the service schema.
LENGTHS = {
    "users": {"email": 255, "full_name": 255, "phone": 30, "city_zone": 100},
    "shifts": {"platform": 100},
    "grievances": {"platform": 100, "category": 100, "status": 50},
    "screenshots": {"status": 20},
    "grievance_tags": {"tag_name": 100},
}
SCREENSHOT_STATUSES = ("Pending", "Confirmed", "Flagged", "Unverifiable")
MONEY = ("gross_earned", "platform_deductions", "net_received")
# (table, column) -> (referenced table, referenced column)
FOREIGN_KEYS = {
    ("shifts", "worker_id"): ("users", "id"),
    ("screenshots", "shift_id"): ("shifts", "id"),
    ("screenshots", "verifier_id"): ("users", "id"),
    ("grievances", "worker_id"): ("users", "id"),
    ("grievance_tags", "grievance_id"): ("grievances", "id"),
    ("grievance_comments", "grievance_id"): ("grievances", "id"),
    ("grievance_comments", "worker_id"): ("users", "id"),
    ("user_roles", "user_id"): ("users", "id"),
    ("user_roles", "role_id"): ("roles", "id"),
}
CHECKED_TABLES = ("users", "roles", "user_roles", "shifts", "screenshots", "grievances",
                  "grievance_tags", "grievance_comments")


def load_tables(spark: SparkSession, tables_dir: str, names=None, register: bool = True) -> DataFrame:
    """Load every table with its declared schema (a mismatch raises), register each as a temp
    view for later jobs, and count rows, null keys and repeated keys per table."""
    names = list(names or SNAPSHOT_TABLES + ["api_requests"])
    out = None
    for name in names:
        df = load_table(spark, tables_dir, name)
        if register:
            df.createOrReplaceTempView(name)
        key = KEYS[name]
        first = F.col(SCHEMAS[name].fieldNames()[0])
        per_key = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.count_if(first.isNull()).alias("nulls")))
        row = per_key.agg(F.sum("n").cast("bigint").alias("row_count"),
                          F.sum("nulls").cast("bigint").alias("null_key_rows"),
                          F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("bigint")
                          .alias("duplicate_key_rows")).select(F.lit(name).alias("table_name"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def _row_rules(name: str) -> Column:
    """Array of (rule, column) structs broken by one row."""
    v = []
    for f in SCHEMAS[name].fieldNames():
        if f not in NULLABLE[name]:
            v.append((F.col(f).isNull(), "not_null", f))
    for c, n in LENGTHS.get(name, {}).items():
        v.append((F.length(c) > n, "length", c))
    if name == "shifts":
        v.append((F.col("hours_worked") <= 0, "hours_positive", "hours_worked"))
        for c in MONEY:
            v.append((F.col(c) < 0, "money_nonnegative", c))
    if name == "screenshots":
        v.append((~F.col("status").isin(*SCREENSHOT_STATUSES), "status_values", "status"))
    items = [F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(r).alias("rule"), F.lit(c).alias("column_name")))
             for cond, r, c in v]
    return F.filter(F.array(*items), lambda x: x.isNotNull())


def _row_id(name: str) -> Column:
    return F.col("user_id") if name == "user_roles" else F.col("id")


def _broken(name: str, rows: DataFrame, rule: str, column: str) -> DataFrame:
    """``rows`` of a table as breaches of one rule."""
    return rows.select(F.lit(name).alias("table_name"), _row_id(name).alias("row_id"), F.array(*KEYS[name]).alias("row_key"),
                       F.lit(rule).alias("rule"), F.lit(column).alias("column_name"))


def constraint_breaches(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row that breaks a declared rule, with its whole key ``row_key``: not null, length,
    hours > 0, money >= 0, screenshot status values, repeated keys and dangling references."""
    parts = []
    for name in CHECKED_TABLES:
        df = tables[name]
        parts.append(df.select("*", F.explode(_row_rules(name)).alias("v"))
                     .select(F.lit(name).alias("table_name"), _row_id(name).alias("row_id"),
                             F.array(*KEYS[name]).alias("row_key"), "v.rule", "v.column_name"))
        unique_cols = {"user_roles": [["user_id", "role_id"]], "users": [["id"], ["email"]],
                       "screenshots": [["id"], ["shift_id"]]}.get(name, [["id"]])
        for cols in unique_cols:
            repeated = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
            parts.append(_broken(name, df.join(repeated, cols, "left_semi"), "unique_key", ",".join(cols)))
    for (name, col), (ref, ref_col) in FOREIGN_KEYS.items():
        df = tables[name]
        refs = tables[ref].select(F.col(ref_col).alias(col)).distinct()
        orphans = df.filter(F.col(col).isNotNull()).join(refs, col, "left_anti")
        parts.append(_broken(name, orphans, "foreign_key", col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct (table, row id, rule, column) that breaks a declared rule."""
    return constraint_breaches(tables).drop("row_key").distinct()


def mark_violations(tables: dict[str, DataFrame], breaches: DataFrame) -> dict[str, DataFrame]:
    """Per table, every row with ``violations`` (its sorted "rule:column" list, null when clean)
    and ``quarantined``, ready to be written once, partitioned by ``quarantined``. Rows are matched by
    their whole key, so one bad role link leaves the user's other links clean."""
    out = {}
    for name in CHECKED_TABLES:
        df = tables[name].withColumn("_key", F.array(*KEYS[name]))
        v = (breaches.filter(F.col("table_name") == name)
             .groupBy(F.col("row_key").alias("_bad"))
             .agg(F.array_sort(F.collect_set(F.concat_ws(":", "rule", "column_name"))).alias("violations")))
        out[name] = (df.join(v, F.col("_key").eqNullSafe(F.col("_bad")), "left").drop("_key", "_bad")
                     .withColumn("quarantined", F.col("violations").isNotNull()))
    return out
