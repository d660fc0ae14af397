"""Everything the platform holds about its users, as JSON records ready to hand over."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Tables whose rows name their user in a column.
OWNER = {"users": "id", "user_roles": "user_id", "shifts": "worker_id", "grievances": "worker_id", "grievance_comments": "worker_id",
         "user_profiles": "id", "jobs": "owner_id", "applications": "applicant_id"}
#: Tables whose rows belong to the user of another row: column, and that row's table.
OWNED_THROUGH = {"screenshots": ("shift_id", "shifts"), "grievance_tags": ("grievance_id", "grievances")}
#: Columns about other people.
WITHHELD = {"screenshots": ["verifier_id"]}
JSON_OPTIONS = {"ignoreNullFields": "false", "timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def _records(name: str, rows: DataFrame, owner: Column) -> DataFrame:
    columns = [c for c in rows.columns if c not in ["_owner", *WITHHELD.get(name, [])]]
    row_id = "role_id" if name == "user_roles" else "id"
    return rows.select(owner.alias("user_id"), F.lit(name).alias("table_name"), F.col(row_id).alias("row_id"),
                       F.to_json(F.struct(*columns), JSON_OPTIONS).alias("record"))


def user_records(tables: dict[str, DataFrame], user_ids: DataFrame | None = None) -> DataFrame:
    """One row per record of each user in ``user_ids`` (column ``id``; all users if not given): ``user_id``,
    ``table_name``, ``row_id`` and ``record``, the row as JSON with nulls kept."""
    parts = []
    for name, column in OWNER.items():
        rows = tables[name].distinct() if name == "user_roles" else tables[name]
        parts.append(_records(name, rows, F.col(column)))
    for name, (column, through) in OWNED_THROUGH.items():
        owners = tables[through].select(F.col("id").alias(column), F.col(OWNER[through]).alias("_owner"))
        parts.append(_records(name, tables[name].join(owners, column), F.col("_owner")))
    records = parts[0]
    for part in parts[1:]:
        records = records.unionByName(part)
    known = tables["users"].select("id")
    if user_ids is not None:
        known = known.join(user_ids.select("id"), "id", "left_semi")
    return records.join(known.select(F.col("id").alias("user_id")), "user_id", "left_semi")


def write_export(records: DataFrame, path: str) -> None:
    """Write records in the order of users. A user with few records lies in one file, one with very many in
    several; file statistics lead a reader to them, so no folder per user is needed."""
    order = ["user_id", "table_name", "row_id"]
    records.repartitionByRange(*order).sortWithinPartitions(*order).write.option("parquet.block.size", 16 << 20).parquet(path)


def hand_over(spark: SparkSession, export_path: str, user_id: str, path: str) -> None:
    """Write one user's part of an export as JSON lines, reading only what can hold it."""
    own = spark.read.parquet(export_path).filter(F.col("user_id") == user_id)
    own.select(F.to_json(F.struct("table_name", "row_id", "record")).alias("value")).write.text(path)
