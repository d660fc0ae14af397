"""Declared schemas of the service tables.

Ids are lower-case hyphenated UUID text, money is DECIMAL(10,2), hours DECIMAL(6,2), timestamps are
UTC instants. ``NULLABLE`` lists the columns that may hold nulls; every other column is declared
non-null by the service schema.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampType()
_MONEY = T.DecimalType(10, 2)
_HOURS = T.DecimalType(6, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "users": _struct(("id", _S), ("email", _S), ("full_name", _S), ("phone", _S),
                     ("city_zone", _S), ("created_at", _TS)),
    "roles": _struct(("id", _S), ("name", _S)),
    "user_roles": _struct(("user_id", _S), ("role_id", _S)),
    "shifts": _struct(("id", _S), ("worker_id", _S), ("platform", _S), ("shift_date", T.DateType()),
                      ("hours_worked", _HOURS), ("gross_earned", _MONEY),
                      ("platform_deductions", _MONEY), ("net_received", _MONEY),
                      ("notes", _S), ("created_at", _TS)),
    "screenshots": _struct(("id", _S), ("shift_id", _S), ("verifier_id", _S), ("image_url", _S),
                           ("status", _S), ("verification_note", _S), ("verified_at", _TS),
                           ("created_at", _TS)),
    "grievances": _struct(("id", _S), ("worker_id", _S), ("platform", _S), ("category", _S),
                          ("description", _S), ("status", _S), ("is_anonymous", T.BooleanType()),
                          ("created_at", _TS), ("cluster_id", _S)),
    "grievance_tags": _struct(("id", _S), ("grievance_id", _S), ("tag_name", _S),
                              ("is_advocate_tag", T.BooleanType()), ("created_at", _TS)),
    "grievance_comments": _struct(("id", _S), ("grievance_id", _S), ("worker_id", _S),
                                  ("comment_text", _S), ("created_at", _TS)),
    "user_profiles": _struct(("id", _S), ("bio", _S), ("avatar_url", _S),
                             ("skills", T.ArrayType(_S)), ("hourly_rate", T.DoubleType()),
                             ("jobs_completed", T.IntegerType()), ("rating", T.DoubleType()),
                             ("updated_at", _TS)),
    "jobs": _struct(("id", _S), ("owner_id", _S), ("title", _S), ("description", _S),
                    ("budget", T.DoubleType()), ("skills", T.ArrayType(_S)), ("status", _S),
                    ("created_at", _TS), ("updated_at", _TS)),
    "applications": _struct(("id", _S), ("job_id", _S), ("applicant_id", _S),
                            ("cover_letter", _S), ("proposed_rate", T.DoubleType()),
                            ("status", _S), ("applied_at", _TS)),
    "api_requests": _struct(("request_id", T.LongType()), ("actor_id", _S), ("method", _S),
                            ("route", _S), ("path_id", _S), ("content_type", _S),
                            ("file_name", _S), ("body", _S), ("sent_at", _TS),
                            ("received_at", _TS)),
}

# Columns the service schema allows to be null; all others are NOT NULL.
NULLABLE: dict[str, set[str]] = {
    "users": {"phone", "city_zone"},
    "roles": set(),
    "user_roles": set(),
    "shifts": {"notes"},
    "screenshots": {"verifier_id", "verification_note", "verified_at"},
    "grievances": {"cluster_id"},
    "grievance_tags": {"is_advocate_tag"},
    "grievance_comments": set(),
    "user_profiles": {"bio", "avatar_url", "hourly_rate"},
    "jobs": set(),
    "applications": {"cover_letter", "proposed_rate"},
    "api_requests": {"actor_id", "path_id", "content_type", "file_name", "body", "sent_at"},
}

# The key that identifies a row of each table.
KEYS: dict[str, list[str]] = {
    "users": ["id"], "roles": ["id"], "user_roles": ["user_id", "role_id"], "shifts": ["id"],
    "screenshots": ["id"], "grievances": ["id"], "grievance_tags": ["id"],
    "grievance_comments": ["id"], "user_profiles": ["id"], "jobs": ["id"],
    "applications": ["id"], "api_requests": ["request_id"],
}

SNAPSHOT_TABLES = [n for n in SCHEMAS if n != "api_requests"]
