"""User, profile and jobs-board read jobs over a folder of tables.

Lookups take their keys from the data: the callers and path ids recorded in the request log
(which include ids that do not exist) and the stored rows themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigspark.operators import data_export, jobs, matching, people, quality
from gigspark.session import output_dir
from gigspark.sources.schemas import KEYS, SCHEMAS, SNAPSHOT_TABLES
from gigspark.sources.tables import Tables, read_deleted_keys, read_written_table, write_changes


def users_with_role_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return people.users_with_role(t.users, t.user_roles, t.roles)


def lookup_users_job(spark: SparkSession, tables_dir: str, by: str = "id", basic: bool = True,
                     keys: DataFrame | None = None) -> DataFrame:
    """Resolve keys; by default every caller id in the request log (misses included)."""
    t = Tables(spark, tables_dir)
    if keys is None:
        col = "actor_id" if by == "id" else "email"
        src = t.api_requests if by == "id" else t.users
        keys = src.select(F.col(col).alias("key")).filter(F.col("key").isNotNull())
    return people.lookup_users(people.users_with_role(t.users, t.user_roles, t.roles), keys, by, basic)


def list_profiles_page(spark: SparkSession, tables_dir: str, skip: int = 0, limit: int = 20,
                       ids: DataFrame | None = None) -> DataFrame:
    return people.list_profiles(Tables(spark, tables_dir).user_profiles, ids, skip, limit)


def erase_users_job(spark: SparkSession, tables_dir: str, user_ids: DataFrame | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Erase users and their dependent rows; by default the users that hold no role."""
    t = Tables(spark, tables_dir)
    if user_ids is None:
        user_ids = t.users.join(t.user_roles.select(F.col("user_id").alias("id")), "id", "left_anti").select("id")
    names = ["users", "user_roles", "shifts", "screenshots", "grievances", "grievance_tags", "grievance_comments"]
    out = out_dir or output_dir(spark, "erase_users")
    counts = []
    for name, (upserts, deleted) in people.erasure_changes({n: t[n] for n in names}, user_ids).items():
        write_changes(spark, upserts, f"{out}/{name}", name, tables_dir, deleted)
        deleted_n = read_deleted_keys(spark, f"{out}/{name}", name).select(F.lit(1).alias("d"), F.lit(0).alias("u"))
        upserted = read_written_table(spark, f"{out}/{name}", name).select(F.lit(0).alias("d"), F.lit(1).alias("u"))
        counts.append(deleted_n.unionByName(upserted).agg(
            F.lit(name).alias("table_name"), F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("removed_rows"),
            F.coalesce(F.sum("u"), F.lit(0)).cast("bigint").alias("nulled_rows")))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    result.write.mode("errorifexists").parquet(f"{out}/counts")
    return spark.read.parquet(f"{out}/counts")


def export_user_data_job(spark: SparkSession, tables_dir: str, user_ids: DataFrame | None = None,
                         out_dir: str | None = None) -> DataFrame:
    """Write all records of the given users (column ``id``), by default of everyone, and return them.
    ``data_export.hand_over`` takes a single user's part out of the result."""
    t = Tables(spark, tables_dir)
    out = out_dir or output_dir(spark, "export_user_data")
    names = [*data_export.OWNER, *data_export.OWNED_THROUGH]
    data_export.write_export(data_export.user_records({n: t[n] for n in names}, user_ids), f"{out}/records")
    return spark.read.parquet(f"{out}/records")


def match_workers_to_jobs_job(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    t = Tables(spark, tables_dir)
    return matching.match_workers_to_jobs(t.jobs, t.user_profiles, t.applications, top)


def browse_jobs_page(spark: SparkSession, tables_dir: str, status: str = "open", skip: int = 0,
                     limit: int = 20) -> DataFrame:
    return jobs.browse_jobs(Tables(spark, tables_dir).jobs, status, skip, limit)


def lookup_jobs_job(spark: SparkSession, tables_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Resolve job ids; by default every job id named in the request log."""
    t = Tables(spark, tables_dir)
    if ids is None:
        ids = (t.api_requests.filter(F.col("route").startswith("/jobs/{id}"))
               .select(F.col("path_id").alias("id")).filter(F.col("id").isNotNull()))
    return jobs.lookup_jobs(t.jobs, ids)


def list_applicants_job(spark: SparkSession, tables_dir: str, requests: DataFrame | None = None) -> DataFrame:
    """Applicants per requested job; by default the (job, caller) pairs of the job routes in the
    request log together with every job's own owner."""
    t = Tables(spark, tables_dir)
    if requests is None:
        logged = (t.api_requests.filter(F.col("route").startswith("/jobs/{id}"))
                  .select(F.col("path_id").alias("job_id"), "actor_id"))
        owners = t.jobs.select(F.col("id").alias("job_id"), F.col("owner_id").alias("actor_id"))
        requests = logged.unionByName(owners).filter(F.col("job_id").isNotNull()).distinct()
    return jobs.list_applicants(t.applications, t.jobs, requests)


def load_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_tables(spark, tables_dir)


def check_constraints_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """List violations, then write each table once with its rows split into clean
    (``quarantined=false``) and quarantined (``quarantined=true``, with their rule list)."""
    t = Tables(spark, tables_dir)
    tables = {n: t[n] for n in quality.CHECKED_TABLES}
    out = out_dir or output_dir(spark, "check_constraints")
    quality.constraint_breaches(tables).write.mode("errorifexists").parquet(f"{out}/violations")
    written = spark.read.parquet(f"{out}/violations")
    for name, marked in quality.mark_violations(tables, written).items():
        marked.write.mode("errorifexists").partitionBy("quarantined").parquet(f"{out}/tables/{name}")
    return written.drop("row_key").distinct()


# Reference SQL (DuckDB dialect) for the reads above with their default keys and pages.

USERS_WITH_ROLE_SQL = """
WITH r AS (SELECT ur.user_id, list_sort(list(DISTINCT ro.name)) AS roles
           FROM user_roles ur JOIN roles ro ON ro.id = ur.role_id GROUP BY ur.user_id)
SELECT u.id, u.email, u.full_name, u.phone, u.city_zone, u.created_at,
       coalesce(r.roles, []::VARCHAR[]) AS roles, r.roles[1] AS role
FROM users u LEFT JOIN r ON r.user_id = u.id
"""

LOOKUP_USERS_SQL = """
WITH k AS (SELECT DISTINCT actor_id AS lookup_key FROM api_requests WHERE actor_id IS NOT NULL),
r AS (SELECT ur.user_id, min(ro.name) AS role FROM user_roles ur JOIN roles ro ON ro.id = ur.role_id
      GROUP BY ur.user_id)
SELECT k.lookup_key, u.id IS NOT NULL AS found, u.id, u.full_name, u.city_zone, r.role,
       CAST(NULL AS VARCHAR) AS email, CAST(NULL AS VARCHAR) AS phone,
       CAST(NULL AS TIMESTAMPTZ) AS created_at
FROM k LEFT JOIN users u ON u.id = k.lookup_key LEFT JOIN r ON r.user_id = u.id
"""

LIST_PROFILES_SQL = """
SELECT * FROM user_profiles ORDER BY id LIMIT 20
"""

LOOKUP_JOBS_SQL = """
WITH k AS (SELECT DISTINCT path_id AS lookup_id FROM api_requests
           WHERE starts_with(route, '/jobs/{id}') AND path_id IS NOT NULL)
SELECT k.lookup_id, j.owner_id IS NOT NULL AS found, j.owner_id, j.title, j.budget, j.status,
       j.created_at
FROM k LEFT JOIN jobs j ON j.id = k.lookup_id
"""

LIST_APPLICANTS_SQL = """
WITH req AS (SELECT path_id AS job_id, actor_id FROM api_requests
             WHERE starts_with(route, '/jobs/{id}') AND path_id IS NOT NULL
             UNION SELECT id, owner_id FROM jobs),
owned AS (SELECT DISTINCT r.job_id FROM req r JOIN jobs j ON j.id = r.job_id AND j.owner_id = r.actor_id)
SELECT a.job_id, a.id, a.applicant_id, a.cover_letter, a.proposed_rate, a.status, a.applied_at
FROM applications a WHERE a.job_id IN (SELECT job_id FROM owned)
"""


def _table_counts_sql(name: str, key: list[str], first: str) -> str:
    k = ", ".join(key)
    return (f"SELECT '{name}' AS table_name, CAST(sum(n) AS BIGINT) AS row_count, "
            f"CAST(sum(nulls) AS BIGINT) AS null_key_rows, "
            f"CAST(coalesce(sum(CASE WHEN n > 1 THEN n - 1 END), 0) AS BIGINT) AS duplicate_key_rows "
            f"FROM (SELECT {k}, count(*) AS n, count(*) FILTER (WHERE {first} IS NULL) AS nulls "
            f"FROM {name} GROUP BY {k})")


LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    _table_counts_sql(n, KEYS[n], SCHEMAS[n].fieldNames()[0]) for n in SNAPSHOT_TABLES + ["api_requests"])
