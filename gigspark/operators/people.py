"""Users, roles and profiles: registration, role views, lookups, patches and erasure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import global_page, stable_id
from gigspark.sources.requests import J, first_reason, outcome_cols, requests_of

ROLE_NAMES = ("Worker", "Verifier", "Advocate")


def register_users(api_requests: DataFrame, users: DataFrame, roles: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Create users with one role link each. An e-mail is taken when an existing user or an
    earlier accepted registration holds it exactly. Passwords are never kept.
    Returns (outcomes, user rows to append, user_roles rows to append)."""
    reqs = requests_of(api_requests, "/auth/register")
    opt_ok = F.lit(True)
    for k in ("phone", "city_zone"):
        t = J.type_of(k)
        opt_ok = opt_ok & (t.isNull() | t.isin("STRING", "VOID"))
    body_ok = (J.is_object() & J.is_str("email") & J.is_str("password") & J.is_str("full_name")
               & J.is_str("role") & opt_ok)
    role_ids = F.broadcast(roles.filter(F.col("name").isin(*ROLE_NAMES))
                           .select(F.col("name").alias("role"), F.col("id").alias("role_id")))
    taken = users.select("email").distinct().withColumn("taken", F.lit(True))
    r = (reqs.select("request_id", "received_at", "arrival", F.coalesce(body_ok, F.lit(False)).alias("ok"),
                     J.str("email").alias("email"), J.str("full_name").alias("full_name"),
                     J.str("role").alias("role"), J.str("phone").alias("phone"),
                     J.str("city_zone").alias("city_zone"))
         .join(taken, "email", "left").join(role_ids, "role", "left"))
    candidate = F.col("ok") & F.col("taken").isNull()
    w = Window.partitionBy("email")
    first_ok = F.min(F.when(candidate & F.col("role_id").isNotNull(), F.col("arrival"))).over(w)
    r = r.withColumn("first_ok", first_ok)
    reason = first_reason((~F.col("ok"), "invalid body"),
                          (F.col("taken").isNotNull(), "email taken"),
                          (F.col("first_ok").isNotNull() & (F.col("arrival") > F.col("first_ok")), "email taken"),
                          (F.col("role_id").isNull(), "invalid role"))
    r = r.withColumn("reason", reason).withColumn(
        "user_id", F.when(F.col("reason").isNull(), stable_id(F.lit("user"), F.col("request_id").cast("string"))))
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")), "email", "user_id")
    acc = r.filter(F.col("reason").isNull())
    new_users = acc.select(F.col("user_id").alias("id"), "email", "full_name", "phone", "city_zone",
                           F.col("received_at").alias("created_at"))
    links = acc.select("user_id", "role_id")
    return outcomes, new_users.select(*users.columns), links.select("user_id", "role_id")


def users_with_role(users: DataFrame, user_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """Every user with the sorted distinct names of their roles and the smallest as ``role``."""
    names = F.broadcast(roles.select(F.col("id").alias("role_id"), F.col("name")))
    per_user = (user_roles.join(names, "role_id")
                .groupBy(F.col("user_id").alias("id"))
                .agg(F.array_sort(F.collect_set("name")).alias("roles")))
    return (users.join(per_user, "id", "left")
            .select(*users.columns, F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
                    F.try_element_at(F.coalesce("roles", F.array().cast("array<string>")), F.lit(1)).alias("role")))


def lookup_users(with_role: DataFrame, keys: DataFrame, by: str = "id", basic: bool = True) -> DataFrame:
    """Resolve keys (column ``key``) by id or e-mail; misses come back with found = false."""
    if by not in ("id", "email"):
        raise ValueError("by must be 'id' or 'email'")
    k = keys.select(F.col("key").alias("lookup_key")).distinct()
    u = with_role.withColumn("lookup_key", F.col(by))
    j = k.join(u, "lookup_key", "left")
    full = [F.col(c) if not basic else F.lit(None).cast(t).alias(c)
            for c, t in (("email", "string"), ("phone", "string"), ("created_at", "timestamp"))]
    return j.select("lookup_key", F.col("id").isNotNull().alias("found"), "id", "full_name",
                    "city_zone", "role", *full)


def _patch(reqs_ok: DataFrame, key: str, fields: list[str]) -> DataFrame:
    """Per key and field, the value from the last request that sets the field (an explicit null
    included); ``<field>_set`` tells whether any request set it."""
    aggs = []
    for f in fields:
        setter = F.when(F.col(f"{f}__set"), F.col("arrival"))
        aggs.append(F.max_by(F.struct(F.col(f).alias("v")), setter).alias(f"{f}__last"))
    aggs.append(F.max("arrival").alias("last_arrival"))
    aggs.append(F.max_by("received_at", "arrival").alias("last_received_at"))
    return reqs_ok.groupBy(key).agg(*aggs)


def _apply_patch(state: DataFrame, patched: DataFrame, key: str, fields: list[str], how: str = "inner") -> DataFrame:
    j = state.join(patched, key, how)
    for f in fields:
        j = j.withColumn(f, F.when(F.col(f"{f}__last").isNotNull(), F.col(f"{f}__last.v")).otherwise(F.col(f)))
    return j


def patch_users(api_requests: DataFrame, users: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Self-service edits of full_name, phone and city_zone: an absent key keeps the field, a
    present key sets it (null included, except a null full_name). Returns (outcomes, touched
    users with their new values, new users state)."""
    fields = ["full_name", "phone", "city_zone"]
    reqs = requests_of(api_requests, "/auth/me")
    ok = J.is_object()
    for f in fields:
        t = J.type_of(f)
        ok = ok & (t.isNull() | (t == "STRING") | ((t == "VOID") & F.lit(f != "full_name")))
    known = users.select(F.col("id").alias("actor_id"), F.lit(True).alias("known"))
    r = reqs.join(known, "actor_id", "left").select(
        "request_id", "actor_id", "arrival", "received_at", F.coalesce(ok, F.lit(False)).alias("ok"),
        F.col("known"), *[J.str(f).alias(f) for f in fields], *[J.present(f).alias(f"{f}__set") for f in fields])
    reason = first_reason((~F.col("ok"), "invalid body"), (F.col("known").isNull(), "not found"))
    r = r.withColumn("reason", reason)
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")), F.col("actor_id").alias("user_id"))
    patched = _patch(r.filter(F.col("reason").isNull()), "actor_id", fields).withColumnRenamed("actor_id", "id")
    touched = _apply_patch(users, patched, "id", fields).select("id", *fields)
    touched_ids = touched.select("id").withColumn("touched", F.lit(True))
    new_state = (users.join(touched_ids, "id", "left").join(
        touched.select("id", *[F.col(f).alias(f"n_{f}") for f in fields]), "id", "left")
        .select(*[F.when(F.col("touched"), F.col(f"n_{c}")).otherwise(F.col(c)).alias(c) if c in fields
                  else F.col(c) for c in users.columns]))
    return outcomes, touched, new_state


PROFILE_FIELDS = ["bio", "avatar_url", "skills", "hourly_rate"]


def upsert_profiles(api_requests: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Profile edits by their owner; a missing profile is created with defaults before the
    patches apply; updated_at is the arrival of the last accepted request. Returns (outcomes,
    touched profiles, new user_profiles state)."""
    reqs = requests_of(api_requests, "/users/me")
    ok = J.is_object() & F.col("actor_id").isNotNull()
    for f, types in (("bio", ("STRING", "VOID")), ("avatar_url", ("STRING", "VOID"))):
        t = J.type_of(f)
        ok = ok & (t.isNull() | t.isin(*types))
    skills_t = J.type_of("skills")
    ok = ok & (skills_t.isNull() | J.is_str_array("skills"))
    rate_t = J.type_of("hourly_rate")
    ok = ok & (rate_t.isNull() | (rate_t == "VOID") | J.is_num("hourly_rate"))
    r = reqs.select("request_id", "actor_id", "arrival", "received_at", F.coalesce(ok, F.lit(False)).alias("ok"),
                    J.str("bio").alias("bio"), J.str("avatar_url").alias("avatar_url"),
                    J.str_array("skills").alias("skills"), J.num("hourly_rate").alias("hourly_rate"),
                    *[J.present(f).alias(f"{f}__set") for f in PROFILE_FIELDS])
    reason = first_reason((~F.col("ok"), "invalid body"))
    r = r.withColumn("reason", reason)
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")), F.col("actor_id").alias("profile_id"))
    patched = _patch(r.filter(F.col("reason").isNull()), "actor_id", PROFILE_FIELDS).withColumnRenamed("actor_id", "id")
    defaults = patched.select("id").join(profiles.select("id"), "id", "left_anti").select(
        "id", F.lit(None).cast("string").alias("bio"), F.lit(None).cast("string").alias("avatar_url"),
        F.array().cast("array<string>").alias("skills"), F.lit(None).cast("double").alias("hourly_rate"),
        F.lit(0).alias("jobs_completed"), F.lit(0.0).alias("rating"),
        F.lit(None).cast("timestamp").alias("updated_at"))
    base = profiles.unionByName(defaults)
    touched = (_apply_patch(base, patched, "id", PROFILE_FIELDS)
               .withColumn("updated_at", F.col("last_received_at"))
               .select(*profiles.columns))
    new_state = base.join(touched.select("id"), "id", "left_anti").unionByName(touched)
    return outcomes, touched, new_state


def list_profiles(profiles: DataFrame, ids: DataFrame | None = None, skip: int = 0, limit: int = 20) -> DataFrame:
    """The profiles for given ids (column ``id``), or a page in id order."""
    if ids is not None:
        return profiles.join(ids.select("id").distinct(), "id", "left_semi")
    return global_page(profiles, [F.col("id")], skip, limit).drop("position")


def erase_users(tables: dict[str, DataFrame], user_ids: DataFrame) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Remove users and everything that refers to them: role links, their shifts and those
    shifts' screenshots, their complaints with all tags and comments, and every comment they
    wrote. Screenshots they verified stay, with verifier_id cleared. Returns (per-table counts,
    new states of the seven tables)."""
    gone = user_ids.select(F.col("id").alias("uid")).distinct()
    users, user_roles = tables["users"], tables["user_roles"]
    shifts, shots = tables["shifts"], tables["screenshots"]
    grievances, tags, comments = tables["grievances"], tables["grievance_tags"], tables["grievance_comments"]

    def keep(df, col, ids):
        return df.join(ids.select(F.col(ids.columns[0]).alias(col)), col, "left_anti").select(*df.columns)

    gone_shifts = shifts.join(gone.select(F.col("uid").alias("worker_id")), "worker_id", "left_semi").select("id")
    gone_gr = grievances.join(gone.select(F.col("uid").alias("worker_id")), "worker_id", "left_semi").select("id")
    new = {
        "users": keep(users, "id", gone),
        "user_roles": keep(user_roles, "user_id", gone),
        "shifts": keep(shifts, "worker_id", gone),
        "grievances": keep(grievances, "worker_id", gone),
        "grievance_tags": keep(tags, "grievance_id", gone_gr),
        "grievance_comments": keep(keep(comments, "grievance_id", gone_gr), "worker_id", gone),
    }
    remaining_shots = keep(shots, "shift_id", gone_shifts)
    flagged = gone.select(F.col("uid").alias("verifier_id"), F.lit(True).alias("erased_verifier"))
    new["screenshots"] = (remaining_shots.join(flagged, "verifier_id", "left")
                          .withColumn("verifier_id", F.when(F.col("erased_verifier"), F.lit(None).cast("string"))
                                      .otherwise(F.col("verifier_id")))
                          .select(*shots.columns))
    return erasure_counts(tables, new, user_ids), new


def erasure_counts(before: dict[str, DataFrame], after: dict[str, DataFrame], user_ids: DataFrame) -> DataFrame:
    """Rows removed per table, and verifier ids cleared in screenshots."""
    gone = user_ids.select(F.col("id").alias("verifier_id")).distinct()
    parts = []
    for name in ("users", "user_roles", "shifts", "screenshots", "grievances", "grievance_tags",
                 "grievance_comments"):
        parts.append(before[name].select(F.lit(name).alias("table_name"), F.lit(1).alias("removed"), F.lit(0).alias("nulled")))
        parts.append(after[name].select(F.lit(name).alias("table_name"), F.lit(-1).alias("removed"), F.lit(0).alias("nulled")))
    kept = before["screenshots"].join(after["screenshots"].select("id").distinct(), "id", "left_semi")
    parts.append(kept.join(gone, "verifier_id", "left_semi")
                 .select(F.lit("screenshots").alias("table_name"), F.lit(0).alias("removed"), F.lit(1).alias("nulled")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name").agg(F.sum("removed").cast("bigint").alias("removed_rows"),
                                         F.sum("nulled").cast("bigint").alias("nulled_rows"))


def erasure_changes(tables: dict[str, DataFrame], user_ids: DataFrame) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Per table (rows to replace, keys to delete) for erasing ``user_ids``: the same result as
    ``erase_users`` expressed as a change set. Every deletion is a semi-join against the erased
    ids or against rows already found, so the large tables are only read."""
    gone = user_ids.select(F.col("id").alias("uid")).distinct()

    def hit(df, col, ids):
        return df.join(ids.select(F.col(ids.columns[0]).alias(col)).distinct(), col, "left_semi").select(*df.columns)

    users, user_roles, shifts = tables["users"], tables["user_roles"], tables["shifts"]
    shots, grievances = tables["screenshots"], tables["grievances"]
    tags, comments = tables["grievance_tags"], tables["grievance_comments"]
    gone_shifts = hit(shifts, "worker_id", gone).select("id")
    gone_shots = hit(shots, "shift_id", gone_shifts).select("id")
    gone_gr = hit(grievances, "worker_id", gone).select("id")
    gone_comments = hit(comments, "grievance_id", gone_gr).select("id").unionByName(
        hit(comments, "worker_id", gone).select("id")).distinct()
    nulled = (hit(shots, "verifier_id", gone).join(gone_shots, "id", "left_anti")
              .withColumn("verifier_id", F.lit(None).cast("string")).select(*shots.columns))
    empty = {n: tables[n].limit(0) for n in tables}
    return {
        "users": (empty["users"], hit(users, "id", gone).select("id")),
        "user_roles": (empty["user_roles"], hit(user_roles, "user_id", gone).select("user_id", "role_id")),
        "shifts": (empty["shifts"], gone_shifts),
        "screenshots": (nulled, gone_shots),
        "grievances": (empty["grievances"], gone_gr),
        "grievance_tags": (empty["grievance_tags"], hit(tags, "grievance_id", gone_gr).select("id")),
        "grievance_comments": (empty["grievance_comments"], gone_comments),
    }
