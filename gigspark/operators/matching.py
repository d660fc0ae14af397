"""Finding the worker profiles that fit open jobs best.

Profiles with the same skills are ranked once among themselves, and jobs with the same skills are matched
once. The skill sets of jobs and of profiles are dealt into the cells of a grid. A cell counts what its sets
share and hands on only the best few for each job, so neither the pairs of sets nor the workers who share a
skill are ever listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigspark.functions.common import global_rank
from gigspark.functions.overlaps import numbered, shared_counts

#: Skill sets of a cell on the side of the jobs and of the profiles; sets of jobs that are ranked at a time.
NEEDS_PER_CELL, OFFERS_PER_CELL, NEEDS_AT_A_TIME = 1_000, 4_000, 64


def compared_skills(skills: Column) -> Column:
    """Distinct skills in lower case without surrounding white space, sorted; null and blank ones left out."""
    plain = F.transform(skills, lambda s: F.lower(F.regexp_replace(s, r"(?U)^\s+|\s+$", "")))
    return F.array_sort(F.array_distinct(F.filter(plain, lambda s: s != "")))


def _best_sets(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each ``needs`` of a cell the first ``reach`` sets by shared skills, then standing."""
    cell = pa.Table.from_batches(batches).combine_chunks()
    skills, standing = cell["skills"].combine_chunks(), cell["standing"].to_numpy()
    token = numbered(skills.flatten().dictionary_encode().indices.to_numpy())
    row = np.repeat(np.arange(len(skills)), pc.list_value_length(skills).to_numpy())
    reach = cell["reach"].to_numpy()
    # Jobs with a similar reach are ranked together.
    jobs = np.flatnonzero(reach > 0)
    jobs = jobs[np.argsort(reach[jobs])]
    sets = np.flatnonzero(reach == 0)
    sets = sets[np.argsort(standing[sets])]
    if not len(jobs) or not len(sets):
        return
    sides = []
    for side in (jobs, sets):
        place = np.full(len(skills), -1)
        place[side] = np.arange(len(side))
        mine = place[row] >= 0
        sides += [place[row[mine]], token[mine], len(side)]
    shared = shared_counts(*sides)
    for start in range(0, len(jobs), NEEDS_AT_A_TIME):
        some = jobs[start:start + NEEDS_AT_A_TIME]
        most = min(int(reach[some].max()), len(sets))
        # Smaller is better; all values differ.
        order = np.arange(len(sets)) - shared[start:start + NEEDS_AT_A_TIME].astype(np.int64) * len(sets)
        best = np.sort(np.partition(order, most - 1, axis=1)[:, :most], axis=1)
        x, y = ((best < 0) & (np.arange(most) < reach[some][:, None])).nonzero()
        found = best[x, y]
        yield pa.RecordBatch.from_arrays(
            [skills.take(pa.array(some[x])), pa.array(reach[some][x]), pa.array(standing[sets[found % len(sets)]]), pa.array(-(found // len(sets)))],
            ["needs", "reach", "standing", "shared"])


def match_workers_to_jobs(jobs: DataFrame, profiles: DataFrame, applications: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` profiles per open job by number of shared skills, then rating, then id, without the
    job's owner and its applicants."""
    wanted = (jobs.filter(F.col("status") == "open")
              .select(F.col("id").alias("job_id"), "owner_id", compared_skills(F.col("skills")).alias("needs"))
              .filter(F.size("needs") > 0))
    barred = (wanted.select("job_id", F.col("owner_id").alias("worker_id"))
              .unionByName(applications.join(wanted, "job_id", "left_semi")
                           .select("job_id", F.col("applicant_id").alias("worker_id")))
              .filter("worker_id is not null").distinct())
    # Whoever is barred can push a candidate down by one place at most.
    reach = wanted.join(barred.groupBy("job_id").agg(F.count(F.lit(1)).alias("barred")), "job_id", "left").select(
        "job_id", "needs", (F.coalesce("barred", F.lit(0)) + top).alias("reach"))
    needs = reach.groupBy("needs").agg(F.max("reach").alias("reach"))
    most, n_needs = needs.agg(F.max("reach"), F.count(F.lit(1))).first()
    most = most or top

    best = Window.partitionBy("offers").orderBy(F.desc("rating"), "worker_id")
    offers = (profiles.select(F.col("id").alias("worker_id"), "rating", compared_skills(F.col("skills")).alias("offers"))
              .filter(F.size("offers") > 0))
    members = offers.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= most)
    # Skill sets stand in the order of their best members.
    sets = global_rank(members.filter("place = 1"), [F.desc("rating"), "worker_id"], "standing").select("offers", "standing")

    rows, cols = max(1, -(-n_needs // NEEDS_PER_CELL)), max(1, -(-sets.count() // OFFERS_PER_CELL))
    zero = F.lit(0).cast("long")
    each_row, each_col = (F.explode(F.sequence(zero, F.lit(n - 1).cast("long"))) for n in (rows, cols))
    dealt = (needs.select(F.pmod(F.xxhash64("needs"), F.lit(rows)).alias("row"), each_col.alias("col"),
                          F.col("needs").alias("skills"), "reach", zero.alias("standing"))
             .unionByName(sets.select(each_row.alias("row"), F.pmod("standing", F.lit(cols)).alias("col"),
                                      F.col("offers").alias("skills"), zero.alias("reach"), "standing")))
    # A set's first member comes after those of the sets before it, and its others after the first.
    turn = F.row_number().over(Window.partitionBy("needs").orderBy(F.desc("shared"), "standing"))
    pairs = (dealt.repartition(min(rows * cols, 10_000), "row", "col").groupBy("row", "col")
             .applyInArrow(_best_sets, "needs array<string>, reach long, standing long, shared long")
             .withColumn("turn", turn).filter(F.col("turn") <= F.col("reach")))
    order = [F.desc("shared"), F.desc("rating"), "worker_id"]
    fitting = (pairs.join(sets, "standing").join(members, "offers").filter(F.col("turn") + F.col("place") - 1 <= F.col("reach"))
               .withColumn("place", F.row_number().over(Window.partitionBy("needs").orderBy(*order)))
               .filter(F.col("place") <= most).select("needs", "offers", "worker_id", "rating", "place"))
    return (reach.join(fitting, "needs").filter(F.col("place") <= F.col("reach"))
            .join(barred, ["job_id", "worker_id"], "left_anti")
            .withColumn("rank", F.row_number().over(Window.partitionBy("job_id").orderBy("place")))
            .filter(F.col("rank") <= top)
            .select("job_id", "rank", "worker_id", F.array_intersect("needs", "offers").alias("shared_skills"), "rating"))
