"""Column helpers shared by the operators: time parameters, rounding, look-back windows, paging."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gigspark.session import checkpoint_root

ColumnOrName = Column | str

# The reporting instant of the snapshot the jobs run against (UTC).
SNAPSHOT_AS_OF = "2024-04-29 12:00:00"


def as_of_ts(as_of: str | _dt.datetime | None = None) -> Column:
    """The reporting instant as a timestamp literal; replaces NOW()."""
    if as_of is None:
        as_of = SNAPSHOT_AS_OF
    if isinstance(as_of, _dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(str(as_of)))


def as_of_date(as_of: str | _dt.datetime | None = None) -> Column:
    """Today: the date of the reporting instant."""
    return F.to_date(as_of_ts(as_of))


def python_date(as_of: str | _dt.datetime | _dt.date | None = None) -> _dt.date:
    """The date of ``as_of`` on the driver, for literal date bounds that prune Parquet scans."""
    if as_of is None:
        as_of = SNAPSHOT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of).strip()[:10])


def python_ts(as_of: str | _dt.datetime | None = None) -> _dt.datetime:
    """The reporting instant with its zone, UTC unless given, so that literals made of it do not
    depend on the time zone of the machine."""
    if as_of is None:
        as_of = SNAPSHOT_AS_OF
    if not isinstance(as_of, _dt.datetime):
        as_of = _dt.datetime.fromisoformat(str(as_of).strip())
    return as_of if as_of.tzinfo else as_of.replace(tzinfo=_dt.timezone.utc)


def clamp_days(days, default: int, cap: int | None = None, negative_is_default: bool = True) -> int:
    """Day parameter: missing, unparsable or zero means ``default``; negative also means the
    default unless ``negative_is_default`` is false; above ``cap`` means ``cap``."""
    try:
        n = int(str(days).strip()) if days is not None else 0
    except ValueError:
        n = 0
    if n == 0 or (n < 0 and negative_is_default):
        n = default
    if cap is not None and n > cap:
        n = cap
    return n


def since_date(as_of, days: int) -> _dt.date:
    """Lower bound of a strict look-back on a date column: shift_date > today - days."""
    return python_date(as_of) - _dt.timedelta(days=days)


def round_half_up(c: ColumnOrName, scale: int, precision: int = 12) -> Column:
    """Round half away from zero to ``scale`` digits as DECIMAL(precision, scale).

    The value is first taken to 9 decimal digits, which absorbs floating-point summation noise
    so that results do not depend on aggregation order.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("decimal(38,9)"), scale).cast(f"decimal({precision},{scale})")


def round_half_even(c: ColumnOrName, scale: int) -> Column:
    """Banker's rounding to ``scale`` digits, as a double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c.cast("decimal(38,9)"), scale).cast("double")


def compared_text(c: Column) -> Column:
    """Free text as it is compared: lower case, single blanks inside and none around; Unicode's white space
    counts as such."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def rank_within(partition_by: Sequence[ColumnOrName], order_by: Sequence[Column]) -> Column:
    """1-based rank of each row inside its partition; the order must end in a unique key."""
    return F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))


def page_within(df: DataFrame, partition_by: Sequence[ColumnOrName], order_by: Sequence[Column],
                offset: int, limit: int, rank_col: str = "rank") -> DataFrame:
    """Ranks ``offset + 1`` to ``offset + limit`` of every partition.

    Spark plans the rank filter as a per-partition group limit, so each key keeps at most
    ``offset + limit`` rows before the window is evaluated.
    """
    ranked = df.withColumn(rank_col, rank_within(partition_by, order_by))
    return ranked.filter((F.col(rank_col) > offset) & (F.col(rank_col) <= offset + limit))


def global_page(df: DataFrame, order_by: Sequence[Column], offset: int, limit: int,
                position_col: str = "position") -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` of the whole ordered frame with their position.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its best ``offset + limit`` rows,
    so no full sort and no single-partition window over the input.
    """
    top = df.orderBy(*order_by).limit(offset + limit)
    w = Window.orderBy(*order_by)
    ranked = top.withColumn(position_col, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(position_col) > offset)


def hex8(*cols: ColumnOrName) -> Column:
    """Eight upper-case hex digits derived from the inputs, stable across reruns."""
    return F.upper(F.substring(F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]), 256), 1, 8))


def stable_id(*cols: ColumnOrName) -> Column:
    """A UUID-shaped id hashed from stable inputs, so retries of a job produce the same ids."""
    h = F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c) if isinstance(c, str) else c, F.lit("")) for c in cols]), 256)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def global_rank(df: DataFrame, order_by: Sequence[str], rank_col: str = "seq") -> DataFrame:
    """Dense 1-based rank of every row by ``order_by``, which must end in a unique key.

    Rows are dealt over tasks by ranges of the order and numbered within each; a range's first rank is
    the number of rows in the ranges before it. Only these counts, one per task, pass the driver. The
    numbered rows are checkpointed, since a second run could cut the ranges elsewhere.
    """
    checkpoint_root(df.sparkSession)
    numbered = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
                .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    # The upper bits of the number tell the task, the lower 33 the row.
    task = F.shiftright("_at", 33)
    sizes = numbered.groupBy(task.alias("task")).agg(F.count(F.lit(1)).alias("n")).orderBy("task").collect()
    rows = dict(sizes)
    first = F.lit(list(accumulate([rows.get(i, 0) for i in range(max(rows, default=0))], initial=1))).cast("array<long>")
    return (numbered.withColumn(rank_col, F.get(first, task.cast("int")) + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_at"))
