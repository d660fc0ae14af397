"""Typed scans of the service tables and writers for new table states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigspark.sources.schemas import KEYS, SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    # Zone-less timestamps are read as UTC instants.
    return isinstance(found, T.TimestampNTZType) and isinstance(declared, T.TimestampType)


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Bind any source's frame (Parquet, ``spark.read.jdbc``, ...) to the declared schema of
    ``name``: the declared columns in declared order, each with its declared type. A missing
    column or an incompatible type raises SchemaMismatch."""
    declared = SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(f"{field.name}: {found[field.name].simpleString()} is not "
                            f"{field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    cols = []
    for field in declared.fields:
        c = F.col(field.name)
        if found[field.name] != field.dataType:
            c = c.cast(field.dataType)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema; raise SchemaMismatch if the file disagrees.

    ``tables_dir`` may also be what a job wrote: a table that the job changed is read in its new state,
    any other from the folder that the job itself started from. Jobs can so build on each other.

    Only the declared columns are selected, in declared order, so later projections prune the
    Parquet scan down to what each query reads.
    """
    folder = tables_dir.rstrip("/")
    if not path_exists(spark, table_path(folder, name)):
        if path_exists(spark, f"{folder}/{name}"):
            return read_state(spark, f"{folder}/{name}", name)
        if path_exists(spark, f"{folder}/_base"):
            return load_table(spark, _base_dir(spark, folder), name)
    return conform_table(spark.read.parquet(table_path(folder, name)), name)


class Tables:
    """Lazy accessor for the tables of one folder: ``t = Tables(spark, d); t.shifts``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = load_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def write_table(df: DataFrame, path: str, name: str | None = None, mode: str = "errorifexists") -> str:
    """Persist a table state as Parquet. Shifts are partitioned by shift month so that date
    filters prune whole folders; other tables are written flat."""
    writer = df.write.mode(mode)
    if name == "shifts":
        df = df.withColumn("shift_month", F.date_format("shift_date", "yyyy-MM"))
        writer = df.write.mode(mode).partitionBy("shift_month")
    writer.parquet(path)
    return path


def read_written_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read back a state written by ``write_table`` with the declared schema (an empty state,
    written without data files, reads as an empty frame)."""
    schema = SCHEMAS[name]
    if name == "shifts":
        schema = T.StructType(schema.fields + [T.StructField("shift_month", T.StringType(), True)])
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[F.col(f.name) for f in SCHEMAS[name].fields])


def read_deleted_keys(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Keys deleted by a change set written with ``write_changes``."""
    schema = T.StructType([SCHEMAS[name][k] for k in KEYS[name]])
    return spark.read.schema(schema).parquet(f"{path}/_deleted")


def _file(spark: SparkSession, path: str):
    """A path with its file system, as Spark itself reaches it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """A small file beside a table's data; its name begins with an underscore, so scans pass it over."""
    fs, p = _file(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def _write_base(spark: SparkSession, out_path: str, base_dir: str) -> None:
    """Name the folder of tables that a change set extends, also for the tables that did not change."""
    for folder in (out_path, out_path.rsplit("/", 1)[0]):
        if not path_exists(spark, f"{folder}/_base"):
            _write_note(spark, f"{folder}/_base", base_dir.rstrip("/"))


def _base_dir(spark: SparkSession, path: str) -> str:
    fs, p = _file(spark, f"{path}/_base")
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_added_rows(spark: SparkSession, rows: DataFrame, out_path: str, name: str, base_dir: str) -> str:
    """Write only the rows an append-only job adds, in the table's layout, with a manifest that
    names the base table they extend. The table's new state is the base plus these files."""
    write_table(rows, out_path, name)
    _write_base(spark, out_path, base_dir)
    return out_path


def write_changes(spark: SparkSession, upserts: DataFrame, out_path: str, name: str, base_dir: str,
                  deleted_keys: DataFrame | None = None) -> str:
    """Write only the rows a job inserts or replaces (``upserts``, whole rows) and the keys it
    deletes, with a manifest naming the base table. The table's new state is the base without
    the replaced or deleted keys, plus the upserts (``read_state``)."""
    key = KEYS[name]
    write_table(upserts, out_path, name)
    _write_note(spark, f"{out_path}/_upsert")
    if deleted_keys is not None:
        deleted_keys.select(*key).distinct().write.mode("errorifexists").parquet(f"{out_path}/_deleted")
    _write_base(spark, out_path, base_dir)
    return out_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file(spark, path)
    return fs.exists(p)


def read_state(spark: SparkSession, out_path: str, name: str) -> DataFrame:
    """A table state written by ``write_table`` (a full state), ``write_added_rows`` (base plus
    added rows) or ``write_changes`` (base merged with upserts and deletions on read)."""
    written = read_written_table(spark, out_path, name)
    if not path_exists(spark, f"{out_path}/_base"):
        return written
    base = load_table(spark, _base_dir(spark, out_path), name)
    key = KEYS[name]
    if path_exists(spark, f"{out_path}/_deleted") or path_exists(spark, f"{out_path}/_upsert"):
        gone = written.select(*key)
        if path_exists(spark, f"{out_path}/_deleted"):
            gone = gone.unionByName(read_deleted_keys(spark, out_path, name))
        base = base.join(gone.distinct(), key, "left_anti")
    return base.unionByName(written)


def export_json(df: DataFrame, path: str) -> str:
    """Write results as JSON Lines documents (nested structs and arrays kept), with null fields
    written as null rather than dropped."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
