"""Shift ingest: single-shift submissions and uploaded CSV files, validated set-wise.

CSV bodies are split into lines and fields with quote-aware expressions in the JVM; columns are bound by
the header's names, so column order and extra columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigspark.functions.common import stable_id
from gigspark.sources.requests import J, first_reason, outcome_cols, requests_of
from gigspark.sources.schemas import SCHEMAS

REQUIRED_CSV = ("platform", "shift_date", "hours_worked", "gross_earned", "platform_deductions")
OPTIONAL_CSV = ("net_received", "notes")
MONEY = ("gross_earned", "platform_deductions", "net_received")
PLAIN_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def _to_money(c: Column, precision: int = 10) -> Column:
    """Round half-up to cents; null when the value does not fit the column's precision."""
    return F.round(c.try_cast("decimal(38,9)"), 2).try_cast(f"decimal({precision},2)")


def record_shifts(api_requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply single-shift submissions: the owner is the caller, today is the arrival date.
    Returns (outcomes, the new shift rows to append)."""
    reqs = requests_of(api_requests, "/shifts")
    date_txt = J.str("shift_date")
    sd = F.when(date_txt.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(date_txt, "yyyy-MM-dd"))
    notes_t = J.type_of("notes")
    body_ok = (J.is_object() & J.is_str("platform") & sd.isNotNull()
               & J.is_num("hours_worked") & J.is_num("gross_earned")
               & J.is_num("platform_deductions") & J.is_num("net_received")
               & (notes_t.isNull() | notes_t.isin("STRING", "VOID")))
    hours = F.round(F.expr("try_variant_get(v, '$.hours_worked', 'decimal(38,9)')"), 2)
    money = {k: F.round(F.expr(f"try_variant_get(v, '$.{k}', 'decimal(38,9)')"), 2) for k in MONEY}
    r = reqs.select("request_id", "actor_id", "received_at", F.coalesce(body_ok, F.lit(False)).alias("ok"),
                    J.str("platform").alias("platform"), sd.alias("shift_date"),
                    hours.alias("hours"), *[m.alias(k) for k, m in money.items()],
                    J.str("notes").alias("notes"))
    fits = (F.col("hours").try_cast("decimal(6,2)").isNotNull()
            & F.col("gross_earned").try_cast("decimal(10,2)").isNotNull()
            & F.col("platform_deductions").try_cast("decimal(10,2)").isNotNull()
            & F.col("net_received").try_cast("decimal(10,2)").isNotNull())
    bad = ((F.col("hours") <= 0) | (F.col("gross_earned") < 0) | (F.col("platform_deductions") < 0)
           | (F.col("net_received") < 0) | (F.length("platform") > 100) | ~fits
           | F.col("actor_id").isNull())
    reason = first_reason((~F.col("ok"), "invalid body"),
                          (F.col("shift_date") > F.to_date("received_at"), "future date"),
                          (bad, "constraint"))
    r = r.withColumn("reason", reason)
    acc = F.col("reason").isNull()
    outcomes = r.select("request_id", *outcome_cols(F.col("reason")),
                        *[F.when(acc, F.col(c)).alias(c) for c in ("platform", "shift_date")],
                        F.when(acc, F.col("actor_id")).alias("worker_id"),
                        F.when(acc, F.col("net_received").cast("decimal(10,2)")).alias("net_received"))
    outcomes = outcomes.select("request_id", "outcome", "reason", "worker_id", "platform",
                               "shift_date", "net_received")
    new = r.filter(acc).select(
        stable_id(F.lit("shift"), F.col("request_id").cast("string")).alias("id"),
        F.col("actor_id").alias("worker_id"), "platform", "shift_date",
        F.col("hours").cast("decimal(6,2)").alias("hours_worked"),
        *[F.col(k).cast("decimal(10,2)").alias(k) for k in MONEY], "notes",
        F.col("received_at").alias("created_at"))
    return outcomes, new


def _parse_csv_date(t: Column) -> Column:
    """Accepted date forms: yyyy-MM-dd, yyyy/MM/dd, 'Mon d, yyyy', and a/b/yyyy read
    month-first when that is a valid date, else day-first."""
    return F.coalesce(
        F.when(t.rlike(r"^\d{4}-\d{1,2}-\d{1,2}$"), F.try_to_date(t, "yyyy-M-d")),
        F.when(t.rlike(r"^\d{4}/\d{1,2}/\d{1,2}$"), F.try_to_date(t, "yyyy/M/d")),
        F.when(t.rlike(r"^[A-Za-z]{3} \d{1,2}, \d{4}$"), F.try_to_date(t, "MMM d, yyyy")),
        F.when(t.rlike(r"^\d{1,2}/\d{1,2}/\d{4}$"),
               F.coalesce(F.try_to_date(t, "M/d/yyyy"), F.try_to_date(t, "d/M/yyyy"))))


#: Control characters that stand for the line ends and commas outside quotes.
LINE_MARK, FIELD_MARK = "\x1e", "\x1f"


def csv_lines(body: Column) -> Column:
    """The lines of a CSV text, with ``FIELD_MARK`` between fields. Every other part between quote
    characters is outside quotes; only there do commas and line ends count."""
    parts = F.split(F.translate(F.coalesce(body, F.lit("")), LINE_MARK + FIELD_MARK, ""), '"')
    marked = F.transform(parts, lambda part, i: F.when(
        i % 2 == 0, F.translate(F.regexp_replace(part, r"\r?\n", LINE_MARK), ",", FIELD_MARK)).otherwise(part))
    return F.split(F.array_join(marked, '"'), LINE_MARK)


def csv_cells(line: Column) -> Column:
    """The fields of one of the ``csv_lines``, without surrounding quotes and with doubled quotes
    undone. Empty fields are null."""
    return F.transform(F.split(line, FIELD_MARK), lambda x: F.nullif(
        F.replace(F.regexp_replace(x, r'^"|"\z', ""), F.lit('""'), F.lit('"')), F.lit("")))


def shift_csv_uploads(spark, path: str, worker_id: str | None = None, as_of=None) -> DataFrame:
    """Shift CSV files in storage as upload requests for ``import_shift_csv``.

    Each file is read whole (one row per file, so a file's lines stay in order). The owner is
    ``worker_id`` when given, else taken from a ``worker_id=<id>`` folder in the file's path;
    today is the date of ``as_of``. Files are found recursively under ``path``.
    """
    from gigspark.functions.common import as_of_ts

    files = (spark.read.option("recursiveFileLookup", True).text(path, wholetext=True)
             .select(F.col("value").alias("body"), F.col("_metadata.file_path").alias("file_path")))
    owner = F.lit(worker_id) if worker_id is not None else F.regexp_extract("file_path", r"worker_id=([^/]+)", 1)
    return files.select(
        F.xxhash64("file_path").alias("request_id"), F.nullif(owner, F.lit("")).alias("actor_id"),
        F.lit("POST").alias("method"), F.lit("/shifts/import-csv").alias("route"),
        F.lit(None).cast("string").alias("path_id"), F.lit("text/csv").alias("content_type"),
        F.regexp_extract("file_path", r"([^/]+)$", 1).alias("file_name"), "body",
        F.lit(None).cast("timestamp").alias("sent_at"), as_of_ts(as_of).alias("received_at"))


def csv_files(api_requests: DataFrame) -> DataFrame:
    """Every CSV upload once, with its non-blank lines and the header's field names."""
    reqs = requests_of(api_requests, "/shifts/import-csv")
    nonblank = F.filter(csv_lines(F.col("body")), lambda x: F.trim(x) != F.lit(""))
    files = reqs.select("request_id", "actor_id", "received_at", "file_name", nonblank.alias("lines"))
    return files.withColumn("header", csv_cells(F.coalesce(F.try_element_at(F.col("lines"), F.lit(1)), F.lit(""))))


def csv_rows(files: DataFrame) -> DataFrame:
    """Data rows of the files with the text of each named column; row = data index + 2 over
    non-blank lines. Lines are exploded with their position, so no shuffle is needed."""
    data = (files.select("request_id", "actor_id", "received_at", "header",
                         F.posexplode("lines").alias("k", "line"))
            .filter(F.col("k") > 0)
            .withColumn("cells", csv_cells(F.col("line"))))
    cols = {}
    for name in REQUIRED_CSV + OPTIONAL_CSV:
        pos = F.array_position(F.col("header"), F.lit(name))
        cols[name] = F.when(pos > 0, F.try_element_at(F.col("cells"), pos.cast("int")))
    return data.select("request_id", "actor_id", "received_at", (F.col("k") + 1).cast("int").alias("row"),
                       *[c.alias(n) for n, c in cols.items()])


def import_shift_csv(api_requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Validate every row of every uploaded file. Returns (row results, per-file report with
    imported_count and errors, the imported shift rows to append; no de-duplication)."""
    parsed = csv_files(api_requests)
    has_all = F.lit(True)
    for name in REQUIRED_CSV:
        has_all = has_all & F.array_contains(F.col("header"), F.lit(name))
    csv_name = F.coalesce(F.col("file_name").endswith(".csv"), F.lit(False))
    files = parsed.withColumn("csv_name", csv_name).withColumn(
        "accepted", csv_name & has_all & F.col("actor_id").isNotNull())
    refused = files.filter(~F.col("accepted")).select(
        "request_id", F.col("actor_id").alias("worker_id"), F.lit(None).cast("int").alias("row"),
        F.lit("refused").alias("status"),
        F.when(F.col("actor_id").isNull(), F.lit("no authenticated worker"))
        .when(~F.col("csv_name"), F.lit("not a .csv file"))
        .otherwise(F.lit("missing required column")).alias("reason"))
    rows = csv_rows(files.filter("accepted"))

    def blank(c):
        return F.col(c).isNull() | (F.trim(F.col(c)) == "")

    def num(c):
        t = F.trim(F.col(c))
        return F.when(t.rlike(PLAIN_DECIMAL), F.round(t.try_cast("decimal(38,9)"), 2))

    sd = _parse_csv_date(F.trim(F.col("shift_date")))
    hours, gross, ded = num("hours_worked"), num("gross_earned"), num("platform_deductions")
    net_given = ~blank("net_received")
    net = F.when(net_given, num("net_received")).otherwise(gross - ded)
    bad_number = (hours.isNull() | gross.isNull() | ded.isNull() | _to_money(hours, 6).isNull()
                  | _to_money(gross).isNull() | _to_money(ded).isNull())
    reason = first_reason((blank("platform"), "missing platform"),
                          (sd.isNull(), "invalid date"),
                          (sd > F.to_date("received_at"), "Future date"),
                          (bad_number, "invalid number"),
                          (hours <= 0, "Invalid hours"),
                          (net_given & _to_money(num("net_received")).isNull(), "invalid number"),
                          ((gross < 0) | (ded < 0) | (net < 0) | _to_money(net).isNull(), "negative amount"))
    checked = rows.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    typed = checked.select(
        "request_id", F.col("actor_id").alias("worker_id"), "row",
        F.when(ok, "imported").otherwise("error").alias("status"), "reason",
        F.when(ok, F.col("platform")).alias("platform"), F.when(ok, sd).alias("shift_date"),
        F.when(ok, _to_money(hours, 6)).alias("hours_worked"),
        F.when(ok, _to_money(gross)).alias("gross_earned"),
        F.when(ok, _to_money(ded)).alias("platform_deductions"),
        F.when(ok, _to_money(net)).alias("net_received"),
        F.when(ok & ~blank("notes"), F.col("notes")).alias("notes"),
        "received_at")
    results = typed.unionByName(refused, allowMissingColumns=True)
    return results.drop("received_at"), csv_report(results, parsed), csv_new_shifts(results)


def csv_report(results: DataFrame, files: DataFrame) -> DataFrame:
    """For every one of ``files``, also those without data rows: imported_count, whether it was
    refused, and the (row, reason) errors."""
    rows = files.select("request_id").join(results.select("request_id", "status", "row", "reason"), "request_id", "left")
    return (rows.groupBy("request_id")
            .agg(F.count_if(F.col("status") == "imported").alias("imported_count"),
                 F.coalesce(F.max(F.col("status") == "refused"), F.lit(False)).alias("refused"),
                 F.array_sort(F.collect_list(F.when(F.col("status") == "error",
                                                    F.struct("row", "reason")))).alias("errors")))


def csv_new_shifts(results: DataFrame) -> DataFrame:
    """Imported rows as new shifts (results must carry received_at); ids hashed from the
    request and row, created at arrival."""
    new = results.filter(F.col("status") == "imported").select(
        stable_id(F.lit("shift"), F.col("request_id").cast("string"), F.col("row").cast("string")).alias("id"),
        "worker_id", "platform", "shift_date", "hours_worked", "gross_earned", "platform_deductions",
        "net_received", "notes", F.col("received_at").alias("created_at"))
    return new.select(*SCHEMAS["shifts"].fieldNames())


