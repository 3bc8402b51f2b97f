"""Uploaded labelled CSV files, stored one row per line, turned into events.

Line 1 of each file is its header and names the fields G, R and Y (the label)
in any order and case, possibly quoted or with a byte-order mark.  Other lines
are split at every comma, with no quoting; empty fields at the end of a line
are dropped first, so ``3,4,-1,`` has three fields.  Lines are bound to the
header by name, never by position.

Rejected lines go to a quarantine with a reason: ``bad_header`` (the file's
header does not name G, R and Y exactly once), ``field_count`` (not exactly
three fields) or ``bad_value`` (a field is not a 32-bit integer).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelserve.operators.joins import join_small

_INTEGER = r"^[+-]?[0-9]+\z"


def split_fields(line: Column) -> Column:
    """Fields of a line: one trailing CR removed, split at commas, trailing
    empty fields dropped."""
    body = F.regexp_replace(F.regexp_replace(line, r"\r\z", ""), r",+\z", "")
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, ",", -1))


def read_uploaded_files(spark, folder: str) -> DataFrame:
    """Uploaded CSV files under ``folder`` as the line table
    (file_path, line_no, line).

    Each file is read whole by one task and split at line feeds; the text
    after a file's final line feed, if empty, is not a line.  File paths are
    kept as the reader reports them.
    """
    files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    parts = files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n", -1)).alias("pos", "line"),
    )
    return parts.select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def scan_event_csv(lines: DataFrame) -> DataFrame:
    """Each non-header line as a list of text fields (repeats kept)."""
    body = lines.where(F.col("line_no") > 1)
    return body.select("file_path", "line_no", split_fields(F.col("line")).alias("fields"))


def keep_well_formed(scanned: DataFrame) -> DataFrame:
    """Rows with exactly three fields; the rest are dropped without error."""
    return scanned.where(F.size("fields") == 3)


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file, the positions of G, R and Y in its header, and whether the
    header names each of them exactly once."""
    header = lines.where(F.col("line_no") == 1).dropDuplicates(["file_path"])
    names = F.transform(
        F.split(F.col("line"), ",", -1),
        lambda n: F.upper(F.regexp_replace(n, r'[\s"\x{FEFF}]', "")),
    )
    staged = header.select("file_path", names.alias("names"))

    def count_of(x: str) -> Column:
        return F.size(F.filter("names", lambda n: n == x))

    def position_of(x: str) -> Column:
        return F.array_position("names", x).cast("int")

    ok = (count_of("G") == 1) & (count_of("R") == 1) & (count_of("Y") == 1)
    return staged.select(
        "file_path",
        ok.alias("header_ok"),
        position_of("G").alias("g_pos"),
        position_of("R").alias("r_pos"),
        position_of("Y").alias("y_pos"),
    )


def _int_field(fields: Column, pos: Column) -> Column:
    text = F.trim(F.try_element_at(fields, pos))
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def _bind(rows: DataFrame) -> DataFrame:
    return rows.select(
        "*",
        _int_field(F.col("fields"), F.col("g_pos")).alias("g"),
        _int_field(F.col("fields"), F.col("r_pos")).alias("r"),
        _int_field(F.col("fields"), F.col("y_pos")).alias("label"),
    )


def _classified_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with its header, parsed values and reason (NULL
    when it becomes an event)."""
    headers = file_headers(lines)
    body = lines.where(F.col("line_no") > 1).select(
        "file_path", "line_no", "line", split_fields(F.col("line")).alias("fields")
    )
    joined = _bind(join_small(body, headers, "file_path", "left"))
    reason = (
        F.when(~F.coalesce(F.col("header_ok"), F.lit(False)), F.lit("bad_header"))
        .when(F.size("fields") != 3, F.lit("field_count"))
        .when(F.col("g").isNull() | F.col("r").isNull() | F.col("label").isNull(), F.lit("bad_value"))
    )
    return joined.withColumn("reason", reason)


def to_events(lines: DataFrame, lenient: bool = False) -> DataFrame:
    """Well-formed lines as typed events, bound by the file's header.

    By default a well-formed line with a non-integer field fails the job;
    with ``lenient`` such lines are dropped.  Files with a rejected header
    give no rows.  Repeated lines give repeated rows.
    """
    parsed = _classified_lines(lines).where(
        (F.col("reason").isNull()) | (F.col("reason") == "bad_value")
    )
    if lenient:
        parsed = parsed.where(F.col("reason").isNull())
    else:
        parsed = parsed.withColumn(
            "g",
            F.when(
                F.col("reason").isNull(), F.col("g")
            ).otherwise(
                F.raise_error(F.concat(F.lit("not an integer field in "), F.col("file_path"),
                                       F.lit(" line "), F.col("line_no").cast("string")))
                .cast("int")
            ),
        )
    return parsed.select(
        "file_path", "line_no", "g", "r", "label", F.current_timestamp().alias("loaded_at")
    )


def app_of_upload(file_path: Column) -> Column:
    """The folder name after ``/uploads/``, also in a path with a scheme or a root."""
    return F.regexp_extract(file_path, r"/uploads/([^/]+)/", 1)


def ingest_event_csv(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) distinct lines.

    accepted: file_path, line_no, app, g, r, label, one row per distinct
    (file_path, line_no).  rejected: file_path, line_no, line, reason.
    """
    distinct = lines.dropDuplicates(["file_path", "line_no"])
    classified = _classified_lines(distinct)
    accepted = classified.where(F.col("reason").isNull()).select(
        "file_path", "line_no", app_of_upload(F.col("file_path")).alias("app"), "g", "r", "label"
    )
    rejected = classified.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "line", "reason"
    )
    return accepted, rejected


def merge_new_rows(new: DataFrame, table_path: str, keys: list[str]) -> DataFrame:
    """Append to the Parquet table at ``table_path`` the rows of ``new`` whose
    keys it does not hold yet, so that a rerun adds nothing; returns the table.

    Nothing stored is ever overwritten, and only a missing path counts as a new
    table: any other error on reading is raised."""
    reader = new.sparkSession.read.schema(new.schema)
    try:
        stored = reader.parquet(table_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    else:
        new = new.join(stored.select(*keys), keys, "left_anti").select(*new.columns)
    new.write.mode("append").parquet(table_path)
    return reader.parquet(table_path)


def write_ingest(lines: DataFrame, events_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Ingest uploaded lines: accepted rows merged into the event table on
    (file_path, line_no), rejected lines merged into the quarantine table."""
    accepted, rejected = ingest_event_csv(lines)
    keys = ["file_path", "line_no"]
    return merge_new_rows(accepted, events_path, keys), merge_new_rows(rejected, quarantine_path, keys)
