"""Raw CSV exports stored as physical lines: reassembling records, typed
ingest with rejects, an inferred-schema report and a permissive read.

The input is a table of (file_name, line_number, line). CSV rules: comma
separator, double-quote quoting with doubled quotes inside, a quoted field
may span lines (joined with a line feed); one trailing carriage return per
line and a leading byte-order mark are removed; empty lines outside quotes
are skipped.

Whether a line starts inside a quoted field depends on the parity of quote
characters in every earlier line of its file. Files can be far larger than
one task, so that parity is a two-level prefix sum: lines are cut into
fixed-size chunks by line number, a small per-chunk table carries the
running parity across chunks, and windows only ever run within one chunk.
The same scheme finds, for each line, the first line of its record. Lines
are then grouped into records (a handful of lines each) and split into
fields with built-in regular expressions, all on the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ISO_DATE, strict_iso_date
from ..session import materialize
from .sinks import write_parts

# Lines per chunk of the prefix scans; bounds the rows any window sorts.
CHUNK_LINES = 50_000

# One CSV field and the comma before it (the record gets one in front): a quoted
# part (doubled quotes inside), if any, and all text up to the next comma.
FIELD_PATTERN = r',((?:"(?:[^"]++|"")*+")?[^,]*+)'
QUOTED_FIELD = r'(?s)^"((?:[^"]++|"")*+)"(.*)\z'

SCHOOL_COLUMNS = ["school_id", "school_name", "school_metro_type", "school_percentage_free_lunch",
                  "school_state", "school_zip", "school_city", "school_county", "school_district"]
DONOR_COLUMNS = ["donor_id", "donor_city", "donor_state", "donor_is_teacher", "donor_zip"]
TEACHER_COLUMNS = ["teacher_id", "teacher_prefix", "teacher_first_project_posted_date"]

# File name prefixes of the three exports.
SCHOOLS_EXPORT = "schools_export_"
DONORS_EXPORT = "donors_export_"
TEACHERS_EXPORT = "teachers_export_"


def assemble_records(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """(file_name, line_number, record): one row per CSV record, numbered by its first line.

    ``record`` is the record's text, its physical lines joined by a line feed.

    One window pass within each chunk gives every line the parity of quotes
    before it in its chunk. A chunk's effect on the next one depends only on
    whether it was entered inside quotes, so a small per-chunk table records,
    for both possible entry states, where its last record starts, plus its
    own parity; a window over that table (one row per chunk) resolves the
    actual entry state and the last record start before each chunk. One join
    brings that back to the lines, and a second window in the same chunk
    order finds each line's record.
    """
    cleaned = lines.select(
        "file_name", "line_number",
        F.regexp_replace(
            F.when(F.col("line_number") == 1, F.regexp_replace("line", "^﻿", "")).otherwise(F.col("line")),
            r"\r\z", "").alias("line"),
    ).withColumn("_quotes", (F.length("line") - F.length(F.regexp_replace("line", '"', ""))) % 2) \
     .withColumn("_chunk", F.floor((F.col("line_number") - 1) / chunk_lines))

    in_chunk = Window.partitionBy("file_name", "_chunk").orderBy("line_number")
    local = cleaned.withColumn(
        "_local", F.coalesce(F.sum("_quotes").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0)) % 2)
    nonempty = F.col("line") != F.lit("")
    chunks = local.groupBy("file_name", "_chunk").agg(
        (F.sum("_quotes") % 2).alias("_parity"),
        F.max(F.when((F.col("_local") == 0) & nonempty, F.col("line_number"))).alias("_last_outside"),
        F.max(F.when((F.col("_local") == 1) & nonempty, F.col("line_number"))).alias("_last_inside"),
    )
    earlier = Window.partitionBy("file_name").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = chunks.withColumn("_carry", F.coalesce(F.sum("_parity").over(earlier), F.lit(0)) % 2) \
        .withColumn("_last", F.when(F.col("_carry") == 0, F.col("_last_outside")).otherwise(F.col("_last_inside"))) \
        .withColumn("_prev_start", F.max("_last").over(earlier)) \
        .select("file_name", "_chunk", "_carry", "_prev_start")

    inside = ((F.col("_local") + F.col("_carry")) % 2) == 1
    located = local.join(carried, ["file_name", "_chunk"]) \
        .withColumn("_inside", inside) \
        .withColumn("_start", F.when(~F.col("_inside") & nonempty, F.col("line_number"))) \
        .withColumn("_record", F.coalesce(
            F.max("_start").over(in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            F.col("_prev_start")))

    kept = located.where(F.col("_inside") | F.col("_start").isNotNull()).where(F.col("_record").isNotNull())
    return kept.groupBy("file_name", F.col("_record").alias("line_number")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("line_number", "line"))),
                                 lambda x: x["line"]), "\n").alias("record"))


def _unquote(field: Column) -> Column:
    """A quoted field without its quotes and with doubled quotes undone; others unchanged.

    Text after the closing quote stays, as CSV readers do: ``"a"b`` is ``ab``.
    """
    inner = F.replace(F.regexp_extract(field, QUOTED_FIELD, 1), F.lit('""'), F.lit('"'))
    return F.when(field.rlike(QUOTED_FIELD), F.concat(inner, F.regexp_extract(field, QUOTED_FIELD, 2))).otherwise(field)


def split_fields(record: str | Column) -> Column:
    """The record's fields as an array: quotes removed, doubled quotes undone."""
    text = F.col(record) if isinstance(record, str) else record
    return F.transform(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD_PATTERN), 1), _unquote)


def with_fields(records: DataFrame) -> DataFrame:
    return records.withColumn("fields", split_fields("record"))


def _first_records(records: DataFrame) -> DataFrame:
    """The header record of each file: its first record."""
    return records.groupBy("file_name").agg(F.min_by("record", "line_number").alias("_header"))


def data_records(records: DataFrame) -> DataFrame:
    """Records that are not a copy of their file's header."""
    headers = _first_records(records).withColumnRenamed("_header", "record")
    # Joined on the text as well, so the records of one large file spread over all tasks.
    return records.join(headers, ["file_name", "record"], "left_anti")


def _field(i: int) -> Column:
    """Field ``i`` (0-based) of the record, null when missing or empty."""
    v = F.get(F.col("fields"), i)
    return F.when(v != F.lit(""), v)


def _typed(columns: list[str], types: dict[str, Column]) -> list[Column]:
    return [types.get(c, _field(i)).alias(c) for i, c in enumerate(columns)]


def _lunch_ok() -> Column:
    v = _field(3)
    n = v.try_cast("int")
    return v.isNull() | (v.rlike(r"^[0-9]+\z") & n.between(0, 100))


def _date_ok(i: int) -> Column:
    v = _field(i)
    return v.isNull() | strict_iso_date(v).isNotNull()


def _reason(n_fields: int, extra: list[tuple[Column, str]]) -> Column:
    reason = F.when(F.size("fields") != n_fields, F.lit("field_count"))
    for ok, name in extra:
        reason = reason.when(~ok, F.lit(name))
    return reason


def export_records(lines: DataFrame, prefix: str, records: DataFrame | None = None) -> DataFrame:
    """Data records (header copies skipped) of the export files whose name starts with ``prefix``.

    ``records`` may hold records already assembled for several exports;
    otherwise the lines of these files are assembled here.
    """
    if records is None:
        chosen = lines.where(F.col("file_name").startswith(prefix))
        # Records are read twice (the header of each file, then the data), so
        # they are computed once into the checkpoint folder.
        records = materialize(assemble_records(chosen))
    else:
        records = records.where(F.col("file_name").startswith(prefix))
    return with_fields(data_records(records))


def ingest_schools(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    """Typed school rows plus ``reason`` (null when the record is accepted)."""
    recs = export_records(lines, SCHOOLS_EXPORT, records)
    return recs.select("file_name", "line_number", "record",
                       _reason(9, [(_lunch_ok(), "bad_number")]).alias("reason"),
                       *_typed(SCHOOL_COLUMNS, {"school_percentage_free_lunch": _field(3).try_cast("int")}))


def ingest_donors(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    recs = export_records(lines, DONORS_EXPORT, records)
    return recs.select("file_name", "line_number", "record", _reason(5, []).alias("reason"),
                       *_typed(DONOR_COLUMNS, {}))


def ingest_teachers(lines: DataFrame, records: DataFrame | None = None) -> DataFrame:
    recs = export_records(lines, TEACHERS_EXPORT, records)
    return recs.select("file_name", "line_number", "record", _reason(3, [(_date_ok(2), "bad_date")]).alias("reason"),
                       *_typed(TEACHER_COLUMNS, {"teacher_first_project_posted_date": strict_iso_date(_field(2))}))


def ingest_export(parsed: DataFrame, columns: list[str], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the accepted rows (typed table) and the rejected records (with reason) of one pass.

    Both come from a single scan, written partitioned by outcome; returns
    both as read back, without rows where there are none.
    """
    rejected_row = F.col("reason").isNotNull()
    # Raw text is kept for rejected records only; typed rows carry their values.
    out = parsed.select("file_name", "line_number", F.when(rejected_row, F.col("record")).alias("record"), "reason",
                        *columns, F.when(rejected_row, F.lit("rejected")).otherwise(F.lit("typed")).alias("part"))
    return write_parts(out, "part", folder, "typed", "rejected")


def rejected(parsed: DataFrame) -> DataFrame:
    """The records set aside by a typed ingest, with their raw text (no carriage returns) and reason."""
    return parsed.where(F.col("reason").isNotNull()).select(
        "file_name", "line_number", F.replace("record", F.lit("\r"), F.lit("")).alias("record"), "reason")


def export_rejects(lines: DataFrame) -> DataFrame:
    """Every record of the three exports that the typed ingest rejects, with the reason.

    The three exports' lines are assembled into records in one pass.
    """
    prefix = F.col("file_name")
    chosen = lines.where(prefix.startswith(SCHOOLS_EXPORT) | prefix.startswith(DONORS_EXPORT)
                         | prefix.startswith(TEACHERS_EXPORT))
    records = materialize(assemble_records(chosen))
    return rejected(ingest_schools(lines, records)).unionByName(rejected(ingest_donors(lines, records))) \
        .unionByName(rejected(ingest_teachers(lines, records)))


def read_permissive_schools(lines: DataFrame) -> DataFrame:
    """Schools export records read with the fixed schema, header lines as data, bad fields as null."""
    chosen = lines.where(F.col("file_name").startswith(SCHOOLS_EXPORT))
    recs = with_fields(assemble_records(chosen))
    lunch = _field(3)
    return recs.select("file_name", "line_number", *_typed(
        SCHOOL_COLUMNS, {"school_percentage_free_lunch": F.when(lunch.rlike(r"^-?[0-9]+\z"), lunch.try_cast("int"))}))


INFERRED_TYPES = ["int", "bigint", "double", "date", "boolean", "string"]


def inferred_schema(lines: DataFrame) -> DataFrame:
    """Per file and header position: column name, inferred type and count of non-empty values.

    Types are tried in order int, bigint, double, date, boolean; the first
    that every non-empty value fits wins, else string.
    """
    recs = with_fields(materialize(assemble_records(lines)))
    headers = with_fields(_first_records(recs).withColumnRenamed("_header", "record")).select(
        "file_name", F.posexplode("fields").alias("position", "name"))
    names = headers.select("file_name", "position",
                           F.regexp_replace(F.lower("name"), " ", "_").alias("column_name"))
    values = data_records(recs).select("file_name", F.posexplode("fields").alias("position", "value")) \
        .where(F.col("value") != F.lit(""))
    v = F.col("value")
    fits = {
        "int": v.rlike(r"^-?[0-9]+\z") & v.try_cast("int").isNotNull(),
        "bigint": v.rlike(r"^-?[0-9]+\z") & v.try_cast("bigint").isNotNull(),
        "double": v.rlike(r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"),
        "date": v.rlike(ISO_DATE) & strict_iso_date(v).isNotNull(),
        "boolean": F.lower(v).isin("true", "false"),
    }
    stats = values.groupBy("file_name", "position").agg(
        F.count(F.lit(1)).alias("values"), *[F.bool_and(c).alias(f"_{k}") for k, c in fits.items()])
    kind = F.lit("string")
    for k in reversed(INFERRED_TYPES[:-1]):
        kind = F.when(F.coalesce(F.col(f"_{k}"), F.lit(False)), F.lit(k)).otherwise(kind)
    return names.join(stats, ["file_name", "position"], "left").select(
        "file_name", F.col("position").cast("int").alias("position"), "column_name",
        kind.alias("inferred_type"), F.coalesce("values", F.lit(0)).cast("bigint").alias("values"))
