"""Merging a later CSV export of schools, donors and teachers into an earlier one."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import exports
from .sinks import write_snapshot

# Table name -> parser of its export, and the table's columns, the id first.
EXPORTED = {
    "schools": (exports.ingest_schools, exports.SCHOOL_COLUMNS),
    "donors": (exports.ingest_donors, exports.DONOR_COLUMNS),
    "teachers": (exports.ingest_teachers, exports.TEACHER_COLUMNS),
}


def newest_records(typed: DataFrame, columns: list[str]) -> DataFrame:
    """One record per id: that of the greatest file name, then line number. Null ids are left out."""
    newest = F.max_by(F.struct(*columns[1:]), F.struct("file_name", "line_number")).alias("newest")
    return typed.where(F.col(columns[0]).isNotNull()).groupBy(columns[0]).agg(newest).select(columns[0], "newest.*")


def merge_records(earlier: DataFrame, later: DataFrame, columns: list[str]) -> DataFrame:
    """All ids of two tables with one record per id: the later record if there is one, else the earlier.

    ``change`` is new, missing (from the later table), changed or unchanged; ``changed_columns`` lists the
    columns of a changed record whose values differ, in alphabetical order.
    """
    key, values = columns[0], columns[1:]
    sides = [table.select(key, F.struct(*values).alias(side)) for table, side in ((earlier, "old"), (later, "new"))]
    differ = F.array_compact(F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c))
                                       for c in sorted(values)]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    return (sides[0].join(sides[1], key, "full")
            .withColumn("changed_columns", F.when(both, differ).otherwise(F.array().cast("array<string>")))
            .withColumn("change", F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "missing")
                        .when(F.size("changed_columns") > 0, "changed").otherwise("unchanged"))
            .withColumn("record", F.coalesce("new", "old")).select(key, "record.*", "change", "changed_columns"))


def merge_exports(earlier: DataFrame, later: DataFrame, folder: str) -> DataFrame:
    """Merge the lines of a later export into those of an earlier one; returns what changed for each id.

    Writes below ``folder``: the merged tables (``schools``, ``donors``, ``teachers``) with each record's
    change, and each export's typed and rejected records, the latter with the reason.
    """
    prefixes = [exports.SCHOOLS_EXPORT, exports.DONORS_EXPORT, exports.TEACHERS_EXPORT]
    wanted = reduce(lambda a, b: a | b, [F.col("file_name").startswith(p) for p in prefixes])
    records = {side: materialize(exports.assemble_records(lines.where(wanted)))
               for side, lines in (("earlier", earlier), ("later", later))}
    changes = []
    for name, (parse, columns) in EXPORTED.items():
        newest = {}
        for side, lines in (("earlier", earlier), ("later", later)):
            typed, _ = exports.ingest_export(parse(lines, records[side]), columns, f"{folder}/{side}-{name}")
            newest[side] = newest_records(typed, columns)
        merged = merge_records(newest["earlier"], newest["later"], columns)
        write_snapshot(merged, f"{folder}/{name}")
        written = earlier.sparkSession.read.schema(merged.schema).parquet(f"{folder}/{name}")
        changes.append(written.select(F.lit(name).alias("table_name"), F.col(columns[0]).alias("record_id"),
                                      "change", "changed_columns"))
    return reduce(DataFrame.unionByName, changes)
