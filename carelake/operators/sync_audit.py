"""Finding synced care-gap records that the reports would lose, misplace or count twice."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import path_segment

_GAP = "patients/[^/]+/gaps/[^/]+"
#: The form of each table's paths.
PATH_FORMS = {
    "gap_patients": "patients/[^/]+",
    "hcc_gaps": _GAP,
    "gap_status_log": _GAP,
    "dx_codes": f"{_GAP}/dx/[^/]+",
    "gap_feedback": f"{_GAP}/feedback/[^/]+",
}
PROBLEMS = ("BAD_PATH", "NO_PARENT", "SHARED_KEY")


def _first_segments(n: int) -> F.Column:
    return F.substring_index("path", "/", n)


def gap_sync_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table, path and problem, with the number of rows that have the path.

    ``BAD_PATH`` is a path of another form than its table's. ``NO_PARENT`` is a gap without its patient, or a
    dx code, feedback or status entry without its gap. ``SHARED_KEY`` is a gap whose key also occurs
    under another patient, which matters because reports join on the gap key alone.
    """
    well_formed = {n: F.coalesce(F.col("path").rlike(f"\\A(?:{form})\\z"), F.lit(False)) for n, form in PATH_FORMS.items()}
    good = {n: tables[n].where(well_formed[n]).select("path") for n in PATH_FORMS}
    copies = F.count("*").alias("copies")

    found = [tables[n].where(~well_formed[n]).groupBy("path").agg(copies).withColumns({"table_name": F.lit(n), "problem": F.lit("BAD_PATH")}) for n in PATH_FORMS]
    for n, df in good.items():
        if n != "gap_patients":
            parent, depth = ("gap_patients", 2) if n == "hcc_gaps" else ("hcc_gaps", 4)
            parents = good[parent].select(F.col("path").alias("_parent"))
            # Rows are counted after the join: only those without a parent are left to be grouped.
            lost = df.withColumn("_parent", _first_segments(depth)).join(parents, "_parent", "left_anti").groupBy("path").agg(copies)
            found.append(lost.withColumns({"table_name": F.lit(n), "problem": F.lit("NO_PARENT")}))

    keyed = good["hcc_gaps"].withColumns({"_patient": path_segment("path", 1), "_key": path_segment("path", 3)})
    shared = keyed.groupBy("_key").agg(F.min("_patient").alias("_least"), F.max("_patient").alias("_most")).where("_least <> _most")
    shared = keyed.join(shared, "_key", "left_semi").groupBy("path").agg(copies)
    found.append(shared.withColumns({"table_name": F.lit("hcc_gaps"), "problem": F.lit("SHARED_KEY")}))
    return reduce(DataFrame.union, [df.select("table_name", "path", "problem", "copies") for df in found])


def audit_summary(tables: dict[str, DataFrame], problems: DataFrame) -> DataFrame:
    """Per table: the rows checked, and the rows that have each problem."""
    rows = reduce(DataFrame.union, [tables[n].agg(F.count("*").alias("rows_checked")).select(F.lit(n).alias("table_name"), "rows_checked") for n in PATH_FORMS])
    counts = problems.groupBy("table_name").agg(*[F.sum(F.when(F.col("problem") == p, F.col("copies"))).alias(p.lower()) for p in PROBLEMS])
    return rows.join(counts, "table_name", "left").fillna(0, [p.lower() for p in PROBLEMS])
