"""Every version of each employee, from files that restate employees now and then."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.operators.ranking import first_per_key
from carelake.sources.landing import EMPLOYEE_PREFIX, employee_rows
from carelake.sources.sinks import publish_snapshot

_VALUES = ["first_name", "last_name", "dept_id", "join_date"]
STATED = "source_file STRING, arrived_at TIMESTAMP, emp_id BIGINT, first_name STRING, last_name STRING, dept_id BIGINT, join_date DATE"


def stated_employees(lines: DataFrame, prefix: str = EMPLOYEE_PREFIX) -> DataFrame:
    """What each landed file says of each employee: its row with the latest join date, then the first such line.

    ``arrived_at`` is the earliest arrival of any line of the file, its header included.
    """
    arrived = lines.groupBy(F.col("file_name").alias("source_file")).agg(F.min("arrived_at").alias("arrived_at"))
    rows = employee_rows(lines, prefix).where("emp_id IS NOT NULL").drop("arrived_at")
    latest = first_per_key(rows, ["source_file", "emp_id"], [F.col("join_date").desc_nulls_last(), F.col("line_no").asc()])
    return latest.join(arrived, "source_file").select("source_file", "arrived_at", "emp_id", *_VALUES)


def employee_versions(stated: DataFrame) -> DataFrame:
    """One row per version: its values, the file that opened it, and the time it was valid (open-ended if current).

    A file that repeats an employee's values changes nothing; a return to earlier values is a new version.
    """
    by_employee = Window.partitionBy("emp_id")
    in_order = by_employee.orderBy("arrived_at", "source_file")
    values = F.struct(*_VALUES)
    opens = stated.withColumn("_opens", ~values.eqNullSafe(F.lag(values).over(in_order))).where("_opens")
    return opens.select(
        "emp_id", F.row_number().over(in_order).cast("bigint").alias("version"), *_VALUES, "source_file",
        F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(in_order).alias("valid_to"),
    )


def _stored(spark: SparkSession, folder: str, ddl: str) -> DataFrame:
    """The rows stored under ``folder``, none if nothing was."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], ddl)
    return spark.read.schema(ddl).parquet(folder)


def add_employee_files(spark: SparkSession, lines: DataFrame, table: str, location: str) -> DataFrame:
    """Add landed files to the history ``table``, creating it if it is missing, and return the table.

    Files that were added before are left out, so loading one twice changes nothing. Files may come in any
    order: what each load states is kept under ``<location>/stated``, and the versions of the employees in it
    are worked out again from all loads. Versions of other employees are carried over. ``lines`` hold whole files.

    A load is listed under ``<location>/applied`` once the table has it. If a run stops before that, the
    next one applies the load.
    """
    location = location.rstrip("/")
    stated, applied = f"{location}/stated", f"{location}/applied"
    earlier = _stored(spark, stated, STATED).select("source_file").distinct()
    stated_employees(lines).join(earlier, "source_file", "left_anti").write.parquet(f"{stated}/load={uuid.uuid4().hex}")

    every = _stored(spark, stated, f"{STATED}, load STRING")
    pending = every.join(_stored(spark, applied, "load STRING"), "load", "left_anti")
    touched = pending.select("emp_id").distinct()
    versions = employee_versions(every.join(touched, "emp_id", "left_semi"))
    if spark.catalog.tableExists(table):
        versions = spark.table(table).join(touched, "emp_id", "left_anti").unionByName(versions)
    history = publish_snapshot(spark, versions, table, f"{location}/history")
    pending.select("load").distinct().write.mode("append").parquet(applied)
    return history
