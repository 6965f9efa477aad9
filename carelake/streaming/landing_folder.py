"""Loading a whole landing folder: each dropped text file goes to the typed table of its folder.

Lines that do not fit the table are kept apart with their file, number and reason, and every file
is accounted for.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelake import schemas
from carelake.sources.landing import typed_fields
from carelake.streaming.batches import read_batches, write_batch
from carelake.streaming.jobs import load_text_files

_SOURCE = "source_file STRING, line_no BIGINT"
REJECTED = _SOURCE + ", line STRING, reason STRING"
ACCOUNTS = "file_name STRING, target STRING, data_lines BIGINT, loaded_lines BIGINT, rejected_lines BIGINT"


@dataclass(frozen=True)
class Target:
    """The table of one folder: its fields in file order, and those that must convert."""

    ddl: str
    required: tuple[str, ...] = ()

    def fault(self, parts: Column) -> Column:
        """Why a split line does not fit; NULL if it does."""
        fields = dict(zip(StructType.fromDDL(self.ddl).names, typed_fields(parts, self.ddl), strict=True))
        fault = F.when(F.size(parts) < len(fields), "too few fields")
        for name in self.required:
            fault = fault.when(fields[name].isNull(), f"{name} does not convert")
        return fault


TARGETS = {
    "employees": Target(schemas.EMPLOYEES),
    "departments": Target(schemas.DEPARTMENTS),
    "projects": Target(schemas.PROJECTS),
    "students": Target(schemas.STUDENTS, tuple(schemas.STUDENT_INT_FIELDS)),
}


def load_landing_folder(
    spark: SparkSession, landing: str, root: str, checkpoint: str, targets: Mapping[str, Target] = TARGETS, files_per_batch: int = 1000
) -> StreamingQuery:
    """Load the text files below ``landing`` that are not loaded yet, then stop.

    A file's first folder names its target, and its first line is a header. Data lines split at every
    comma. Those that fit are appended to ``<root>/tables/<target>``; fields beyond the target's are ignored, and
    optional ones that do not convert are NULL. All others, and those of files in other
    folders, go to ``<root>/rejected``. A file without any line, not even a header, is not seen.
    """

    def load(lines: DataFrame, batch_id: int) -> None:
        parts, folder = F.split("line", ",", -1), F.regexp_extract("file_name", "^([^/]*)/", 1)
        target = F.when(folder.isin(*targets), folder)
        fault = F.when(target.isNull(), "no table for this folder")
        for name, t in targets.items():
            fault = fault.when(target == name, t.fault(parts))
        lines = lines.select("*", target.alias("target"), fault.alias("reason"), F.col("file_name").alias("source_file"))
        data = lines.where("line_no > 1")
        for name, t in targets.items():
            rows = data.where((F.col("target") == name) & F.col("reason").isNull())
            write_batch(rows.select("source_file", "line_no", *typed_fields(parts, t.ddl)), f"{root}/tables/{name}", batch_id)
        write_batch(data.where("reason IS NOT NULL").select("source_file", "line_no", "line", "reason"), f"{root}/rejected", batch_id)
        is_data, rejected = F.col("line_no") > 1, F.col("reason").isNotNull()
        accounts = lines.groupBy("file_name", "target").agg(
            F.count_if(is_data).alias("data_lines"), F.count_if(is_data & ~rejected).alias("loaded_lines"), F.count_if(is_data & rejected).alias("rejected_lines")
        )
        write_batch(accounts, f"{root}/accounts", batch_id)

    return load_text_files(spark, landing, root, checkpoint, load, files_per_batch)


def landed_table(spark: SparkSession, root: str, target: str, targets: Mapping[str, Target] = TARGETS) -> DataFrame:
    """The rows loaded for one target, with the file and line they came from."""
    return read_batches(spark, f"{root}/tables/{target}", f"{_SOURCE}, {targets[target].ddl}").drop("query", "batch")


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/rejected", REJECTED).drop("query", "batch")


def file_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded file: its target and how many of its data lines were loaded and rejected."""
    return read_batches(spark, f"{root}/accounts", ACCOUNTS).drop("query", "batch")
