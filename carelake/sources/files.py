"""File loaders and converters: JSON lines, JSON arrays, back-to-back JSON objects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.sources.sinks import write_json_lines

# Timestamps in JSON files: ISO-8601 with microseconds and offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS]XXX"


def read_json_lines(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read newline-delimited JSON under a declared schema; a malformed line fails the read."""
    return (
        spark.read.schema(ddl)
        .option("mode", "FAILFAST")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampFormat", JSON_TIMESTAMP_FORMAT)
        .json(path)
    )


_PLACE = ["_file", "_block", "_at"]


def _running_sums(pieces: DataFrame, path: str, **values: Column) -> DataFrame:
    """``pieces`` with sums over all earlier pieces of the same file, stored under ``path``.

    Each part of a file is added up by itself first, so no task needs a whole file.
    """
    earlier = Window.unboundedPreceding, -1
    inside = Window.partitionBy("_file", "_block").orderBy("_at").rowsBetween(*earlier)
    across = Window.partitionBy("_file").orderBy("_block").rowsBetween(*earlier)

    def before(value: Column, window) -> Column:
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    parts = pieces.groupBy("_file", "_block").agg(*(F.sum(v).alias(f"{k}_part") for k, v in values.items()))
    parts = parts.select("_file", "_block", *(before(F.col(f"{k}_part"), across).alias(f"{k}_part") for k in values))
    summed = pieces.withColumns({k: before(v, inside) for k, v in values.items()}).join(parts, ["_file", "_block"])
    summed = summed.withColumns({k: F.col(k) + F.col(f"{k}_part") for k in values}).drop(*(f"{k}_part" for k in values))
    summed.write.parquet(path)
    return pieces.sparkSession.read.schema(summed.schema).parquet(path)


def read_json_objects(spark: SparkSession, src: str, ddl: str, work: str) -> DataFrame:
    """Rows of files that hold JSON objects in one array, or one after another with no array around them.

    Files are read in pieces that end at closing braces, so one large file is split over many tasks,
    however it is laid out. Running sums of quotes and braces tell which braces end an object. The
    pieces of each object are then put together and parsed strictly: a malformed or unfinished
    object fails the read. Files must not be compressed. Intermediate tables are stored under ``work``.
    """
    source = spark.read.option("lineSep", "}").option("recursiveFileLookup", "true").text(src).select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_at"), F.col("_metadata.file_size").alias("size"), F.col("value").alias("piece"),
    )
    source.write.parquet(f"{work}/pieces")
    texts = spark.read.schema(source.schema).parquet(f"{work}/pieces")

    # Quotes split a piece into stretches that lie inside and outside strings in turn. Escaped characters are left out.
    stretches = F.split(F.regexp_replace("piece", r"(?s)\\.", ""), '"')

    def opened(turn: int) -> Column:
        outside = F.array_join(F.filter(stretches, lambda _, i: i % 2 == turn), "")
        return F.length(outside) - F.length(F.replace(outside, F.lit("{"), F.lit("")))

    pieces = texts.select(*_PLACE, "size", (F.octet_length("piece") + 1).alias("bytes"), (F.size(stretches) - 1).alias("quotes"), F.array(opened(0), opened(1)).alias("opened"))
    pieces = _running_sums(pieces, f"{work}/strings", offset=F.col("bytes"), quoted=F.col("quotes"))
    # The last piece of a file may lack the brace that ends all others. A brace inside a string closes nothing.
    has_brace = F.col("offset") + F.col("bytes") <= F.col("size")
    closes = F.when(has_brace & ((F.col("quoted") + F.col("quotes")) % 2 == 0), 1).otherwise(0)
    step = F.get("opened", (F.col("quoted") % 2).cast("int")) - closes
    pieces = pieces.select(*_PLACE, has_brace.alias("has_brace"), closes.alias("closes"), step.alias("step"))
    pieces = _running_sums(pieces, f"{work}/depths", depth=F.col("step"))
    ends = F.when((F.col("closes") == 1) & (F.col("depth") + F.col("step") == 0), 1).otherwise(0)
    pieces = _running_sums(pieces, f"{work}/objects", number=ends)

    part = F.concat("piece", F.when(F.col("has_brace"), "}").otherwise("")).alias("part")
    parts = texts.select(*_PLACE, "piece").join(pieces, _PLACE).groupBy("_file", "number").agg(F.array_sort(F.collect_list(F.struct("_block", "_at", part))).alias("parts"))
    text = F.regexp_replace(F.array_join(F.transform("parts", lambda p: p["part"]), ""), r"^[\s,\[\]]+", "")
    options = {"mode": "FAILFAST", "dateFormat": "yyyy-MM-dd", "timestampFormat": JSON_TIMESTAMP_FORMAT}
    return parts.select(text.alias("text")).where("text != ''").select(F.from_json("text", ddl, options).alias("r")).select("r.*")


def json_objects_to_lines(spark: SparkSession, src: str, dst: str, ddl: str, work: str) -> None:
    """Rewrite files of JSON objects (see ``read_json_objects``) as JSON lines, keeping NULL fields."""
    write_json_lines(read_json_objects(spark, src, ddl, work), dst)
