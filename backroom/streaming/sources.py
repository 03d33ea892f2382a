"""Streaming reads of the shop tables.

In production the form log and the order export arrive on a message bus or as
files dropped into a landing folder. Both jobs here read a folder of Parquet
files with Spark's file source, which picks up new files in arrival order and
records what it has read in the query checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from backroom.functions.times import instant_to_ntz, ntz_to_instant
from backroom.schemas import SPECS
from backroom.sources.tables import table_path


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table `name` under `root` with its declared schema.

    The table may be a folder of part files (new files are picked up as they
    land) or a single file, in which case its folder is watched for that file
    name only.
    """
    path = table_path(root, name)
    files = spark.read.schema(SPECS[name].schema).parquet(path).inputFiles()
    reader = spark.readStream.schema(SPECS[name].schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    single = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def with_event_time(df: DataFrame, column: str, out: str = "event_time") -> DataFrame:
    """Add the event-time column watermarks and windows need (`timestamp`).

    The naive local time is read as a UTC wall clock, so windows fall on the
    wall-clock hours of the data whatever the session time zone is.
    """
    return df.withColumn(out, ntz_to_instant(column))


def wall_clock(instant: Column) -> Column:
    """Back from an event-time instant to the naive local time it stands for."""
    return instant_to_ntz(instant)
