"""Reading the raw shop tables with their declared schemas.

Tables live as `<root>/<table_name>.parquet` (a file or a folder of part files).
Every read passes the declared `StructType`, so Spark never infers a schema and
the Parquet scan gets column pruning and filter pushdown.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from backroom.schemas import ALL_TABLES, SPECS, TableSpec

FOOTER_THREADS = 32


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _same_type(declared: T.DataType, stored: T.DataType) -> bool:
    if isinstance(declared, T.ArrayType):
        return isinstance(stored, T.ArrayType) and _same_type(declared.elementType, stored.elementType)
    return type(declared) is type(stored)


def check_schema(spec: TableSpec, stored: T.StructType, where: str) -> None:
    """Raise `SchemaMismatch` unless every declared column is stored with its type in the file `where`."""
    found = {f.name: f.dataType for f in stored.fields}
    problems = []
    for name, dtype in spec.columns:
        if name not in found:
            problems.append(f"{name}: missing")
        elif not _same_type(dtype, found[name]):
            problems.append(f"{name}: stored as {found[name].simpleString()}, declared {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{spec.name}, {where}: " + "; ".join(problems))


def stored_schemas(spark: SparkSession, path: str) -> dict[str, T.StructType]:
    """The different schemas found among the Parquet files of a table, each under the first file that has it.

    Every file's footer is read, and nothing else, by many threads at once through
    the file systems Spark is set up for.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    files = spark.read.parquet(path).inputFiles()

    def written(file: str) -> str:
        source = jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(
            jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(file)), conf)
        reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(source)
        try:
            return reader.getFileMetaData().getSchema().toString()
        finally:
            reader.close()

    found: dict[str, str] = {}
    with ThreadPoolExecutor(FOOTER_THREADS) as threads:
        for file, schema in zip(files, threads.map(written, files)):
            found.setdefault(schema, file)
    return {file: spark.read.parquet(unquote(file)).schema for file in found.values()}


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one shop table with its declared schema.

    With `strict`, the schema of every part file is checked first, so a column
    missing or of another type in any of them fails the job instead of reading as
    NULL or being cast.
    """
    spec = SPECS[name]
    path = table_path(root, name)
    if strict:
        for file, schema in stored_schemas(spark, path).items():
            check_schema(spec, schema, file)
    return spark.read.schema(spec.schema).parquet(path)


class Tables:
    """Lazy accessor for the tables under one root: `Tables(spark, root).shop_order`."""

    def __init__(self, spark: SparkSession, root: str, strict: bool = False):
        self.spark = spark
        self.root = root
        self.strict = strict

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SPECS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name, self.strict)

    def get(self, name: str) -> DataFrame:
        return self.__getattr__(name)


def table_scan(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """Read every raw table strictly and report its row and distinct-row counts.

    Output: table_name, rows, distinct_rows. One pass per table: rows are
    grouped on every column (partially aggregated before the shuffle), then the
    groups are counted and their sizes summed. Grouping equality treats NULL as
    equal to NULL and compares arrays element by element.
    """
    names = names or [s.name for s in ALL_TABLES]
    parts = []
    for name in names:
        df = read_table(spark, root, name, strict=True)
        parts.append(
            df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .select(F.lit(name).alias("table_name"),
                    F.coalesce("rows", F.lit(0)).alias("rows"), "distinct_rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SCAN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{s.name}' AS table_name, (SELECT count(*) FROM {s.name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {s.name})) AS distinct_rows"
    for s in ALL_TABLES
)


def register_views(spark: SparkSession, root: str, names: list[str] | None = None) -> list[str]:
    """Register the tables under `root` as temporary views named after them.

    SQL users can then query `shop_order`, `shop_product`, ... with
    `spark.sql(...)`; each view reads with the declared schema.
    """
    names = names or list(SPECS)
    for name in names:
        read_table(spark, root, name).createOrReplaceTempView(name)
    return names
