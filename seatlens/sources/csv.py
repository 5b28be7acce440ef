"""CSV sources and sinks for raw exports.

Files carry a header row; text with commas, quotes or line breaks is quoted
with doubled quotes; NULL is an empty field; timestamps are ISO-8601 UTC
text with microseconds. Reading binds columns by header name, never by
position, then casts to the table's types.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seatlens.sources.inference import column_types, typed
from seatlens.sources.raw import RAW_SCHEMAS

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A row with missing or surplus fields, or a part file with another header, is an error, not a row of NULLs.
STRICT = {"mode": "FAILFAST", "enforceSchema": "false", "inferSchema": "false"}


class SourceFile(NamedTuple):
    path: str
    length: int
    uri: str  # the name that rows of the file carry


def list_files(spark: SparkSession, path: str, name_pattern: str = "*") -> list[SourceFile]:
    """The files at a path or below it, by path, without those of no length.

    The listing goes through Spark's file index, so it works on any file system Spark can read.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", name_pattern)
    return sorted(SourceFile(*row) for row in listing.load(path).select("path", "length", "_metadata.file_path").collect())


def files_to_split(spark: SparkSession, files: list[SourceFile]) -> set[str]:
    """Files that several tasks can read: larger than one task's share, and no field holds a line break.

    Where every line has an even number of quotes, every line ends outside a quoted field. Only the large
    files are looked through, since one task reads a small one anyway.
    """
    share = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    large = [file.path for file in files if file.length > share]
    if not large:
        return set()
    quotes = F.length("value") - F.length(F.translate("value", '"', ""))
    lines = spark.read.text(large).select(F.col("_metadata.file_path").alias("file"), (quotes % 2 == 1).alias("open"))
    closed = lines.groupBy("file").agg(F.bool_or("open").alias("open")).where("not open")
    uris = {row["file"] for row in closed.collect()}
    return {file.path for file in files if file.uri in uris}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV file, or a folder of part files with one header. With a schema, columns are matched by name and cast.

    Without one, every column stays text; ``inference.typed`` finds the types. A row whose number of fields differs from
    the header's fails the read.
    """
    return read_files(spark, list_files(spark, path), schema)


def read_files(spark: SparkSession, files: list[SourceFile], schema: T.StructType | None = None) -> DataFrame:
    """read_csv for listed files of one table."""
    if not files:
        raise ValueError("no file with a header row")
    split = files_to_split(spark, files)
    reader = spark.read.options(**CSV_OPTIONS, **STRICT)
    groups = [(False, [f.path for f in files if f.path in split]), (True, [f.path for f in files if f.path not in split])]
    parts = [reader.option("multiLine", multi_line).csv(paths) for multi_line, paths in groups if paths]
    df = reduce(DataFrame.unionByName, parts)
    if schema is None:
        return df
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(_from_text(F.col(f"`{field.name}`"), field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _from_text(col, kind: T.DataType):
    if isinstance(kind, T.IntegerType):
        return F.round(col.cast("decimal(38,6)")).cast("int")
    if isinstance(kind, T.BooleanType):
        return F.lower(F.trim(col)).cast("boolean")
    return col.cast(kind)


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One raw export written as CSV, with the table's typed columns in their usual order."""
    return read_csv(spark, path, RAW_SCHEMAS[table])


def write_csv(df: DataFrame, path: str, rows_per_file: int = 0, compression: str = "none") -> None:
    """Write one table as a folder of CSV part files with a header, replacing the folder.

    rows_per_file bounds the length of each part file; 0 means one file for each task. compression: none or gzip.
    """
    (
        df.write.mode("overwrite")
        .options(**CSV_OPTIONS)
        .option("quoteAll", "false")
        .option("maxRecordsPerFile", rows_per_file)
        .option("compression", compression)
        .csv(path)
    )


def export_tables_csv(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each table to ``out_dir/<name>/`` and report the rows written per table.

    The count is read back from the written files, so it reports what landed.
    """
    rows = []
    for name, df in tables.items():
        target = os.path.join(out_dir, name)
        write_csv(df, target)
        rows.append((name, read_csv(spark, target).count()))
    return spark.createDataFrame(rows, "table_name string, rows_written bigint")


# --- loading a folder of exports as tables ---------------------------------------

#: Names of export files; Spark unpacks those that end in .gz.
EXPORT_FILES = "*.{csv,csv.gz}"


class UnreadableExports(Exception):
    """Exports that could not be loaded: ``errors`` maps each table to its error. Their earlier tables are unchanged."""

    def __init__(self, errors: dict[str, Exception]):
        self.errors = errors
        super().__init__("; ".join(f"{table}: {' '.join(str(error).splitlines()[:2])}" for table, error in errors.items()))


def list_exports(spark: SparkSession, folder: str) -> dict[str, list[SourceFile]]:
    """The exports in a folder, by table name: ``orgs.csv``, ``orgs.csv.gz`` and a folder ``orgs`` of part files are all table ``orgs``.

    A missing folder or one without CSV files raises FileNotFoundError.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not file_system.exists(path):
        raise FileNotFoundError(f"no such folder: {folder}")
    sources: dict[str, set[str]] = {}
    for status in file_system.listStatus(path):
        name = status.getPath().getName()
        files = spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), EXPORT_FILES) if status.isDirectory() else status.getPath()
        if (status.isDirectory() or name.endswith((".csv", ".csv.gz"))) and len(file_system.globStatus(files)):
            sources.setdefault(name.removesuffix(".gz").removesuffix(".csv"), set()).add(f"{folder}/{name}")
    if not sources:
        raise FileNotFoundError(f"no CSV files in {folder}")
    return {name: [file for path in sorted(sources[name]) for file in list_files(spark, path, EXPORT_FILES)] for name in sorted(sources)}


def replace_table(df: DataFrame, table: str, location: str | None = None) -> None:
    """Write df as a catalog table; an earlier table of that name is replaced once the new one is complete.

    With ``location``, the rows go to a new folder under it. Folders of earlier loads stay there, for whoever still reads
    them, until their owner removes them.
    """
    spark, load = df.sparkSession, uuid.uuid4().hex[:12]
    database, name = table.rsplit(".", 1)
    incoming = f"{database}.`{name}__{load}`"
    writer = df.write.format("parquet")
    if location is not None:
        writer = writer.option("path", os.path.join(location, load))
    writer.saveAsTable(incoming)
    spark.sql(f"DROP TABLE IF EXISTS {database}.`{name}`")
    spark.sql(f"ALTER TABLE {incoming} RENAME TO {database}.`{name}`")


def _load_exports(spark: SparkSession, folder: str, namespace: str, location: str | None, load) -> None:
    """Replace one table for each export by load(table name, files); failures are raised together at the end."""
    exports = list_exports(spark, folder)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    errors = {}
    for name, files in exports.items():
        try:
            replace_table(load(name, files), f"{namespace}.{name}", location and os.path.join(location, namespace, name))
        except (PySparkException, Py4JJavaError, ValueError) as err:
            errors[name] = err
    if errors:
        raise UnreadableExports(errors)


def ingest_directory(
    spark: SparkSession, folder: str, namespace: str = "raw", location: str | None = None,
    schemas: dict[str, T.StructType] = RAW_SCHEMAS,
) -> DataFrame:
    """Load every export in a folder, in name order, as table ``namespace.<name>``.

    An export is one CSV file or a folder of part files. Tables of the same name are replaced, so a rerun (also after a
    stop part-way) leaves the same tables. Exports named in ``schemas`` get those columns; for others each column's type
    is found from all its values. With ``location``, tables are written as external tables under it.

    An export that can't be read leaves its earlier table as it was; the others are loaded, and UnreadableExports is
    raised at the end. Returns (table_name, row_count).
    """
    counts: dict[str, Observation] = {}

    def load(name: str, files: list[SourceFile]) -> DataFrame:
        if name in schemas:
            table = read_files(spark, files, schemas[name])
        else:
            text = read_files(spark, files)
            table = typed(text, column_types(text).collect())
        # Rows are counted while they are written, so no table is read again for it.
        counts[name] = Observation()
        return table.observe(counts[name], F.count(F.lit(1)).alias("rows"))

    _load_exports(spark, folder, namespace, location, load)
    rows = [(name, count.get["rows"]) for name, count in counts.items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_untyped_exports(spark: SparkSession, folder: str, namespace: str = "raw", location: str | None = None) -> DataFrame:
    """Load exports of unknown layout as tables, each column's type found from all its values.

    Replaces tables and reports unreadable exports as ingest_directory does. Returns, for each column of each table:
    table_name, column_name, inferred_type and filled_values (fields that aren't empty, repeated rows included).
    """
    found = []

    def load(name: str, files: list[SourceFile]) -> DataFrame:
        text = read_files(spark, files)
        types = column_types(text).collect()
        found.extend((name, *column) for column in types)
        return typed(text, types)

    _load_exports(spark, folder, namespace, location, load)
    return spark.createDataFrame(found, "table_name string, column_name string, inferred_type string, filled_values bigint")


# Rows written per raw table: every row, repeated rows included.
RAW_TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows_written FROM {name}" for name in RAW_SCHEMAS
)
