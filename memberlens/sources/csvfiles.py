"""CSV files on storage: route by path, load typed by position with a quarantine, read ID lists.

The same parser as for staged text lines is used, so files and staged copies
load identically.  Files are read line by line and split across tasks like any
text input; the first line of each file is its header and is skipped, whatever it says.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from memberlens.schemas import TABLE_FIELDS
from memberlens.sources.idlists import ID_HEADERS
from memberlens.sources.staging import ROUTES, parse_data_lines, route


def file_lines(spark: SparkSession, paths, skip_header: bool = False) -> DataFrame:
    """``file_path, line`` for every line of the files, without their first if wished (folders are searched recursively)."""
    # Spark's CSV reader knows each file's first line; with a separator that no text file holds it splits nothing.
    reader = spark.read.schema("line string").option("recursiveFileLookup", True)
    return (reader.options(header=skip_header, sep="\u0001", quote="", escape="").csv(paths)
            .select(F.col("_metadata.file_path").alias("file_path"), "line").where("line is not null"))


def routed_lines(spark: SparkSession, folder: str, routes=ROUTES, skip_header: bool = False) -> DataFrame:
    """Lines of every file under ``folder`` with the table its path routes to (null when none)."""
    return file_lines(spark, folder, skip_header).withColumn("table_name", route(F.col("file_path"), routes))


def load_csv(lines: DataFrame, table: str, fields=None) -> DataFrame:
    """Typed rows and rejects of the CSV data lines of ``table``: typed columns, ``file_path``, ``line``, ``reason``."""
    return parse_data_lines(lines, fields or TABLE_FIELDS[table])


def load_csv_files(spark: SparkSession, paths, table: str, fields=None) -> tuple:
    """``(accepted, rejected)`` DataFrames of CSV files loaded by position into ``table``'s columns."""
    parsed = load_csv(file_lines(spark, paths, skip_header=True), table, fields)
    names = [f.name for f in (fields or TABLE_FIELDS[table])]
    return (parsed.filter(F.col("reason").isNull()).select(*names),
            parsed.filter(F.col("reason").isNotNull()).select("file_path", "line", "reason"))


def read_id_list_file(spark: SparkSession, path: str, id_column: str | None = None,
                      headers=ID_HEADERS) -> DataFrame:
    """``file_path, id_column, raw_id`` of one uploaded CSV list, every value read as text.

    The ID column is ``id_column`` or the first of ``headers`` present (exact
    case); without one the result is empty.  A byte-order mark before the
    header is dropped, empty fields are null.
    """
    df = (spark.read.option("header", True).option("inferSchema", False).option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    names = {c.lstrip("\ufeff"): c for c in df.columns}
    chosen = id_column if id_column in names else next((h for h in headers if h in names), None)
    if chosen is None:
        return spark.createDataFrame([], "file_path string, id_column string, raw_id string")
    return df.select(F.lit(path).alias("file_path"), F.lit(chosen).alias("id_column"),
                     F.col(f"`{names[chosen]}`").cast("string").alias("raw_id"))
