"""Writing exports: CSV with a byte-order mark and plain ID lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from memberlens.session import write_mode

BOM = "\ufeff"


def export_csv(df: DataFrame, path: str, bom: bool = True, partition_by: str | None = None) -> str:
    """Write ``df`` as UTF-8 CSV with a header, quoting fields where needed.

    Spark's writer has no ``utf-8-sig`` encoding, so the byte-order mark is
    written as the first character of the first column's header.  Leading and
    trailing spaces are kept (the writer trims them by default).  Existing
    data at ``path`` is only replaced inside this run's output folders.  With
    ``partition_by`` each value of that column gets its own folder of files.
    """
    out = df
    data_cols = [c for c in df.columns if c != partition_by]
    if bom and data_cols:
        out = out.withColumnRenamed(data_cols[0], BOM + data_cols[0])
    writer = out.write
    if partition_by:
        writer = writer.partitionBy(partition_by)
    (writer.mode(write_mode(path))
     .option("header", True).option("escape", '"').option("quoteAll", False)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8").csv(path))
    return path
