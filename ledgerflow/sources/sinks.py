"""Writers for the job's outputs.

Both sinks write a folder of part files (one per task, never forced into a
single file) and replace the folder's earlier contents. Overwrite removes
the old folder before the new files are committed, so a rerun leaves no
rows or files of an earlier run behind, including the ``_temporary`` debris
of an interrupted one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(
    df: DataFrame,
    path: str,
    compression: str = "gzip",
    mode: str = "overwrite",
    partitions: int | None = None,
) -> None:
    """Unpartitioned Parquet; ``compression`` is the codec of the column chunks.

    With ``partitions``, rows are dealt out evenly to that many tasks first.
    """
    df = df.repartition(partitions) if partitions else df
    df.write.mode(mode).option("compression", compression).parquet(path)


def write_csv(
    df: DataFrame,
    path: str,
    sep: str = ";",
    header: bool = True,
    mode: str = "overwrite",
) -> None:
    """Uncompressed delimited text with a header line in every part file.

    Nulls are written as empty fields. Spark's text writer trims outer
    spaces of strings and writes an empty string as ``""``.
    """
    df.write.mode(mode).option("sep", sep).option("header", header).csv(path)


def write_csv_verbatim(
    df: DataFrame,
    path: str,
    sep: str = ";",
    header: bool = True,
    mode: str = "overwrite",
) -> None:
    """Delimited text that keeps outer spaces; empty strings and nulls both become empty fields."""
    (
        df.write.mode(mode)
        .option("sep", sep)
        .option("header", header)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .csv(path)
    )
