"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.session import scratch_folder

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Paths that ``keep`` wrote, for each open block of ``short_lived``.
_WRITTEN: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


def keep(rows: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Write ``rows`` once as Parquet under the session's checkpoint folder and read them from there.

    Later steps then neither repeat the work nor depend on the executors that
    did it, and Spark plans joins from the table's true size. Shuffle files of the
    write are freed at its end. A ``lasting`` table outlives the innermost ``short_lived`` block.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, label)
    blocks = _WRITTEN.get()[:-1] if lasting else _WRITTEN.get()
    if blocks:
        blocks[-1].append(path)
    before = spark.conf.get(_FREE_SHUFFLES, "false")
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_FREE_SHUFFLES, before)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def short_lived(spark: SparkSession) -> Iterator[None]:
    """Delete at the end what ``keep`` wrote inside, so that disk use does not add up over many steps."""
    written: list[str] = []
    token = _WRITTEN.set((*_WRITTEN.get(), written))
    try:
        yield
    finally:
        _WRITTEN.reset(token)
        for name in written:
            path = spark._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
