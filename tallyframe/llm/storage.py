"""Intermediate tables that several later steps read."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyframe.sources.locations import run_path

_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def saved(df: DataFrame, name: str, lasting: bool = False) -> DataFrame:
    """``df`` written once as Parquet under the shared work folder and read
    back. Later steps start from the files, so a lost executor costs a re-read,
    and joins see real sizes. The files stay, unless this runs in a block of
    ``temporary_tables`` and the table is not ``lasting``."""
    path = run_path(df.sparkSession, name)
    made = _made.get()
    if made is not None and not lasting:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the tables that ``saved`` writes in this block when it ends. What
    the block computes from them must be written by then."""
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            place = spark._jvm.org.apache.hadoop.fs.Path(path)
            place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
