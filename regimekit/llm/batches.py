"""Python functions over Arrow batches that stay small when texts are long."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

#: Rows and bytes of a batch. Spark's default of 10,000 rows can hold a gigabyte of text.
SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": 1000,
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
}


def map_batches(rows: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``rows.mapInArrow(run, schema)`` in small batches. Spark reads their size
    from the session when the query starts, so the session keeps the setting."""
    for name, most in SETTINGS.items():
        rows.sparkSession.conf.set(name, most)
    return rows.mapInArrow(run, schema)


def arrow_uri(path: str) -> str:
    """A path as Arrow writes it: Hadoop names one object store ``s3a`` or ``s3n``."""
    return re.sub(r"^s3[an]://", "s3://", path)


def store_of(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path that Spark uses, and the path's name there."""
    return fs.FileSystem.from_uri(arrow_uri(path))
