"""Access to a folder of Parquet tables, one ``<name>.parquet`` per table."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the folder; fail with an error naming it."""
    path = table_path(tables_dir, name)
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        raise RuntimeError(f"cannot read table {name} from {path}: {exc}") from exc


def shared_base_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate and result files: the
    context's checkpoint folder, else ``spark.checkpoint.dir``.

    In local mode, where driver and tasks share one machine, an unset folder
    is replaced by a fresh temporary one. On a cluster it is an error, since
    executors could not see each other's files.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not re.fullmatch(r"local(\[[^\]]*\])?", context.master):
            raise RuntimeError(
                "no shared folder is configured: set spark.checkpoint.dir to a folder "
                "that the driver and all executors can reach, or pass an output folder"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="regimekit-"))
        base = context.getCheckpointDir()
    return base.rstrip("/")


def shared_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under ``shared_base_dir``; every call returns a new,
    unused path."""
    return f"{shared_base_dir(spark)}/regimekit/{purpose}-{uuid.uuid4().hex}"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and return the written rows.

    Reading them back cuts the lineage: later steps, and tasks rerun after an
    executor is lost, start from the files instead of computing ``df`` again.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system that Spark can read."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def new_folder(spark: SparkSession, path: str) -> str:
    """Make a folder and return its path on the file system that holds it, which is
    another one than ``path`` names if that goes through a mount table (``viewfs``)."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(place)
    return files.resolvePath(place).toString()


def next_version(spark: SparkSession, table: str) -> int:
    """The number of the next version of a table kept as ``version=<n>`` folders;
    a version counts once it is complete."""
    number = 0
    while exists(spark, f"{table}/version={number}/_SUCCESS"):
        number += 1
    return number


#: Folders that ``materialize`` has written and not yet discarded, in this process.
_intermediate: list[str] = []


def materialize(df: DataFrame, purpose: str = "kept") -> DataFrame:
    """Compute ``df`` once, as a table in the shared work folder, for results
    that several later steps reuse. Holds no executor memory."""
    path = shared_work_dir(df.sparkSession, purpose)
    stored = store(df, path)
    _intermediate.append(path)
    return stored


def discard_intermediate(spark: SparkSession) -> int:
    """Delete the intermediate tables that this process has written so far, and return
    their number.

    DataFrames that jobs have returned may still read from them, so write or collect
    what you need first. Tables that jobs promise to write, and streams, stay.
    """
    paths = _intermediate.copy()
    for path in paths:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)
        _intermediate.remove(path)
    return len(paths)
