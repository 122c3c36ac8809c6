"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from donorlens.sources.filesystem import create_temp_dir, temporary_folder

Materializer = Callable[[DataFrame], DataFrame]


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    # In local mode the only executor runs on the driver, so the local temp directory is safe to use.
    return f"file://{tempfile.gettempdir()}"


def _materialize_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    path = f"{folder}/{uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_scratch_dir(spark: SparkSession) -> str:
    """A new, empty folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return create_temp_dir(spark, _get_scratch_root(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a scratch table so that all downstream steps see the same result."""
    return _materialize_to_parquet(create_scratch_dir(rows.sparkSession), rows)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like ``materialize`` whose scratch tables are deleted when the context exits."""
    with temporary_folder(spark, _get_scratch_root(spark)) as scratch_dir:
        yield partial(_materialize_to_parquet, scratch_dir)
