"""Versioned storage that replaces a result atomically, without overwriting or deleting data.

Each write goes to a new directory and is committed by an empty ``.complete`` marker file next to it::

    2024-08-18~00000000-3fa2c1d9/
    2024-08-18~00000000-3fa2c1d9.complete
    2025-01-27~00000001-77be04aa/             an interrupted write, never visible to readers

No rename is needed, so this is as safe on an object store as on HDFS. A directory supports one writer at a time.
"""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from donorlens.errors import MissingTableError
from donorlens.sources.filesystem import list_stems_with_suffix, touch

COMPLETE_SUFFIX = ".complete"


def format_version_label(number: int) -> str:
    """Zero-pad a version number so that labels sort in numeric order."""
    return f"{number:08d}"


def _parse_write_sequence(name: str) -> int:
    return int(name.rsplit("~", 1)[1].partition("-")[0])


class VersionStore:
    """A store of labelled versions under ``root``. The version with the highest label is current."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root

    def _names(self) -> list[str]:
        return list_stems_with_suffix(self.spark, self.root, COMPLETE_SUFFIX)

    def folders(self) -> dict[str, str]:
        """Map each label, in ascending order, to the directory of its latest committed write."""
        versions = sorted((name.rsplit("~", 1)[0], name) for name in self._names())
        return {label: f"{self.root}/{name}" for label, name in versions}

    def current_label(self) -> str | None:
        """Return the highest label, or ``None`` if no write has been committed."""
        return max(self.folders(), default=None)

    def folder(self, label: str | None = None) -> str:
        """Return the directory for ``label``, defaulting to the current version."""
        version_dirs = self.folders()
        label = label or max(version_dirs, default="current")
        if label not in version_dirs:
            raise MissingTableError(f"{self.root} has no version '{label}'")
        return version_dirs[label]

    def superseded(self, in_use: Iterable[str] = ()) -> list[str]:
        """Return the committed directories, excluding those ``in_use``, the current version and the latest write."""
        names = sorted(self._names(), key=_parse_write_sequence)
        retained_dirs = {*in_use, *list(self.folders().values())[-1:]}
        return [
            version_dir
            for name in names[:-1]
            if (version_dir := f"{self.root}/{name}") not in retained_dirs
        ]

    @contextmanager
    def publishing(self, label: str | None = None) -> Iterator[str]:
        """Yield a new output path and commit it if the block exits without an error.

        Without a label, versions are numbered in commit order, even after older versions have been deleted.
        """
        sequence = format_version_label(
            max(map(_parse_write_sequence, self._names()), default=-1) + 1
        )
        version_dir = f"{self.root}/{label or sequence}~{sequence}-{uuid4().hex[:8]}"
        yield version_dir
        touch(self.spark, version_dir + COMPLETE_SUFFIX)

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Publish ``df`` as a new Parquet version and return a DataFrame over the written files."""
        with self.publishing(label) as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def read(self, label: str | None = None) -> DataFrame:
        """Read the Parquet table for ``label``, defaulting to the current version."""
        return self.spark.read.parquet(self.folder(label))
