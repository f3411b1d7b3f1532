"""Track which vendor files in the landing folder have already been ingested."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, size, split, substr

from factorloom.functions.dates import utc_date
from factorloom.sources.folders import Folder
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import (
    BAR_FEED,
    DATE,
    TIMESTAMP,
    LONG,
    STRING,
    schema_of,
)
from factorloom.sources.tables import Partitioning, Table

_FILES_SCHEMA = schema_of(
    path=STRING, length=LONG, modificationTime=TIMESTAMP, landed_on=DATE
)
_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")

# Also rescan the second-latest folder: pages can arrive late, after the vendor starts a new one.
_OPEN_FOLDERS = 2


@dataclass(frozen=True)
class LandedFiles:
    """A batch of landed files: their metadata in ``files`` and their rows in ``feed``.

    ``files`` has one row per file, so it is as large as the file index Spark keeps for the scan.
    """

    files: pa.Table
    feed: DataFrame


class FileLedger:
    """Ingested files, keyed by path, size and modification time. A modified file counts as new.

    Entries are partitioned by landing month, with one write per partition. A nightly run rewrites
    only its own month, so the number of writes to open does not grow with each run.
    """

    def __init__(self, folder: Folder):
        self._table = Table(folder, _FILES_SCHEMA, Partitioning("landed_on"))

    def unread(self, landing: Folder, in_order: bool = False) -> LandedFiles:
        """Recursively find the files under ``landing`` that are not in the ledger.

        A partition folder such as ``frequency=daily`` adds that column to the rows under it.

        Set ``in_order`` if folders are populated in lexicographic order, as with ``2025/02/01``.
        Only the last two ingested folders and any later ones are then listed. A late file in an
        earlier folder is picked up by the next call without ``in_order``.
        """
        spark = landing.spark
        has_entries = self._table.exists()
        folders = _list_folders_from(
            landing, self._first_open(landing) if in_order and has_entries else []
        )
        files = (
            _listed(folders)
            if folders
            else create_local_dataframe(spark, [], _FILES_SCHEMA)
        )
        if has_entries and folders:
            entries = self._table.read().filter(
                col("path") >= min(f.uri for f in folders)
            )
            files = files.join(entries, _FILES_SCHEMA.names, "left_anti")
        new_files = files.toArrow()
        base = landing.parent if landing.is_file() else landing
        reader = spark.read.schema(BAR_FEED).option("basePath", base.path)
        return LandedFiles(
            new_files, reader.parquet(*map(_escape_glob, new_files["path"].to_pylist()))
        )

    def record(self, batch: LandedFiles) -> None:
        """Atomically mark a batch of files as ingested."""
        if len(batch.files):
            entries = batch.feed.sparkSession.createDataFrame(
                batch.files, _FILES_SCHEMA
            )
            self._table.merge(entries, lambda old, new: old.unionByName(new))

    def _first_open(self, landing: Folder) -> list[str]:
        """Return the path segments, relative to ``landing``, of the earliest folder to rescan."""
        root = f"{landing.uri}/"
        segments = split(substr("path", lit(len(root) + 1)), "/")
        entries = self._table.read().filter(col("path").startswith(root))
        folders = entries.select(
            F.slice(segments, 1, size(segments) - 1).alias("names")
        ).distinct()
        latest = folders.orderBy(desc("names")).take(_OPEN_FOLDERS)
        return latest[-1].names if len(latest) == _OPEN_FOLDERS else []


def _list_folders_from(folder: Folder, segments: Sequence[str]) -> list[Folder]:
    """List the path given by ``segments``, if it still exists, and all paths that sort after it."""
    if not segments:
        return [folder]
    entries = [name for name in folder.names() if not _is_hidden(name)]
    nested = (
        _list_folders_from(folder / segments[0], segments[1:])
        if segments[0] in entries
        else []
    )
    return [*nested, *(folder / name for name in entries if name > segments[0])]


def _is_hidden(name: str) -> bool:
    """Return whether Spark's file listing skips this name, e.g. a marker or an in-progress copy."""
    is_marker = name.startswith("_") and "=" not in name
    return is_marker or name.startswith(".") or name.endswith("._COPYING_")


def _listed(folders: Sequence[Folder]) -> DataFrame:
    paths = [_escape_glob(folder.path) for folder in folders]
    files = folders[0].spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.withColumn("landed_on", utc_date("modificationTime")).select(
        *_FILES_SCHEMA.names
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path)
