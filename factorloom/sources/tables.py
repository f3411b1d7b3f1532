"""Parquet tables with schema enforcement, supporting a single writer and concurrent readers.

Each write goes to its own directory and is committed with a single rename. The directory name ends
with its first and last partition, so reads can prune commits outside their date range::

    0000000000-all_2023-01-01_2024-01-01/period=2024-01-01/       initial write or full overwrite
    0000000001-add_2024-02-01_2024-02-01/period=2024-02-01/       append
    0000000002-replace_2024-02-01_2024-02-01/period=2024-02-01/   partition overwrite

Commits are immutable, so readers see either the old or the new snapshot even if a writer fails.
"""

from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_set, lit, trunc
from pyspark.sql.types import StructType

from factorloom.functions.dates import within
from factorloom.sources.folders import Folder, ManagedFolder
from factorloom.sources.local import create_local_dataframe

_PARTITION_COLUMN = "period"
_NULL_DATE_PARTITION = "undated"

# A task that writes more partitions than the open-file limit falls back to sorting remaining rows.
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 12

# Predicate for whether any partition in the inclusive range [first, last] should be read.
_PartitionFilter = Callable[[str, str], bool]


@dataclass(frozen=True)
class Partitioning:
    """Partition spec with one directory per ``"month"`` or ``"year"`` of a date column.

    Writes first rebalance rows by partition to avoid small files. Disable ``gather`` to skip that
    shuffle for tables whose writes cover only a few partitions.
    """

    column: str
    unit: str = "month"
    gather: bool = True

    def of_rows(self) -> Column:
        """Return an expression for each row's partition value: the first day of its period."""
        return coalesce(
            trunc(self.column, self.unit).cast("string"), lit(_NULL_DATE_PARTITION)
        )

    def of(self, day: date) -> str:
        """Return the partition value for a date."""
        return date(day.year, day.month if self.unit == "month" else 1, 1).isoformat()


@dataclass(frozen=True)
class AppendResult:
    """The appended ``rows`` and their ``count``, as observed during the write."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class Table:
    """A directory of commits. The partition column is derived on write and hidden on read."""

    folder: Folder
    schema: StructType
    partitioning: Partitioning | None = None
    _own: list[ManagedFolder] = field(
        default_factory=list, init=False, repr=False, compare=False
    )
    _listed: dict[str, list] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def exists(self) -> bool:
        """Return whether the table has been created, even if it is empty."""
        return bool(self._writes())

    def read(self, start: date | None = None, end: date | None = None) -> DataFrame:
        """Read all rows or, for a partitioned table, those in an inclusive date range."""
        if start is None and end is None:
            return self._scan(_accept_all_partitions)
        if self.partitioning is None:
            raise ValueError(f"{self.folder.path} is not partitioned by a date")
        min_partition, max_partition = map(
            self.partitioning.of, (start or date.min, end or date.max)
        )
        df = self._scan(
            lambda first, last: first <= max_partition and min_partition <= last
        )
        return df.filter(within(self.partitioning.column, start, end))

    def periods(self) -> Column:
        """Return an aggregate of the distinct partition values, at most one per calendar month."""
        return collect_set(self.period())

    def period(self) -> Column:
        """Return an expression for each row's partition value."""
        return self.partitioning.of_rows() if self.partitioning else lit("")

    def stored_periods(self) -> set[str]:
        """Return the table's current partition values."""
        return set(self._parts(self._writes(), _accept_all_partitions))

    def read_periods(self, partitions: Collection[str]) -> DataFrame:
        """Read only the given ``partitions``."""
        return self._scan(
            lambda first, last: any(
                first <= partition <= last for partition in partitions
            )
        )

    def read_around(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that writing ``df`` would affect."""
        if self.partitioning is None:
            return self.read()
        return self.read_periods(df.agg(self.periods()).first()[0])

    def create(self, df: DataFrame | None = None) -> bool:
        """Create the table if missing, empty if ``df`` is omitted. Return whether it was created."""
        if self.exists():
            return False
        self._commit("all", self._files([], self.schema) if df is None else df)
        return True

    def append(self, df: DataFrame, metadata_cols: Sequence[str] = ()) -> AppendResult:
        """Append ``df`` as is, without reading existing rows. Empty input creates no commit.

        ``metadata_cols`` lists extra columns, such as a row's source, that appear in the returned
        rows but not in table reads.
        """
        self._require(self._writes())
        paths, row_count = self._commit("add", df, metadata_cols)
        return AppendResult(
            self._files(paths, df.schema).select(*df.columns), row_count
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table. ``df`` may be derived from the table itself."""
        self._commit("all", df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        self._commit("replace", df)

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by table partition, as a write would."""
        return (
            df.withColumn(_PARTITION_COLUMN, self.period())
            .hint("rebalance", _PARTITION_COLUMN)
            .drop(_PARTITION_COLUMN)
        )

    def replace_gathered(self, df: DataFrame) -> None:
        """Overwrite partitions like ``replace_partitions``, but without a shuffle or sort.

        Use this for rows already clustered by partition, such as those read from the table.
        """
        with several_open_files(df.sparkSession):
            self._commit("replace", df, gather=False)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions present in ``df`` with ``merge_fn(existing, df)``.

        If the table does not exist, it is created directly from ``df``.
        """
        if not self.create(df):
            self.replace_partitions(merge_fn(self.read_around(df), df))

    def upsert(self, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert ``df``, replacing existing rows with the same key. Keys must be unique in ``df``."""
        self.merge(
            df,
            lambda existing, updates: existing.join(
                updates, list(key_cols), "left_anti"
            ).unionByName(updates),
        )

    def superseded(self) -> list[Folder]:
        """Return the commit directories that no longer contain live rows.

        A writer deletes its own superseded commits one commit later, giving readers time to
        finish. Commits from other runs are left to the owner's retention policy.
        """
        return [self.folder / commit for commit in self._superseded(self._writes())]

    def _superseded(self, commits: Sequence[str]) -> list[str]:
        # Keep the latest full overwrite even if it is empty, since it masks all earlier commits.
        live_commits = {
            max(
                (commit for commit in commits if _parse_write_kind(commit) == "all"),
                default=None,
            )
        }
        live_commits = live_commits.union(
            *self._parts(commits, _accept_all_partitions).values()
        )
        return [commit for commit in commits[:-1] if commit not in live_commits]

    def _commit(
        self,
        write_kind: str,
        df: DataFrame,
        metadata_cols: Sequence[str] = (),
        gather: bool = True,
    ) -> tuple[list, int]:
        """Write and commit ``df``. Return the committed paths (empty if skipped) and row count."""
        df = self._prepared(df, metadata_cols, gather)
        observation = Observation()
        commits = self._writes()
        # Observe in the job's final stage, the only one where retried tasks are not double-counted.
        writer = df.observe(observation, F.count("*").alias("rows")).write.mode(
            "append"
        )
        commit_dir = ManagedFolder(self.folder, ".draft")
        try:
            writer.parquet(
                commit_dir.path,
                partitionBy=_PARTITION_COLUMN if self.partitioning else None,
            )
        except BaseException:
            commit_dir.discard()
            raise
        if (
            not (row_count := observation.get["rows"])
            and commits
            and write_kind != "all"
        ):
            commit_dir.discard()
            return [], 0

        version = int(commits[-1].partition("-")[0]) + 1 if commits else 0
        partitions = self._periods_under(commit_dir)
        date_partitions = [
            partition
            for partition in partitions
            if partition not in ("", _NULL_DATE_PARTITION)
        ]
        partition_range = [
            *date_partitions[:1],
            *date_partitions[-1:],
            *[_NULL_DATE_PARTITION] * (_NULL_DATE_PARTITION in partitions),
        ]
        commit_dir.rename("_".join([f"{version:010d}-{write_kind}", *partition_range]))
        self._listed[commit_dir.name] = partitions
        self._own.append(commit_dir)

        expired = set(
            self._superseded(
                [commit for commit in commits if commit >= self._own[0].name]
            )
        )
        for folder in [
            owned_dir for owned_dir in self._own if owned_dir.name in expired
        ]:
            self._own.remove(folder)
            folder.discard()
        return [commit_dir.path], row_count

    def _prepared(
        self, df: DataFrame, metadata_cols: Sequence[str], gather: bool
    ) -> DataFrame:
        """Validate the schema, add the partition column and optionally rebalance to even out files."""
        expected_types = {
            column.name: column.dataType.simpleString() for column in self.schema
        }
        if sorted(pair for pair in df.dtypes if pair[0] not in metadata_cols) != sorted(
            expected_types.items()
        ):
            raise ValueError(
                f"{self.folder.path} holds {expected_types}, not {dict(df.dtypes)}"
            )
        df = df.select(*expected_types, *metadata_cols)
        if self.partitioning is None:
            return df
        df = df.withColumn(_PARTITION_COLUMN, self.partitioning.of_rows())
        # Unlike repartitioning, rebalancing splits a skewed partition across multiple tasks.
        return (
            df.hint("rebalance", _PARTITION_COLUMN)
            if gather and self.partitioning.gather
            else df
        )

    def _writes(self) -> list[str]:
        return [name for name in self.folder.names() if name[0].isdigit()]

    def _parts(
        self, commits: Sequence[str], partition_filter: _PartitionFilter
    ) -> dict[str, list[str]]:
        """Map each matching partition to its live commits. Unpartitioned tables use an empty key."""
        commits_by_partition: dict[str, list[str]] = {}
        replaced_partitions = set()
        for commit in reversed(commits):
            partitions = (
                self._periods_in(commit)
                if _may_match_partitions(commit, partition_filter)
                else []
            )
            for partition in partitions:
                if partition not in replaced_partitions and partition_filter(
                    partition, partition
                ):
                    commits_by_partition.setdefault(partition, []).append(commit)
            if _parse_write_kind(commit) == "all":
                break
            if _parse_write_kind(commit) == "replace":
                replaced_partitions.update(partitions)
        return commits_by_partition

    def _periods_in(self, commit: str) -> list[str]:
        """Return the partitions in a commit.

        Most appends have one partition, which is parsed from the directory name. Other commits
        are listed once and cached.
        """
        if (parsed_partitions := set(_parse_partition_range(commit))) and len(
            parsed_partitions - {_NULL_DATE_PARTITION}
        ) <= 1:
            return sorted(parsed_partitions)
        if commit not in self._listed:
            self._listed[commit] = self._periods_under(self.folder / commit)
        return self._listed[commit]

    def _periods_under(self, commit_dir: Folder) -> list[str]:
        if self.partitioning is None:
            return [""]
        return [
            name.partition("=")[2] for name in commit_dir.names(f"{_PARTITION_COLUMN}=")
        ]

    def _scan(self, partition_filter: _PartitionFilter) -> DataFrame:
        self._require(commits := self._writes())
        paths = (
            f"{self.folder.path}/{commit}/{partition and f'{_PARTITION_COLUMN}={partition}'}"
            for partition, live_commits in self._parts(
                commits, partition_filter
            ).items()
            for commit in live_commits
        )
        return self._files(paths, self.schema)

    def _files(self, paths: Iterable[str], schema: StructType) -> DataFrame:
        spark, paths = self.folder.spark, sorted(paths)
        if not paths:
            return create_local_dataframe(spark, [], schema)
        return spark.read.schema(schema).parquet(*paths)

    def _require(self, commits: Sequence[str]) -> None:
        if not commits:
            raise FileNotFoundError(f"there is no table at {self.folder.path}")


def read_or_build(folder: Folder, build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Read the plain Parquet files in ``folder``, creating them with ``build_fn`` on first use."""
    reader = folder.spark.read
    if not folder.exists():
        df = build_fn()
        with folder.drafted() as staging_dir:
            df.write.parquet(staging_dir.path)
        reader = reader.schema(df.schema)
    return reader.parquet(folder.path)


@contextmanager
def several_open_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already sets a limit."""
    if spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_MAX_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
    try:
        yield
    finally:
        spark.conf.unset(_MAX_OPEN_FILES_SETTING)


def _accept_all_partitions(first: str, last: str) -> bool:
    return True


def _parse_write_kind(commit: str) -> str:
    return commit.partition("_")[0].partition("-")[2]


def _parse_partition_range(commit: str) -> list[str]:
    return commit.split("_")[1:]


def _may_match_partitions(commit: str, partition_filter: _PartitionFilter) -> bool:
    """Return whether a commit may contain a matching partition, based only on its name."""
    partition_range = _parse_partition_range(commit)
    has_date_overlap = len(partition_range) > 1 and partition_filter(
        *partition_range[:2]
    )
    return (
        not partition_range
        or has_date_overlap
        or (
            _NULL_DATE_PARTITION in partition_range
            and partition_filter(_NULL_DATE_PARTITION, _NULL_DATE_PARTITION)
        )
    )
