"""A directory of plain Parquet tables with atomic writes.

Every write to a table goes to a new versioned directory, and is committed once Spark has written
the ``_SUCCESS`` marker there::

    fuel_generation/
        _base                              path to the table's initial data
        000001.append.load-000000001/      appends rows
        000002.months/                     overwrites the month partitions it contains
            period_month=2025-02-01/
        000003.replace/                    overwrites the whole table
        000004.base/                       overwrites the whole table, unpartitioned

Files are never modified or deleted, so readers are isolated and a failed write needs no rollback.
A write may have a label, which acts as an idempotency key: writing a committed label again is a
no-op, so a restarted job can safely rerun its steps. A table supports one writer at a time.
"""

import re
from calendar import monthrange
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import dataclass
from datetime import date
from fnmatch import fnmatchcase
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattmill.feeds import FEEDS, Feed
from wattmill.functions.dates import in_range, is_one_of, month_of
from wattmill.operators.skew import get_small_rows_threshold
from wattmill.schemas import STRING, schema
from wattmill.scratch import new_scratch_path
from wattmill.session import setting
from wattmill.sources.folders import HadoopDirectory
from wattmill.sources.inputs import input_path, create_empty_dataframe

# Optional lineage column that records a row's source. Excluded from reads by default.
ORIGIN_COLUMN = "origin"

_PARTITION_COLUMN = "period_month"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_TASKS_PER_MONTH = 8
_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILE_WRITERS = 24
_DATE_COUNT_THRESHOLD = 100
# Approximate number of key hashes that fit in the size of one full row.
_HASHES_PER_ROW = 10


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and optional date column for monthly partitioning."""

    name: str
    schema: StructType
    monthly: str | None = None


@dataclass(frozen=True, order=True)
class _Write:
    number: int
    kind: str
    label: str = ""

    @classmethod
    def at(cls, path: str) -> "_Write":
        version, *rest = path.split("/")[0].split(".", 2)
        return cls(int(version), *rest)

    @property
    def replaces_all(self) -> bool:
        return self.kind in ("replace", "base")

    @property
    def folder(self) -> str:
        return f"{self.number:06d}.{self.kind}" + (
            f".{self.label}" if self.label else ""
        )


def _parse_partition_month(path: str) -> date | None:
    value = path.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _concurrent_file_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily let each task keep one file open per month instead of sorting by month.

    A task falls back to sorting only if it reaches the writer limit. An existing limit is kept.
    """
    if int(spark.conf.get(_MAX_FILE_WRITERS_KEY)) > 0:
        return nullcontext()
    return setting(spark, _MAX_FILE_WRITERS_KEY, str(_MAX_FILE_WRITERS))


def count_rows_by_period(df: DataFrame) -> dict[date, int]:
    """Collect row counts per date, for pruning reads. The calendar bounds the result size."""
    return dict(df.select("period").dropna().groupBy("period").count().collect())


def to_month_starts(dates: Iterable[date]) -> set[date]:
    """Truncate each date to the first day of its month and return the distinct values."""
    return {day.replace(day=1) for day in dates}


class Table:
    """A versioned warehouse table. It reads as empty until it is written to."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.layout = spec
        self.folder = HadoopDirectory(spark, f"{root}/{spec.name}")

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.folder.read_note("_base") is not None or self.version() > 0

    def create_if_absent(self, parquet_path: str) -> None:
        """Initialize a new table from existing Parquet data, which is read in place."""
        base_dir = HadoopDirectory(self.spark, parquet_path)
        if not base_dir.exists():
            raise FileNotFoundError(base_dir.uri)
        if not self.exists():
            self.folder.write_note("_base", base_dir.uri)

    def read(
        self,
        months: Collection[date] | None = None,
        skip: Collection[date] = (),
        origins: bool = False,
    ) -> DataFrame:
        """Read the given ``months`` (all by default), excluding those in ``skip``.

        Other month partitions, and writes before the last full overwrite, are never scanned.
        """
        writes = self._begun()
        last_overwrite = self._last_finished(
            [write for write in writes if write.replaces_all]
        )
        active_writes = [
            write
            for write in writes
            if last_overwrite is None or write >= last_overwrite
        ]
        df, replaced_months = self._standing_rows(active_writes, months, skip, origins)
        base_path = self._base_path(last_overwrite)
        if base_path is None:
            return df
        base_df = self._read_base(base_path, months, {*replaced_months, *skip})
        return base_df.unionByName(df, allowMissingColumns=True)

    def read_matching(
        self,
        df: DataFrame,
        key_cols: Sequence[str],
        date_counts: Mapping[date, int],
        origins: bool = False,
    ) -> DataFrame:
        """Read the stored rows that may share a key with ``df``, given its row counts per date.

        A few late rows should not cause entire historical days to be shuffled. So the key hashes of
        the smallest days, as many as safely fit in a broadcast, filter the scan with a semi join.
        """
        date_col = self.layout.monthly
        max_hashes = _HASHES_PER_ROW * get_small_rows_threshold(df)
        dates_by_count = sorted(date_counts, key=lambda day: (date_counts[day], day))
        running_totals = accumulate(date_counts[day] for day in dates_by_count)
        is_large_day = is_one_of(
            date_col,
            [
                day
                for day, total in zip(dates_by_count, running_totals)
                if total > max_hashes
            ],
        )
        hashes_df = df.filter(~is_large_day).select(
            F.xxhash64(*key_cols).alias("wanted")
        )
        hashes_with_sentinel_df = hashes_df.union(self.spark.range(1, numPartitions=1))

        stored_df = self.read(to_month_starts(date_counts), origins=origins)
        if len(date_counts) <= _DATE_COUNT_THRESHOLD:
            stored_df = stored_df.filter(is_one_of(date_col, date_counts))
        join_key = F.when(is_large_day, 0).otherwise(F.xxhash64(*key_cols))
        return stored_df.join(
            F.broadcast(hashes_with_sentinel_df),
            join_key == F.col("wanted"),
            "left_semi",
        )

    def changes_since(self, version: int) -> tuple[DataFrame, set[date]] | None:
        """Return the current rows written after ``version`` and the months overwritten since then.

        Return ``None`` if the whole table was overwritten.
        """
        writes = self._finished(
            [write for write in self._begun() if write.number > version]
        )
        return (
            None
            if any(write.replaces_all for write in writes)
            else self._standing_rows(writes)
        )

    def written(self, *labels: str) -> DataFrame:
        """Read the rows written under ``labels``, with their origin. ``*`` is a wildcard."""
        return self._scan(self._parts(self._labelled(labels)), origins=True)

    def has_label(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._finished(self._labelled([label])))

    def labels(self) -> list[str]:
        """Return the labels of committed writes, oldest first."""
        return [write.label for write in self._finished(self._labelled(["?*"]))]

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        last_commit = self._last_finished(self._begun())
        return last_commit.number if last_commit else 0

    def months_changed_since(self, version: int) -> set[date] | None:
        """Return the months modified since ``version``, or ``None`` after a full overwrite."""
        writes = self._finished(
            [write for write in self._begun() if write.number > version]
        )
        if any(write.replaces_all for write in writes):
            return None
        return {_parse_partition_month(path) for _, path in self._parts(writes)} - {
            None
        }

    def append(self, df: DataFrame, label: str = "", placed: bool = False) -> None:
        """Append rows without modifying existing data.

        Set ``placed`` if ``df`` is already partitioned by month, to skip the shuffle and sort. Its
        tasks have already sorted by key, and a second sort would buffer each row twice and spill.
        """
        self._write(df, "append", label, placed)

    def replace(self, df: DataFrame, label: str = "", by_month: bool = True) -> None:
        """Overwrite the whole table with ``df``, which may be derived from the table itself.

        Prefer ``by_month=False`` for small tables. Individual months can still be overwritten.
        """
        self._write(
            df, "replace" if by_month or not self.layout.monthly else "base", label
        )

    def replace_months(
        self, df: DataFrame, label: str = "", placed: bool = False
    ) -> None:
        """Overwrite only the month partitions present in ``df``. Its dates must be non-null."""
        if not self.layout.monthly:
            raise ValueError(f"{self.layout.name} is not partitioned by month")
        self._write(df, "months", label, placed)

    def _begun(self) -> list[_Write]:
        return sorted(map(_Write.at, self.folder.glob("[0-9]*")))

    def _labelled(self, patterns: Sequence[str]) -> list[_Write]:
        return [
            w
            for w in self._begun()
            if any(fnmatchcase(w.label, pattern) for pattern in patterns)
        ]

    def _inside(self, writes: Collection[_Write], pattern: str) -> list[str]:
        """List the paths that match a glob pattern in the directories of ``writes``."""
        dir_names = ",".join(write.folder for write in writes)
        dir_glob = f"{{{dir_names}}}" if len(writes) > 1 else dir_names
        return self.folder.glob(f"{dir_glob}/{pattern}") if writes else []

    def _finished(self, writes: Collection[_Write]) -> list[_Write]:
        return sorted(map(_Write.at, self._inside(writes, "_SUCCESS")))

    def _last_finished(self, writes: list[_Write]) -> _Write | None:
        return next(
            (write for write in reversed(writes) if self._finished([write])), None
        )

    def _parts(
        self, writes: list[_Write], months: Collection[date] | None = None
    ) -> list[tuple[_Write, str]]:
        """List the data directories of the committed writes in ``writes``, oldest first."""
        if not self.layout.monthly:
            return [(write, write.folder) for write in self._finished(writes)]
        paths = self._inside(writes, f"{_PARTITION_COLUMN}=*")
        partitions = [
            (_Write.at(p), p)
            for p in paths
            if months is None or _parse_partition_month(p) in months
        ]
        committed = set(self._finished({write for write, _ in partitions}))
        return sorted(
            partition for partition in partitions if partition[0] in committed
        )

    def _standing_rows(
        self,
        writes: list[_Write],
        months: Collection[date] | None = None,
        skip: Collection[date] = (),
        origins: bool = False,
    ) -> tuple[DataFrame, set[date]]:
        """Return the rows not superseded within ``writes``, and the months they overwrite."""
        partitions = self._parts(writes, months)
        overwrite_by_month = {
            _parse_partition_month(path): write
            for write, path in partitions
            if write.kind == "months"
        }
        if self.layout.monthly:
            partitions = [
                (write, path)
                for write, path in partitions
                if write >= overwrite_by_month.get(_parse_partition_month(path), write)
                and _parse_partition_month(path) not in skip
            ]
        return self._scan(partitions, origins), set(overwrite_by_month)

    def _scan(self, partitions: list[tuple[_Write, str]], origins: bool) -> DataFrame:
        read_schema = (
            schema(self.layout.schema, **{ORIGIN_COLUMN: STRING})
            if origins
            else self.layout.schema
        )
        if not partitions:
            return create_empty_dataframe(self.spark, read_schema)
        paths = [f"{self.folder.uri}/{path}" for _, path in partitions]
        return self.spark.read.schema(read_schema).parquet(*paths)

    def _base_path(self, last_overwrite: _Write | None) -> str | None:
        """Return the path of the current unpartitioned base data, if any."""
        if last_overwrite is None:
            return self.folder.read_note("_base")
        return (
            f"{self.folder.uri}/{last_overwrite.folder}"
            if last_overwrite.kind == "base"
            else None
        )

    def _read_base(
        self, path: str, months: Collection[date] | None, skip: Collection[date]
    ) -> DataFrame:
        table_schema = self.layout.schema
        date_col = self.layout.monthly
        df = (
            self.spark.read.schema(table_schema)
            .parquet(path)
            .select(table_schema.names)
        )
        if months is not None:
            df = df.filter(is_one_of(month_of(date_col), months))
        if months:
            # A date range can be pushed down to skip Parquet row groups; a computed month cannot.
            last_month = max(months)
            last_day = last_month.replace(
                day=monthrange(last_month.year, last_month.month)[1]
            )
            df = df.filter(in_range(date_col, min(months), last_day))
        if skip:
            df = df.filter(
                F.col(date_col).isNull() | ~is_one_of(month_of(date_col), skip)
            )
        return df

    def _write(
        self, df: DataFrame, kind: str, label: str, placed: bool = False
    ) -> None:
        if not re.fullmatch(r"[\w-]*", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        existing_writes = self._begun()
        if label and self._finished(
            [write for write in existing_writes if write.label == label]
        ):
            return
        write = _Write(
            existing_writes[-1].number + 1 if existing_writes else 1, kind, label
        )
        table_schema = self.layout.schema
        df = df.to(
            schema(table_schema, **{ORIGIN_COLUMN: STRING})
            if ORIGIN_COLUMN in df.columns
            else table_schema
        )
        writer = df.write
        if self.layout.monthly and kind != "base":
            df = df.withColumn(_PARTITION_COLUMN, month_of(self.layout.monthly))
            if not placed:
                # Salt each month over only a few tasks to avoid small files. Spark may split them.
                salt = F.pmod(F.xxhash64(*table_schema.names), F.lit(_TASKS_PER_MONTH))
                salted_df = df.withColumn("share", salt).hint(
                    "rebalance", _PARTITION_COLUMN, "share"
                )
                df = salted_df.drop("share").sortWithinPartitions(
                    _PARTITION_COLUMN, self.layout.monthly
                )
            writer = df.write.partitionBy(_PARTITION_COLUMN)
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        with _concurrent_file_writers(df.sparkSession) if placed else nullcontext():
            writer.parquet(f"{self.folder.uri}/{write.folder}")
        if not self._finished([write]):
            raise OSError(
                f"Spark left no _SUCCESS marker in {self.folder.uri}/{write.folder}"
            )


class Warehouse:
    """The root directory for the two feed tables and all data derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.landing = f"{self.root}/landing"
        # Raw responses that a job has already loaded directly, so they need no ingestion.
        self.archive = f"{self.root}/archive"

    @classmethod
    def trial(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def start_from(self, data_dir: str, *feeds: Feed) -> "Warehouse":
        """Initialize any missing tables for ``feeds`` (both by default) from ``data_dir``."""
        for feed in feeds or FEEDS:
            self.stored(feed).create_if_absent(input_path(data_dir, feed.table))
        return self

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``."""
        return Table(self.spark, self.root, spec)

    def stored(self, feed: Feed) -> Table:
        """Return the feed's target table, partitioned by month."""
        return self.table(TableSpec(feed.table, feed.schema, monthly="period"))
