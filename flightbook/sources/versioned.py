"""Versioned Parquet tables with atomic commits.

An in-place Parquet overwrite loses data if the job fails partway, and cannot read from the
directory it replaces. Instead, each change is written to a new directory and becomes visible only
once a journal entry references it. Nothing is deleted, so readers of earlier versions are safe.
"""

from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightbook.sources.folders import Folder, Journal

# Each micro-batch appends a few small files. Compact them after this many appends.
APPENDS_PER_MERGE = 50


@dataclass(frozen=True)
class Version:
    """A snapshot of a table.

    Attributes:
        folders: The data directories: `write=<id>`, or the partition directories under them.
        write: The ID of the write that produced this version.
        batch_id: The ID of the latest micro-batch included in this version.
        appends: The IDs of the writes appended since the last compaction.
    """

    number: int
    schema: dict
    partition_by: str | None
    folders: Sequence[str] = ()
    write: str = ""
    batch_id: int | None = None
    appends: Sequence[str] = ()

    @property
    def partitions(self) -> list[str]:
        return sorted({_parse_partition_value(folder) for folder in self.folders})

    def only(self, write_ids: Collection[str]) -> "Version":
        """Return a copy of this version restricted to the given writes."""
        return replace(
            self, folders=[f for f in self.folders if _parse_write_id(f) in write_ids]
        )


def _parse_write_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


def _compression_options(columns: Sequence[str]) -> dict[str, str]:
    """Return Parquet options that use Zstandard and disable dictionary encoding for key columns.

    Surrogate keys are hex strings, which Zstandard halves in size and Snappy cannot compress.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{c}": "false" for c in columns if c.endswith("_key")
    }
    return {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": "1",
        **encoding_options,
    }


class VersionedTable:
    """A single-writer table, optionally partitioned by a month, date or simple string value."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._journal = Journal(spark, f"{path}/_versions")

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table using the partition column of its current version."""
        return cls(spark, path, cls(spark, path)._require_current().partition_by)

    def exists(self) -> bool:
        return len(self._journal) > 0

    def create_if_missing(self, columns: str) -> "VersionedTable":
        """Create an empty table with the given DDL schema if it does not exist."""
        if not self.exists():
            self.commit(
                Version(1, StructType.fromDDL(columns).jsonValue(), self.partition_by)
            )
        return self

    def current(self) -> Version | None:
        entry = self._journal.latest()
        return Version(**entry) if entry else None

    def last_write(self) -> Version:
        """Return the current version restricted to its latest write."""
        version = self._require_current()
        return version.only([version.write])

    def has_batch(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, to detect replays after a restart."""
        version = self.current()
        return bool(
            version and version.batch_id is not None and version.batch_id >= batch_id
        )

    def read(
        self, partitions: Collection[str] | None = None, version: Version | None = None
    ) -> DataFrame:
        """Read the current or given version, optionally limited to specific partitions."""
        version = version or self._require_current()
        schema = StructType.fromJson(version.schema).toNullable()
        paths = [
            f"{self.path}/{folder}"
            for folder in version.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.to(schema)

    def read_last_write(self) -> DataFrame:
        return self.read(version=self.last_write())

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> Version:
        return self.commit(self._write(rows, self.current(), [], batch_id))

    def replace_partitions(
        self, rows: DataFrame, partitions: Collection[str], batch_id: int | None = None
    ) -> Version:
        """Overwrite the given partitions with `rows`, leaving other partitions' files untouched."""
        base_version = self.current()
        retained_folders = (
            [
                f
                for f in base_version.folders
                if _parse_partition_value(f) not in partitions
            ]
            if base_version
            else []
        )
        return self.commit(self._write(rows, base_version, retained_folders, batch_id))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> Version:
        """Append rows to an existing table, first compacting earlier appends if at the threshold."""
        base_version = self._require_current()
        if len(base_version.appends) >= APPENDS_PER_MERGE:
            base_version = self._merge_files(
                base_version, base_version.only(base_version.appends)
            )
        version = self._write(rows, base_version, base_version.folders, batch_id)
        return self.commit(
            replace(version, appends=[*base_version.appends, version.write])
        )

    def stage(self, rows: DataFrame) -> Version:
        """Stage a full overwrite that is not visible to readers until it is committed."""
        return self._write(rows, self.current(), [], None)

    def commit(self, version: Version) -> Version:
        self._journal.add(version.number, asdict(version))
        return version

    def compact(self) -> Version:
        """Rewrite the whole table into a few large files."""
        base_version = self._require_current()
        return self._merge_files(base_version, base_version)

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned write directories. Delete them only when no job is running."""
        active_write_ids = {
            _parse_write_id(folder) for folder in self._require_current().folders
        }
        write_ids = [
            n for n in Folder(self.spark, self.path).names() if n.startswith("write=")
        ]
        return [
            f"{self.path}/{write_id}"
            for write_id in write_ids
            if write_id not in active_write_ids
        ]

    def _require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        return version

    def _merge_files(self, base_version: Version, to_compact: Version) -> Version:
        partition_columns = [self.partition_by] if self.partition_by else []
        rebalanced_df = self.read(version=to_compact).hint(
            "rebalance", *partition_columns
        )
        retained_folders = sorted(set(base_version.folders) - set(to_compact.folders))
        return self.commit(
            self._write(rebalanced_df, base_version, retained_folders, None)
        )

    def _write(
        self,
        rows: DataFrame,
        base_version: Version | None,
        kept: Sequence[str],
        batch_id: int | None,
    ) -> Version:
        write_id = f"write=w{uuid4().hex}"
        writer = rows.write.options(**_compression_options(rows.columns))
        writer.parquet(f"{self.path}/{write_id}", partitionBy=self.partition_by)
        new_folders = [write_id]
        if self.partition_by:
            names = Folder(self.spark, f"{self.path}/{write_id}").names()
            new_folders = [
                f"{write_id}/{n}"
                for n in names
                if n.startswith(f"{self.partition_by}=")
            ]
        return Version(
            number=base_version.number + 1 if base_version else 1,
            schema=rows.schema.jsonValue(),
            partition_by=self.partition_by,
            folders=[*kept, *new_folders],
            write=write_id,
            batch_id=(
                base_version.batch_id if base_version and batch_id is None else batch_id
            ),
        )
