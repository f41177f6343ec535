"""Versioned, partitioned tables with atomic commits."""

import json
from collections import deque
from collections.abc import Callable, Collection, Mapping
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, to_date

from roadpace.operators.sizing import sortable_splits
from roadpace.sources import schemas
from roadpace.sources.folders import Folder, ManagedFolder

PartitionValue = date | int | str
# A fragment (or "piece") is the data that one version wrote to one partition.
# Maps each partition to the versions of its fragments, oldest first.
PartitionFragments = Mapping[PartitionValue, list[int]]

# A reader's files remain available while fewer than this many newer versions have been committed.
RETAINED_VERSIONS = 3
MAX_PIECES = 12

_PARSERS = {"date": date.fromisoformat, "bigint": int, "string": str}
_MANIFEST_FILE = "_manifest.json"


class Manifest(NamedTuple):
    """The fragments of a table version and, for a streaming sink, the ID of the last committed micro-batch."""

    version: int
    pieces: PartitionFragments
    last_batch: int | None


class PartitionedTable:
    """A table partitioned by its last column, which must not be null.

    A write stages its new rows and a manifest of the whole table under `_pending`, then commits with a single rename
    to `_versions/version=<n>`. Readers use the latest manifest and never modify files, so they see all of a write or
    none of it, even if the writer fails. Read the table through this class; a plain Spark reader finds no data in the
    folder.

    Requires a single writer at a time and a file system with atomic folder renames, such as HDFS. An instance deletes
    superseded files only if it wrote them. Files from earlier runs are listed by `obsolete` but not deleted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: schemas.Schema,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.column = list(schema)[-1]
        self._root = Folder(spark, path)
        self._versions = self._root / "_versions"
        self._format = file_format
        self._options = options or {}
        self._written: dict[int, tuple[ManagedFolder, set[PartitionValue]]] = {}
        self._recent: deque[Manifest] = deque(maxlen=RETAINED_VERSIONS)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self._versions.names())

    def manifest(self) -> Manifest:
        """Read the manifest of the current version."""
        if unexpected_entries := self._root.names():
            raise ValueError(
                f"{self._root.path} is not a table partitioned by {self.column}: it holds {unexpected_entries[0]}"
            )
        version, raw_manifest = _read_latest_manifest(self._versions)
        fragments = {
            self._parse(name): versions
            for name, versions in raw_manifest["pieces"].items()
        }
        return Manifest(version, fragments, raw_manifest["last_batch"])

    def partitions(self) -> list[PartitionValue]:
        """Return the partition values in ascending order. Each partition has at least one row."""
        return sorted(self.manifest().pieces)

    def pieces(
        self, partitions: Collection[PartitionValue] | None = None
    ) -> PartitionFragments:
        """Return the current fragments of the given partitions (all by default)."""
        current = self.manifest().pieces
        return (
            current
            if partitions is None
            else {value: current[value] for value in partitions if value in current}
        )

    def paths(self, pieces: PartitionFragments) -> list[str]:
        """Return the folder paths of the given fragments."""
        return [
            f"{self._versions.path}/version={version}/{self._name(value)}"
            for value in sorted(pieces)
            for version in pieces[value]
        ]

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions (all by default) at the current version."""
        return self.read_pieces(self.pieces(partitions))

    def read_pieces(self, pieces: PartitionFragments) -> DataFrame:
        """Read the given fragments."""
        if not pieces:
            return (
                self.spark.range(0)
                .select(
                    *(
                        lit(None).cast(dtype).alias(name)
                        for name, dtype in self.schema.items()
                    )
                )
                .limit(0)
            )
        reader = self.spark.read.schema(schemas.to_ddl(self.schema)).options(
            basePath=self._versions.path, **self._options
        )
        return reader.load(self.paths(pieces), self._format).select(*self.schema)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows and record `batch_id`, if given, as the last committed micro-batch."""
        self._write(rows, lambda pieces, _: pieces, batch_id)

    def replace(
        self, rows: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in `rows` and drop any others listed in `partitions`."""

        def exclude_overwritten(
            pieces: PartitionFragments, written_partitions: set[PartitionValue]
        ) -> PartitionFragments:
            return {
                value: versions
                for value, versions in pieces.items()
                if value not in written_partitions and value not in partitions
            }

        self._write(rows, exclude_overwritten)

    def replace_groups(
        self, group_keys: DataFrame, rows: DataFrame, broadcast_keys: bool = False
    ) -> None:
        """Replace all rows matching `group_keys` with `rows`. The keys must include the partition column.

        Only partitions present in `group_keys` are read and rewritten. Set `broadcast_keys` if the keys are small
        enough to broadcast; the remaining rows of those partitions are then copied without a shuffle.
        """
        partitions = distinct_values(group_keys, self.column)
        retained_rows = self.read(partitions).join(
            broadcast(group_keys) if broadcast_keys else group_keys,
            group_keys.columns,
            "left_anti",
        )
        new_rows = rows.select(*self.schema)
        if broadcast_keys:
            self.replace(
                retained_rows.unionByName(cluster_by_partition(new_rows, self.column)),
                partitions,
            )
        else:
            self.replace(
                cluster_by_partition(retained_rows.unionByName(new_rows), self.column),
                partitions,
            )

    def compact(
        self, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the newest fragments of each partition with more than `MAX_PIECES` into one, applying `merge`.

        An old fragment is skipped while it is larger than all later ones combined, so each row is rewritten a
        logarithmic number of times.
        """
        fragmented = {
            value: versions
            for value, versions in self.pieces().items()
            if len(versions) > MAX_PIECES
        }
        if not fragmented:
            return
        retained_counts = {
            value: self._settled_pieces(value, versions)
            for value, versions in fragmented.items()
        }
        merged = merge(
            self.read_pieces(
                {
                    value: versions[retained_counts[value] :]
                    for value, versions in fragmented.items()
                }
            )
        )
        self._write(
            cluster_by_partition(merged, self.column),
            lambda pieces, _: {
                value: versions[: retained_counts.get(value)]
                for value, versions in pieces.items()
            },
        )

    def publish(self, staging_folder: ManagedFolder, version: int) -> None:
        """Atomically commit a fully written staging folder as the current version."""
        self._versions.create()
        staging_folder.move_to(self._versions / f"version={version}")

    def sweep(self, kept_versions: int = RETAINED_VERSIONS) -> None:
        """Delete files written by this instance that none of its last `kept_versions` versions references."""
        retained_manifests = list(self._recent)[-kept_versions:]
        for version, (folder, partitions) in list(self._written.items()):
            referenced = {
                value
                for value in partitions
                if any(
                    version in manifest.pieces.get(value, ())
                    for manifest in retained_manifests
                )
            }
            for value in partitions - referenced:
                folder.remove_entry(self._name(value))
            partitions &= referenced
            if not referenced and version < retained_manifests[0].version:
                folder.remove()
                del self._written[version]

    def obsolete(self) -> list[str]:
        """List this table's obsolete folders. See `find_obsolete_folders`."""
        return find_obsolete_folders(self.spark, self._root.path)

    def _write(
        self,
        rows: DataFrame,
        select_retained: Callable[
            [PartitionFragments, set[PartitionValue]], PartitionFragments
        ],
        batch_id: int | None = None,
    ) -> None:
        previous = self.manifest()
        version = previous.version + 1
        last_batch = previous.last_batch if batch_id is None else batch_id
        staging_folder = ManagedFolder(self._root / "_pending", "write")
        writer = (
            rows.select(*self.schema)
            .write.options(**self._options)
            .partitionBy(self.column)
        )
        with sortable_splits(rows.sparkSession):
            writer.save(staging_folder.path, self._format, mode="append")
        written_partitions = self._values_in(staging_folder)
        fragments = {
            value: versions
            for value, versions in select_retained(
                previous.pieces, written_partitions
            ).items()
            if versions
        }
        fragments |= {
            value: [*fragments.get(value, ()), version] for value in written_partitions
        }
        if fragments == previous.pieces:
            staging_folder.remove()
            return
        fragments_by_name = {
            self._name(value): fragments[value] for value in sorted(fragments)
        }
        (staging_folder / _MANIFEST_FILE).write_text(
            json.dumps({"pieces": fragments_by_name, "last_batch": last_batch})
        )
        self.publish(staging_folder, version)
        self._written[version] = staging_folder, written_partitions
        self._recent.append(Manifest(version, fragments, last_batch))
        self.sweep()

    def _settled_pieces(self, value: PartitionValue, versions: list[int]) -> int:
        sizes = [
            Folder(self.spark, path).size() for path in self.paths({value: versions})
        ]
        return next(
            (
                index
                for index, size in enumerate(sizes[:-2])
                if size <= sum(sizes[index + 1 :])
            ),
            len(versions) - 2,
        )

    def _name(self, value: PartitionValue) -> str:
        return f"{self.column}={value}"

    def _parse(self, name: str) -> PartitionValue:
        return _PARSERS[self.schema[self.column]](name.removeprefix(self._name("")))

    def _values_in(self, folder: Folder) -> set[PartitionValue]:
        return set(map(self._parse, folder.names()))


def find_obsolete_folders(spark: SparkSession, path: str) -> list[str]:
    """List superseded fragments and uncommitted writes. They are safe to delete while no job uses the table."""
    versions_folder = Folder(spark, path) / "_versions"
    pending_folder = Folder(spark, path) / "_pending"
    referenced = {
        f"version={version}/{name}"
        for name, versions in _read_latest_manifest(versions_folder)[1][
            "pieces"
        ].items()
        for version in versions
    }
    stored = {
        f"{version}/{name}"
        for version in versions_folder.names()
        for name in (versions_folder / version).names()
    }
    uncommitted = [f"{pending_folder.path}/{name}" for name in pending_folder.names()]
    return [
        f"{versions_folder.path}/{fragment}" for fragment in sorted(stored - referenced)
    ] + uncommitted


def _read_latest_manifest(versions_folder: Folder) -> tuple[int, dict]:
    """Return the latest version number and its raw manifest. An empty table is at version 0."""
    version = max(
        (int(name.removeprefix("version=")) for name in versions_folder.names()),
        default=0,
    )
    if not version:
        return 0, {"pieces": {}, "last_batch": None}
    return version, json.loads(
        (versions_folder / f"version={version}/{_MANIFEST_FILE}").read_text()
    )


def daily_table(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    options: Mapping[str, str] | None = None,
) -> PartitionedTable:
    """Return a Parquet table with the given schema plus a `day` partition column."""
    return PartitionedTable(spark, path, {**schema, "day": "date"}, options=options)


def with_day(rows: DataFrame, time_column: str = "data_hora") -> DataFrame:
    """Add the `day` partition column used by `daily_table`."""
    return rows.withColumn("day", to_date(time_column))


def cluster_by_partition(rows: DataFrame, column: str = "day") -> DataFrame:
    """Rebalance by the partition column to write few, evenly sized files per partition. Large partitions are split."""
    return rows.hint("rebalance", column)


def distinct_values(rows: DataFrame, column: str = "day") -> set[PartitionValue]:
    """Collect the distinct values of the partition column."""
    return {value for (value,) in rows.select(column).distinct().collect()}
