"""Keyed Parquet tables with atomic commits.

A write goes to a new folder and then adds a numbered manifest listing the folders that make up the table. Readers
use the latest manifest, so they never see a partial write, and a failed write leaves the table unchanged. Committed
files are never modified or deleted. Each table expects one writer at a time.

Every row carries the sequence number (*stamp*) of the write that stored it. For incremental processing, a job records
the last source stamp it read in its target's commit metadata (*marks*), in the same commit as its output. The next
run then reads only newer rows.
"""

import posixpath
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from alertsift.operators import keyed
from alertsift.sources.bucketing import get_bucket_count
from alertsift.sources.catalog import SCHEMAS, SCORE_SCHEMA
from alertsift.sources.files import Folder
from alertsift.sources.layout import BY_ID, BY_TIME, DAY_COLUMN, UNORDERED, Layout
from alertsift.sources.scratch import new_scratch_path

# Maximum folders per table, counted separately for appends and upserts. Above this limit, the newest are compacted.
MAX_FOLDERS = 16

_MANIFEST_FILE = "manifests/{:010d}.json"
_STAMP = "_stamp"

# Must filter on key columns only, so that it can be applied before upserted rows are merged with older ones.
RowFilter = Callable[[DataFrame], DataFrame]
CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class WriteResult:
    """The rows stored by a single write, and their count."""

    rows: DataFrame
    count: int


@dataclass(frozen=True)
class ChangeSet:
    """The rows written after a given stamp (a full snapshot if ``is_whole``), and the table's current ``stamp``."""

    rows: DataFrame
    stamp: int
    is_whole: bool
    may_revise: bool = False
    """Whether some of the rows were upserted, and so may supersede rows that the reader has already seen."""
    size: int = 0
    """Number of rows scanned to find the changes. Not set for a full snapshot."""


class _ManifestEntry(NamedTuple):
    folder: str
    """Path relative to the warehouse root."""
    rows: int
    last_stamp: int


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    stamp: int = 0
    replaced_at: int = 0
    upserted_at: int = 0
    offset: int = 0
    """Added to the stamps that readers see, so that they keep increasing when ``adopt`` clones another table."""
    layout: Layout = UNORDERED
    removing: str | None = None
    columns: dict[str, str] = field(default_factory=dict)
    defaults: dict[str, Any] = field(default_factory=dict)
    key: Sequence[str] = ()
    base: str | None = None
    appended: Sequence[_ManifestEntry] = ()
    upserted: Sequence[_ManifestEntry] = ()
    marks: dict[str, Any] = field(default_factory=dict)


class Table:
    """A table at ``path``, optionally seeded with the read-only Parquet data at ``base``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = ("id",),
        base: str | None = None,
        schema: str | None = None,
        layout: Layout = UNORDERED,
    ):
        self.spark = spark
        self._key = list(key)
        self._folder = Folder(spark, path)
        self._home, self.name = posixpath.split(self._folder.path)
        self._base = base
        self._schema = schema
        self._layout = layout
        self._pinned: _Manifest | None = None

    def pinned(self) -> "Table":
        """Return a snapshot of the current version, for consistent reads while another job writes."""
        snapshot = copy(self)
        snapshot._pinned = self._current()
        return snapshot

    def exists(self) -> bool:
        return self._base is not None or self._has_version(1)

    def read(self, row_filter: RowFilter | None = None) -> DataFrame:
        """Return the current rows, applying ``row_filter`` if given. Later writes do not invalidate the result."""
        return self._stamped_rows(self._current(), row_filter).drop(_STAMP)

    def stamp(self) -> int:
        """Return a sequence number that increases with every data change."""
        manifest = self._current()
        return manifest.stamp + manifest.offset

    def commits(self) -> DataFrame:
        """Return a stream with one row per commit, for triggering downstream jobs."""
        # The braces make this a glob pattern, which unlike a plain path need not match anything yet.
        return self.spark.readStream.text(
            f"{self._folder.path}/{{manifests}}"
        ).selectExpr("true AS is_commit")

    def mark(self, name: str) -> Any:
        """Return the latest commit metadata value for ``name``, or None if not set since the table was replaced."""
        return self._current().marks.get(name)

    def note(self, marks: CommitMetadata) -> None:
        """Commit metadata without writing any rows."""
        manifest = self._current()
        self._commit(manifest, replace(manifest, marks=manifest.marks | dict(marks)))

    def changes(self, since: int | None) -> ChangeSet:
        """Return the rows written after the stamp ``since``, scanning only the folders that contain any.

        Returns a full snapshot if ``since`` is None or the table was replaced after it.
        """
        manifest = self._current()
        if since is None or (since := since - manifest.offset) < manifest.replaced_at:
            return ChangeSet(
                self._stamped_rows(manifest).drop(_STAMP),
                manifest.stamp + manifest.offset,
                True,
            )
        appended, upserted = (
            [entry for entry in entries if entry.last_stamp > since]
            for entries in (manifest.appended, manifest.upserted)
        )
        rows = self._stamped_rows(
            replace(manifest, base=None, appended=appended, upserted=upserted)
        )
        changed_df = rows.where(f"{_STAMP} > {since}").drop(_STAMP)
        scanned_count = sum(entry.rows for entry in (*appended, *upserted))
        return ChangeSet(
            changed_df,
            manifest.stamp + manifest.offset,
            False,
            manifest.upserted_at > since,
            scanned_count,
        )

    def size(self) -> int:
        """Return the number of rows in a full table scan, including rows superseded by upserts."""
        manifest = self._current()
        base_count = (
            self.spark.read.parquet(manifest.base).count() if manifest.base else 0
        )
        return base_count + sum(
            entry.rows for entry in (*manifest.appended, *manifest.upserted)
        )

    def added(self) -> DataFrame:
        """Return the rows written on top of the table's base data."""
        return self.changes(0).rows

    def read_flagged(
        self, flag_column: str, row_filter: RowFilter | None = None
    ) -> DataFrame:
        """Return the current rows with a boolean ``flag_column`` that is true for the ``added`` rows."""
        manifest = self._current()
        is_added = lit(manifest.replaced_at + manifest.offset > 0) | isnotnull(_STAMP)
        return (
            self._stamped_rows(manifest, row_filter)
            .withColumn(flag_column, is_added)
            .drop(_STAMP)
        )

    def lacking(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the table yet. Small batches are looked up without shuffling the table."""
        return (
            keyed.exclude_processed(rows, self.known_ids(keyed.BatchIds.of(rows)))
            if self.exists()
            else rows
        )

    def known_ids(self, batch: keyed.BatchIds) -> DataFrame:
        """Return a superset of the stored ids that also occur in ``batch``."""
        manifest = self._current()
        entries = [*manifest.appended, *manifest.upserted]
        return batch.candidates_in(self._scan(manifest, entries, manifest.base))

    def append(
        self,
        rows: DataFrame,
        before_commit: Callable[[DataFrame], object] | None = None,
        marks: CommitMetadata | None = None,
    ) -> WriteResult:
        """Append rows with new keys. ``before_commit`` receives them once they are written but not yet visible."""
        manifest = self._current()
        new_manifest, entries, result = self._write(rows, manifest, marks)
        if before_commit is not None:
            before_commit(result.rows)
        self._commit(
            manifest,
            replace(
                new_manifest,
                appended=self._bounded(new_manifest, [*manifest.appended, *entries]),
            ),
        )
        return result

    def upsert(
        self,
        rows: DataFrame,
        marks: CommitMetadata | None = None,
        removing: str | None = None,
    ) -> WriteResult:
        """Upsert rows, which must be unique by key. Only these rows are written; they are merged on read.

        A row that matches the SQL condition ``removing`` acts as a tombstone and deletes its key.
        """
        manifest = self._current()
        new_manifest, entries, result = self._write(
            rows, replace(manifest, removing=removing or manifest.removing), marks
        )
        if manifest.base or manifest.appended:
            upserted = self._bounded(
                new_manifest, [*manifest.upserted, *entries], latest_only=True
            )
            self._commit(
                manifest,
                replace(
                    new_manifest, upserted=upserted, upserted_at=new_manifest.stamp
                ),
            )
        else:
            self._commit(manifest, replace(new_manifest, appended=entries))
        return result

    def replace(
        self,
        rows: DataFrame,
        marks: CommitMetadata | None = None,
        defaults: Mapping | None = None,
    ) -> WriteResult:
        """Overwrite the table with ``rows``, which may be derived from its current contents.

        ``defaults`` provides values for columns that later writes omit.
        """
        manifest = self._current()
        stamp = manifest.stamp + 1
        preserved_fields = {
            "key": manifest.key,
            "offset": manifest.offset,
            "layout": manifest.layout,
        }
        empty_manifest = _Manifest(
            manifest.version,
            manifest.stamp,
            stamp,
            defaults=dict(defaults or {}),
            **preserved_fields,
        )
        new_manifest, entries, result = self._write(rows, empty_manifest, marks)
        self._commit(manifest, replace(new_manifest, stamp=stamp, appended=entries))
        return result

    def adopt(self, source: "Table", columns: Sequence[str]) -> None:
        """Make this table a shallow clone of ``columns`` of a table in the same warehouse. No data is copied.

        Readers of ``changes`` see this as a replace, unless the table only catches up with the source it last cloned.
        """
        manifest = self._current()
        source_manifest = source._current()
        lineage = [source.name, source_manifest.replaced_at, source_manifest.offset]
        if manifest.marks.get("adopted") == [*lineage, manifest.stamp]:
            stamp_fields = {
                "replaced_at": manifest.replaced_at,
                "offset": manifest.offset,
            }
        else:
            stamp_fields = {
                "replaced_at": source_manifest.stamp,
                "offset": manifest.stamp + manifest.offset + 1 - source_manifest.stamp,
            }
        column_types = {name: source_manifest.columns[name] for name in columns}
        marks = {"adopted": [*lineage, source_manifest.stamp]}
        new_manifest = replace(
            source_manifest,
            version=manifest.version,
            columns=column_types,
            defaults={},
            marks=marks,
            **stamp_fields,
        )
        self._commit(manifest, new_manifest)

    def organize(self, buckets: int | None = None) -> None:
        """Rewrite all rows, base included, in the table's layout with the given bucket count. The data is unchanged."""
        manifest = self._current()
        layout = replace(self._layout, buckets=buckets)
        rows = self._stamped_rows(manifest)
        if layout.order and not (layout.day or buckets):
            rows = rows.repartitionByRange(layout.order)
        entries = self._store(rows, manifest.stamp, layout)
        self._commit(
            manifest,
            replace(manifest, layout=layout, base=None, appended=entries, upserted=()),
        )

    def compact(self) -> None:
        """Compact the table into one folder. Base data is rewritten only if upserts may supersede some of its rows."""
        manifest = self._current()
        if manifest.upserted or len(manifest.appended) > 1:
            base = None if manifest.upserted else manifest.base
            rows = self._stamped_rows(
                replace(manifest, base=None) if base else manifest
            )
            entries = self._store(rows, manifest.stamp, manifest.layout)
            self._commit(
                manifest, replace(manifest, base=base, appended=entries, upserted=())
            )

    def unused_folders(self) -> list[str]:
        """List this table's folders that no table in the warehouse references, for the operator's retention policy."""
        tables = (
            Table(self.spark, self._path(name))
            for name in Folder(self.spark, self._home or ".").names(".")
        )
        manifests = [table._current() for table in tables if table.exists()]
        referenced_folders = {
            entry.folder
            for manifest in manifests
            for entry in (*manifest.appended, *manifest.upserted)
        }
        data_folders = (
            f"{self.name}/data/{name}" for name in self._folder.names("data")
        )
        return [
            self._path(folder)
            for folder in data_folders
            if folder not in referenced_folders
        ]

    def _path(self, relative_path: str) -> str:
        return posixpath.join(self._home, relative_path)

    def _has_version(self, version: int) -> bool:
        return self._folder.has(_MANIFEST_FILE.format(version))

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing the thousands of manifests a stream writes.

        This relies on versions being consecutive from 1.
        """
        upper_bound = 1
        while self._has_version(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._has_version(version),
        )

    def _current(self) -> _Manifest:
        if self._pinned is not None:
            return self._pinned
        if version := self._latest_version():
            manifest_json = self._folder.read_json(_MANIFEST_FILE.format(version))
            entries = {
                kind: [_ManifestEntry(*entry) for entry in manifest_json[kind]]
                for kind in ("appended", "upserted")
            }
            return _Manifest(
                **manifest_json
                | entries
                | {"layout": Layout(**manifest_json.get("layout", {}))}
            )
        if self._schema:
            columns = {
                column.name: column.dataType.simpleString()
                for column in StructType.fromDDL(self._schema)
            }
        else:
            columns = (
                dict(self.spark.read.parquet(self._base).dtypes) if self._base else {}
            )
        layout = (
            replace(self._layout, buckets=get_bucket_count(self.spark, self._base))
            if self._base
            else self._layout
        )
        return _Manifest(columns=columns, key=self._key, base=self._base, layout=layout)

    def _commit(self, previous: _Manifest, manifest: _Manifest) -> None:
        if manifest != previous or not previous.version:
            new_manifest = replace(manifest, version=previous.version + 1)
            self._folder.create_json(
                _MANIFEST_FILE.format(new_manifest.version), asdict(new_manifest)
            )

    def _write(
        self, rows: DataFrame, manifest: _Manifest, marks: CommitMetadata | None
    ) -> tuple[_Manifest, list, WriteResult]:
        """Write rows with the next stamp. The returned manifest is up to date except for the new folder's entry."""
        missing_columns = [
            name for name in manifest.defaults if name not in rows.columns
        ]
        for name in missing_columns:
            rows = rows.withColumn(
                name, lit(manifest.defaults[name]).cast(manifest.columns[name])
            )
        incoming_types = dict(rows.dtypes)
        stamp = manifest.stamp + 1
        if mismatched_columns := [
            name
            for name, dtype in incoming_types.items()
            if manifest.columns.get(name, dtype) != dtype
        ]:
            raise TypeError(
                f"columns differ in type from the stored table: {', '.join(mismatched_columns)}"
            )
        entries = self._store(
            rows.selectExpr("*", f"{stamp}L AS {_STAMP}"), stamp, manifest.layout
        )
        new_manifest = replace(
            manifest,
            stamp=stamp if entries else manifest.stamp,
            columns=manifest.columns | incoming_types,
            marks=manifest.marks | dict(marks or {}),
        )
        batch_manifest = replace(
            new_manifest,
            columns=incoming_types,
            base=None,
            appended=entries,
            upserted=(),
        )
        return (
            new_manifest,
            entries,
            WriteResult(
                self._stamped_rows(batch_manifest).drop(_STAMP),
                sum(entry.rows for entry in entries),
            ),
        )

    def _store(
        self, stamped_df: DataFrame, last_stamp: int, layout: Layout
    ) -> list[_ManifestEntry]:
        """Write to a new folder and return its manifest entry in a list, which is empty if there were no rows."""
        folder = self._folder.new_subfolder(f"data/{last_stamp:010d}")
        if row_count := layout.write(stamped_df, folder.path):
            return [_ManifestEntry(f"{self.name}/{folder.name}", row_count, last_stamp)]
        folder.discard()
        return []

    def _bounded(
        self,
        manifest: _Manifest,
        entries: list[_ManifestEntry],
        latest_only: bool = False,
    ) -> list[_ManifestEntry]:
        """Compact the newest folders if there are more than ``MAX_FOLDERS``.

        Compaction stops at a folder with more rows than all newer ones combined, so large old ones are not rewritten.
        """
        if len(entries) <= MAX_FOLDERS:
            return entries
        merge_start = len(entries) - 2
        while merge_start and entries[merge_start - 1].rows <= sum(
            entry.rows for entry in entries[merge_start:]
        ):
            merge_start -= 1
        rows = self._scan(manifest, entries[merge_start:])
        rows = keyed.last_per_key(rows, manifest.key, _STAMP) if latest_only else rows
        return [
            *entries[:merge_start],
            *self._store(rows, entries[-1].last_stamp, manifest.layout),
        ]

    def _scan(
        self,
        manifest: _Manifest,
        entries: Sequence[_ManifestEntry],
        base: str | None = None,
    ) -> DataFrame:
        """Scan folders with the manifest's schema. Missing columns, such as the stamp in base data, read as null."""
        if not manifest.columns:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        schema = ", ".join(
            f"`{name}` {dtype}"
            for name, dtype in (manifest.columns | {_STAMP: "bigint"}).items()
        )
        return manifest.layout.scan(
            self.spark, schema, [self._path(entry.folder) for entry in entries], base
        )

    def _stamped_rows(
        self, manifest: _Manifest, row_filter: RowFilter | None = None
    ) -> DataFrame:
        row_filter = row_filter or (lambda df: df)
        rows = row_filter(self._scan(manifest, manifest.appended, manifest.base)).drop(
            DAY_COLUMN
        )
        if manifest.upserted:
            updates_df = row_filter(self._scan(manifest, manifest.upserted)).drop(
                DAY_COLUMN
            )
            if len(manifest.upserted) > 1:
                updates_df = keyed.last_per_key(updates_df, manifest.key, _STAMP)
            # Bucketed ids are never null, and a null-safe join would stop Spark from using the existing bucketing.
            rows = keyed.upsert(
                rows, updates_df, manifest.key, null_keys=not manifest.layout.buckets
            )
        return (
            rows.where(f"({manifest.removing}) IS NOT TRUE")
            if manifest.removing
            else rows
        )


class Warehouse:
    """Named tables under ``root``. A table that also exists in ``base_dir`` is seeded from it, without a copy."""

    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._base_dir = Folder(spark, base_dir) if base_dir else None
        if self._base_dir and not self._base_dir.exists():
            raise FileNotFoundError(f"no folder of tables at {base_dir}")

    @classmethod
    def fresh(cls, spark: SparkSession, base_dir: str | None = None) -> "Warehouse":
        """Create a new warehouse in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "warehouse"), base_dir)

    def table(
        self,
        name: str,
        key: Sequence[str] = ("id",),
        schema: str | None = None,
        layout: Layout | None = None,
    ) -> Table:
        """Return the named table.

        A table with a known schema reads as empty until its first write. That write fixes its key and layout.
        """
        layout = layout or (
            BY_TIME
            if name == "alert_events"
            else BY_ID if list(key) == ["id"] else UNORDERED
        )
        file_name = f"{name}.parquet"
        base = (
            self._base_dir.uri(file_name)
            if self._base_dir and self._base_dir.has(file_name)
            else None
        )
        return Table(
            self.spark,
            f"{self.root}/{name}",
            key,
            base,
            SCHEMAS.get(name, schema),
            layout,
        )

    def table_names(self) -> list[str]:
        base_files = self._base_dir.names(".") if self._base_dir else []
        base_tables = {
            name.removesuffix(".parquet")
            for name in base_files
            if name.endswith(".parquet")
        }
        managed_tables = {
            name
            for name in Folder(self.spark, self.root).names(".")
            if self.table(name).exists()
        }
        return sorted(base_tables | managed_tables)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def scores(self, model: str) -> Table:
        return self.table(f"scores_{model}", schema=SCORE_SCHEMA)

    def quarantine(self) -> Table:
        return self.table("quarantine", key=("origin", "text_hash", "line_number"))
