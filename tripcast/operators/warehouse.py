"""Warehouse tables: Parquet tables in a catalog database under one root folder.

Each table is declared with typed DDL (``VARCHAR(n)`` columns are checked by
Spark on insert). Its files lie in a numbered version folder, ``<table>/v000001``
and so on. A full refresh writes the next version and switches the table to it
only when all of it is written, so a refresh that fails or is rejected leaves
the old rows in place. The version before stays until the next refresh, for
queries that still read it. A new session that declares the same warehouse finds
each table's latest complete version. Keys are not enforced by Parquet; the
keyed load enforces them before it appends.

A keyed table may be partitioned by a column that follows from its key (the
pickup date of a trip). A batch can then only clash with rows in the
partitions it touches, so key checks read just those partitions, and a merge
rewrites just those partitions.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripcast.operators.checks import observe_rows, observed_rows
from tripcast.schemas import TableSpec

log = logging.getLogger(__name__)

ON_CONFLICT = ("reject", "skip", "upsert")


@dataclass
class LoadReport:
    """What a load did: its outcome, rows offered, rows written and key clashes."""

    table: str
    status: str
    rows_read: int = 0
    rows_loaded: int = 0
    clashing_keys: int = 0


class Warehouse:
    """A set of tables in database ``database`` stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        path = self._hadoop_path(root)
        self.root = self._file_system(path).makeQualified(path).toString().rstrip("/")
        self.database = database or f"tripcast_{uuid.uuid4().hex[:12]}"
        self._specs: dict[str, TableSpec] = {}
        self._folders: dict[str, str] = {}
        self._retired: dict[str, str] = {}
        self._made = set() if self.exists(self.root) else {self.root}
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", self.database):
            raise ValueError(f"bad database name: {self.database}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/_catalog'")

    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def drop(self) -> None:
        """Remove the database from the catalog, and its files if this object made the root folder."""
        self.spark.sql(f"DROP DATABASE IF EXISTS `{self.database}` CASCADE")
        if self.root in self._made:
            self._remove(self.root)

    def _hadoop_path(self, *parts):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(*parts)

    def _file_system(self, path):
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, folder: str) -> bool:
        path = self._hadoop_path(folder)
        return self._file_system(path).exists(path)

    def is_written(self, folder: str) -> bool:
        """Whether Spark has written ``folder`` to the end."""
        return self.exists(f"{folder}/_SUCCESS")

    def _remove(self, folder: str) -> None:
        """Delete a folder that this object made."""
        path = self._hadoop_path(folder)
        self._file_system(path).delete(path, True)

    def _versions(self, name: str) -> dict[int, bool]:
        """The numbers of the table's version folders, and whether each was written to the end."""
        top = self._hadoop_path(f"{self.root}/{name}")
        files = self._file_system(top)
        if not files.exists(top):
            return {}
        found = [status.getPath() for status in files.listStatus(top) if re.fullmatch(r"v\d{6}", status.getPath().getName())]
        return {int(p.getName()[1:]): files.exists(self._hadoop_path(p, "_SUCCESS")) for p in found}

    def _next_folder(self, name: str) -> str:
        number = max(self._versions(name), default=0) + 1
        while (folder := f"{self.root}/{name}/v{number:06d}") in self._made:  # given out, but not written yet
            number += 1
        self._made.add(folder)
        return folder

    def _create(self, name: str, spec: TableSpec, folder: str) -> None:
        partitioned = f" PARTITIONED BY ({', '.join(spec.partition_by)})" if spec.partition_by else ""
        # Parquet tables cannot enforce a key; the definition records it for readers.
        keyed = f" TBLPROPERTIES ('primary_key' = '{','.join(spec.key)}')" if spec.key else ""
        self.spark.sql(f"CREATE TABLE {self.qualified(name)} ({spec.ddl()}) USING parquet{partitioned} LOCATION '{folder}'{keyed}")
        if spec.partition_by and self.exists(folder):
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} RECOVER PARTITIONS")

    def ensure(self, spec: TableSpec) -> None:
        """Create the table if it is absent, over its latest complete version if there is one."""
        self._specs[spec.name] = spec
        if self.spark.catalog.tableExists(f"{self.database}.{spec.name}"):
            return
        complete = [number for number, done in self._versions(spec.name).items() if done]
        folder = f"{self.root}/{spec.name}/v{max(complete):06d}" if complete else self._next_folder(spec.name)
        self._create(spec.name, spec, folder)
        self._folders[spec.name] = folder

    def ensure_all(self, specs) -> None:
        for spec in specs:
            self.ensure(spec)

    def table(self, name: str) -> DataFrame:
        """The table's current content, columns in their declared order."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        df = self.spark.table(f"{self.database}.{name}")
        spec = self._specs.get(name)
        return df.select(*spec.column_names) if spec else df

    def publish_staging_views(self, names: Iterable[str] | None = None, prefix: str = "source_") -> list[str]:
        """Publish a pass-through view ``prefix + name`` of the given tables, or of every declared one.

        The views belong to the warehouse's database, so every session over the
        catalog sees them. They name their table, not its files, and stay valid
        through every later load.
        """
        views = {f"{prefix}{name}": name for name in (self._specs if names is None else names)}
        for view, name in views.items():
            columns = ", ".join(f"`{c}`" for c in self._specs[name].column_names)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(view)} AS SELECT {columns} FROM {self.qualified(name)}")
        return list(views)

    def _conform(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """The frame's columns in the stored order (partition columns last)."""
        stored = [c for c in spec.column_names if c not in spec.partition_by] + list(spec.partition_by)
        return df.select(*[F.col(c) for c in stored])

    def _for_write(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Conformed rows; for a partitioned table, grouped by partition so each
        partition gets few files, with adaptive execution splitting large ones."""
        out = self._conform(spec, df)
        return out.hint("rebalance", *spec.partition_by) if spec.partition_by else out

    def full_refresh(self, spec: TableSpec, df: DataFrame) -> int:
        """Replace the table's whole content, keeping its definition; returns rows written.

        The rows go to a new version through a table of the same definition,
        so they are checked as they are written. Only then does the table
        change over, in one step of the catalog unless it is partitioned. The
        version before stays for its readers; the one before that is deleted if
        this object made it.
        """
        self.ensure(spec)
        folder, fresh = self._next_folder(spec.name), f"{spec.name}__next"
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(fresh)}")
        self._create(fresh, spec, folder)
        out, obs = observe_rows(self._for_write(spec, df), f"{spec.name}_refresh_{uuid.uuid4().hex[:8]}")
        try:
            out.write.insertInto(self.qualified(fresh), overwrite=False)
        except Exception:
            self._remove(folder)
            raise
        finally:
            self.spark.sql(f"DROP TABLE {self.qualified(fresh)}")
        if spec.partition_by:  # the catalog knows each partition's folder
            self.spark.sql(f"DROP TABLE {self.qualified(spec.name)}")
            self._create(spec.name, spec, folder)
        else:
            self.spark.sql(f"ALTER TABLE {self.qualified(spec.name)} SET LOCATION '{folder}'")
        unread, self._retired[spec.name] = self._retired.get(spec.name), self._folders.get(spec.name)
        self._folders[spec.name] = folder
        if unread in self._made:
            self._remove(unread)
        return observed_rows(obs)

    def append(self, spec: TableSpec, df: DataFrame) -> int:
        """Add rows to the table; returns rows written."""
        self.ensure(spec)
        out, obs = observe_rows(self._for_write(spec, df), f"{spec.name}_append_{uuid.uuid4().hex[:8]}")
        out.write.insertInto(self.qualified(spec.name), overwrite=False)
        return observed_rows(obs)

    def keyed_load(self, spec: TableSpec, batch: DataFrame, on_conflict: str = "reject", rows_read: int | None = None) -> LoadReport:
        """Load a batch whose keys are unique, under a rule for keys already present.

        ``reject`` writes nothing when any key is present, ``skip`` appends only
        new keys, ``upsert`` replaces rows of present keys and adds new ones.
        Unless the table is empty, the batch is written to a staging folder
        first, so that it is computed once for the key check and the load.
        """
        if on_conflict not in ON_CONFLICT:
            raise ValueError(f"on_conflict must be one of {ON_CONFLICT}")
        if not spec.key:
            raise ValueError(f"{spec.name} has no key")
        self.ensure(spec)
        report = LoadReport(spec.name, "loaded", rows_read=rows_read or 0)
        if self.table(spec.name).isEmpty():
            report.rows_loaded = self.append(spec, batch)
        else:
            staged, folder = self._stage(spec.name, batch)
            self._load_beside(spec, staged, on_conflict, report)
            self._remove(folder)
        log.info("load into %s: %s", spec.name, report)
        return report

    def rewrite_partitions(self, spec: TableSpec, batch: DataFrame, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Replace the partitions that ``batch`` reaches into by ``merge(their rows, batch)``.

        Each partition holds either its old or its new rows after a failure, so
        ``merge`` must give the same rows when the batch is offered again.
        """
        self.ensure(spec)
        staged, staging = self._stage(spec.name, batch)
        reached = staged.select(*spec.partition_by).distinct()
        stored = self._touched_partitions(spec, self.table(spec.name), staged).join(reached, list(spec.partition_by), "left_semi")
        merged, folder = self._stage(spec.name, self._conform(spec, merge(stored, staged)))
        self._overwrite_partitions(spec, merged)
        self._remove(folder)
        self._remove(staging)

    def _load_beside(self, spec: TableSpec, batch: DataFrame, on_conflict: str, report: LoadReport) -> None:
        """Load a staged batch into a table that has rows."""
        types = dict(spec.columns)
        keys = sorted(spec.key, key=lambda c: types[c] != "TIMESTAMP")  # few rows share a time, so sorts by it compare one column
        current = self._touched_partitions(spec, self.table(spec.name), batch)
        if on_conflict == "reject":
            report.clashing_keys = batch.select(*keys).join(current.select(*keys), keys, "left_semi").count()
            if report.clashing_keys:
                report.status = "rejected"
                log.warning("load into %s rejected: %d keys already present", spec.name, report.clashing_keys)
            else:
                report.rows_loaded = self.append(spec, batch)
        elif on_conflict == "skip":
            report.rows_loaded = self.append(spec, batch.join(current.select(*keys), keys, "left_anti"))
        else:
            kept = current.join(batch.select(*keys), keys, "left_anti")
            report.rows_loaded = batch.count()
            if spec.partition_by:
                # Only partitions that the batch reaches into are rewritten.
                reached = batch.select(*spec.partition_by).distinct()
                kept = kept.join(reached, list(spec.partition_by), "left_semi")
                merged, folder = self._stage(spec.name, self._conform(spec, kept).unionByName(self._conform(spec, batch)))
                self._overwrite_partitions(spec, merged)
                self._remove(folder)
            else:
                self.full_refresh(spec, self._conform(spec, kept).unionByName(self._conform(spec, batch)))

    def _touched_partitions(self, spec: TableSpec, current: DataFrame, batch: DataFrame) -> DataFrame:
        """The rows of ``current`` in the range of partitions the batch spans.

        Only those can hold the batch's keys. The range is one row, given to the
        scan as a literal filter that prunes other partitions before any file is read.
        """
        for c in spec.partition_by:
            least, most = batch.agg(F.min(c), F.max(c)).first()
            current = current.filter(F.col(c).isNull() | F.col(c).between(F.lit(least), F.lit(most)))
        return current

    def _overwrite_partitions(self, spec: TableSpec, df: DataFrame) -> None:
        """Replace only the partitions present in ``df``, whatever the session's overwrite mode."""
        key = "spark.sql.sources.partitionOverwriteMode"
        previous = self.spark.conf.get(key, None)
        self.spark.conf.set(key, "dynamic")
        try:
            self._for_write(spec, df).write.insertInto(self.qualified(spec.name), overwrite=True)
        finally:
            if previous is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, previous)

    def _stage(self, name: str, df: DataFrame) -> tuple[DataFrame, str]:
        """Write a frame to a staging folder of this warehouse and read it back.

        The read-back has no lineage to the source tables, so a table can be
        overwritten from a result that was computed from it.
        """
        folder = f"{self.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder), folder
