"""Stored tables: one namespace holding the raw, dimension and fact tables.

A namespace is a directory under a root path (normally on shared storage such
as the cluster's checkpoint folder) and a database of the same name in the
session catalog.  A refresh replaces a table whole: it writes a new version into
a folder of its own, records it, and only then points the table's name to it.
The name is a catalog view over the newest version, and a view is replaced in one
step, so ``spark.table("ns.fact_orders")`` always finds the old rows or the new
ones, and a failed write leaves the old table.
"""

from __future__ import annotations

import re
import time
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")

#: Newest versions that keep their catalog entry: a reader may just have looked up the one before.
KEPT_ENTRIES = 2


def _checked(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a valid table or namespace name: {name!r}")
    return name


class Warehouse:
    """Tables stored as Parquet under ``root/namespace`` and registered in the catalog."""

    #: Versions that this process wrote and has not removed, by path and table.
    _written: dict[tuple[str, str], list[int]] = defaultdict(list)

    def __init__(self, spark: SparkSession, root: str, namespace: str = "order_warehouse"):
        self.spark = spark
        self.namespace = _checked(namespace)
        self.path = f"{root.rstrip('/')}/{namespace}"

    def create_namespace(self) -> "Warehouse":
        """Create the namespace if it is absent; existing tables are left alone."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.path}'"
        )
        return self

    def version_path(self, name: str, version: int) -> str:
        return f"{self.path}/{_checked(name)}/version-{version}"

    def qualified(self, name: str) -> str:
        return f"`{self.namespace}`.`{_checked(name)}`"

    def replace_table(
        self,
        df: DataFrame,
        name: str,
        partition_by=None,
        sort_by=None,
        bloom_filter_columns=None,
        bucket_by: tuple[int, list[str]] | None = None,
        options=None,
    ) -> None:
        """Full refresh: write ``df`` as the whole new content of table ``name``.

        ``partition_by`` splits the table into folders by those columns;
        ``sort_by`` range-partitions and sorts the rows so each file covers a
        narrow key range that Parquet statistics can skip; and
        ``bloom_filter_columns`` adds Parquet bloom filters for point lookups; and
        ``bucket_by=(n, cols)`` hashes rows into ``n`` buckets so that joins on
        ``cols`` between tables bucketed the same way, read through this class,
        need no shuffle (rows are then sorted within buckets by ``sort_by``).
        None of them changes a row.
        """
        self.create_namespace()
        if sort_by and not bucket_by:
            keys = [*(partition_by or []), *sort_by]
            df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        if bucket_by:
            n, cols = bucket_by
            df = df.repartition(n, *cols)  # one file for each bucket
        version = time.time_ns()
        writer = df.write.format("parquet").option("path", self.version_path(name, version))
        for c in bloom_filter_columns or []:
            writer = writer.option(f"parquet.bloom.filter.enabled#{c}", "true")
        for k, v in (options or {}).items():
            writer = writer.option(k, v)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if bucket_by:
            writer = writer.bucketBy(n, *cols)
            if sort_by:
                writer = writer.sortBy(*sort_by)
        writer.saveAsTable(self._entry(name, version))
        self._written[self.path, name].append(version)
        self.spark.range(1).coalesce(1).select(F.current_timestamp().alias("written_at")).write.parquet(
            f"{self.path}/versions/table_name={name}/version={version}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} AS SELECT * FROM {self._entry(name, version)}")
        entries = self.spark.sql(f"SHOW TABLES IN `{self.namespace}` LIKE '{name}__version_*'").collect()
        for entry in sorted(e["tableName"] for e in entries)[:-KEPT_ENTRIES]:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(entry)}")

    def _entry(self, name: str, version: int) -> str:
        """The catalog entry of one version; dropping it leaves the files."""
        return self.qualified(f"{name}__version_{version}")

    def versions(self) -> DataFrame:
        """(table_name, version, written_at, current): every version whose write was finished."""
        try:
            found = self.spark.read.parquet(f"{self.path}/versions")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            found = self.spark.createDataFrame([], "written_at timestamp, table_name string, version long")
        latest = found.groupBy("table_name").agg(F.max("version").alias("latest"))
        return found.join(latest, "table_name").select(
            "table_name", "version", "written_at", (F.col("version") == F.col("latest")).alias("current"))

    def remove_old_versions(self) -> int:
        """Empty the superseded versions that this process wrote; return how many there were.

        Versions of other processes are never touched: ``versions`` lists them, for
        the storage's own retention rules.  Queries that still read an old version fail.
        """
        removed = 0
        for (path, name), (*old, newest) in list(self._written.items()):
            if path != self.path:
                continue
            for version in old:
                files = self.version_path(name, version)
                self.spark.sql(f"DROP TABLE IF EXISTS {self._entry(name, version)}")
                self.spark.createDataFrame([], self.spark.read.parquet(files).schema).write.mode("overwrite").parquet(files)
                removed += 1
            self._written[path, name] = [newest]
        return removed

    def table(self, name: str) -> DataFrame:
        """Scan the newest version of a stored table."""
        return self.tables([name])[name]

    def tables(self, names) -> dict[str, DataFrame]:
        """Scan stored tables.

        Where this session's catalog holds the newest version it is read through
        the catalog, which knows its buckets; otherwise by its files.
        """
        names = list(names)
        newest = dict(self.versions().where("current").where(F.col("table_name").isin(names)).select(
            "table_name", "version").collect())
        if missing := [n for n in names if n not in newest]:
            raise FileNotFoundError(f"no stored table {', '.join(missing)} under {self.path}")
        return {n: self._scan(n, newest[n]) for n in names}

    def _scan(self, name: str, version: int) -> DataFrame:
        entry = self._entry(name, version)
        if self.spark.catalog.databaseExists(self.namespace) and self.spark.catalog.tableExists(entry):
            return self.spark.table(entry)
        return self.spark.read.parquet(self.version_path(name, version))
