"""Idempotent micro-batch sinks and reading back the current state.

A streaming query writes every micro-batch into its own folder,
``<path>/batch_id=<n>``, replacing that folder if the batch runs again.  After
a failure Spark re-runs the last unfinished batch with the same id and the same
input, so the retry overwrites its own partial output and no row is written
twice; together with the query's checkpoint this gives exactly-once results on
plain Parquet storage.

Two kinds of log are kept:

* an append log, where every batch adds new rows (cleaned order rows);
* an update log, where every batch holds the new value of each key it changed
  (the output of a streaming aggregation in update mode).  The current value of
  a key is the row from the highest batch id that mentions it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

BATCH_COLUMN = "batch_id"


def batch_writer(path: str, prepare=None):
    """A ``foreachBatch`` function that writes each batch into its own folder.

    ``prepare``, when given, transforms the batch first (for example to sum it
    per key).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def start_log(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
    name: str | None = None,
    prepare=None,
) -> StreamingQuery:
    """Start writing ``stream`` into a batch log under ``path``.

    With ``available_now`` the query processes everything that has arrived and
    stops, which suits scheduled runs; without it the query keeps running.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(batch_writer(path, prepare))
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def store_by_key(rows: DataFrame, path: str, batch_id: int, key: str, buckets: int) -> DataFrame:
    """Write one batch's rows into the log under ``path`` and return those of all batches up to it.

    Every batch is hashed by ``key`` into the same ``buckets``, so the returned rows
    can be grouped and joined by ``key`` without a shuffle; a log keeps the number it
    began with.  Spark knows buckets from the catalog only, so the folder gets an entry
    there, which can be dropped and comes back with the next batch.
    """
    spark = rows.sparkSession
    table = f"batch_log_{hashlib.sha256(path.encode()).hexdigest()[:32]}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {BATCH_COLUMN} BIGINT) USING parquet "
        f"PARTITIONED BY ({BATCH_COLUMN}) CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    spark.sql(f"INSERT OVERWRITE {table} PARTITION ({BATCH_COLUMN} = {batch_id}) SELECT * FROM {{rows}}", rows=rows)
    spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")  # batches written under another catalog
    return spark.table(table).where(F.col(BATCH_COLUMN) <= batch_id)


def read_log(spark: SparkSession, path: str, schema) -> DataFrame:
    """Every row of a batch log, with its ``batch_id``; empty if nothing was written."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
            raise
        return spark.createDataFrame([], schema).withColumn(BATCH_COLUMN, F.lit(0).cast("int"))


def appended_rows(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of an append log, without the batch id."""
    log = read_log(spark, path, schema)
    return log.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


SNAPSHOT_COLUMN = "upto"


def _latest_snapshot(spark: SparkSession, path: str, schema):
    """(rows, batch id) of the newest snapshot of an update log, or (None, None)."""
    snaps = read_log(spark, f"{path}_snapshots", schema) if _exists(spark, f"{path}_snapshots") else None
    if snaps is None or SNAPSHOT_COLUMN not in snaps.columns:
        return None, None
    upto = snaps.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    if upto is None:
        return None, None
    rows = snaps.where(F.col(SNAPSHOT_COLUMN) == F.lit(upto)).drop(SNAPSHOT_COLUMN)
    return rows.withColumn(BATCH_COLUMN, F.lit(upto)), upto


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).schema
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def current_rows(spark: SparkSession, path: str, keys: Sequence[str], schema) -> DataFrame:
    """The latest row per key of an update log.

    Starts from the newest snapshot (see ``snapshot``) when there is one and
    reads only the batches written after it; the batch id is the log's folder
    key, so the older folders are pruned without being opened.  One aggregate
    per key with ``max_by`` over the batch id then picks each key's latest row:
    a shuffle on the key, combined map-side, with no window.  Each column is
    picked on its own, as numbers can be combined in a hash table where a whole
    row would have to be sorted.
    """
    log = read_log(spark, path, schema)
    base, upto = _latest_snapshot(spark, path, schema)
    if base is not None:
        cols = [f.name for f in schema.fields] + [BATCH_COLUMN]
        log = log.where(F.col(BATCH_COLUMN) > F.lit(upto)).select(*cols).unionByName(base.select(*cols))
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = log.groupBy(*keys).agg(*[F.max_by(c, BATCH_COLUMN).alias(c) for c in values])
    return latest.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def snapshot(spark: SparkSession, path: str, keys: Sequence[str], schema) -> int | None:
    """Record the current rows of an update log as of its newest batch.

    Writes ``<path>_snapshots/upto=<batch id>``; nothing is removed, so the
    log's history stays readable.  Take a snapshot while the stream that writes
    the log is stopped (between available-now runs).  Returns the batch id, or
    None for an empty log.
    """
    log = read_log(spark, path, schema)
    upto = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return None
    current_rows(spark, path, keys, schema).write.mode("overwrite").parquet(
        f"{path}_snapshots/{SNAPSHOT_COLUMN}={upto}"
    )
    return upto
