"""Stream sources, sink locations and exactly-once batch writes.

Sources are Parquet tables read as streams of appended files with their
declared schema (no inference, so a new file cannot change the schema).

Three sink shapes are used:

* Spark's file sink (``writeStream.format("parquet")``) for append-only
  results: its commit log and the query checkpoint give exactly-once output.
* ``foreachBatch`` writers that store batch ``b`` in its own directory
  ``<table>/batch_id=b``, overwriting it. A batch replayed after a failure
  rewrites the same directory, so every input row lands exactly once.
* ``merge_by_key`` for keyed tables (current values per key): the table is
  split into hash buckets of the key, and each batch rewrites only the
  buckets it touches. The new rows replace the stored rows of their keys, so
  merging the same batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from tallyho.sources.sinks import source_tag, table_root
from tallyho.sources.tables import SCHEMAS, table_path

BATCH_COL = "batch_id"
BUCKET_COL = "key_bucket"
#: Keys that a bucket of a keyed table starts with, at most, and the fewest buckets.
BUCKET_ROWS = 500_000
LEAST_BUCKETS = 8


def _as_pattern(path: str) -> str:
    """``path`` as a glob matching exactly itself (``t.parquet`` -> ``t.parque[t]``).

    The file stream source insists that a plain path be a directory; a
    pattern lets one source path name either a single file or a folder of
    part files (a folder matched by a pattern is listed recursively).
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "{}[]*?\\"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_stream(spark: SparkSession, source: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``source`` (a file or folder) with ``table``'s declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table]).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_as_pattern(source))


def stream_locations(spark: SparkSession, name: str, source: str) -> tuple[str, str]:
    """(output table path, checkpoint path) for stream ``name`` fed from ``source``.

    Both lie in one folder of the shared storage, so that neither is lost or moved
    without the other."""
    folder = f"{table_root(spark)}/streams/{name}-{source_tag(source)}"
    return f"{folder}/table", f"{folder}/progress"


def _holds(spark: SparkSession, path: str) -> bool:
    """Whether anything but hidden files lies under ``path``."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(at) and any(f.getPath().getName()[0] not in "._" for f in files.listStatus(at))


def require_progress(spark: SparkSession, table: str, checkpoint: str) -> None:
    """Refuse to start a stream whose output exists without its progress: rows
    would be written twice or left out."""
    if _holds(spark, table) and not _holds(spark, f"{checkpoint}/offsets"):
        raise ValueError(f"{table} has rows, but {checkpoint} has no progress of the stream that wrote them. Use a new table, or restore the checkpoint.")


def source_of(tables_dir: str, table: str) -> str:
    return table_path(tables_dir, table)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one micro-batch in its own directory, replacing a partial earlier attempt."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All stored micro-batches of a ``foreachBatch`` table, without the batch column."""
    return spark.read.schema(schema).parquet(path)


def _with_bucket(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(BUCKET_COL, IntegerType())])


def read_keyed(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current rows of a table maintained by ``merge_by_key``."""
    return spark.read.schema(_with_bucket(schema)).parquet(table).select(*schema.fieldNames())


def _noted(spark: SparkSession, note: str) -> int | None:
    """The number stored at ``note``, if any."""
    try:
        row = spark.read.schema("number long").parquet(note).first()
    except AnalysisException:
        return None
    return row[0] if row else None


def _note(spark: SparkSession, note: str, number: int) -> None:
    spark.createDataFrame([(number,)], "number long").coalesce(1).write.mode("overwrite").parquet(note)


def bucket_count(changes: DataFrame, note: str) -> int:
    """Buckets of a keyed table: one per ``BUCKET_ROWS`` keys of its first batch, and
    ``LEAST_BUCKETS`` at least. The number is kept at ``note`` for all later batches."""
    spark = changes.sparkSession
    if (known := _noted(spark, note)) is None:
        known = max(LEAST_BUCKETS, -(-changes.count() // BUCKET_ROWS))
        _note(spark, note, known)
    return known


def _bucket(key: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.hash(*[F.col(k) for k in key]), F.lit(buckets)).cast("int")


def stored_beside(changes: DataFrame, table: str, key: Sequence[str], buckets: int) -> DataFrame | None:
    """Stored rows of the keys in ``changes``, read from their buckets only; None if there is no table yet."""
    try:
        stored = changes.sparkSession.read.schema(_with_bucket(changes.schema)).parquet(table)
    except AnalysisException:
        return None
    touched = [r[0] for r in changes.select(_bucket(key, buckets)).distinct().collect()]
    return stored.where(F.col(BUCKET_COL).isin(touched)).join(changes.select(*key).distinct(), list(key), "left_semi").select(*changes.columns)


def merge_by_key(changes: DataFrame, table: str, key: Sequence[str], *, staging: str, buckets: int = 64,
                 batch_id: int | None = None, greatest_by: Sequence[str] = ()) -> None:
    """Upsert ``changes`` (all rows of each of their keys, with full new values) into
    the keyed Parquet table at ``table``.

    With ``greatest_by`` a stored row stays unless the new one is greater in
    these columns, so that late rows change nothing.

    Only the hash buckets that ``changes`` touches are read and rewritten:
    their stored rows minus the changed keys, plus the changes. The merged
    buckets are written to ``staging`` first (a table cannot be overwritten
    by a query that reads it), then swapped in with a dynamic partition
    overwrite, which leaves every other bucket untouched.

    With ``batch_id`` given, a completed staging copy is stamped with it. A
    replay of the same batch (after a failure during the swap, when a bucket
    may already be gone from ``table``) then redoes only the swap from the
    staging copy, which holds every merged bucket in full.
    """
    spark = changes.sparkSession
    key = list(key)
    schema = changes.schema
    marker = f"{staging}.batch"
    if batch_id is None or _noted(spark, marker) != batch_id:
        tagged = changes.withColumn(BUCKET_COL, _bucket(key, buckets))
        try:
            stored = spark.read.schema(_with_bucket(schema)).parquet(table)
        except AnalysisException:
            stored = None
        # At most `buckets` small integers reach the driver.
        touched = [r[0] for r in tagged.select(BUCKET_COL).distinct().collect()]
        if stored is not None:
            stored = stored.where(F.col(BUCKET_COL).isin(touched))
        if stored is not None and greatest_by:
            old, new = stored.alias("old"), tagged.alias("new")
            same = [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in [BUCKET_COL, *key]]
            outdone = F.struct(*[f"old.{c}" for c in greatest_by]) >= F.struct(*[f"new.{c}" for c in greatest_by])
            tagged = new.join(old, [*same, outdone], "left_anti")
            touched = [r[0] for r in tagged.select(BUCKET_COL).distinct().collect()]
        if not touched:
            return
        merged = tagged
        if stored is not None:
            old, new = stored.where(F.col(BUCKET_COL).isin(touched)).alias("old"), tagged.alias("new")
            kept = old.join(new, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in key], "left_anti")
            merged = kept.unionByName(tagged)
        merged.write.mode("overwrite").partitionBy(BUCKET_COL).parquet(staging)
        if batch_id is not None:
            _note(spark, marker, batch_id)
    (
        spark.read.schema(_with_bucket(schema)).parquet(staging)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET_COL).parquet(table)
    )


def run_to_end(query: StreamingQuery) -> None:
    """Block until an ``availableNow`` query has consumed everything, re-raising its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
