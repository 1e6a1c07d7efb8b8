"""Writers: warehouse tables, idempotent appends, merge-upsert, compaction and
wire-format text export.

Tables are Parquet folders under the warehouse folder, which lives in the
cluster's shared `spark.checkpoint.dir` unless `growlake.warehouse` names
another shared location. A rewrite goes to a fresh folder and readers are
switched to it only after the write succeeded, so a failed job never
leaves a half-written table behind.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growlake.session import checkpoint_dir


def warehouse(spark: SparkSession) -> str:
    configured = spark.conf.get("growlake.warehouse", None)
    return configured or f"{checkpoint_dir(spark).rstrip('/')}/warehouse"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for one version of table `name`; names sort by creation time."""
    import time
    return f"{warehouse(spark)}/{name}/v-{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:12]}"


def name_table(spark: SparkSession, name: str, path: str, columns: Sequence[str]) -> None:
    """Let SQL read the Parquet folder `path` as `name`, in place of an earlier version."""
    shown = ", ".join(f"`{column}`" for column in columns)
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` AS SELECT {shown} FROM parquet.`{path}`")


def publish(df: DataFrame, name: str, partitions: Mapping[str, Column] | None = None,
            check: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write `df` as a new version of warehouse table `name` and return it read back.

    SQL reads the new version by that name once `check`, if given, has not
    raised an error on it.

    Partition folders come from derived columns so stored values keep their
    exact text and type; the read-back has `df`'s columns in `df`'s order.
    Earlier versions stay until an operator retires them.
    """
    path = new_table_path(df.sparkSession, name)
    cols = df.columns
    staged = df.select("*", *[c.alias(n) for n, c in (partitions or {}).items()])
    if partitions:
        # Rows of a partition folder meet in few tasks; Spark splits the large ones.
        staged = staged.hint("rebalance", *partitions)
    w = staged.write.mode("errorifexists")
    if partitions:
        w = w.partitionBy(*partitions)
    w.parquet(path)
    written = df.sparkSession.read.schema(staged.schema).parquet(path).select(*cols)
    if check is not None:
        check(written)
    name_table(df.sparkSession, name, path, cols)
    return written


def clustered(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """`df` with the rows of a partition folder in few tasks, so that not every task writes a file to every folder."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def save_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write `df` as Parquet and return the table read back from storage."""
    w = clustered(df, partition_by).write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.parquet(path)


def compact_table(df: DataFrame, path: str, partitions: Mapping[str, Column],
                  max_records_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite rows into few large files per partition, then read them back.

    Partition folders come from derived columns, so stored values keep their
    exact text; those columns are dropped again on read.
    """
    cols = df.columns
    staged = df.select("*", *[c.alias(n) for n, c in partitions.items()])
    staged = staged.hint("rebalance", *partitions)
    (staged.write.mode("overwrite").option("maxRecordsPerFile", max_records_per_file)
     .partitionBy(*partitions).parquet(path))
    return df.sparkSession.read.parquet(path).select(*cols)


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest committed `v-*` version folder under `root`, if any."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(root)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p)
                   if st.isDirectory() and st.getPath().getName().startswith("v-"))
    committed = [n for n in names if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{root}/{n}/_COMMITTED"))]
    return f"{root}/{committed[-1]}" if committed else None


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Record that every table of a version folder was written."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(f"{folder}/_COMMITTED")
    p.getFileSystem(conf).create(p, False).close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, through the Hadoop file system of the path."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory())


def partition_text(name: str) -> Column:
    """A text column as a partition value; Spark would store blank text as null."""
    return F.when(F.length(name) > 0, F.col(name)).otherwise("_none")


def append_batch(df: DataFrame, table_path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch to its own `batch=<id>` folder exactly once.

    A batch id always covers the same input offsets, so a batch whose folder
    already holds a committed write (`_SUCCESS`) is skipped when the stream
    replays it after a restart. Rows go to a hidden folder that is renamed when
    complete, so readers never see what a stopped write left behind.
    """
    spark, folder = df.sparkSession, f"{table_path}/batch={batch_id}"
    if path_exists(spark, f"{folder}/_SUCCESS"):
        return
    hidden = f"{table_path}/_writing-{batch_id}-{uuid.uuid4().hex}"
    w = clustered(df, partition_by).write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(hidden)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(hidden).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.rename(path(hidden), path(folder)):
        raise OSError(f"can't rename {hidden} to {folder}")


def written_batches(spark: SparkSession, table_path: str) -> list[int]:
    """Ids of the micro-batches that `append_batch` has completed, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(table_path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path(table_path)):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(path(table_path))]
    ids = [int(name.removeprefix("batch=")) for name in names if name.startswith("batch=")]
    return sorted(one for one in ids if files.exists(path(f"{table_path}/batch={one}/_SUCCESS")))


def table_for(spark: SparkSession, name: str, source: str) -> str:
    """The warehouse folder of table `name` built from one source folder, stable
    across reruns so that idempotent appends can recognise rows already landed."""
    import hashlib
    from growlake import __version__
    digest = hashlib.sha1(f"{source}|{__version__}".encode()).hexdigest()[:16]
    return f"{warehouse(spark)}/{name}/{digest}"


def write_bronze(rows: DataFrame, path: str, keys: Sequence[str] = ("raw_id", "position")) -> DataFrame:
    """Append bronze rows not yet landed, partitioned by facility and event date,
    and return the bronze table.

    Keys compare null-safely, so corrupt bodies (position null) also land
    once. The rerun check joins on the partition columns too, so dynamic
    partition pruning reads only the partitions the new rows fall in.
    """
    spark = rows.sparkSession
    staged = rows.withColumn("p_facility", partition_text("facility_id")) \
        .withColumn("p_date", F.col("event_date"))
    if path_exists(spark, f"{path}/_SUCCESS"):
        have = spark.read.parquet(path).select("p_facility", "p_date", *keys)
        have = have.select(*[F.col(c).alias("_h_" + c) for c in have.columns])
        cond = staged["p_facility"] == have["_h_p_facility"]
        for k in ("p_date", *keys):
            cond = cond & staged[k].eqNullSafe(have["_h_" + k])
        staged = staged.join(have, cond, "left_anti")
    staged = staged.hint("rebalance", "p_facility", "p_date")
    staged.write.mode("append").partitionBy("p_facility", "p_date").parquet(path)
    return spark.read.parquet(path).drop("p_facility", "p_date")


def archive_days(df: DataFrame, day: str, cutoff: Column, archive_path: str) -> DataFrame:
    """Archive the rows of days before `cutoff` as compressed Parquet and verify them.

    Days already in the archive are not written again. Row count and an
    order-independent row hash must agree for a day to be verified. Returns
    one row per expired day: its count, the archived count and `verified`.
    """
    spark = df.sparkSession

    def digest(rows: DataFrame, count: str, total: str) -> DataFrame:
        # Summed as a wide decimal: order-independent and free of overflow.
        row_hash = F.xxhash64(*df.columns).cast("decimal(38,0)")
        return rows.groupBy(day).agg(F.count("*").alias(count), F.sum(row_hash).alias(total))

    expired = df.filter(F.col(day) < cutoff)
    new = expired
    if path_exists(spark, f"{archive_path}/_SUCCESS"):
        new = expired.join(spark.read.schema(df.schema).parquet(archive_path).select(day).distinct(), day, "left_anti")
    clustered(new.select(df.columns), [day]).write.mode("append").option("compression", "gzip").partitionBy(day).parquet(archive_path)
    archived = digest(spark.read.schema(df.schema).parquet(archive_path), "archived_rows", "archived_hash")
    both = digest(expired, "rows", "hash").join(archived, day, "left")
    same = (F.col("rows") == F.col("archived_rows")) & (F.col("hash") == F.col("archived_hash"))
    return both.withColumn("verified", F.coalesce(same, F.lit(False)))


def purge_days(name: str, day: str, report: DataFrame) -> None:
    """Leave the verified days out of what SQL reads as `<name>_current`.

    `day` is the SQL expression of a row's day in the named table `name`. The
    files stay for the storage's own lifecycle rules to remove.
    """
    gone = [row[0] for row in report.filter("verified").select(report.columns[0]).distinct().collect()]  # a date per day
    kept = "".join(f" AND {day} <> DATE'{one}'" for one in sorted(gone))
    report.sparkSession.sql(f"CREATE OR REPLACE VIEW `{name}_current` AS SELECT * FROM `{name}` WHERE {day} IS NULL OR (true{kept})")


def append_new(df: DataFrame, existing: DataFrame | None, keys: Sequence[str], path: str) -> int:
    """Append only rows whose keys the table lacks; a rerun adds nothing.

    Returns the number of rows appended.
    """
    new = df if existing is None else df.join(existing.select(*keys).distinct(), list(keys), "left_anti")
    new = new.cache()
    n = new.count()
    if n:
        new.write.mode("append").parquet(path)
    new.unpersist()
    return n


def merge_upsert(target: DataFrame | None, changes: DataFrame, keys: Sequence[str],
                 ignore: Sequence[str] = ()) -> DataFrame:
    """Merge `changes` into `target` by key: the merged rows plus an `action` column
    (inserted, updated, unchanged or kept) telling what the merge did to each key.

    Rows are compared null-safely on every column except `keys` and `ignore`.
    """
    keys = list(keys)
    if target is None:
        return changes.withColumn("action", F.lit("inserted"))
    compare = [c for c in changes.columns if c not in keys and c not in ignore]
    t = target.select(*keys, F.struct(*[c for c in changes.columns if c not in keys]).alias("_t"))
    c = changes.select(*keys, F.struct(*[x for x in changes.columns if x not in keys]).alias("_c"))
    j = t.join(c, keys, "full_outer")
    same = F.lit(True)
    for col in compare:
        same = same & F.col("_t")[col].eqNullSafe(F.col("_c")[col])
    action = (F.when(F.col("_c").isNull(), "kept").when(F.col("_t").isNull(), "inserted")
              .when(same, "unchanged").otherwise("updated"))
    row = F.when(F.col("_c").isNull(), F.col("_t")).otherwise(F.col("_c"))
    return j.select(*keys, row.alias("_r"), action.alias("action")).select(*keys, "_r.*", "action")


def write_text_lines(df: DataFrame, column: str, path: str, compression: str = "gzip") -> None:
    """Write one text line per row from a string column."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").option("compression", compression).text(path)
