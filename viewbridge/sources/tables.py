"""Versioned lake tables with atomic publication.

A table lives in ``<root>/<name>/``. Every write goes to a fresh version
folder ``v-<id>/``; only after Spark's job commit succeeds is the small
pointer file ``_CURRENT`` replaced, by writing a temporary file and
renaming it (atomic on HDFS and POSIX file systems). Readers resolve the
pointer, so they see either the previous complete version or the new one,
never a half-written folder. A job stopped mid-write leaves an orphan
version folder that no reader looks at; running it again publishes a new
complete version.

File operations go through Hadoop's FileSystem API, so the same code works
for local paths, HDFS and object stores.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from viewbridge.session import work_dir

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Replace the file at ``path`` with ``text`` in one atomic rename."""
    jvm = spark._jvm
    fs, target = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        target.toUri(), spark._jsc.hadoopConfiguration())
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context.rename(tmp, target, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def table_dir(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def current_version(spark: SparkSession, root: str, name: str) -> dict | None:
    text = read_text(spark, f"{table_dir(root, name)}/{POINTER}")
    return json.loads(text) if text else None


def publish_table(df: DataFrame, root: str, name: str, partition_by=None,
                  meta: dict | None = None) -> str:
    """Write ``df`` as a new version of table ``name`` and make it current atomically."""
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    path = f"{table_dir(root, name)}/{version}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    record = {"version": version, "partition_by": list(partition_by or [])}
    record.update(meta or {})
    write_text_atomic(spark, f"{table_dir(root, name)}/{POINTER}", json.dumps(record))
    return path


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The current version of table ``name``, without its folder partition columns."""
    rec = current_version(spark, root, name)
    if rec is None:
        raise FileNotFoundError(f"table {name!r} has no published version under {root}")
    df = spark.read.parquet(f"{table_dir(root, name)}/{rec['version']}")
    return df.drop(*[c for c in rec.get("partition_by", []) if c.startswith("_")])


def publish_table_set(frames: dict[str, DataFrame], root: str, name: str, partition_by: dict | None = None) -> None:
    """Write several tables and make all of them current in one atomic step.

    Readers of the set never see old and new tables mixed, and a job that
    stops before the last table is written changes nothing for them.
    ``partition_by`` maps tables to the columns that name their folders;
    those starting with an underscore are not read back.
    """
    version = f"v-{uuid.uuid4().hex}"
    for table, df in frames.items():
        writer = df.write.mode("errorifexists")
        if columns := (partition_by or {}).get(table):
            writer = writer.partitionBy(*columns)
        writer.parquet(f"{table_dir(root, name)}/{version}/{table}")
        spark = df.sparkSession
    record = {"version": version, "tables": {t: list((partition_by or {}).get(t, [])) for t in frames}}
    write_text_atomic(spark, f"{table_dir(root, name)}/{POINTER}", json.dumps(record))


def read_table_set(spark: SparkSession, root: str, name: str) -> dict[str, DataFrame]:
    """The current tables of a set written by :func:`publish_table_set`, all of one version."""
    rec = current_version(spark, root, name)
    if rec is None:
        raise FileNotFoundError(f"table set {name!r} has no published version under {root}")
    return {table: spark.read.parquet(f"{table_dir(root, name)}/{rec['version']}/{table}")
            .drop(*[c for c in columns if c.startswith("_")]) for table, columns in rec["tables"].items()}


def publish_partitions(df: DataFrame, root: str, name: str, column: str,
                       meta: dict | None = None, replaces=()) -> None:
    """Replace only the partitions of table ``name`` whose ``column`` values occur in ``df``.

    ``df`` must hold the complete new content of each partition it touches;
    values listed in ``replaces`` that have no rows in ``df`` are removed.
    The rows are written under a fresh version folder, one folder per value;
    then the pointer, which maps every value to the folder holding its
    current rows, is replaced atomically. Untouched partitions keep their
    folders, so an update costs what it touches, not the table's size.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    path = f"{table_dir(root, name)}/{version}"
    (df.withColumn("_part", F.col(column).cast("string"))
     .hint("rebalance", "_part").write.mode("errorifexists").partitionBy("_part").parquet(path))
    record = current_version(spark, root, name) or {"parts": {}, "schema": df.schema.json()}
    for value in replaces:
        record["parts"].pop(str(value), None)
    for folder in list_names(spark, path):
        if folder.startswith("_part="):
            record["parts"][folder[len("_part="):]] = f"{path}/{folder}"
    record.update(meta or {})
    write_text_atomic(spark, f"{table_dir(root, name)}/{POINTER}", json.dumps(record))


def read_partition_table(spark: SparkSession, root: str, name: str,
                         values=None) -> DataFrame:
    """Current rows of a table kept by :func:`publish_partitions` (optionally only ``values``)."""
    rec = current_version(spark, root, name)
    if rec is None:
        raise FileNotFoundError(f"table {name!r} has no published version under {root}")
    schema = T.StructType.fromJson(json.loads(rec["schema"]))
    parts = rec["parts"]
    if values is not None:
        wanted = {str(v) for v in values}
        parts = {k: v for k, v in parts.items() if k in wanted}
    if not parts:
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*parts.values())
    return df.select(*schema.fieldNames())


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder of ``job`` and read back, for results that are used several times."""
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
