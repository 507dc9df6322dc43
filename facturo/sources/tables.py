"""Scans of the exported collections and atomic replacement of written tables.

A folder holds one Parquet file (or directory) per collection, named
``<collection>.parquet``. Scans always use the declared schema, so absent fields
read as null and column pruning and filter push-down reach the Parquet reader.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from facturo.sources.schemas import TABLES

# Position of a row in its table: the file it lives in, then its index there.
ORDER_FILE = "_order_file"
ORDER_ROW = "_order_row"
ORDER_COLUMNS = (ORDER_FILE, ORDER_ROW)
CURRENT_POINTER = "_CURRENT"


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    """Path of one collection export in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession, folder: str, name: str, *, with_order: bool = False, fmt: str = "parquet"
) -> DataFrame:
    """Scan one collection with its declared schema.

    ``fmt`` is ``parquet`` (``<name>.parquet``) or ``json`` for JSON-lines
    exports (``<name>.json``, one document per line, ISO timestamps); fields
    absent from a document read as null either way.

    ``with_order`` adds the row's position in the table (file path, row index in
    the file) for jobs where the last line of a file wins. The position comes
    from the Parquet reader itself, so it holds however the scan is split; it
    is available for Parquet exports only.
    """
    reader = spark.read.schema(TABLES[name])
    if fmt == "json":
        if with_order:
            raise ValueError("row positions are available for Parquet exports only")
        return reader.option("mode", "PERMISSIVE").json(table_path(folder, name, "json"))
    df = reader.parquet(table_path(folder, name))
    if with_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ORDER_FILE),
            F.col("_metadata.row_index").alias(ORDER_ROW),
        )
    return df


def table_order() -> list[Column]:
    """Columns giving a row's position in its table, added by ``read_table(..., with_order=True)``."""
    return [F.col(ORDER_FILE), F.col(ORDER_ROW)]


def stream_path(folder: str, name: str) -> str:
    """Glob for streaming one collection, whether exported as one file or a folder of files."""
    return f"{folder.rstrip('/')}/{name}.parque[t]"


def job_dir(spark: SparkSession, job: str, folder: str) -> str:
    """Folder for the tables and streaming progress of ``job`` run over the exports in ``folder``.

    Keyed by the input folder too, so runs over different snapshots never share
    a streaming checkpoint or a table that is merged in place.
    """
    import hashlib

    digest = hashlib.sha1(folder.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system it names."""
    fs_path = _hadoop_path(spark, path)
    return fs_path.getFileSystem(_hadoop_conf(spark)).exists(fs_path)


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables.

    ``spark.facturo.tables.dir`` wins when set; otherwise the session's warehouse
    folder, the place a cluster names for managed tables.
    """
    root = spark.conf.get("spark.facturo.tables.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, naming one only when none is set."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = f"{output_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir()


def reliable_copy(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once into the checkpoint folder and return it with its lineage cut.

    The rows are computed once (kept while the checkpoint is written, then
    released), and the copy lives in the shared checkpoint folder, so a lost
    executor never forces the upstream plan to run again.
    """
    from pyspark import StorageLevel

    ensure_checkpoint_dir(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    copy = kept.checkpoint(eager=True)
    kept.unpersist()
    return copy


# --- Atomic replacement ---------------------------------------------------
#
# A replaced table is a folder of versions plus a one-line pointer that names the
# live one, the one before it and a digest of what the live one was made from. A
# run writes a complete version, then swaps the pointer with a single rename.
# Readers follow the pointer, so they see either the previous or the new table,
# never a mix; a run stopped before the swap leaves the live table untouched.
# There are three places for versions: a run writes over the one that the pointer
# doesn't name, which holds an older version or the remains of a stopped run.

VERSIONS = ("v=0", "v=1", "v=2")


def _hadoop_conf(spark: SparkSession):
    return spark.sparkContext._jsc.hadoopConfiguration()


def _hadoop_path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def _read_pointer(spark: SparkSession, path: str) -> list[str]:
    """The words of the pointer: the live version, the one before and the digest of the inputs, as far as known."""
    pointer = _hadoop_path(spark, f"{path}/{CURRENT_POINTER}")
    fs = pointer.getFileSystem(_hadoop_conf(spark))
    if not fs.exists(pointer):
        return []
    stream = fs.open(pointer)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine().split()
    finally:
        stream.close()


def _write_pointer(spark: SparkSession, path: str, words: list[str]) -> None:
    """Put a new pointer in the place of the old one in a single step."""
    jvm, conf = spark.sparkContext._jvm, _hadoop_conf(spark)
    final = _hadoop_path(spark, f"{path}/{CURRENT_POINTER}")
    staged = _hadoop_path(spark, f"{path}/.{CURRENT_POINTER}.{uuid.uuid4().hex}")
    fs = final.getFileSystem(conf)
    out = fs.create(staged, True)
    try:
        out.write(bytearray(" ".join(words).encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), conf).rename(staged, final, options)


def free_version(spark: SparkSession, path: str) -> str:
    """The version that the next run writes: neither the live one nor the one before it."""
    return next(v for v in VERSIONS if v not in _read_pointer(spark, path)[:2])


def publish_version(spark: SparkSession, path: str, version: str, inputs: str = "") -> None:
    """Make ``version``, completely written, the live one."""
    _write_pointer(spark, path, [version, *(_read_pointer(spark, path)[:1] or ["-"]), *inputs.split()])


def published_versions(spark: SparkSession, path: str) -> list[str]:
    """Folders of the live version and the one before it, as far as there are any."""
    return [f"{path}/{version}" for version in _read_pointer(spark, path)[:2] if version != "-"]


def inputs_digest(*results: DataFrame) -> str:
    """Digest of the plans of ``results`` and of the name, size and time of every file they read."""
    import hashlib

    digest = hashlib.sha1()
    for df in results:
        spark = df.sparkSession
        digest.update(re.sub(r"#\d+L?", "", df._jdf.queryExecution().analyzed().toString()).encode())
        files = set(df.inputFiles())
        uri = spark.sparkContext._jvm.java.net.URI
        for folder in sorted({name.rpartition("/")[0] for name in files}):
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(uri(folder))
            found = [(f.getPath().toUri().toString(), f) for f in path.getFileSystem(_hadoop_conf(spark)).listStatus(path)]
            read = {name.replace("///", "/") for name in files}
            for name, status in sorted((n.replace("///", "/"), f) for n, f in found if n.replace("///", "/") in read):
                digest.update(f"{name} {status.getLen()} {status.getModificationTime()}\n".encode())
    return digest.hexdigest()


def is_unchanged(spark: SparkSession, path: str, inputs: str) -> bool:
    """Whether the live version of the table at ``path`` was made from the same inputs."""
    return inputs in _read_pointer(spark, path)[2:]


def finished_folders(spark: SparkSession, path: str, prefix: str) -> dict[str, int]:
    """Completely written folders below ``path`` whose names start with ``prefix``, and when each was finished."""
    root = _hadoop_path(spark, path)
    fs = root.getFileSystem(_hadoop_conf(spark))
    if not fs.exists(root):
        return {}
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    marks = {n: _hadoop_path(spark, f"{path}/{n}/_SUCCESS") for n in names if n.startswith(prefix)}
    return {n: fs.getFileStatus(mark).getModificationTime() for n, mark in marks.items() if fs.exists(mark)}


def live_version_path(spark: SparkSession, path: str) -> str | None:
    """Folder of the live version of a replaced table, or None when none was published."""
    return next(iter(published_versions(spark, path)), None)


def replace_table(
    df: DataFrame, path: str, *, partition_by: tuple[str, ...] = (), fmt: str = "parquet", inputs: str = ""
) -> str:
    """Write ``df`` as the new live version of the table at ``path``; return its folder.

    With ``inputs``, a digest of what ``df`` is made from, nothing is written if the
    live version was made from the same.
    """
    spark = df.sparkSession
    if inputs and is_unchanged(spark, path, inputs):
        return live_version_path(spark, path)
    version = free_version(spark, path)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{path}/{version}")
    publish_version(spark, path, version, inputs)
    return f"{path}/{version}"


def read_replaced_table(spark: SparkSession, path: str, schema, fmt: str = "parquet") -> DataFrame:
    """Read the live version of a table written by :func:`replace_table`."""
    live = live_version_path(spark, path)
    if live is None:
        raise FileNotFoundError(f"no published version under {path}")
    df = spark.read.schema(schema).format(fmt).load(live)
    return df.select(*schema.fieldNames())
