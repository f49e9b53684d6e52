"""Reading input tables and writing layer tables.

Input tables are Parquet datasets named ``<folder>/<name>.parquet`` (a file or a
folder of part files).  Layer tables are Parquet folders under a root that the
caller supplies; nothing here names a fixed location.

Replacing a table that is being read is not possible with plain Parquet, so
tables that are rewritten from themselves (history) are stored as numbered
versions in fresh folders with a commit marker per version beside them; a
reader takes the newest committed version.  A failed write leaves an orphan
folder that no commit names, and the previous version stays current.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CHECKPOINT_CONF = "spark.checkpoint.dir"
READER_ROWS_CONF = "spark.sql.parquet.columnarReaderBatchSize"
PYTHON_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
# Rows that a task holds at a time where each can be a document of several MB.
DOCUMENT_ROWS = 16
# Bytes of such rows that a Python worker is handed at a time; a larger row comes alone.
DOCUMENT_BYTES = 4 << 20


def _fs(spark: SparkSession, path: str):
    """(Hadoop file system, path) for ``path``: local, HDFS or object store alike."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return fs.exists(p)


def make_folder(spark: SparkSession, path: str) -> None:
    """Creates ``path`` and its parents where they are missing."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as any program opens it, when it lies on a mounted file system; else None."""
    fs, p = _fs(spark, path)
    uri = fs.makeQualified(p).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads input table ``name`` from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


@contextmanager
def document_scans(spark: SparkSession) -> Iterator[None]:
    """Jobs that run while this lasts read Parquet tables ``DOCUMENT_ROWS`` rows at a time
    and hand Python workers ``DOCUMENT_BYTES`` at a time.

    Spark reads 4096 rows at once otherwise, and hands over 10,000; of a table of whole
    documents, that is more than an executor can hold.
    """
    before = {name: spark.conf.get(name) for name in (READER_ROWS_CONF, PYTHON_BYTES_CONF)}
    spark.conf.set(READER_ROWS_CONF, str(min(DOCUMENT_ROWS, int(before[READER_ROWS_CONF]))))
    spark.conf.set(PYTHON_BYTES_CONF, str(DOCUMENT_BYTES))
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    Jobs write their layer tables, checkpoints and exports below it.  Raises when
    the session names none: a machine-local fallback would not be visible to
    executors on other hosts.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; it must name a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Points ``DataFrame.checkpoint()`` at the session's shared folder when the
    context has none yet (the setting may have been given after start-up)."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = shared_root(spark)
    sc.setCheckpointDir(f"{root}/strata/_checkpoints")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of job ``label`` under the shared root."""
    return f"{shared_root(spark)}/strata/{label}-{uuid.uuid4().hex[:12]}"


def read_folders(spark: SparkSession, paths: Sequence[str], schema: T.StructType) -> DataFrame:
    """The rows of several Parquet folders.  Each is read by itself: only then does
    Spark heed a streaming sink's commit log and pass over files that no batch
    committed."""
    return reduce(DataFrame.unionByName, [spark.read.schema(schema).parquet(path) for path in paths])


def _drop(spark: SparkSession, database: str, table: str) -> None:
    if spark.catalog.tableExists(f"`{database}`.`{table}`"):
        kind = "VIEW" if spark.catalog.getTable(f"`{database}`.`{table}`").tableType == "VIEW" else "TABLE"
        spark.sql(f"DROP {kind} `{database}`.`{table}`")


def register_view(spark: SparkSession, database: str, table: str, paths: Sequence[str], columns: Sequence[str], layer: str, comment: str) -> str:
    """Registers ``columns`` of several Parquet folders together as view
    ``database.table``, tagged like a table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    _drop(spark, database, table)
    listed = ", ".join(f"`{c}`" for c in columns)
    rows = " UNION ALL ".join(f"SELECT {listed} FROM parquet.`{path}`" for path in paths)
    spark.sql(f"CREATE VIEW `{database}`.`{table}` COMMENT '{comment}' TBLPROPERTIES ('quality' = '{layer}') AS {rows}")
    return f"{database}.{table}"


def register_table(spark: SparkSession, database: str, table: str, path: str, layer: str, comment: str | None = None) -> str:
    """Registers the Parquet folder ``path`` as ``database.table`` in the session
    catalog, tagged with table property ``quality=<layer>``.

    Files outlive a session's catalog, so jobs call this on every start; the
    statement is idempotent and points the table at ``path``.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`{table}`"
    quoted = path.replace("'", "\\'")
    _drop(spark, database, table)
    spark.sql(
        f"CREATE TABLE {name} USING parquet LOCATION '{quoted}' TBLPROPERTIES ('quality' = '{layer}')"
        + (f" COMMENT '{comment}'" if comment else "")
    )
    return f"{database}.{table}"


def write_parquet(df: DataFrame, path: str, *, mode: str = "append", partition_by=None) -> None:
    """Writes ``df`` as Parquet at ``path``."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


class VersionedTable:
    """A Parquet table replaced by writing a new version beside the old one.

    ``write`` stores the rows in a new folder under ``<path>`` and then commits by
    creating ``<path>/_commits/<version>``, a small file that lists the folders the
    version consists of; creating it fails if another writer committed the same version first, and a
    file left empty by a writer that stopped half-way is no commit.
    ``read`` returns the newest committed version.  Commits are file-system
    calls on the driver, not Spark jobs.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    @property
    def commits_path(self) -> str:
        return f"{self.path}/_commits"

    def commit_files(self) -> list[tuple[int, int]]:
        """(version, bytes) of all commit files, newest first."""
        fs, commits = _fs(self.spark, self.commits_path)
        if not fs.exists(commits):
            return []
        return sorted(((int(st.getPath().getName()), st.getLen()) for st in fs.listStatus(commits) if st.getPath().getName().isdigit()), reverse=True)

    def folders(self) -> list[str]:
        """The data folders of the newest commit."""
        versions = [version for version, size in self.commit_files() if size]
        if not versions:
            return []
        jvm = self.spark.sparkContext._jvm
        fs, marker = _fs(self.spark, f"{self.commits_path}/{versions[0]:020d}")
        stream = fs.open(marker)
        try:
            data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return data.split("\n")

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def read(self) -> DataFrame:
        return self.read_folders(self.folders())

    def store(self, df: DataFrame, partition_by: Sequence[str] = ()) -> list[str]:
        """Writes ``df`` to a new folder that no commit names yet.  Returns it, or its
        subfolders when ``partition_by`` splits the rows by a further column."""
        data_path = f"{self.path}/v{uuid.uuid4().hex}"
        write_parquet(df.select(*self.schema.fieldNames(), *partition_by), data_path, mode="errorifexists", partition_by=partition_by)
        if not partition_by:
            return [data_path]
        fs, p = _fs(self.spark, data_path)
        return [st.getPath().toString() for st in fs.listStatus(p) if st.isDirectory()]

    def commit(self, folders: Sequence[str]) -> int:
        """Makes ``folders`` the table's content; returns the new version's number."""
        version = max((version + 1 for version, _ in self.commit_files()), default=0)
        fs, marker = _fs(self.spark, f"{self.commits_path}/{version:020d}")
        out = fs.create(marker, False)
        try:
            out.write(bytearray("\n".join(folders).encode("utf-8")))
        finally:
            out.close()
        return version

    def write(self, df: DataFrame) -> int:
        """Replaces the table's content by ``df``."""
        return self.commit(self.store(df))
