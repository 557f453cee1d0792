"""Tables that are replaced as a whole, and rows that are added exactly once.

Both write their files aside first and make them visible by renaming or creating single
files, which the file systems of Spark do as one step. A job that is lost on the way leaves
files that no reader sees, and can simply be run again. Nothing is deleted. Each folder
has one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Names that begin with an underscore are hidden from Spark's readers.
STAGED, READY, ADDED = "_staged", "_ready", "_added"
VERSIONS, POINTERS = "versions", "_pointers"


class Folder:
    """A folder of the Hadoop file system that holds it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_of = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(path)
        self._fs = self._path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str) -> object:
        return self._path_of(self._path, name) if name else self._path

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Names in a subfolder, in order; none if it doesn't exist."""
        if not self.exists(name):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self._at(name)))

    def files(self, name: str) -> list[str]:
        """Paths of all files below a subfolder, relative to it."""
        base = self._fs.makeQualified(self._at(name)).toUri().getPath()
        found, out = self._fs.listFiles(self._at(name), True), []
        while found.hasNext():
            out.append(found.next().getPath().toUri().getPath()[len(base) + 1 :])
        return sorted(out)

    def create(self, name: str) -> None:
        """An empty file."""
        self._fs.create(self._at(name), False).close()

    def move(self, old: str, new: str) -> None:
        target = self._at(new)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(self._at(old), target):
            raise OSError(f"cannot move {old} to {new} in {self._path}")


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Write ``df`` as the new content of the table ``target`` and return it as stored.

    Every version has a folder of its own. Readers follow the last pointer, which is set
    when all files are there: they see the old version or the new one, never both.
    """
    spark, version = df.sparkSession, uuid.uuid4().hex
    df.write.parquet(f"{target}/{VERSIONS}/{version}")
    folder = Folder(spark, target)
    pointers = folder.names(POINTERS)
    number = int(pointers[-1].split("-")[0]) + 1 if pointers else 0
    folder.create(f"{POINTERS}/{number:012d}-{version}")
    return spark.read.schema(df.schema).parquet(f"{target}/{VERSIONS}/{version}")


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current version of a table written by ``replace_table``."""
    pointers = Folder(spark, target).names(POINTERS)
    if not pointers:
        raise FileNotFoundError(f"no table at {target}")
    return spark.read.parquet(f"{target}/{VERSIONS}/{pointers[-1].split('-')[1]}")


def _finish(folder: Folder, batch: str) -> None:
    for file in folder.files(f"{READY}/{batch}"):
        parent, _, name = file.rpartition("/")
        if not name.startswith(("_", ".")):
            folder.move(f"{READY}/{batch}/{file}", f"{parent}/{batch}-{name}".lstrip("/"))
    folder.move(f"{READY}/{batch}", f"{ADDED}/{batch}")


def finish_batches(spark: SparkSession, target: str) -> None:
    """Add what is left of batches whose writer was lost after it had written all rows."""
    folder = Folder(spark, target)
    for batch in folder.names(READY):
        _finish(folder, batch)


def was_added(spark: SparkSession, target: str, batch: str) -> bool:
    """Whether a batch is in the folder ``target``; finishes it if that was left to do."""
    finish_batches(spark, target)
    return Folder(spark, target).exists(f"{ADDED}/{batch}")


def append_once(df: DataFrame, target: str, batch: str, partition_by: list[str] | None = None) -> bool:
    """Add the rows of ``df`` to the Parquet folder ``target``, unless this batch is there.

    ``batch`` names the rows: a repeated call with the same name adds nothing, however far
    the first one came. Returns whether rows were added.
    """
    if was_added(df.sparkSession, target, batch):
        return False
    folder, staged = Folder(df.sparkSession, target), f"{STAGED}/{batch}-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by or []).parquet(f"{target}/{staged}")
    folder.move(staged, f"{READY}/{batch}")
    _finish(folder, batch)
    return True


def store_once(df: DataFrame, path: str) -> None:
    """Write a table that never changes again; the first one stored at ``path`` stays."""
    parent, _, name = path.rpartition("/")
    folder, staged = Folder(df.sparkSession, parent), f"{STAGED}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(f"{parent}/{staged}")
    if not folder.exists(name):
        folder.move(staged, name)
