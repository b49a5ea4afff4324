"""Lightweight metadata operations on any file system Spark can read, using the Hadoop FileSystem API."""

import time

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_total_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def matching(spark: SparkSession, pattern: str, last: int | None = None) -> list[str]:
    """Return the paths matching a glob pattern in name order, optionally limited to the final ``last`` entries."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    start = 0 if last is None else max(len(statuses) - last, 0)
    return [
        statuses[index].getPath().toString() for index in range(start, len(statuses))
    ]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def touch_files(spark: SparkSession, folder: str) -> None:
    """Set the modification time of a folder's files to now, since streaming file sources process them in that order."""
    fs, hadoop_path = _resolve(spark, folder)
    for status in fs.listStatus(hadoop_path):
        fs.setTimes(status.getPath(), time.time_ns() // 10**6, -1)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, hadoop_path = _resolve(spark, source)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


class ManagedFolder:
    """A folder created by the current run. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.name = path.rsplit("/", 1)[-1]
        self._system, self._location = _resolve(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._location)
