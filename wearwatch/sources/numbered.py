"""Numbered entries sharded into nested folders, so that the latest can be found without a full listing."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from wearwatch.sources import filesystem

_LEVELS = 3


class NumberedEntries:
    """Maps entry 1234567 to ``0000/001/234/<prefix>0000001234567``, with at most 1,000 entries per folder."""

    def __init__(self, spark: SparkSession, folder: str, prefix: str):
        self._spark = spark
        self._folder = folder
        self._prefix = prefix
        self.pattern = f"{folder}/{'[0-9]*/' * _LEVELS}{prefix}*"

    def path(self, number: int) -> str:
        digits = f"{number:013d}"
        return f"{self._folder}/{digits[:4]}/{digits[4:7]}/{digits[7:10]}/{self._prefix}{digits}"

    def number(self, path: str) -> int:
        return int(path.rsplit("/", 1)[1].removeprefix(self._prefix)[:13])

    def newest_first(self) -> Iterator[str]:
        """Iterate over all entry paths in descending order, listing each folder lazily."""
        return self._walk(self._folder, _LEVELS)

    def _walk(self, folder: str, depth: int) -> Iterator[str]:
        for path in reversed(
            filesystem.matching(
                self._spark, f"{folder}/{'[0-9]' if depth else self._prefix}*"
            )
        ):
            yield from self._walk(path, depth - 1) if depth else [path]
