"""A keyed table that a stream merges its micro-batches into."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: So many micro-batches are kept apart at least, so that small tables aren't rewritten all the time.
FEWEST_CHANGES = 16
#: Bytes of a table that is merged that often if every micro-batch reads it: that costs less than opening more and more folders.
SMALL = 1 << 24


class StateTable:
    """The current row of every key, stored below ``path`` as merged rows and the changes since.

    ``combine`` turns old rows and changes, together, into current rows. A micro-batch writes its own changes only, so its cost
    doesn't depend on the size of the table. Once the changes outweigh the merged rows, the next batch merges both first: a row is
    rewritten a few times in all, and reading takes little more than twice the current rows, however many batches there were.
    A small table whose stored rows are read with every batch is merged sooner, so that few folders have to be opened.

    A batch that is tried again replaces its own changes, so it counts once. Folders whose write didn't end aren't read. Merged
    folders are deleted if the same object wrote them; those of earlier runs stay until their owner removes them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.combine = spark, path.rstrip("/"), schema, combine
        self.sizes: dict[str, int] | None = None  # bytes of the folders that make up the table, merged rows first
        self.written: set[str] = set()

    def _file(self, name: str):
        """A path below the table, and its file system."""
        jvm, hadoop = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path, path.getFileSystem(hadoop)

    def _size(self, name: str) -> int:
        path, files = self._file(name)
        return files.getContentSummary(path).getLength()

    def _whole(self, kind: str) -> list[int]:
        """The batches that have a folder of this kind whose write has ended."""
        path, files = self._file(kind)
        names = [status.getPath().getName() for status in files.listStatus(path)] if files.exists(path) else []
        ended = [n for n in names if files.exists(self._file(f"{kind}/{n}/_SUCCESS")[0])]
        return sorted(int(n.partition("=")[2]) for n in ended)

    def _load(self, before: int | None) -> dict[str, int]:
        """The folders that hold the table as the batches before ``before`` left it (None: all batches)."""
        known = lambda kind: [b for b in self._whole(kind) if before is None or b < before]
        merged = known("merged")[-1:]
        changes = [b for b in known("changes") if not merged or b > merged[0]]
        names = [f"merged/batch_id={b}" for b in merged] + [f"changes/batch_id={b}" for b in changes]
        return {name: self._size(name) for name in names}

    def _read(self, names: list[str]) -> DataFrame:
        if not names:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{name}" for name in names])

    def _write(self, rows: DataFrame, name: str) -> None:
        writer = rows.select(*self.schema.names).write.mode("overwrite")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{self.path}/{name}")
        self.written.add(name)

    def current(self) -> DataFrame:
        """All current rows."""
        return self.combine(self._read(list(self._load(None))))

    def add(self, changes: DataFrame, batch_id: int) -> None:
        """Take in the rows of a micro-batch. Stored files aren't even listed, so their number doesn't matter."""
        self._take_in(changes, batch_id, 0)

    def _take_in(self, changes: DataFrame, batch_id: int, small: int) -> None:
        if self.sizes is None:
            self.sizes = self._load(batch_id)
        self._merge_changes(small)
        name = f"changes/batch_id={batch_id}"
        self._write(changes, name)
        self.sizes[name] = self._size(name)

    def merge(self, changes: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Take in the rows of a micro-batch. Returns the stored rows before it, not yet combined, and its own."""
        self._take_in(changes, batch_id, SMALL)
        *old, own = self.sizes
        return self._read(old), self._read([own])

    def _merge_changes(self, small: int) -> None:
        """Merge changes that outweigh the merged rows, or belong to a table of at most ``small`` bytes. Their batches are complete once the next one begins, and won't be tried again."""
        changes = [name for name in self.sizes if name.startswith("changes/")]
        size, whole = sum(self.sizes[name] for name in changes), sum(self.sizes.values())
        if len(changes) < FEWEST_CHANGES or (2 * size < whole and whole > small):
            return
        merged = changes[-1].replace("changes/", "merged/")
        self._write(self.combine(self._read(list(self.sizes))), merged)
        for name in self.written & set(self.sizes):
            path, files = self._file(name)
            files.delete(path, True)
            self.written.discard(name)
        self.sizes = {merged: self._size(merged)}
