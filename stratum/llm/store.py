"""Binary files that tasks write to, and read from, shared storage."""

from __future__ import annotations

import uuid

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext


def open_store(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system that holds ``uri``, and the path within it.

    ``uri`` is a plain path or one with a scheme that pyarrow knows (file, s3,
    gs, hdfs). It must name storage that every executor reaches.
    """
    if uri.startswith("file:"):
        uri = "/" + uri[5:].lstrip("/")
    if "://" not in uri:
        return pafs.LocalFileSystem(), uri
    return pafs.FileSystem.from_uri(uri)


class TaskFile:
    """One output file of a Spark task.

    The name holds the partition and a fresh id, so that a retried or
    speculative attempt never touches the file of another. Readers learn the
    names from the index that Spark commits with the task, hence files of lost
    attempts are never read. A failing attempt deletes its own file.
    """

    def __init__(self, folder: str, suffix: str):
        self.part = TaskContext.get().partitionId()
        self.name = f"part-{self.part:05d}-{uuid.uuid4().hex}{suffix}"
        self._fs, path = open_store(folder)
        self._fs.create_dir(path, recursive=True)
        self._path = f"{path}/{self.name}"
        self._out = None
        self.size = 0

    def write(self, data: bytes) -> int:
        """Append ``data`` and return the offset at which it starts."""
        if self._out is None:
            self._out = self._fs.open_output_stream(self._path, compression=None)
        start = self.size
        self._out.write(data)
        self.size += len(data)
        return start

    def __enter__(self) -> "TaskFile":
        return self

    def __exit__(self, kind, error, trace) -> None:
        if self._out is not None:
            self._out.close()
            if kind is not None:
                self._fs.delete_file(self._path)


def to_batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    """Rows as an Arrow batch with the named and typed columns."""
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))
