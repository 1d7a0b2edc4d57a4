"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_RETAINED_ENTRIES = 10


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(path).getFileSystem(hadoop_conf)

    @property
    def absolute_path(self) -> str:
        return self._files.makeQualified(self._child("")).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def is_file(self, name: str = "") -> bool:
        return self._files.isFile(self._child(name))

    def create(self) -> None:
        self._files.mkdirs(self._child(""))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        statuses = (
            self._files.listStatus(self._child(subfolder))
            if self.exists(subfolder)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._files.getContentSummary(self._child(name)).getLength()

    def read_bytes(self, name: str) -> bytes:
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes())

    def read_json(self, name: str):
        return json.loads(self.read_bytes(name))

    def create_file(self, name: str, content: bytes) -> None:
        with self._new_file(name) as stream:
            stream.write(content)

    def join_files(self, name: str, header: bytes, parts: Iterable[str]) -> None:
        """Concatenate ``header`` and the files in ``parts`` into a new file, streaming each one."""
        with self._new_file(name) as stream:
            stream.write(header)
            for part in parts:
                with closing(self._files.open(self._child(part))) as source:
                    source.transferTo(stream)

    def create_json(self, name: str, value) -> None:
        self.create_file(name, json.dumps(value).encode())

    def remove(self, name: str) -> None:
        self._files.delete(self._child(name), True)

    @contextmanager
    def _new_file(self, name: str) -> Iterator:
        """Yield a stream to a temp file, then rename it atomically. Fail if the target exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        target_path = self._child(name)
        with closing(self._files.create(temp_path, False)) as stream:
            yield stream
        if self.exists(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"Another writer has created {self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")


def replacing(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, or raise if ``df`` reads from files under ``path``.

    Spark empties the folder before it runs the query, so it would delete the input and then fail.
    """
    ensure_not_input(df, path)
    return df.write.mode("overwrite")


def ensure_not_input(df: DataFrame, *paths: str) -> None:
    """Raise ``ValueError`` if any of ``paths`` contains input files of ``df``."""
    for folder in (Folder(df.sparkSession, path) for path in paths):
        if folder.exists():
            prefix = _normalize_uri(folder.absolute_path).rstrip("/") + "/"
            if any(
                f"{_normalize_uri(unquote(f))}/".startswith(prefix)
                for f in df.inputFiles()
            ):
                raise ValueError(
                    f"Writing to {folder.path} would make a job replace its own input"
                )


def _normalize_uri(uri: str) -> str:
    """Normalize ``file:///a`` to ``file:/a``; Hadoop uses both forms for URIs without a host."""
    return uri.replace(":///", ":/", 1)


class Journal:
    """A log of numbered JSON files. Appends are atomic, and the latest entry is the current state.

    A streaming query appends an entry per micro-batch, so each instance retains only the most
    recent of the entries it wrote.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        entries = [name for name in self._folder.names() if name.endswith(".json")]
        self._last_found = int(entries[-1].removesuffix(".json")) if entries else 0
        self._last = self._last_found
        self.latest: dict | None = (
            self._folder.read_json(entries[-1]) if entries else None
        )

    def add(self, entry: dict) -> None:
        """Append an entry; fails if another writer has added one since this journal was opened."""
        if self._last and not self._folder.is_file(_entry_name(self._last)):
            raise FileExistsError(f"Another writer has taken over {self._folder.path}")
        self._folder.create_json(_entry_name(self._last + 1), entry)
        self._last += 1
        self.latest = entry
        # Retain this instance's first entry to fence off a concurrently opened writer.
        if (expired_id := self._last - _RETAINED_ENTRIES) > self._last_found + 1:
            self._folder.remove(_entry_name(expired_id))


def _entry_name(entry_id: int) -> str:
    return f"{entry_id:012d}.json"
