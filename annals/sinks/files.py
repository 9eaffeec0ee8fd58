"""Read and write small control files on any file system that Spark can write to."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

from annals.session import new_work_folder


def escape_file_name(name: str) -> str:
    """Escape a string as one path segment that Spark and Hadoop won't treat as a hidden file, URI scheme or glob."""
    return re.sub(
        r"^_|[^A-Za-z0-9_]|\A\Z", lambda match: f"~{match[0].encode().hex()}~", name
    )


def name_of_file(segment: str) -> str:
    """Decode a path segment produced by ``escape_file_name``."""
    return re.sub(
        "~([0-9a-f]*)~", lambda match: bytes.fromhex(match[1]).decode(), segment
    )


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Supports local paths, HDFS and object stores."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._new_path = self._hadoop("Path")
        self._files = self._new_path(self.location).getFileSystem(self._conf)

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._gateway.jvm, f"org.apache.hadoop.fs.{class_name}")

    def _path(self, name: str) -> JavaObject:
        return self._new_path(self.path(name))

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def make(self) -> str:
        """Create the folder if needed and return its fully qualified URI."""
        self._files.mkdirs(self._path(""))
        return self._files.makeQualified(self._path("")).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of all paths that match a glob, in sorted order."""
        return [
            status.getPath().getName()
            for status in self._files.globStatus(self._path(pattern)) or ()
        ]

    def read(self, name: str) -> dict | None:
        """Read a JSON file, or return ``None`` if it does not exist."""
        if not self.exists(name):
            return None
        stream = self._files.open(self._path(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: dict) -> bool:
        """Atomically create a JSON file. If it already exists, leave it unchanged and return ``False``."""
        if self.exists(name):
            return False
        if self._files.rename(self._write_hidden(name, content), self._path(name)):
            return True
        if self.exists(name):
            return False
        raise OSError(f"could not create {self.path(name)}")

    def put(self, name: str, content: dict) -> None:
        """Atomically create or overwrite a JSON file."""
        rename_enum = self._hadoop("Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop("FileContext").getFileContext(
            self._files.getUri(), self._conf
        )
        context.rename(self._write_hidden(name, content), self._path(name), options)

    def _write_hidden(self, name: str, content: dict) -> JavaObject:
        """Write a temporary file next to ``name`` that Spark and this library's globs ignore."""
        temp_path = self._path(f"{name.rpartition('/')[0]}/_{uuid.uuid4().hex}.tmp")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode() + b"\n")
        finally:
            stream.close()
        return temp_path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield an output path inside a new temporary folder, which is deleted when the ``with`` block exits."""
    temp_folder = Folder(spark, new_work_folder(spark, label))
    temp_folder._files.mkdirs(temp_folder._path(""))
    try:
        yield temp_folder.path("rows")
    finally:
        temp_folder._files.delete(temp_folder._path(""), True)
