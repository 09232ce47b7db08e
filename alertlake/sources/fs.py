"""Thin access to the Hadoop FileSystem of the session, for listing partition
folders and moving committed files. Works for any Hadoop-compatible store.

Each listing is one call into the JVM that returns every child path at once,
so listing a table with thousands of day partitions stays cheap."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

_STATUS = re.compile(r"path=([^;]*); isDirectory=(true|false)")


class FileSystem:
    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._IOUtils = jvm.org.apache.commons.io.IOUtils
        self._ArrayUtils = jvm.org.apache.commons.lang3.ArrayUtils
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def children(self, path: str) -> list[tuple[str, bool]]:
        """(name, is_directory) of each child of ``path``; empty if missing.

        The listing comes back as one text (one JVM call), parsed here."""
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        text = self._ArrayUtils.toString(self._fs.listStatus(p))
        return [(m.group(1).rstrip("/").rsplit("/", 1)[-1], m.group(2) == "true")
                for m in _STATUS.finditer(text)]

    def list_dirs(self, path: str) -> list[str]:
        return [n for n, d in self.children(path) if d]

    def list_files(self, path: str) -> list[str]:
        return [n for n, d in self.children(path) if not d]

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def rename(self, src: str, dst: str) -> None:
        """Move a file or folder. Stores report some failures as a result only; they raise here."""
        if not self._fs.rename(self._Path(src), self._Path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def delete(self, path: str) -> bool:
        return bool(self._fs.delete(self._Path(path), True))

    def touch(self, path: str) -> None:
        self._fs.create(self._Path(path), True).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small file of ASCII text."""
        out = self._fs.create(self._Path(path), True)
        out.writeBytes(text)
        out.close()

    def read_text(self, path: str) -> str:
        source = self._fs.open(self._Path(path))
        text = self._IOUtils.toString(source, "UTF-8")
        source.close()
        return text
