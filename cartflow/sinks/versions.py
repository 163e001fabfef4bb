"""Versions of stored tables: small numbered documents, each written once, that name the current files.

Writers put new files beside the old ones and then add a version. A reader takes the latest version, so it
sees either all of a change or nothing of it, and files that a failed writer left behind are never read.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import SparkSession


class VersionLog:
    """Documents 1, 2, 3 ... under ``path``, on any file system that Spark reads. There is one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.path, self._jvm, self._seen = path, spark._jvm, 0
        self._files = self._at(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, *parts: str):
        return self._jvm.org.apache.hadoop.fs.Path(os.path.join(*parts))

    def _name(self, number: int) -> str:
        return os.path.join(self.path, f"{number:012}.json")

    def latest(self) -> tuple[int, dict]:
        """The last version's number and document; (0, {}) before the first.

        Versions have no gaps, so strides that double and then halve find the last one in few looks.
        """
        stride, exists = 1, lambda number: self._files.exists(self._at(self._name(number)))
        while exists(self._seen + stride):
            self._seen += stride
            stride *= 2
        while stride > 1:
            stride //= 2
            if exists(self._seen + stride):
                self._seen += stride
        if not self._seen:
            return 0, {}
        stream = self._files.open(self._at(self._name(self._seen)))
        try:
            return self._seen, json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def add(self, number: int, document: dict) -> None:
        """Write version ``number``, the one after the latest. It appears whole or not at all."""
        draft = self._at(self.path, f".{uuid.uuid4().hex}")
        stream = self._files.create(draft, False)
        stream.write(bytearray(json.dumps(document).encode()))
        stream.close()
        target = self._at(self._name(number))
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"version {number} of {self.path} exists: another writer is at work")
