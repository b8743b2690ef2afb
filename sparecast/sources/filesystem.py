"""List directories and read and write small JSON documents on any file system that Spark is configured for."""

from __future__ import annotations

import contextlib
import json
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Location({self.path!r})"

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, as Spark reports it in ``_metadata.file_path``."""
        return Location(self.spark, self.qualified())._path.toUri().toString()

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def files(self, *extra_columns: Column) -> DataFrame:
        """List data files recursively, with each file's ``path`` and ``state`` (size and modification time)."""
        listing = (
            self.spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(self.path)
        )
        state = F.concat_ws(":", "length", F.unix_micros("modificationTime"))
        return listing.select("path", state.alias("state"), *extra_columns)

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when a file under this path is added, removed, renamed or rewritten."""
        count, digest = (
            self.files()
            .agg(F.count("path"), F.bit_xor(F.xxhash64("path", "state")))
            .first()
        )
        return f"{self.uri()}:{count}:{digest}"

    def claim(self) -> None:
        """Create an empty marker file, failing if it already exists."""
        self._fs.create(self._path, False).close()

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document, indent=2).encode())

    def write_bytes(self, content: bytes) -> None:
        self.write_joined(content, [])

    def write_joined(
        self, header: bytes, files: Sequence[Location], footer: bytes = b""
    ) -> None:
        """Concatenate files into this new file, using a temp file and rename so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(bytearray(header))
            for file in files:
                with contextlib.closing(file._fs.open(file._path)) as source:
                    source.transferTo(stream)
            stream.write(bytearray(footer))
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.path} was written by another run")

    def remove(self) -> None:
        """Recursively delete a scratch directory created by this run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark a scratch directory created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path)
