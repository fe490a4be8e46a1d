"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

S3_SCHEMES = ("s3", "s3a")

_rename_lock = threading.Lock()


def configure_s3_path(spark: SparkSession, path: str, region: str | None) -> str:
    """Set the bucket's region on Hadoop's S3 connector and return the path with a scheme Spark supports.

    Stock Hadoop supports S3 only through ``s3a``. Non-S3 paths are returned unchanged.
    """
    scheme, _, bucket_and_key = path.partition("://")
    if scheme not in S3_SCHEMES:
        return path
    hadoop_conf = spark._jsc.hadoopConfiguration()
    if region:
        hadoop_conf.set(
            f"fs.s3a.bucket.{bucket_and_key.partition('/')[0]}.endpoint.region", region
        )
    return path if hadoop_conf.get(f"fs.{scheme}.impl") else f"s3a://{bucket_and_key}"


class HadoopStore:
    """Wrapper around the Hadoop ``FileSystem`` for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches(self, pattern: str) -> bool:
        """Return whether any path matches the glob ``pattern``."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match the glob ``pattern``."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def children(self, directory: str) -> list[str]:
        """Return the sorted names of the entries directly under ``directory``."""
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def modified_at(self, path: str) -> datetime:
        millis = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under ``directory``."""
        return self._fs.getContentSummary(self._path(directory)).getLength()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    @contextmanager
    def scratch_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named temporary directory and delete it when the context exits."""
        tmp_dir = f"{parent}/scratch-{uuid.uuid4().hex}"
        self.make_folder(tmp_dir)
        try:
            yield tmp_dir
        finally:
            self._fs.delete(self._path(tmp_dir), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a directory created by this run for deletion on exit."""
        self._fs.deleteOnExit(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def parquet_codec(self, path: str) -> str | None:
        """Return the compression codec from a Parquet file's footer, or ``None`` if it has no rows."""
        parquet = self._jvm.org.apache.parquet.hadoop
        input_file = parquet.util.HadoopInputFile.fromPath(
            self._path(path), self._fs.getConf()
        )
        reader = parquet.ParquetFileReader.open(input_file)
        try:
            row_groups = reader.getRowGroups()
            return (
                row_groups[0].getColumns()[0].getCodec().name().lower()
                if row_groups
                else None
            )
        finally:
            reader.close()

    def create_once(self, path: str, text: str) -> bool:
        """Atomically create ``path`` containing ``text``. Return false if another writer created it first."""
        scheme = self._fs.getUri().getScheme()
        if scheme in S3_SCHEMES:
            return self._put_if_absent(path, text)
        target = self._fs.makeQualified(self._path(path))
        tmp_path = self._path(target.getParent(), f".{uuid.uuid4().hex}.tmp")
        _write_and_close(self._fs.create(tmp_path, False), text)
        try:
            if scheme != "file":
                # An HDFS rename fails if the target exists. On stores that overwrite it, the lock
                # prevents races within this process only.
                with _rename_lock:
                    return not self._fs.exists(target) and self._fs.rename(
                        tmp_path, target
                    )
            # A POSIX rename would overwrite an existing target, whereas a hard link fails.
            os.link(tmp_path.toUri().getPath(), target.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            self._fs.delete(tmp_path, False)

    def _put_if_absent(self, path: str, text: str) -> bool:
        """Create ``path`` with a conditional write that fails if the key exists, as S3 has no atomic rename."""
        builder = self._fs.createFile(self._path(path))
        try:
            _write_and_close(
                builder.must("fs.option.create.conditional.overwrite", True).build(),
                text,
            )
        except Py4JJavaError:
            if not self.exists(path):
                raise
            return self.read_text(path) == text
        return True


def _write_and_close(stream, text: str) -> None:
    stream.write(text.encode())
    stream.close()
