"""Read and write small control files (manifests, locks, reports) on any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# File systems where a rename is atomic and fails if the target exists.
EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs")


class SharedPath:
    """A path on HDFS, an object store or the local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self._spark, f"{self._text}/{child}")

    def absolute(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def child_names(self) -> list[str]:
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def read_start(self, size: int) -> bytes:
        """Read up to ``size`` bytes from the start of the file, decompressing based on the file extension."""
        codec_factory = getattr(
            self._spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(self._fs.getConf())
        codec = codec_factory.getCodec(self._path)
        with closing(self._fs.open(self._path)) as stream:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(size)
            )

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    def write_bytes(self, content: bytes) -> None:
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(content)

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode("utf-8"))

    def create_text(self, text: str) -> None:
        """Create the file atomically, or raise ``FileExistsError`` if it already exists.

        A fully written temporary file is hard-linked (local disk) or renamed (HDFS) into place. Other file
        systems are rejected because two concurrent writers could both succeed.
        """
        temp_file = SharedPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        temp_file.write_text(text)
        try:
            uri = self._fs.resolvePath(temp_file._path).toUri()
            if uri.getScheme() == "file":
                os.link(
                    uri.getPath(),
                    f"{os.path.dirname(uri.getPath())}/{self._path.getName()}",
                )
            elif uri.getScheme() in EXCLUSIVE_RENAME_SCHEMES:
                temp_file.move_to(self)
            else:
                raise OSError(
                    f"{self} cannot be created atomically; keep it on HDFS or on a mounted disk"
                )
        finally:
            temp_file.remove()

    def move_to(self, target: SharedPath) -> None:
        """Rename this path to ``target``, or raise ``FileExistsError`` if the target exists."""
        if not target.exists() and self._fs.rename(self._path, target._path):
            return
        if target.exists():
            raise FileExistsError(str(target))
        raise OSError(f"Cannot move {self} to {target}")

    def remove(self) -> None:
        """Delete this path recursively. Intended only for paths the caller has just created."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this path when the application exits. Intended only for paths the caller has just created."""
        self._fs.deleteOnExit(self._path)


class AlreadyLockedError(RuntimeError):
    """Raised when another run holds the lock."""


@contextmanager
def exclusive_lock(
    path: SharedPath, holder: str, take_over: bool = False
) -> Iterator[None]:
    """Hold an exclusive lock file. Use ``take_over`` to override a stale lock left by a killed process."""
    lock_token = f"{holder} ({uuid.uuid4().hex})"
    try:
        path.create_text(lock_token)
    except FileExistsError:
        if not take_over:
            raise AlreadyLockedError(
                f"{path} is held by {_read_lock_owner(path) or 'a run that has just ended'}"
            ) from None
        path.write_text(lock_token)
    try:
        yield
    finally:
        if _read_lock_owner(path) == lock_token:
            path.remove()


def _read_lock_owner(lock_path: SharedPath) -> str | None:
    try:
        return lock_path.read_text()
    except Py4JJavaError as error:
        if "FileNotFoundException" in str(error.java_exception):
            return None
        raise
