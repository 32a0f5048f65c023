"""Access to small metadata files on any file system available to the Spark session."""

import json
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark import SparkContext


class Folder:
    """A folder accessed via Hadoop FileSystem with the session's credentials. Not for row data."""

    def __init__(self, sc: SparkContext, path: str):
        self.path = path.rstrip("/")
        self._jvm = sc._jvm
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._at().getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the folder's fully qualified URI, in the form used by Spark's file sources."""
        return self._fs.makeQualified(self._at()).toString().rstrip("/")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it doesn't exist."""
        if not self.exists(name):
            return []
        statuses = self._fs.listStatus(self._at(name))
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        # Join the paths in the JVM: one Py4J call per folder instead of several per entry.
        path_iter = self._java(
            "org.apache.commons.collections4.IteratorUtils"
        ).getIterator(paths)
        listing = self._java("org.apache.commons.lang3.StringUtils").join(
            path_iter, "\n"
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def make(self, name: str = "") -> None:
        self._fs.mkdirs(self._at(name))

    def make_until_exit(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder and delete it when the block exits."""
        name = f"{prefix}-{uuid4().hex}"
        self.make(name)
        try:
            yield f"{self.path}/{name}"
        finally:
            self._fs.delete(self._at(name), True)

    def read_json(self, name: str) -> dict:
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a new file."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, name: str, value: dict) -> None:
        """Atomically create a new JSON file.

        If concurrent writers use the same name, all but one get a FileExistsError. This requires
        a file system whose rename fails if the target exists, such as HDFS. A local rename
        overwrites the target, so local writes use a hard link instead.
        """
        temp_name = f"_draft-{uuid4().hex}"
        if self._fs.getUri().getScheme() == "file":
            folder = Path(self._fs.makeQualified(self._at()).toUri().getPath())
            (folder / name).parent.mkdir(parents=True, exist_ok=True)
            (folder / temp_name).write_text(json.dumps(value))
            try:
                (folder / name).hardlink_to(folder / temp_name)
            finally:
                (folder / temp_name).unlink()
            return
        self.make(name.rpartition("/")[0])
        self.create(temp_name, json.dumps(value).encode())
        try:
            if self.exists(name) or not self._fs.rename(
                self._at(temp_name), self._at(name)
            ):
                raise OSError(f"could not publish {self.path}/{name}")
        except (OSError, Py4JJavaError) as error:
            if self._fs.delete(self._at(temp_name), False) and self.exists(name):
                raise FileExistsError(f"{self.path}/{name}") from error
            raise

    def last_number(self, pattern: str, last_known: int) -> int:
        """Return the last number in a contiguous file sequence, searching from `last_known`.

        Uses exponential search, so years of files need only a few dozen existence checks.
        """

        def is_missing(offset: int) -> bool:
            return not self.exists(pattern.format(last_known + offset))

        offset = 1
        while not is_missing(offset):
            offset *= 2
        return (
            last_known
            + bisect_left(range(offset), True, offset // 2 + 1, key=is_missing)
            - 1
        )

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)


def full_path(sc: SparkContext, path: str) -> str:
    """Qualify a path as Spark does, using the session's default file system if it has no scheme."""
    return path.rstrip("/") if "://" in path else Folder(sc, path).qualified()
