"""Small-file operations on any file system that Spark supports (HDFS, object stores, local)."""

from collections.abc import Iterator
from contextlib import closing
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. Names are relative to it.

    Each instance tracks the entries it created and never deletes anything else.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._made: set[str] = set()
        self.path: str = self._system.makeQualified(root).toString()

    def locate(self, name: str) -> str:
        """Resolve `name` to a fully qualified path. Qualified paths are returned unchanged."""
        return name if ":/" in name else f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._system.exists(self._child(name))

    def names(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.has(subdir):
            return []
        statuses = self._system.listStatus(self._child(subdir))
        return [status.getPath().getName() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sort order that matches a glob pattern, or None."""
        matches = self._system.globStatus(self._child(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._system.isFile(self._child(""))

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield (path, size) for each file under the path, which may be a glob."""
        for match in self._system.globStatus(self._child("")) or []:
            statuses = self._system.listFiles(match.getPath(), True)
            while statuses.hasNext():
                status = statuses.next()
                yield status.getPath().toString(), status.getLen()

    def is_smaller_than(self, limit: int) -> bool:
        """Return whether the files total less than `limit` bytes. Stops listing at the limit."""
        return all(
            total < limit for total in accumulate(size for _, size in self.files())
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def new_name(self, prefix: str) -> str:
        """Generate a unique name for an entry the caller will write, and track it as owned."""
        name = prefix + uuid4().hex
        self._made.add(name)
        return name

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if the name already exists."""
        temp_name = self.new_name(f"{name}.draft-")
        with closing(self._system.create(self._child(temp_name), False)) as stream:
            stream.write(bytearray(text.encode()))
        is_published = not self.has(name) and self._system.rename(
            *map(self._child, (temp_name, name))
        )
        self.remove_if_own(temp_name)
        if is_published:
            self._made.add(name)
        elif not self.has(name):
            raise OSError(f"Could not create {self.locate(name)}.")
        return is_published

    def remove_if_own(self, name: str) -> None:
        """Delete an entry only if this instance created it or its parent directory."""
        if name in self._made or name.rpartition("/")[0] in self._made:
            self._made.discard(name)
            self._system.delete(self._child(name), True)

    def new_temporary(self, prefix: str) -> str:
        """Create an empty subdirectory that is deleted on application exit and return its name."""
        name = self.new_name(prefix)
        self._system.mkdirs(self._child(name))
        self._system.deleteOnExit(self._child(name))
        return name

    def _child(self, name: str):
        return self._hadoop_path(self.locate(name))
