"""Directory operations used by the jobs, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on the session's Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._files = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._files.makeQualified(jvm_path)
        self.uri = self._location.toString()

    def _child(self, name: str):
        return self._location.suffix(f"/{name}") if name else self._location

    def path(self, name: str) -> str:
        """Return the fully qualified path of a child entry."""
        return f"{self.uri}/{name}"

    def has(self, name: str = "") -> bool:
        """Check whether a child entry exists, or the directory itself if no name is given."""
        return self._files.exists(self._child(name))

    def names(self) -> list[str]:
        """List the names of the directory's immediate children in lexicographic order."""
        statuses = self._files.listStatus(self._location) if self.has() else []
        return sorted(status.getPath().getName() for status in statuses)

    def mark(self, name: str, content: str = "") -> None:
        """Create a marker file, optionally with short text content."""
        with closing(self._files.create(self._child(name))) as stream:
            stream.write(content.encode())

    def note(self, name: str) -> str:
        """Read the content of a marker file written by :meth:`mark`."""
        with closing(self._files.open(self._child(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def move(self, source: str, target: str) -> None:
        """Rename an entry under this directory. The target must not already exist."""
        self._files.mkdirs(self._child(target).getParent())
        if self.has(target) or not self._files.rename(
            self._child(source), self._child(target)
        ):
            raise OSError(f"cannot move {self.path(source)} to {self.path(target)}")

    def remove_at_exit(self) -> None:
        """Schedule a directory created by this run for deletion when the application exits."""
        self._files.deleteOnExit(self._location)

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """Yield a unique temporary subdirectory path, deleted on success and kept on failure."""
        name = uuid.uuid4().hex
        yield self.path(name)
        # Delete _SUCCESS first so that a partially deleted copy is never treated as complete.
        self._files.delete(self._child(f"{name}/_SUCCESS"), False)
        self._files.delete(self._child(name), True)
