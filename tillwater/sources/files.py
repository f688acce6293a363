"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def _locate(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI on the file system that Spark resolves it to."""
        return self._system.makeQualified(self._locate()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._system.exists(self._locate(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether ``name`` is a regular file."""
        return self._system.isFile(self._locate(name))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._system.globStatus(self._locate(pattern)) or []
        return sorted(
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename a file, creating the destination's parent folders if needed."""
        self._system.mkdirs(self._locate(new_name).getParent())
        if not self._system.rename(self._locate(name), self._locate(new_name)):
            raise OSError(f"{self.path}/{name} could not be renamed to {new_name}.")

    def claim(self, name: str, content: str) -> bool:
        """Permanently store ``content`` under ``name`` (atomic put-if-absent) and return whether this writer won.

        No file is renamed or overwritten, so this works on any storage with consistent listings.
        Writers reach consensus by voting with empty marker files (adopt-commit; Gafni, 1998). A value is
        committed when a writer sees only unopposed votes for it. Any concurrent writer then also sees
        such a vote and adopts that value.
        """
        writer_id = candidate = uuid4().hex
        self._write(f"{name}/{writer_id}.json", content)
        for round_no in count():
            proposals = self._vote(f"{name}/{round_no}.proposed", candidate, writer_id)
            votes = self._vote(
                f"{name}/{round_no}.seconded",
                candidate if proposals == {candidate} else "none",
                writer_id,
            )
            candidate = min(votes - {"none"} or proposals)
            if "none" not in votes:
                self._write(f"{name}/chosen.{candidate}.{writer_id}")
                return candidate == writer_id

    def is_claimed(self, name: str) -> bool:
        """Return whether ``claim`` has committed a value under ``name``."""
        return bool(self._votes(f"{name}/chosen"))

    def claimed(self, name: str) -> str | None:
        """Return the value that ``claim`` committed under ``name``, or None if there is none."""
        for winner_id in self._votes(f"{name}/chosen"):
            with closing(
                self._system.open(self._locate(f"{name}/{winner_id}.json"))
            ) as stream:
                return bytes(stream.readAllBytes()).decode()
        return None

    def _vote(self, prefix: str, candidate: str, writer_id: str) -> set[str]:
        self._write(f"{prefix}.{candidate}.{writer_id}")
        return self._votes(prefix)

    def _votes(self, prefix: str) -> set[str]:
        return {name.split(".")[-2] for name in self.matching(f"{prefix}.*")}

    def _write(self, name: str, content: str = "") -> None:
        with closing(self._system.create(self._locate(name), False)) as stream:
            stream.write(content.encode())

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        self._system.deleteOnExit(self._locate(name))
        return f"{self.path}/{name}"

    @contextmanager
    def briefly(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the context exits."""
        temp_path = self.make_temporary(prefix)
        try:
            yield temp_path
        finally:
            self._system.cancelDeleteOnExit(self._hadoop_path(temp_path))
            self._system.delete(self._hadoop_path(temp_path), True)
