"""File operations missing from the DataFrame API, for any file system Spark supports."""

import secrets

from pyspark.sql import SparkSession


def isolated_write_options() -> dict[str, int]:
    """Return writer options that give a write its own temporary directory.

    By default, all writes to a path share one, and Hadoop's output committer publishes every completed task
    it finds there, including tasks from a run that was killed before its job commit.
    """
    return {"mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30)}


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )

    def data_file(self, folder: str) -> str | None:
        """Return the path of any one data file in the directory, or None if there are none."""
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return next(
            (f"{folder}/{name}" for name in names if not name.startswith(("_", "."))),
            None,
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path), True)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a newly written file or directory to its final path, which must not already exist."""
        if self.exists(path) or not self._system.rename(
            self._path(temp_path), self._path(path)
        ):
            raise FileExistsError(
                f"{path} could not be published; is another job writing there?"
            )

    def publish_text(self, path: str, text: str) -> None:
        """Write a new file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{secrets.token_hex(8)}.draft"
        self.write_text(temp_path, text)
        self.publish(temp_path, path)

    def remove_own(self, path: str) -> None:
        """Recursively delete a path. Use only on uniquely named paths that the caller has just created."""
        self._system.delete(self._path(path), True)
