"""Small-file I/O on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the session's Hadoop configuration. Names are relative to the directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._root = path.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._resolve(name)).getLength()

    def files_matching(self, pattern: str) -> list[str]:
        """Return the names of the files that match a glob pattern."""
        entries = self._fs.globStatus(self._resolve(pattern)) or []
        return [entry.getPath().getName() for entry in entries if entry.isFile()]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` instead of overwriting an existing file."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(
            self._resolve(temp_name), self._resolve(name)
        ):
            self._fs.delete(self._resolve(temp_name), False)
            raise FileExistsError(self.path(name))

    def claim(self, name: str) -> "ClaimedFolder":
        """Take ownership of a subdirectory that does not exist yet. Only claimed directories can be deleted."""
        if self.exists(name):
            raise FileExistsError(self.path(name))
        return ClaimedFolder(self.path(name), self._fs, self._resolve(name))

    def _resolve(self, name: str):
        return self._hadoop_path(self.path(name))


class ClaimedFolder:
    """A directory that the current run creates and can therefore safely delete."""

    def __init__(self, path: str, fs, hadoop_path) -> None:
        self.path = path
        self._fs = fs
        self._hadoop_path = hadoop_path

    def discard(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits. It must already exist."""
        self._fs.deleteOnExit(self._hadoop_path)
