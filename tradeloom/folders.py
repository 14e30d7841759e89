"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory for small files, such as commit records."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def create(self) -> None:
        if not self._files.mkdirs(self._root):
            raise OSError(f"cannot create {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files in the directory, recursively."""
        return self._files.getContentSummary(self._root).getLength()

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish(name, text.encode())

    def publish(self, name: str, content: bytes) -> None:
        """Write a new file atomically; raise ``FileExistsError`` if it already exists.

        Concurrent writes to the same name are detected only if rename does not overwrite, as on HDFS. On an
        object store or a local disk both writes may succeed, so use a single writer per directory there.
        """
        temp_path = self._entry(f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(f"{self.path}/{name} was written by someone else")

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)


class ScratchFolder(Folder):
    """A randomly named temporary directory owned by one run. The library never deletes any other kind of directory."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, f"{parent_dir}/{uuid4().hex}")

    def discard(self) -> None:
        self._files.delete(self._root, True)

    def __enter__(self) -> "ScratchFolder":
        return self

    def __exit__(self, *exc_info) -> None:
        self.discard()


class RunFolder(ScratchFolder):
    """A temporary directory for a named run, reused across retries.

    Existing contents are deleted only if the directory contains the marker file written by the same run.
    """

    _MARK = "_scratch-of-run"

    def __init__(self, spark: SparkSession, parent_dir: str, run: str):
        Folder.__init__(self, spark, f"{parent_dir}/{run}")
        if self.has(self._MARK) and self.read_text(self._MARK) == run:
            self.discard()
        elif self.names():
            raise FileExistsError(f"{self.path} was not made by the run {run}")
        self.publish_text(self._MARK, run)
