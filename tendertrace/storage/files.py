"""File operations that PySpark does not expose, on any Hadoop-compatible file system."""

from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """Files under ``root``, addressed by relative path."""

    def __init__(self, spark: SparkSession, root: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _at(self, name: str):
        return self._hadoop_path(self.path(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def subfolders(self, name: str) -> list[str]:
        entries = self._files.listStatus(self._at(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or directory to its final path, which must not already exist."""
        target_path = self._at(name)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            self._at(staging_name), target_path
        ):
            raise FileExistsError(f"{self.path(name)} was published by another writer.")
