"""Hadoop file system helpers for directories and small files, such as settings, records and commit markers."""

from collections.abc import Callable
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


class Location:
    """A path on the Hadoop file system identified by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._handle = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        fs = self._handle.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        # Bypass local checksum files, which would make a settings file unreadable after a manual edit.
        has_checksums = is_instance_of(
            spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem"
        )
        self._fs = fs.getRawFileSystem() if has_checksums else fs

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._handle)

    def children(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        entries = self._fs.listStatus(self._handle) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._handle)

    def read_text(self) -> str:
        stream = self._fs.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._handle)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def replace_text(self, text: str) -> None:
        """Atomically create or replace the file so that readers never see a partial write."""
        staging_file = self._draft()
        staging_file.write_text(text)
        if not self._fs.rename(staging_file._handle, self._handle):
            rename_enum = self._java_class("org.apache.hadoop.fs.Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            file_context_class = self._java_class("org.apache.hadoop.fs.FileContext")
            file_context = file_context_class.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(staging_file._handle, self._handle, options)

    def create_once(self, write_contents: Callable[["Location"], None]) -> bool:
        """Atomically create and populate this directory if it doesn't exist. Return whether this call created it.

        `write_contents` populates a hidden staging directory, which is then renamed. Renaming onto an existing
        directory nests the source inside it, so exactly one concurrent writer wins and the rest detect the conflict.
        """
        if self.exists():
            return False
        staging_dir = self._draft()
        write_contents(staging_dir)
        renamed = self._fs.rename(staging_dir._handle, self._handle)
        if not renamed and not self.exists():
            raise OSError(f"could not rename {staging_dir.path} to {self.path}")
        return renamed and not (self / staging_dir._handle.getName()).exists()

    def _draft(self) -> "Location":
        return Location(
            self.spark,
            f"{self._handle.getParent().toString() or '.'}/_draft-{uuid4().hex}",
        )

    def _java_class(self, name: str):
        return getattr(self.spark.sparkContext._jvm, name)


class TemporaryFolder(Location):
    """A uniquely named temporary directory. This is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._handle, True)

    def remove_on_exit(self) -> None:
        self.make_folder()
        self._handle.getFileSystem(self._fs.getConf()).deleteOnExit(self._handle)
