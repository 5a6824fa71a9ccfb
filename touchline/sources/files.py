"""Path utilities for any file system Spark supports, using the Hadoop FileSystem API."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64


class Location:
    """A file or directory path, with operations that DataFrame readers and writers do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._created = False

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._fs.exists(self._path)

    def require(self, description: str) -> "Location":
        """Return this location, or raise ``FileNotFoundError`` with ``description`` if it is missing."""
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self}")
        return self

    def is_folder(self) -> bool:
        """Return whether the path is a directory."""
        return self._fs.isDirectory(self._path)

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._fs.makeQualified(self._path).depth()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def count(self, pattern: str) -> int:
        """Count the paths under this directory that match a glob pattern."""
        return len(self._glob(pattern))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        return sorted(status.getPath().toString() for status in self._glob(pattern))

    def listing(self) -> DataFrame:
        """Recursively list each file's ``uri``, including zero-byte files, which scans skip.

        The URIs come directly from the file index that Spark builds to scan the path.
        """
        jvm = self._spark._jvm
        scan_df = self._spark.read.text(str(self), recursiveFileLookup=True)
        uris = self._spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                scan_df._jdf.inputFiles()
            ),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        return DataFrame(uris.toDF(), self._spark).toDF("uri")

    def fingerprint(self) -> str:
        """Return a metadata-only fingerprint that changes when files are added, removed or modified."""
        files = self._spark.read.load(str(self), "binaryFile", recursiveFileLookup=True)
        digest = bit_xor(xxhash64("path", "length", "modificationTime"))
        return "{} files, digest {}".format(*files.agg(F.count("*"), digest).first())

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small UTF-8 file by renaming a temp file, so readers never see a partial write."""
        temp_file = Location(self._spark, f"{self}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"another writer has already made {self}")

    def create_until_exit(self) -> None:
        """Create a new directory that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(f"scratch folder is already there: {self}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
        self._created = True

    def discard(self) -> None:
        """Delete the directory now. This instance must have created it with ``create_until_exit``."""
        if not self._created:
            raise PermissionError(f"not a scratch folder of this run: {self}")
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
        self._created = False

    def _glob(self, pattern: str):
        glob_path = self._spark._jvm.org.apache.hadoop.fs.Path(self._path, pattern)
        return self._fs.globStatus(glob_path) or []
