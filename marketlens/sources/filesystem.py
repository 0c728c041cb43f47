"""File listing and small text file I/O on any file system that Spark is configured to access."""

import uuid

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List the ``file_path`` of every file in Spark's file index, including empty files."""
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.Predef.genericWrapArray(
        spark.read.text(str(path))._jdf.inputFiles()
    ).toList()
    java_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("file_path")


def glob_to_regex(spark: SparkSession, segment: str) -> str:
    """Convert one glob path segment to a regex, using the same rules as Spark's readers."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.GlobPattern.compile(segment)
    return f"(?s:{pattern.pattern()})"


class OwnedPath:
    """A file that this run created and can therefore safely delete."""

    def __init__(self, file_system, path):
        self._fs, self._path = file_system, path

    def remove(self) -> None:
        """Delete the file."""
        self._fs.delete(self._path, False)


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path)
        self._jvm = spark.sparkContext._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._fs = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, for clients without Hadoop's defaults."""
        uri = self._fs.makeQualified(self._root).toUri().toASCIIString()
        return uri.replace("s3a://", "s3://", 1)

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._fs.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._fs.exists(self._root):
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._root)
        )
        # Concatenate in the JVM so that a large listing reaches Python in a single Py4J call.
        listing = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        names = (path.rpartition("/")[2] for path in listing.split("\0") if path)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> OwnedPath:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._to_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target_path = self._to_path(self._root, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name}")
        return OwnedPath(self._fs, target_path)


class ScratchFolder(Folder):
    """A directory with a unique random name. This is the only ``Folder`` that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self, subdir: str = "") -> None:
        """Recursively delete the directory, or only ``subdir`` if given."""
        self._fs.delete(
            self._to_path(self._root, subdir) if subdir else self._root, True
        )
