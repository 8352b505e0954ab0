"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class FileSystemClient:
    """Client for directory operations and small text files on the file system containing ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Concatenate in the JVM: a streaming directory can hold thousands of entries, each costing several Py4J calls.
        statuses = self._system.listStatus(self._path(directory))
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.splitlines())

    def first_data_file(self, location: str) -> str | None:
        """Return the name of the first file found at or under ``location``, skipping hidden and marker files."""
        listing = self._system.listStatusIterator(self._path(location))
        while listing.hasNext():
            status = listing.next()
            name = status.getPath().getName()
            if name.startswith(("_", ".")):
                continue
            data_file = (
                self.first_data_file(status.getPath().toString())
                if status.isDirectory()
                else name
            )
            if data_file:
                return data_file
        return None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Only use this on a directory the caller has just written."""
        self._system.delete(self._path(directory), True)

    def make_temporary(self, directory: str) -> None:
        """Create a directory that is deleted when the Spark application exits. Fails if it already exists."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
