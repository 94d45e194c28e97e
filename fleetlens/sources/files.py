"""Small-file I/O on the file system that Spark writes data to."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._gateway = spark.sparkContext._gateway
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether an entry with the given name exists."""
        return self._fs.exists(self._path_class(self._path, name))

    def read(self, name: str) -> str:
        """Read a file as text."""
        with closing(self._fs.open(self._path_class(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, name: str, text: str) -> None:
        """Write text to a file, overwriting any existing content."""
        with closing(
            self._fs.create(self._path_class(self._path, name), True)
        ) as stream:
            stream.write(text.encode())

    def move(self, name: str, new_name: str) -> None:
        """Rename a file without copying its content, overwriting the target if it exists."""
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        source, target = (
            self._fs.makeQualified(self._path_class(self._path, entry))
            for entry in (name, new_name)
        )
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        self._fs.mkdirs(target.getParent())
        hadoop.FileContext.getFileContext(target.toUri(), self._fs.getConf()).rename(
            source, target, options
        )

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Create a hidden staging subdirectory, yield its name and delete it on exit."""
        name = f"_draft-{uuid4().hex}"
        self._fs.mkdirs(self._path_class(self._path, name))
        try:
            yield name
        finally:
            self._fs.delete(self._path_class(self._path, name), True)

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically. Raises ``FileExistsError`` if it already exists."""
        staging_path = self._path_class(self._path, f"_draft-{uuid4().hex}")
        with closing(self._fs.create(staging_path, False)) as stream:
            stream.write(text.encode())
        try:
            published = not self.has(name) and self._fs.rename(
                staging_path, self._path_class(self._path, name)
            )
        except Py4JJavaError:
            # If the target exists, some file systems raise an exception while others return false.
            if not self.has(name):
                raise
            published = False
        if not published:
            error_class = FileExistsError if self.has(name) else OSError
            raise error_class(f"cannot create {name} in {self.path}")
