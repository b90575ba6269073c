"""List and read directory contents on any file system that Spark supports."""

from collections.abc import Iterator, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class Folder:
    """A directory that may not exist yet. Names are paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._file_system = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    def matches(self, pattern: str) -> Iterator[str]:
        """Yield the relative paths that match a glob pattern, in descending order."""
        depth = pattern.count("/") + 1
        for file_status in reversed(
            self._file_system.globStatus(self._child(pattern)) or ()
        ):
            yield "/".join(file_status.getPath().toString().split("/")[-depth:])

    def has(self, name: str) -> bool:
        """Return whether `name` exists as a file or directory."""
        return self._file_system.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether `name` is a regular file."""
        return self._file_system.isFile(self._child(name))

    def touch(self, name: str) -> None:
        """Create an empty file if it does not already exist."""
        self._file_system.createNewFile(self._child(name))

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories that the caller created."""
        self._file_system.delete(self._hadoop_path(self.path), True)

    def size(self, name: str) -> int:
        """Return the total size in bytes of the file or directory `name`."""
        return self._file_system.getContentSummary(self._child(name)).getLength()

    def read(self, names: Sequence[str], schema: str) -> DataFrame:
        """Recursively read Parquet under `names`. With no names, return a statically empty plan."""
        if not names:
            fields = StructType.fromDDL(schema)
            null_exprs = (
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in fields
            )
            return self._spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.path}/{name}" for name in names))

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
