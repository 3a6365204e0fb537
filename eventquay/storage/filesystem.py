"""File utilities for any Hadoop-compatible file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


def java_class(spark: SparkSession, name: str):
    """Return a class from the session's JVM, for Java APIs that PySpark doesn't wrap."""
    return getattr(spark._jvm, name)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they don't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create the folder {path}")


class TemporaryFolder:
    """A new, uniquely named folder, removed after its `with` block or when the application ends."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid4().hex}"
        make_folder(spark, self.path)
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.deleteOnExit(self._location)

    def __enter__(self) -> str:
        return self.path

    def __exit__(self, *_) -> None:
        self._system.delete(self._location, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's sorted entry names, excluding those Spark hides, or [] if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Format the listing as {path,path} in the JVM to avoid one Py4J call per entry.
    file_util = java_class(spark, "org.apache.hadoop.fs.FileUtil")
    array_utils = java_class(spark, "org.apache.commons.lang3.ArrayUtils")
    listing = array_utils.toString(file_util.stat2Paths(fs.listStatus(hadoop_path)))
    entries = listing.split(f"{fs.makeQualified(hadoop_path).toString()}/")[1:]
    return sorted(entry[:-1] for entry in entries if not entry.startswith(("_", ".")))


def move(
    spark: SparkSession, source: str, target: str, modified_ms: int | None = None
) -> None:
    """Rename a file without overwriting, first setting its modification time if one is given."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if modified_ms is not None:
        fs.setTimes(source_path, modified_ms, -1)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def modified_ms(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small file."""
    temp_path = f"{path.rpartition('/')[0]}/.draft-{uuid4().hex}"
    overwrite(spark, temp_path, content)
    move(spark, temp_path, path)


def overwrite(spark: SparkSession, path: str, content: bytes) -> None:
    """Overwrite a small file in place. Not atomic: readers may see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()
