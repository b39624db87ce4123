"""Path helpers that work on every file system Spark is configured for."""

import re
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def join(folder: str, *segments: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{},])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def list_committed_subfolders(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each direct subfolder with a ``_SUCCESS`` marker to the marker's modification time."""
    file_system, pattern = _resolve_path(
        spark, join(escape_glob(folder), "*", "_SUCCESS")
    )
    markers = file_system.globStatus(pattern) or []
    return {
        marker.getPath().getParent().getName(): marker.getModificationTime()
        for marker in markers
    }


class TemporaryFolder:
    """A new, uniquely named folder under ``parent``. Only this folder is deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = join(parent, f"cartload-{uuid.uuid4().hex}")
        self._file_system, self._location = _resolve_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def discard(self) -> None:
        """Delete the temporary folder immediately instead of on exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolving relative paths against the working directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def reads_from(df: DataFrame, folder: str) -> bool:
    """Return whether any input file of ``df`` is under ``folder``."""
    prefix = join(qualify_path(df.sparkSession, folder), "")
    parents = {unquote(uri).rpartition("/")[0] for uri in df.inputFiles()}
    return any(
        join(qualify_path(df.sparkSession, path), "").startswith(prefix)
        for path in parents
    )


def _resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
