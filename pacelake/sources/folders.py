"""Minimal file system helpers for any storage accessible to the Spark session."""

import re
import string
import uuid
from bisect import bisect
from contextlib import closing
from urllib.parse import quote

from pyspark.sql import SparkSession

from pacelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Read all files recursively. By default, a stream skips files more than a week older than the newest one.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def to_arrow_uri(uri: str) -> str:
    """Convert a Spark URI for PyArrow by percent-encoding it and using the s3:// scheme. Plain paths are unchanged."""
    return (
        uri
        if uri.startswith("/")
        else quote(re.sub("^s3[an]://", "s3://", uri), safe=string.punctuation)
    )


class Folder:
    """A folder on a Hadoop-compatible file system. Its methods never delete or overwrite data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for tasks that open files through PyArrow."""
        return to_arrow_uri(self._files.makeQualified(self._path).toUri().toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._files.mkdirs(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._files.exists(self._path.suffix(f"/{name}"))

    def last_number(self, suffix: str) -> int:
        """Return the highest number among the consecutive files `1<suffix>`, `2<suffix>`, ..., or 0 if there are none.

        Uses exponential search to avoid listing the folder.
        """

        def is_missing(number: int) -> bool:
            return not self.has(f"{number}{suffix}")

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect(range(upper_bound), False, upper_bound // 2 + 1, key=is_missing) - 1
        )

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._path.suffix(f"/{name}"))) as file:
            return file.readAllBytes().decode()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._path.suffix(f"/_{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path, False)) as file:
            file.write(text.encode())
        if self.has(name) or not self._files.rename(
            temp_path, self._path.suffix(f"/{name}")
        ):
            raise FileExistsError(f"Another job has written {self.path}/{name}")

    def set_modified(self, mtime_ms: int) -> None:
        """Set the modification time of this path. Object stores assign their own on every move."""
        self._files.setTimes(self._path, mtime_ms, -1)

    def move_to(self, target: "Folder") -> None:
        """Move this folder to `target`, whose parent must exist."""
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")
