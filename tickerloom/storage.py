"""Small-file operations on any Hadoop-compatible file system."""

import copy
import re
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = self._hadoop.Path(str(path))
        self._fs = hadoop_path.getFileSystem(self._conf)
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        return self._at(self._hadoop.Path(self._path, name))

    def _at(self, path) -> "Location":
        location = copy.copy(self)
        location._path = path
        return location

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, since Spark's readers treat paths as globs."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(self))

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of this directory's children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def scratch_sibling(self) -> "Location":
        """Return a unique, hidden staging path in the same parent directory."""
        return self._at(self._path.getParent()) / f"_staging-{uuid.uuid4().hex}"

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by renaming a staging file. Fails if it already exists."""
        staging_file = self.scratch_sibling()
        stream = self._fs.create(staging_file._path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        staging_file.rename_to(self)

    def rename_to(self, target: "Location", overwrite: bool = False) -> None:
        """Rename to ``target``, replacing an existing file only if ``overwrite`` is set."""
        if not target.exists():
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"cannot rename {self} to {target}")
        elif overwrite:
            self._rename_over(target)
        else:
            raise FileExistsError(f"{target} already exists")

    def _rename_over(self, target: "Location") -> None:
        # Only Hadoop's FileContext can overwrite a file in a single rename operation.
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._path.toUri(), self._conf
        )
        context.rename(self._path, target._path, options)

    def discard(self) -> None:
        """Delete a staging path or RDD checkpoint from this run. Raises for other kinds of path."""
        if not re.fullmatch(r"_staging-[0-9a-f]{32}|rdd-\d+", self._path.getName()):
            raise ValueError(f"{self} is neither a staging folder nor a checkpoint")
        self._fs.delete(self._path, True)
