"""Directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache, cached_property
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


@cache
def _get_java_class(jvm: JVMView, name: str) -> JavaClass:
    return getattr(jvm, name)


class Folder:
    """A file system path that can be inspected and moved, but not deleted."""

    def __init__(self, spark: SparkSession, path: str, parent: Folder | None = None):
        self.spark = spark
        self.path = str(path)
        self._parent = parent
        if parent is None:
            self.path = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        parent = None if "/" in name else self
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", parent)

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> Folder:
        """The parent directory."""
        return self._parent or Folder(
            self.spark, self._qualified().getParent().toString()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as Spark reports it for files under this directory."""
        return self._qualified().toString()

    @property
    def address(self) -> tuple[str, str]:
        """The file system URI and absolute path, for non-Spark clients."""
        return self._files.getUri().toString(), self._qualified().toUri().getPath()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._location)

    def names(self, prefix: str = "") -> list[str]:
        """Return sorted entry names starting with ``prefix``, or ``[]`` if the path is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to fetch them in one Py4J call, not several per entry.
        paths = self._java("fs.FileUtil").stat2Paths(
            self._files.listStatus(self._location)
        )
        paths = _get_java_class(self.spark._jvm, "scala.Predef").genericWrapArray(paths)
        names = (
            path.rpartition("/")[2]
            for path in paths.mkString("/./").split("/./")
            if path
        )
        return sorted(name for name in names if name.startswith(prefix))

    def made(self) -> Folder:
        """Create the directory if it does not exist and return ``self``."""
        self._files.mkdirs(self._location)
        return self

    def move_to(self, target: Folder) -> None:
        """Move the directory with a single rename. The target must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        target.parent.made()
        if not self._files.rename(self._location, target._location):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def drafted(self) -> Iterator[Folder]:
        """Yield a staging directory and rename it to this path when the block succeeds.

        This path must not exist yet. Readers and later runs never see a partial write.
        """
        if self.exists():
            raise FileExistsError(self.path)
        staging_dir = ManagedFolder(self.parent, ".draft")
        try:
            content_dir = staging_dir / "content"
            yield content_dir
            content_dir.move_to(self)
        finally:
            staging_dir.discard()

    @cached_property
    def _location(self) -> JavaObject:
        return self._java("fs.Path")(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        if self._parent is not None:
            return self._parent._files
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, name: str) -> JavaClass:
        return _get_java_class(self.spark._jvm, f"org.apache.hadoop.{name}")

    def _qualified(self) -> JavaObject:
        return self._files.makeQualified(self._location)


class ManagedFolder(Folder):
    """A uniquely named directory created by this run. Only managed folders are ever deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}", parent)
        self.made()

    def rename(self, name: str) -> None:
        """Rename the directory in a single operation. ``name`` must not already exist."""
        target = self.parent / name
        self.move_to(target)
        self._location, self.path = target._location, target.path

    def discard(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._location, True)

    def discard_on_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._files.deleteOnExit(self._location)
