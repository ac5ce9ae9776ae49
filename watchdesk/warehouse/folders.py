"""File system operations and cleanup policy for a warehouse's data folders."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


class Folders:
    """Allocates new data folders and cleans up those that no table references any more.

    Only folders created through this instance, that is in this run, are ever deleted. Those from earlier
    runs may still have readers; they are listed in ``detached`` for the operator to remove.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._hadoop_settings = spark._jsc.hadoopConfiguration()
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._made: set[str] = set()
        self.detached: list[str] = []

    def qualified(self, folder: str) -> str:
        """Return the fully qualified path, so that the catalog and file writers resolve the same location."""
        path = self._path(folder)
        return path.getFileSystem(self._hadoop_settings).makeQualified(path).toString()

    def fresh(self, parent: str) -> str:
        """Allocate a unique folder path under ``parent``."""
        folder = f"{parent}/write-{uuid.uuid4().hex}"
        self._made.add(folder)
        return folder

    def claim(self, folder: str) -> None:
        """Register a folder that this run is about to create, unless it already exists."""
        if not self.exists(folder):
            self._made.add(folder)

    def exists(self, location: str) -> bool:
        """Return whether the file or folder exists."""
        path = self._path(location)
        return path.getFileSystem(self._hadoop_settings).exists(path)

    def make(self, folder: str) -> None:
        """Create a folder if it does not exist."""
        path = self._path(folder)
        path.getFileSystem(self._hadoop_settings).mkdirs(path)

    def children(self, folder: str) -> list[str]:
        """List the names of the entries directly under a folder."""
        path = self._path(folder)
        return [
            child.getPath().getName()
            for child in path.getFileSystem(self._hadoop_settings).listStatus(path)
        ]

    def move_files(self, source_dir: str, target_dir: str, prefix: str) -> None:
        """Move newly written Parquet files to ``target_dir`` and prefix their names. The folders may be the same."""
        fs = self._path(source_dir).getFileSystem(self._hadoop_settings)
        for name in self.children(source_dir):
            source_path = f"{source_dir}/{name}"
            target_path = f"{target_dir}/{prefix}{name}"
            if name.endswith(".parquet") and not fs.rename(
                self._path(source_path), self._path(target_path)
            ):
                raise OSError(f"cannot move {source_path} to {target_path}")

    def behind(self, df: DataFrame) -> set[str]:
        """Return the parent folders of a DataFrame's input files, in the same format as ``qualified``."""
        uris = {urlsplit(file.rpartition("/")[0]) for file in df.inputFiles()}
        return {
            f"{uri.scheme}:{'//' if uri.netloc else ''}{uri.netloc}{unquote(uri.path)}"
            for uri in uris
        }

    def release(self, folders: Iterable[str]) -> None:
        """Delete the given folders if this run created them, and record the others in ``detached``."""
        for folder in sorted(folders):
            if folder in self._made or folder.rpartition("/")[0] in self._made:
                path = self._path(folder)
                path.getFileSystem(self._hadoop_settings).delete(path, True)
            elif folder not in self.detached:
                log.info("nothing uses %s any more", folder)
                self.detached.append(folder)
