"""File-system steps of stored jobs, through Hadoop's FileSystem API.

Works for any Hadoop URI the cluster supports (HDFS, object stores, local).
Removal is restricted: a ``Workspace`` deletes only paths it created itself
during the same run, never a path handed in by a caller or found in data.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from chronodim.config import checkpoint_root


class Files:
    """Thin access to the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def is_directory(self, path: str) -> bool:
        return self._fs(path).getFileStatus(self._path(path)).isDirectory()

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        if not self._fs(source).rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def children(self, path: str) -> list[str]:
        if not self.exists(path):
            return []
        return [s.getPath().toString() for s in self._fs(path).listStatus(self._path(path))]

    def data_files(self, path: str) -> list[str]:
        """Visible files directly in ``path`` (names not starting with ``_`` or ``.``)."""
        out = []
        for status in self._fs(path).listStatus(self._path(path)):
            name = status.getPath().getName()
            if status.isFile() and not name.startswith(("_", ".")):
                out.append(status.getPath().toString())
        return out

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs(path).create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        stream = self._fs(path).open(self._path(path))
        reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        try:
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            reader.close()

    def _delete(self, path: str) -> None:
        self._fs(path).delete(self._path(path), True)


def _plain(path: str) -> str:
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_stamp(spark: SparkSession, path: str) -> str:
    """A mark of the files of the table at ``path``: another one once a file is added, removed or rewritten.

    Spark lists the files and reads none of them.
    """
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files, mark = listing.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{files} files, {mark}"


class InputChanged(ValueError):
    """Results in a folder were made from other inputs than the ones given now."""


class Workspace:
    """A folder this run creates for a stored job, and the only place it may delete.

    By default the folder is new and unique under the session's checkpoint
    folder, which on a cluster is shared storage.  ``root`` names a folder of the
    caller's instead, such as a workspace to resume; files there count as made by the job that owns it.
    """

    def __init__(self, spark: SparkSession, purpose: str, root: str | None = None):
        self.files = Files(spark)
        self.resumed = root is not None
        self._made: list[str] = []
        if root is None:
            root = f"{checkpoint_root(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
            self.files.mkdirs(root)
            self._made.append(root.rstrip("/"))
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def new_staging(self, name: str) -> str:
        staging = self.path(f"_staging-{name}-{uuid.uuid4().hex}")
        self._made.append(staging)
        return staging

    def made(self, path: str) -> None:
        """Note a folder this run created, so its contents may be removed later."""
        self._made.append(path.rstrip("/"))

    def owns(self, path: str) -> bool:
        """True when ``path`` lies in a folder this run created."""
        plain = _plain(path).rstrip("/")
        return any(plain == _plain(m) or plain.startswith(_plain(m) + "/") for m in self._made)

    def remove(self, path: str) -> None:
        """Delete a file or folder this run created; refuses anything else."""
        if not self.owns(path):
            raise PermissionError(f"{path} was not created by this job")
        self.files._delete(path)

    def commit(self, staging: str, final: str) -> str | None:
        """Publish a fully written staging folder under its final name.

        The parent folder is created first: without it some file systems refuse
        the rename and others copy file by file, which a crash can cut short.
        A folder that already has the final name is set aside as a whole; its
        new path is returned.
        """
        parent, _, name = final.rstrip("/").rpartition("/")
        self.files.mkdirs(parent)
        aside = None
        if self.files.exists(final):
            aside = f"{parent}/_replaced-{name}-{time.time_ns()}"
            if self.owns(final):
                self.made(aside)
            self.files.rename(final, aside)
        self.files.rename(staging, final)
        return aside

    def restore(self, final: str) -> None:
        """Bring back the contents that ``commit`` set aside last, if it stopped before the new ones were in place."""
        parent, _, name = final.rstrip("/").rpartition("/")
        if not self.files.exists(final):
            aside = [f for f in self.files.children(parent) if f.rstrip("/").rsplit("/", 1)[-1].startswith(f"_replaced-{name}-")]
            if aside:
                self.files.rename(max(aside, key=lambda f: int(f.rstrip("/").rsplit("-", 1)[-1])), final)

    def complete(self, path: str) -> bool:
        """True for a folder whose writer finished, by the marker Spark writes last."""
        return self.files.exists(f"{path.rstrip('/')}/_SUCCESS")

    def made_from(self, name: str, **inputs) -> None:
        """Remember what the results ``name`` are made from; refuse to go on with them from other inputs.

        Finished steps are kept when a job runs again, which is right only for the same inputs.
        """
        known = self.recorded("_inputs").get(name)
        if known is None:
            self.record(name, inputs, "_inputs")
        elif known != inputs:
            changed = sorted(k for k in {*known, *inputs} if known.get(k) != inputs.get(k))
            raise InputChanged(f"{self.root} holds {name} made from other inputs ({', '.join(changed)}); use a new folder")

    def record(self, name: str, payload: dict, log: str = "_log") -> None:
        """Durably record a finished step as a small JSON marker (written last)."""
        marker = self.path(log, f"{name}.json")
        tmp = self.path(log, f".{name}-{uuid.uuid4().hex}.tmp")
        self.files.mkdirs(self.path(log))
        self.files.write_text(tmp, json.dumps(payload, sort_keys=True, default=str))
        self.files.rename(tmp, marker)

    def recorded(self, log: str = "_log") -> dict[str, dict]:
        out = {}
        for path in self.files.children(self.path(log)):
            name = path.rsplit("/", 1)[-1]
            if name.endswith(".json") and not name.startswith("."):
                out[name[:-5]] = json.loads(self.files.read_text(path))
        return out
