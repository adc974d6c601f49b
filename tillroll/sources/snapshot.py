"""Tables published as immutable snapshots.

Parquet folders have no transactional overwrite or ``MERGE``, and a job may be
stopped at any point.  A :class:`SnapshotTable` therefore never changes data
in place: every write goes to a new, uniquely named folder, and the table only
moves to it when a small manifest naming its live folders is published after
the write has fully succeeded.  Readers always see the last complete version;
a stopped job leaves an unreferenced folder and the previous version in force.

Folders are addressed through the Hadoop file system of the session, so the
same code runs on local disk, HDFS or an object store.  Appends and
overwrites reference folders only, so closed history that never changes is
never rewritten.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MANIFESTS = "_manifests"


class StaleVersion(RuntimeError):
    """Another writer has published since this one read the table."""


class SnapshotTable:
    """A table whose versions are published atomically through manifests."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self._written: list[str] = []
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    # -- manifests -----------------------------------------------------------------
    def _manifest_dir(self):
        return self._Path(f"{self.root}/{_MANIFESTS}")

    def version(self) -> int | None:
        """Number of the last published version, or None if never published."""
        d = self._manifest_dir()
        if not self._fs.exists(d):
            return None
        versions = []
        for status in self._fs.listStatus(d):
            name = status.getPath().getName()
            if name.startswith("v") and name.endswith(".json"):
                versions.append(int(name[1:-5]))
        return max(versions) if versions else None

    def manifest(self, version: int | None = None) -> dict | None:
        v = self.version() if version is None else version
        if v is None:
            return None
        stream = self._fs.open(self._Path(f"{self.root}/{_MANIFESTS}/v{v:08d}.json"))
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
        finally:
            stream.close()
        return json.loads("\n".join(lines))

    def exists(self) -> bool:
        return self.version() is not None

    def paths(self, version: int | None = None) -> list[str]:
        m = self.manifest(version)
        return [] if m is None else list(m["paths"])

    def meta(self, version: int | None = None) -> dict:
        m = self.manifest(version)
        return {} if m is None else dict(m.get("meta", {}))

    def _create_if_absent(self, tmp, final) -> bool:
        """Give a complete file its final name unless that is taken.

        A hard link does so atomically on local disk, a rename on HDFS.
        Object stores check and rename in two steps, so a table there should
        have one writer at a time.
        """
        if self._fs.getUri().getScheme() != "file":
            return not self._fs.exists(final) and bool(self._fs.rename(tmp, final))
        jvm = self.spark.sparkContext._jvm
        local = lambda path: jvm.java.io.File(path.toUri().getPath()).toPath()
        try:
            jvm.java.nio.file.Files.createLink(local(final), local(tmp))
        except Py4JJavaError as error:
            if "FileAlreadyExists" in str(error.java_exception):
                return False
            raise
        return True

    def publish(self, paths: list[str], meta: dict | None = None,
                base_path: str | None = None, after: int | None = None) -> int:
        """Make ``paths`` the table's content as the version after ``after``.

        ``after`` is the version that the writer started from, 0 for none; by
        default the last one.  If another writer has published since, this
        raises :class:`StaleVersion` and changes nothing.
        """
        nxt = ((self.version() or 0) if after is None else after) + 1
        body = json.dumps({"version": nxt, "paths": list(paths), "base_path": base_path,
                           "meta": meta or {}}, sort_keys=True)
        self._fs.mkdirs(self._manifest_dir())
        tmp = self._Path(f"{self.root}/{_MANIFESTS}/.tmp-{uuid.uuid4().hex}")
        out = self._fs.create(tmp, False)
        try:
            out.write(bytearray(body.encode("utf-8")))
        finally:
            out.close()
        final = self._Path(f"{self.root}/{_MANIFESTS}/v{nxt:08d}.json")
        created = self._create_if_absent(tmp, final)
        if self._fs.exists(tmp):
            self._fs.delete(tmp, False)
        if not created:
            raise StaleVersion(f"version {nxt} of {self.root} was published by another writer")
        return nxt

    # -- data ----------------------------------------------------------------------
    def new_folder(self, tag: str) -> str:
        """A folder for one write attempt; never reused, never published partially."""
        self._written.append(f"{self.root}/data/{tag}-{uuid.uuid4().hex[:12]}")
        return self._written[-1]

    def data_files(self, folder: str | None = None) -> list[str]:
        """Parquet files stored for the table or below one of its folders, those of stopped writes included."""
        path = self._Path(folder or f"{self.root}/data")
        if not self._fs.exists(path):
            return []
        found, files = [], self._fs.listFiles(path, True)
        while files.hasNext():
            found.append(files.next().getPath().toUri().getPath())
        return [x for x in found if x.endswith(".parquet")]

    def unneeded_files(self) -> list[str]:
        """Stored data files that the published version does not read."""
        needed = {file for path in self.paths() for file in self.data_files(path)}
        return [x for x in self.data_files() if x not in needed]

    def reclaim(self, also_needed: Iterable[str] = ()) -> int:
        """Delete what this object wrote and the published version does not need; returns the data files deleted.

        That is data which later versions replaced or a stopped write left.
        Call it between writes.  Earlier versions can no longer be read
        afterwards.  Folders of other writers and earlier sessions stay;
        :meth:`unneeded_files` lists them.  ``also_needed`` names folders that
        other tables still read.
        """
        m = self.manifest() or {"paths": [], "meta": {}}
        needed = set(m["paths"]).union(also_needed, *(x for x in m["meta"].values() if isinstance(x, list)))
        return sum(self._delete_unless(needed, x) for x in self._written if self.folder_exists(x))

    def _delete_unless(self, needed: set[str], folder: str) -> int:
        """Delete a folder but for needed ones in it; returns the data files deleted."""
        if folder in needed:
            return 0
        if any(x.startswith(f"{folder}/") for x in needed):
            return sum(self._delete_unless(needed, f"{folder}/{x}") for x in self.subfolders(folder))
        deleted = len(self.data_files(folder))
        self._fs.delete(self._Path(folder), True)
        return deleted

    def subfolders(self, folder: str) -> list[str]:
        """Names of the folders directly in one of the table's folders."""
        return sorted(x.getPath().getName() for x in self._fs.listStatus(self._Path(folder)) if x.isDirectory())

    def folder_exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def read(self, version: int | None = None) -> DataFrame:
        m = self.manifest(version)
        if m is None or not m["paths"]:
            if self.schema is None:
                raise FileNotFoundError(f"{self.root} has no published version")
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        if m.get("base_path"):
            reader = reader.option("basePath", m["base_path"])
        df = reader.parquet(*m["paths"])
        if self.schema is not None:
            df = df.select(*[f.name for f in self.schema.fields])
        return df

    def write_folder(self, df: DataFrame, tag: str, partition_by: list[str] | None = None) -> str:
        folder = self.new_folder(tag)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(folder)
        return folder

    def overwrite(self, df: DataFrame, tag: str = "full", meta: dict | None = None) -> int:
        """Replace the table's content with ``df``, unless it changes meanwhile."""
        before = self.version() or 0
        folder = self.write_folder(df, tag)
        return self.publish([folder], meta, after=before)

    def append(self, df: DataFrame, tag: str = "append", meta: dict | None = None) -> tuple[int, str]:
        """Add ``df`` as a new folder next to the published ones, also those of overlapping writers."""
        folder = self.write_folder(df, tag)
        return self.add_folders([folder], meta), folder

    def add_folders(self, folders: list[str], meta: dict | None = None) -> int:
        """Publish written folders next to the published ones; those already published stay as they are."""
        while True:
            before = self.version() or 0
            paths, known = (self.paths(before), self.meta(before)) if before else ([], {})
            new = [x for x in folders if x not in paths]
            if before and not new and not meta:
                return before
            try:
                return self.publish(paths + new, {**known, **(meta or {})}, after=before)
            except StaleVersion:
                continue

    def adopt(self, paths: list[str], meta: dict | None = None) -> int:
        """Publish existing Parquet files or folders (for example a landed raw
        table) as the table's content without copying them."""
        return self.publish(list(paths), meta)
