"""Stored tables: immutable files and a list of versions.

Every write goes to a new folder below the table's, and a small file for each version says
which folders make it up. A version becomes current when its file appears under the next free
number. Only one writer can take a number, so of two that change the same version one learns
of it and can start again from what the other stored. What a stopped job wrote is never seen.

A table can be kept in cells, such as months or ranges of ids. A change then writes only the
cells it touches, and the new version takes all others from where they lie. Each version also
records the ids of the batches merged so far, which makes merges idempotent.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^(\d+)\.json$")
_CELL = "_cell="


class CommitConflict(RuntimeError):
    """Another writer has changed the table since the version that a change was made from."""


class VersionedTable:
    """The table below ``root``. With ``keep`` set, files that this object wrote are removed
    once none of the newest ``keep`` versions needs them; files of other runs always stay."""

    def __init__(self, spark: SparkSession, root: str, keep: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keep = keep
        self.written: set[str] = set()

    # ---- files
    def _path(self, name: str = ""):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}".rstrip("/"))

    def _fs(self):
        return self._path().getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _names(self, folder: str) -> list[str]:
        fs, path = self._fs(), self._path(folder)
        return [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []

    def _create(self, name: str, text: str) -> bool:
        """Create a file with all its content in one step; False if there is one already."""
        context, temporary = self.spark.sparkContext, f"versions/_{uuid.uuid4().hex}"
        out = self._fs().create(self._path(temporary))
        out.write(bytearray(text, "utf-8"))
        out.close()
        hadoop = context._jvm.org.apache.hadoop.fs
        files = hadoop.FileContext.getFileContext(self._path().toUri(), context._jsc.hadoopConfiguration())
        try:
            files.rename(self._path(temporary), self._path(name), context._gateway.new_array(hadoop.Options.Rename, 0))
        except Py4JJavaError as error:
            if "FileAlreadyExists" not in error.java_exception.getClass().getName():
                raise
            self._fs().delete(self._path(temporary), False)
            return False
        return True

    # ---- reading
    def versions(self) -> list[int]:
        return sorted(int(m[1]) for m in map(_VERSION.match, self._names("versions")) if m)

    def current(self) -> int:
        """Number of the latest version; 0 when there is none."""
        return max(self.versions(), default=0)

    def exists(self) -> bool:
        return self.current() > 0

    def content(self, version: int) -> dict:
        """What makes up a version: schema and folders of its parts, and the merged batches."""
        if not version:
            raise FileNotFoundError(f"no stored version under {self.root}")
        file = self._fs().open(self._path(f"versions/{version}.json"))
        try:
            return json.loads(self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def rows(self, content: dict, part: str = "data", cells: Collection[str] | None = None) -> DataFrame:
        """The rows of written files, or of some of their cells."""
        schema, folders = StructType.fromJson(content["parts"][part]["schema"]), content["parts"][part]["folders"]
        chosen = [f"{self.root}/{folder}" for cell, folder in sorted(folders.items()) if cells is None or cell in cells]
        return self.spark.read.schema(schema).parquet(*chosen) if chosen else self.spark.createDataFrame([], schema)

    def read(self, part: str = "data", cells: Collection[str] | None = None) -> DataFrame:
        """The latest version, or another part that was stored with it."""
        return self.rows(self.content(self.current()), part, cells)

    def batches(self) -> set[str]:
        """Ids of the batches merged into the latest version."""
        version = self.current()
        return set(self.content(version)["batches"]) if version else set()

    # ---- writing
    def write(self, df: DataFrame, sort_within: list[str] | None = None, extras: dict[str, DataFrame] | None = None,
              cell: Column | None = None) -> dict:
        """Write ``df`` (and ``extras``, each as a part under its own name) without making it
        current. ``cell`` gives the cell of each row, for all parts."""
        folder, content = uuid.uuid4().hex[:16], {"parts": {}, "batches": []}
        self.written.add(folder)
        for part, rows in {"data": df, **(extras or {})}.items():
            order = [c for c in sort_within or [] if c in rows.columns]
            path, schema = f"{folder}/{part}", rows.schema.jsonValue()
            if cell is None:
                (rows.sortWithinPartitions(*order) if order else rows).write.parquet(f"{self.root}/{path}")
                folders = {"": path}
            else:
                # Ranges of rows, so that a large cell is written by several tasks.
                order = ["_cell", *(order or rows.columns)]
                (rows.withColumn("_cell", cell.cast("string")).repartitionByRange(*order).sortWithinPartitions(*order)
                 .write.partitionBy("_cell").parquet(f"{self.root}/{path}"))
                folders = {n.removeprefix(_CELL): f"{path}/{n}" for n in self._names(path) if n.startswith(_CELL)}
            content["parts"][part] = {"schema": schema, "folders": folders}
        return content

    def publish(self, content: dict, batches: Collection[str] = (), touched: Collection[str] | None = None,
                base: int | None = None) -> int:
        """Make written files the current version and return its number.

        With ``touched``, only these cells are replaced, and the others stay as they are. ``base``
        is the version that the files were made from; if it is no longer current, nothing changes
        and ``CommitConflict`` is raised. Without it the newest version is replaced, whichever it is.
        """
        while True:
            before = self.current()
            if base is not None and before != base:
                raise CommitConflict(f"{self.root} is at version {before}, not {base}")
            parts = content["parts"]
            if touched is not None and before:
                kept = self.content(before)["parts"]
                parts = {name: part | {"folders": {c: f for c, f in kept[name]["folders"].items() if c not in touched} | part["folders"]}
                         for name, part in parts.items()}
            if self._create(f"versions/{before + 1}.json", json.dumps({"parts": parts, "batches": sorted(batches)})):
                self._tidy()
                return before + 1

    def commit(self, df: DataFrame, batches: Collection[str] = (), sort_within: list[str] | None = None,
               extras: dict[str, DataFrame] | None = None, cell: Column | None = None, touched: Collection[str] | None = None,
               base: int | None = None) -> dict:
        """Write rows and make them current, all parts together; returns what was written."""
        content = self.write(df, sort_within, extras, cell)
        self.publish(content, batches, touched, base)
        return content

    def _tidy(self) -> None:
        if self.keep is None:
            return
        needed = {folder.split("/")[0] for version in self.versions()[-self.keep:]
                  for part in self.content(version)["parts"].values() for folder in part["folders"].values()}
        for folder in self.written - needed:
            self._fs().delete(self._path(folder), True)
        self.written &= needed
