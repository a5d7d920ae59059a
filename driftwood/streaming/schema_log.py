"""The schema log of an incremental ingest: every version of the table schema it has stored.

Version files live in the ingest's state folder (never in the landing folder), one JSON document per
version: the ordered columns with their types and, for each, the raw names it was seen under. A new
version only appends columns; a stored type never changes and a column is never dropped. The log is
tiny metadata, read and written on the driver through the Hadoop filesystem of the session, so any
shared store works.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import SparkSession


@dataclass
class Column:
    name: str
    type: str
    raw_names: list[str] = field(default_factory=list)


@dataclass
class SchemaVersion:
    version: int
    columns: list[Column]
    added: list[str]

    def by_lower(self) -> dict[str, Column]:
        return {c.name.lower(): c for c in self.columns}

    def to_json(self) -> str:
        return json.dumps(
            {
                "version": self.version,
                "columns": [{"name": c.name, "type": c.type, "raw_names": c.raw_names} for c in self.columns],
                "added": self.added,
            }
        )

    @staticmethod
    def from_json(text: str) -> SchemaVersion:
        d = json.loads(text)
        return SchemaVersion(d["version"], [Column(c["name"], c["type"], c.get("raw_names", [])) for c in d["columns"]], d["added"])


class HadoopFiles:
    """Small-file helpers over the session's Hadoop filesystem (state files only)."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._path(path))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def list_names(self, path: str) -> list[str]:
        fs = self._fs(path)
        if not fs.exists(self._path(path)):
            return []
        return sorted(st.getPath().getName() for st in fs.listStatus(self._path(path)))

    def read_text(self, path: str) -> str:
        fs = self._fs(path)
        stream = fs.open(self._path(path))
        try:
            # One call for the whole file: no per-line round trips between Python and the JVM.
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a whole small file: to a temporary name, then rename into place."""
        fs = self._fs(path)
        tmp = self._path(path + ".tmp")
        out = fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        target = self._path(path)
        if fs.exists(target):
            fs.delete(target, False)
        fs.rename(tmp, target)


class SchemaLog:
    """Versioned schema files under ``<state>/_schemas``."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.dir = f"{state_dir.rstrip('/')}/_schemas"
        self.files = HadoopFiles(spark)
        self._latest = ""

    def versions(self) -> list[SchemaVersion]:
        names = [n for n in self.files.list_names(self.dir) if n.endswith(".json")]
        return [SchemaVersion.from_json(self.files.read_text(f"{self.dir}/{n}")) for n in names]

    def latest(self) -> SchemaVersion | None:
        """The newest version. It is read once; from then on only ``append`` brings newer ones."""
        if not self._latest:
            names = [n for n in self.files.list_names(self.dir) if n.endswith(".json")]
            if not names:
                return None
            self._latest = self.files.read_text(f"{self.dir}/{names[-1]}")
        return SchemaVersion.from_json(self._latest)

    def append(self, columns: list[Column], added: list[str]) -> SchemaVersion:
        prev = self.latest()
        version = SchemaVersion(0 if prev is None else prev.version + 1, columns, added)
        self.files.mkdirs(self.dir)
        self.files.write_text(f"{self.dir}/v{version.version:06d}.json", version.to_json())
        self._latest = version.to_json()
        return version
