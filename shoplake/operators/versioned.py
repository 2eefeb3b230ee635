"""Versioned tables on plain Parquet.

Layout under the table root::

    data/<id>/part-*.parquet         the rows one version wrote
    log/<number>~<kind>~<tag>~<id>   one small file per version, written last

Kinds are ``full`` (whole contents), ``append`` (rows added) and ``compact`` (the
same rows, rewritten). Version *n* is the newest ``full`` or ``compact`` version at
or below *n* plus every ``append`` after it up to *n*. A version exists once its
log entry does, so neither readers nor streams ever see a failed write, and no
file is renamed. One listing of the log tells all there is to know about the
versions, however many there are. A second writer of the same version fails.

Writers never touch earlier data: every change, including updates, deletes and
upserts, writes the next version and leaves earlier ones readable until they
expire. Tags name what produced a version (``none``, a change batch, a stream
batch) so that a replayed write can be recognised and skipped.
"""

from __future__ import annotations

import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import create_text, delete_path, list_dir, read_text, write_text


@dataclass(frozen=True)
class Version:
    number: int
    kind: str
    tag: str
    path: str


class VersionNotFound(ValueError):
    pass


class TableRewritten(RuntimeError):
    pass


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log = f"{self.root}/log"
        # Data folders written through this object: the only ones it may delete.
        self._written: set[str] = set()

    # -- listing -------------------------------------------------------------

    def _entries(self) -> list[Version]:
        """All log entries, ascending, from one listing."""
        found = []
        for name in list_dir(self.spark, self.log):
            if name[0].isdigit():
                number, kind, tag, data = name.split("~")
                found.append(Version(int(number), kind, tag, f"{self.root}/data/{data}"))
        return sorted(found, key=lambda v: v.number)

    def history(self) -> list[Version]:
        """Every version ever written, ascending, expired ones included."""
        return [v for v in self._entries() if v.kind != "expired"]

    def versions(self) -> list[Version]:
        """Readable versions, ascending."""
        entries = self._entries()
        expired = {v.number for v in entries if v.kind == "expired"}
        return [v for v in entries if v.number not in expired]

    def latest_version(self) -> int | None:
        vs = self.versions()
        return vs[-1].number if vs else None

    def has_tag(self, tag: str) -> bool:
        """Whether a version carries ``tag``."""
        return any(v.tag == tag for v in self.history())

    # -- reading -------------------------------------------------------------

    def _chain(self, version: int | None) -> list[Version]:
        readable, vs = {v.number for v in self.versions()}, self.history()
        if not readable:
            raise VersionNotFound(f"table {self.root} has no versions")
        if version is None:
            version = max(readable)
        if version not in readable:
            raise VersionNotFound(f"table {self.root} has no version {version}, or no longer")
        upto = [v for v in vs if v.number <= version]
        fulls = [i for i, v in enumerate(upto) if v.kind != "append"]
        # A table that was only ever appended to starts from its first version.
        return upto[fulls[-1] if fulls else 0:]

    def read(self, version: int | None = None) -> DataFrame:
        """Contents as of ``version`` (default: the latest)."""
        chain = self._chain(version)
        return self.spark.read.parquet(*[v.path for v in chain])

    def read_tag(self, tag: str) -> DataFrame:
        """The rows that the version tagged ``tag`` wrote itself."""
        return self.spark.read.parquet(*[v.path for v in self.versions() if v.tag == tag])

    def appends_since_snapshot(self) -> int:
        """Versions appended after the newest full version (0 for a fresh snapshot)."""
        return len(self._chain(None)) - 1

    def base_version(self) -> int:
        """Newest full version: the snapshot a stream over the table starts from."""
        return self._chain(None)[0].number

    def schema(self):
        return self.read().schema

    # -- writing -------------------------------------------------------------

    def _write(self, df: DataFrame, kind: str, tag: str) -> int:
        data = uuid.uuid4().hex
        df.write.parquet(f"{self.root}/data/{data}")
        self._written.add(f"{self.root}/data/{data}")
        history = self.history()
        number = history[-1].number + 1 if history else 0
        create_text(self.spark, f"{self.log}/{number:09d}~{kind}~{tag}~{data}", f"{number} {kind}")
        return number

    def overwrite(self, df: DataFrame, tag: str = "none") -> int:
        """Replace all rows; returns the new version number."""
        return self._write(df, "full", tag)

    def append(self, df: DataFrame, tag: str = "none") -> int:
        """Add rows; returns the new version number."""
        return self._write(df, "append", tag)

    def compact(self, tag: str = "compaction") -> int:
        """Write the current contents as one version of their own.

        Readers of later versions then open one snapshot instead of a long
        chain of appends; earlier versions stay readable. No row changes, so
        streams that follow the table pass over it.
        """
        return self._write(self.read(), "compact", tag)

    def expire(self, keep: int = 3) -> list[int]:
        """Make all versions but the newest ``keep`` unreadable; compactions do not count.

        Returns the numbers that expired now. Data that no readable version needs
        any more is deleted if this object wrote it; other folders are left to
        the storage's own retention rules. The log keeps the history.
        """
        versions = self.versions()
        changes = [v.number for v in versions if v.kind != "compact"]
        first = changes[-keep] if len(changes) > keep else -1
        old = [v.number for v in versions if v.number < first]
        for number in old:
            create_text(self.spark, f"{self.log}/{number:09d}~expired~none~none", f"{number} expired")
        needed = {part.path for v in self.versions() for part in self._chain(v.number)}
        for path in self._written - needed:
            delete_path(self.spark, path)
        self._written &= needed
        return old

    def appended(self, numbers: list[int], since: int) -> DataFrame | None:
        """Rows that the listed versions added after version ``since``, and its own.

        Fails if rows were replaced after it, even by none.
        """
        rewritten = [v.number for v in self.history() if v.kind == "full" and v.number > since]
        if rewritten:
            raise TableRewritten(f"table was rewritten after the stream started, at version {rewritten[0]}")
        paths = [v.path for v in self.history() if v.number in numbers and v.number > since and v.kind == "append"]
        if since in numbers:
            paths += [v.path for v in self._chain(since)]
        return self.spark.read.parquet(*paths) if paths else None

    def append_once(self, df: DataFrame, tag: str) -> int | None:
        """Append unless a complete version already carries ``tag`` (replays)."""
        if self.has_tag(tag):
            return None
        return self.append(df, tag)

    def overwrite_once(self, df: DataFrame, tag: str) -> int | None:
        if self.has_tag(tag):
            return None
        return self.overwrite(df, tag)


def stream_tag(checkpoint: str, batch_id: int) -> str:
    """Tag of one micro-batch: stable across restarts of the same checkpoint."""
    return f"s{hashlib.md5(checkpoint.encode()).hexdigest()[:12]}-{batch_id}"


def overwrite_table(df: DataFrame, path: str) -> int:
    """Create the table at ``path`` or replace all its rows; returns the new version."""
    return VersionedTable(df.sparkSession, path).overwrite(df)


def append_table(df: DataFrame, path: str) -> int:
    """Add rows to the table at ``path``; returns the new version."""
    return VersionedTable(df.sparkSession, path).append(df)


def read_versioned(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table at ``path`` as of ``version`` (default: the latest)."""
    return VersionedTable(spark, path).read(version)


def stream_base(spark: SparkSession, table: VersionedTable, checkpoint: str) -> int:
    """The snapshot a stream started from, fixed at its first start."""
    marker = f"{checkpoint.rstrip('/')}-base-version"
    stored = read_text(spark, marker)
    if stored is None:
        stored = str(table.base_version())
        write_text(spark, marker, stored)
    return int(stored)


def version_stream(spark: SparkSession, table: VersionedTable) -> DataFrame:
    """Stream the numbers of new versions: column ``number``.

    It watches the table's log, one flat folder, not its data. Pass each batch's
    numbers to ``appended`` for their rows.
    """
    entries = spark.readStream.schema("value STRING").text(table.log)
    return entries.select(F.split("value", " ")[0].cast("int").alias("number"))
