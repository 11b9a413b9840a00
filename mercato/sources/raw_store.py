"""The eight raw tables, stored so that every change shows whole or not at all.

Rows lie in parts: Parquet folders that are written once and never altered.  A
log names the parts that count, with the files and loads that each holds.  A
load, a retraction, a replacement or a compaction first writes new parts, and
then adds one entry to the log, for all tables together.  Until then readers
see the state before; a change that fails or is stopped leaves nothing to
undo and can be repeated.

Lines are parsed once.  Those that do not fit their table lie beside the
accepted ones, as they came, with the file they came in.  A part holds the
loads of one month, so that taking back a load rewrites a month at most.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.functions.parsing import fits
from mercato.plans.store import COMPRESSION, if_found, read_if_written
from mercato.schemas import ALL_TABLES, LOADED_AT, TableSpec
from mercato.sources.ingest import read_drops
from mercato.sources.raw import typed_columns

MONTH, LOAD = "%Y%m", "%Y%m%d%H%M%S%f"
_SPARK_FORMAT = {MONTH: "yyyyMM", LOAD: "yyyyMMddHHmmssSSSSSS"}
_PERIOD, _FITS, _FILE, _LINE = "period", "fits", "_file", "_line"
#: Size that compaction aims at for a data file.
FILE_BYTES = 128 << 20


class Entry(NamedTuple):
    """What a part holds of one file and one load; rows that came without a file have none."""

    table_name: str
    part: str
    file: str | None
    bytes: int | None
    modified: int | None
    loaded_at: _dt.datetime | None
    accepted_rows: int
    rejected_rows: int
    total_rows: int


_LOG_DDL = (
    "version long, gone boolean, table_name string, part string, file string, bytes long, modified long, "
    "loaded_at timestamp_ntz, accepted_rows long, rejected_rows long, total_rows long"
)


@dataclass
class Change:
    """Parts written and parts to be left out, not yet in the log.

    ``rows`` has the typed rows, by table, that go or come by it.
    """

    added: list[Entry] = field(default_factory=list)
    gone: set[tuple[str, str]] = field(default_factory=set)
    rows: dict[str, DataFrame] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.added or self.gone)


class RawStore:
    """Raw tables under ``root``.  One writer at a time; any number of readers."""

    def __init__(self, spark: SparkSession, root: str, tables: Iterable[TableSpec] = ALL_TABLES):
        self.spark, self.root = spark, root.rstrip("/")
        self.specs = {spec.name: spec for spec in tables}
        self._log: list | None = None
        self._made: set[str] = set()

    # the log
    def entries(self, change: Change | None = None) -> list[Entry]:
        """What counts now, or would after ``change``; one for each file and load."""
        if self._log is None:
            log = read_if_written(self.spark, f"{self.root}/_log", T.StructType.fromDDL(_LOG_DDL))
            self._log = [] if log is None else log.collect()
        gone = {(r.table_name, r.part) for r in self._log if r.gone} | (change.gone if change else set())
        held = [Entry(*r[2:]) for r in self._log if not r.gone] + (change.added if change else [])
        return [e for e in held if (e.table_name, e.part) not in gone]

    def refresh(self) -> None:
        """Read the log anew, to see what another writer has changed."""
        self._log = None

    def commit(self, change: Change) -> None:
        """Let all readers see ``change``; superseded parts that this object has written are removed."""
        if not change:
            return
        self.entries()
        version = max((r.version for r in self._log), default=0) + 1
        rows = [(version, True, name, part, *[None] * 7) for name, part in sorted(change.gone)] + [(version, False, *e) for e in change.added]
        # A single file, which the file system shows whole or not at all.
        entry = self.spark.createDataFrame(rows, _LOG_DDL).coalesce(1)
        entry.write.mode("append").parquet(f"{self.root}/_log")
        self._log += entry.collect()
        for part in sorted(part for _, part in change.gone if part in self._made):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(part)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)

    def load_log(self) -> DataFrame:
        """Per table and load: lines accepted and rejected, and the table's rows right after it."""
        rows: dict = defaultdict(lambda: [0, 0, 0])
        for e in self.entries():
            if e.accepted_rows or e.rejected_rows:
                row = rows[e.table_name, e.loaded_at]
                row[:] = row[0] + e.accepted_rows, row[1] + e.rejected_rows, max(row[2], e.total_rows)
        schema = "table_name string, loaded_at timestamp_ntz, accepted_rows long, rejected_rows long, total_rows long"
        return self.spark.createDataFrame([(*key, *row) for key, row in rows.items()], schema)

    def row_counts(self) -> dict[str, int]:
        """The rows of each table, from the log alone."""
        counts = dict.fromkeys(self.specs, 0)
        for e in self.entries():
            counts[e.table_name] += e.accepted_rows
        return counts

    # reading
    def _paths(self, name: str, fits: bool, change: Change | None = None) -> list[str]:
        filled = {e.part for e in self.entries(change) if e.table_name == name and (e.accepted_rows if fits else e.rejected_rows)}
        return [f"{part}/{_FITS}={str(fits).lower()}" for part in sorted(filled)]

    def _read(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def read(self, name: str, change: Change | None = None) -> DataFrame:
        """The accepted rows of a table, typed, with their load stamp; as after ``change`` if one is given."""
        return self._read(self._paths(name, True, change), self.specs[name].typed_schema())

    def read_all(self, change: Change | None = None) -> dict[str, DataFrame]:
        return {name: self.read(name, change) for name in self.specs}

    def rejected(self, name: str) -> DataFrame:
        """The lines of a table that did not fit, as they came, with load stamp and file."""
        return self._read(self._paths(name, False), self._stored(name)).select(f"{_LINE}.*", LOADED_AT, _FILE)

    def files(self, name: str) -> DataFrame:
        """(file, bytes, period) of the data files of a table, those with lines that did not fit included."""
        paths, meta = self._paths(name, True) + self._paths(name, False), F.col("_metadata")
        if not paths:
            return self.spark.createDataFrame([], "file string, bytes long, period string")
        listed = self.spark.read.format("binaryFile").load(paths).select(meta.file_path.alias("file"), meta.file_size.alias("bytes"))
        return listed.withColumn(_PERIOD, F.regexp_extract("file", rf"/{_PERIOD}=(\w+)/", 1))

    def _stored(self, name: str) -> T.StructType:
        spec = self.specs[name]
        more = [T.StructField(_FILE, T.StringType()), T.StructField(_LINE, spec.text_schema())]
        return T.StructType([*spec.typed_schema().fields, *more])

    # writing parts
    def _write(self, name: str, rows: DataFrame, by: str, known: Mapping[str | None, tuple] | None = None) -> list[Entry]:
        """Write rows that have the stored columns and ``fits`` as new parts, and count what each holds."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        period = F.coalesce(F.date_format(LOADED_AT, _SPARK_FORMAT[by]), F.lit("none"))
        rows.withColumn(_PERIOD, period).write.partitionBy(_PERIOD, _FITS).parquet(folder, compression=COMPRESSION)
        counted = self.spark.read.schema(f"{_FILE} string, {LOADED_AT} timestamp_ntz, {_FITS} boolean").parquet(folder)
        counted = counted.groupBy(_FILE, LOADED_AT).agg(F.count_if(_FITS).alias("accepted"), F.count_if(~F.col(_FITS)).alias("rejected"))
        found = []
        for file, stamp, accepted, rejected in counted.collect():  # one row for each file and load
            part = f"{folder}/{_PERIOD}={stamp.strftime(by) if stamp else 'none'}"
            found.append(Entry(name, part, file, *(known or {}).get(file, (None, None)), stamp, accepted, rejected, 0))
            self._made.add(part)
        return found

    def _parsed(self, name: str, lines: DataFrame) -> DataFrame:
        spec = self.specs[name]
        columns, _ = typed_columns(lines, spec)
        text = F.struct(*(F.col(c).cast("string").alias(c) for c in spec.columns)).alias(_LINE)
        file = F.col(_FILE) if _FILE in lines.columns else F.lit(None).cast("string").alias(_FILE)
        # In a step of its own, so that Spark parses each field once and not again to see whether it fits.
        parsed = lines.select(*columns, LOADED_AT, file, text)
        typed = (c for c in spec.columns if spec.kind(c) is not None)
        whole = reduce(lambda a, b: a & b, (fits(f"{_LINE}.{c}", F.col(c)) for c in typed), F.lit(True))
        return parsed.select(*spec.columns, LOADED_AT, _FILE, F.when(~whole, F.col(_LINE)).alias(_LINE), whole.alias(_FITS))

    def _totalled(self, name: str, added: list[Entry], before: int) -> list[Entry]:
        """``added`` in load order, each with the table's rows after it."""
        out = []
        for e in sorted(added, key=lambda e: (e.loaded_at is not None, e.loaded_at, e.file or "")):
            before += e.accepted_rows
            out.append(e._replace(total_rows=before))
        return out

    def _without(self, name: str, drop: Callable[[Entry], bool], condition: Column) -> Change:
        """The change that takes the rows meeting ``condition``, which are those of the entries to ``drop``, out of a table."""
        held = [e for e in self.entries() if e.table_name == name]
        parts = {e.part for e in held if drop(e)}
        if not parts:
            return Change()
        stored = self.spark.read.schema(T.StructType([*self._stored(name).fields, T.StructField(_FITS, T.BooleanType())]))
        rows = reduce(DataFrame.unionByName, (stored.option("basePath", part).parquet(part) for part in sorted(parts)))
        condition = F.coalesce(condition, F.lit(False))
        kept = [e for e in held if e.part in parts and not drop(e)]
        added = []
        if kept:
            old = {(e.file, e.loaded_at): e for e in kept}
            added = [old[e.file, e.loaded_at]._replace(part=e.part) for e in self._write(name, rows.where(~condition), MONTH)]
        gone = rows.where(condition & F.col(_FITS)).select(*self.specs[name].typed_schema().names)
        return Change(added, {(name, part) for part in parts}, {name: gone})

    def _together(self, make: Callable[[str], Change], names: Iterable[str]) -> Change:
        """The changes of several tables as one; their Spark jobs run side by side."""
        names, whole = list(names), Change()
        with ThreadPoolExecutor(max_workers=max(len(names), 1)) as pool:
            for change in pool.map(make, names):
                whole.added += change.added
                whole.gone |= change.gone
                whole.rows |= change.rows
        return whole

    # changes
    def add(self, tables: Mapping[str, DataFrame], by: str = MONTH) -> None:
        """Append rows that already carry their load stamp; with ``by=LOAD`` each load gets files of its own."""
        before = self.row_counts()
        write = lambda name: Change(self._totalled(name, self._write(name, self._parsed(name, tables[name]), by), before[name]))
        self.commit(self._together(write, tables))

    def _drops(self, name: str, landing: str, folders: str) -> dict[str, tuple]:
        """The landed files of a table, by name: path, size, time of change."""
        base, meta = f"{landing.rstrip('/')}/{name}", F.col("_metadata")
        files = if_found(lambda: self.spark.read.format("binaryFile").load(f"{base}/{folders}" if folders else base))
        if files is None:
            return {}
        return {r[0]: tuple(r[1:]) for r in files.select(meta.file_path, "path", meta.file_size, F.unix_micros(meta.file_modification_time)).collect()}

    def prepare_load(self, landing: str, folders: str = "", until: _dt.date | None = None, stamp=None, replace: bool = False) -> Change:
        """Parse the files under ``<landing>/<table>/loaded_at=<stamp>/`` that are new or were delivered anew.

        ``folders`` is a pattern that picks some load folders, and ``until``
        the last day to load.  Files that lie in no such folder need a ``stamp``.
        A file that the log names is left out.  If it has changed since, or if
        all logged files of its folder have made way for others, the new rows
        replace the old ones.  With ``replace`` the new files replace all that
        was loaded into their tables on their days, also rows that came without a file.
        """
        folder = lambda file: file.rpartition("/")[0]
        day = lambda path: path.rpartition(f"{LOADED_AT}=")[2][:10]

        def prepare(name: str) -> Change:
            present = self._drops(name, landing, folders)
            if until is not None:
                present = {f: p for f, p in present.items() if day(p[0]) <= until.isoformat()}
            held = {e.file: e for e in self.entries() if e.table_name == name and e.file}
            new = {f: p for f, p in present.items() if f not in held or (held[f].bytes, held[f].modified) != p[1:]}
            if not new:
                return Change()
            kept = {folder(f) for f in held if f in present and f not in new}
            renewed = {folder(f) for f in new} - kept
            old = {f for f in held if f in new or folder(f) in renewed}
            base = None if stamp is not None else f"{landing.rstrip('/')}/{name}"
            lines = read_drops(self.spark, self.specs[name], [p[0] for p in new.values()], stamp, base)
            added = self._write(name, self._parsed(name, lines), MONTH, {f: p[1:] for f, p in new.items()})
            if replace:
                days = {day(p[0]) for p in new.values()}
                on_days = lambda e: e.loaded_at is not None and e.loaded_at.date().isoformat() in days
                change = self._without(name, on_days, F.to_date(LOADED_AT).cast("string").isin(*days))
            else:
                change = self._without(name, lambda e: e.file in old, F.col(_FILE).isin(*old)) if old else Change()
            count = lambda entries: sum(e.accepted_rows for e in entries if e.table_name == name)
            change.added += self._totalled(name, added, count(self.entries(change)))
            parts = sorted({f"{e.part}/{_FITS}=true" for e in added if e.accepted_rows})
            rows = self._read(parts, self.specs[name].typed_schema())
            change.rows[name] = change.rows[name].unionByName(rows) if name in change.rows else rows
            return change

        return self._together(prepare, self.specs)

    def load(self, landing: str, **choice) -> Change:
        """Load what ``prepare_load`` finds, all of it or nothing."""
        change = self.prepare_load(landing, **choice)
        self.commit(change)
        return change

    def prepare_retraction(self, day: _dt.date) -> Change:
        """Leave out all that was loaded on ``day``; its files count as never loaded."""
        on_day = lambda e: e.loaded_at is not None and e.loaded_at.date() == day
        return self._together(lambda name: self._without(name, on_day, F.to_date(LOADED_AT) == F.lit(day)), self.specs)

    def compact(self, file_bytes: int = FILE_BYTES) -> Change:
        """Merge the files of each month into as few as hold about ``file_bytes``, and switch to them at once."""

        def merge(name: str) -> Change:
            held = [e for e in self.entries() if e.table_name == name]
            groups = self.files(name).groupBy(F.substring(_PERIOD, 1, 6), F.contains("file", F.lit(f"/{_FITS}=true/")))
            sizes = groups.agg(F.count("*"), F.ceil(F.sum("bytes") / file_bytes)).collect()  # two rows for each month at most
            crowded = {month for month, _, files, wanted in sizes if files > wanted}
            months = {month: wanted for month, fits, _, wanted in sizes if month in crowded and fits} | {m: 1 for m in crowded - {s[0] for s in sizes if s[1]}}
            month_of = lambda e: e.loaded_at.strftime(MONTH) if e.loaded_at else "none"
            parts = sorted({e.part for e in held if month_of(e) in months})
            if not parts:
                return Change()
            schema = T.StructType(self._stored(name).fields)
            rows = [self._read([f"{p}/{_FITS}={str(fits).lower()}" for p in parts if any(e.part == p and (e.accepted_rows if fits else e.rejected_rows) for e in held)],
                               schema).withColumn(_FITS, F.lit(fits)) for fits in (True, False)]
            wanted = F.create_map(*(F.lit(x) for pair in months.items() for x in pair))
            month = F.coalesce(F.date_format(LOADED_AT, _SPARK_FORMAT[MONTH]), F.lit("none"))
            place = F.when(F.col(_FITS), F.pmod(F.xxhash64(*schema.names[:-1]), F.element_at(wanted, month))).otherwise(-1)
            merged = rows[0].unionByName(rows[1]).repartition(2 * sum(months.values()), month, place)
            old = {(e.file, e.loaded_at): e for e in held}
            added = [old[e.file, e.loaded_at]._replace(part=e.part) for e in self._write(name, merged, MONTH)]
            return Change(added, {(name, part) for part in parts})

        change = self._together(merge, self.specs)
        self.commit(change)
        return change
