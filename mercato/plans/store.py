"""Stored tables that are replaced only after the new content is fully written.

Plain Parquet has no atomic overwrite, and overwriting a path that the same
job reads destroys it.  A ``TableStore`` therefore writes every version to a
fresh directory and then appends one row to a small commit log next to it.
The current version is the latest logged one: a write that fails or is
stopped part-way leaves an unlogged directory that readers never see, so the
previous version stays current and a watermark read from it never runs
ahead of committed rows.

All paths go through Spark's own readers and writers, so the store works on
any file system the cluster mounts (HDFS, object stores, local).
"""

from __future__ import annotations

import datetime as _dt
import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.joins import merged_if_large

_LOG_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("schema_json", T.StringType(), False),
        T.StructField("committed_at", T.TimestampNTZType(), False),
        T.StructField("note", T.StringType(), True),
        T.StructField("parts_json", T.StringType(), True),
    ]
)

#: Ids are random text, which only an entropy coder makes smaller; Spark's default for Parquet has none.
COMPRESSION = "zstd"

_MONTH = "_month"
_NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When no checkpoint folder is configured and Spark runs in local mode, a
    fresh temporary folder is created and registered; on a cluster an unset
    checkpoint folder is an error, since machine-local folders are not shared.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir():
        return sc.getCheckpointDir().rstrip("/")
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return (sc.getCheckpointDir() or named).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="mercato-")
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def if_found(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` returns, or None if there is no file at its path yet.

    Any other error is raised: a table that cannot be read for the moment must
    not pass for an empty one.
    """
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing was written there yet."""
    return if_found(lambda: (spark.read.schema(schema) if schema is not None else spark.read).parquet(path))


def computed_once(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, for results that are read several times."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


class TableStore:
    """A table stored as immutable versions plus an append-only commit log.

    With ``month_of`` (a timestamp column) every version is laid out by the
    month of that column and its log entry lists one folder per month.  A
    keyed ``merge`` then rewrites only the months that hold a replaced key or
    receive new rows; every other month of the new version is the previous
    version's folder, referenced rather than copied.
    """

    def __init__(self, spark: SparkSession, path: str, month_of: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_commits"
        self.month_of = month_of
        self._latest: dict | None = None

    def _log(self) -> DataFrame | None:
        return read_if_written(self.spark, self.log_path, _LOG_SCHEMA)

    def latest_commit(self, refresh: bool = False) -> dict | None:
        """The latest logged commit as a dict, or None when nothing was committed.

        The answer is remembered by this instance (which is the table's
        writer) until it commits again; ``refresh`` reads the log anew.
        """
        if self._latest is not None and not refresh:
            return self._latest
        log = self._log()
        if log is None:
            return None
        rows = log.orderBy(log.version.desc()).limit(1).collect()
        self._latest = rows[0].asDict() if rows else None
        return self._latest

    def versions(self) -> list[dict]:
        """All commits, oldest first (the log has one small row per commit)."""
        log = self._log()
        if log is None:
            return []
        return [r.asDict() for r in log.orderBy("version").collect()]

    def exists(self) -> bool:
        return self.latest_commit() is not None

    def current(self, months: Iterable[str] | None = None) -> DataFrame | None:
        """The committed content (optionally only some months), or None when never written."""
        commit = self.latest_commit()
        if commit is None:
            return None
        schema = T.StructType.fromJson(json.loads(commit["schema_json"]))
        if commit.get("parts_json") is None:
            return self.spark.read.schema(schema).parquet(commit["location"])
        parts = json.loads(commit["parts_json"])
        wanted = set(months) if months is not None else None
        paths = [loc for month, loc in sorted(parts.items()) if wanted is None or month in wanted]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, df: DataFrame, location: str) -> dict[str, str] | None:
        if self.month_of is None:
            df.write.mode("errorifexists").parquet(location, compression=COMPRESSION)
            return None
        month = F.trunc(F.to_date(F.col(self.month_of)), "month")
        laid_out = df.withColumn(_MONTH, month)
        # Rebalancing lets adaptive execution split a heavy month over several
        # tasks and merge light ones, so no month is written by a single task.
        laid_out.hint("rebalance", _MONTH).write.mode("errorifexists").partitionBy(_MONTH).parquet(location, compression=COMPRESSION)
        # The months written, read back from the folder names (one row per month).
        rows = read_if_written(self.spark, location)
        written = [r[0] for r in rows.select(_MONTH).distinct().collect()] if rows is not None else []
        return {_key(m): f"{location}/{_MONTH}={m if m is not None else _NULL_PART}" for m in written}

    def _log_commit(self, version: int, location: str, schema: T.StructType, note, parts) -> None:
        row = (
            version,
            location,
            schema.json(),
            _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None, microsecond=0),
            note,
            json.dumps(parts) if parts is not None else None,
        )
        entry = self.spark.createDataFrame([row], _LOG_SCHEMA).coalesce(1)
        entry.write.mode("append").parquet(self.log_path)
        self._latest = dict(zip(_LOG_SCHEMA.names, row))

    def commit(self, df: DataFrame, note: str | None = None) -> int:
        """Write ``df`` as a new version, then log it; returns the version number."""
        last = self.latest_commit()
        version = (last["version"] if last else 0) + 1
        location = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        parts = self._write(df, location)
        self._log_commit(version, location, df.schema, note, parts)
        return version

    def merge(self, delta: DataFrame, keys: Sequence[str], note: str | None = None, among: DataFrame | None = None) -> int:
        """Replace rows whose key equals a delta key, keep the others, add all delta rows.

        Keys compare with ``=`` (a NULL part never matches).  With ``among``,
        rows are replaced by its keys instead, so that some can go without a
        successor; there NULL equals NULL.  Month-laid-out stores rewrite only
        the affected months.
        """
        from mercato.operators.incremental import upsert

        last = self.latest_commit()
        current = self.current()
        if current is None:
            return self.commit(delta, note)
        # The delta is read several times below but computed once.
        delta = merged_if_large(computed_once(delta, "delta"))
        among = None if among is None else merged_if_large(among)
        if self.month_of is None or last.get("parts_json") is None:
            return self.commit(upsert(current, delta, keys, among), note)
        month = F.trunc(F.to_date(F.col(self.month_of)), "month")
        hit = current.select(*keys, month.alias(_MONTH))
        if among is None:
            hit = hit.join(delta.select(*keys).where(_all_not_null(keys)), list(keys), "left_semi")
        else:
            hit = hit.join(among, [hit[k].eqNullSafe(among[k]) for k in keys], "left_semi")
        touched = hit.select(_MONTH).unionByName(delta.select(month.alias(_MONTH))).distinct()
        # One row per touched month: bounded by the calendar.
        months = {_key(r[0]) for r in touched.collect()}
        kept = upsert(self.current(months), delta, keys, among)
        version = last["version"] + 1
        location = f"{self.path}/v{version:06d}-{uuid.uuid4().hex[:8]}"
        new_parts = self._write(kept, location)
        parts = {m: loc for m, loc in json.loads(last["parts_json"]).items() if m not in months}
        parts.update(new_parts)
        self._log_commit(version, location, current.schema, note, parts)
        return version


def _key(month) -> str:
    return "null" if month is None else str(month)


def _all_not_null(keys: Sequence[str]):
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond
