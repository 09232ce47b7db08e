"""Day-partitioned Parquet tables with staged, restartable writes.

A table is a folder of Parquet files partitioned by one date column
(``col=yyyy-MM-dd`` sub-folders, ``__HIVE_DEFAULT_PARTITION__`` for NULL). Creating
it stores its definition beside them: names, types, required fields, descriptions
and the partition column. ``Table.load`` reads it back, so an empty table has its
schema too. Every write is held to the schema: it fails, and changes nothing, on a
NULL in a required field.

Writes are staged under ``<table>/_staging/`` (invisible to readers,
which skip ``_``-prefixed paths) and published only once the staged write has
completed. Before its first move, a publish records all that it will do in one
file under ``_publishing/``:

* an append moves the staged files into their partition folders;
* a replacement swaps each staged partition folder into the table in place of
  the old one, and takes out the partitions that the staged rows leave empty.

Every job that writes first calls ``recover``, which finishes a publish that an
earlier run had begun, whatever run that was. Until then ``read`` shows none of
a half-moved append. A staged write whose publish had not begun is never
published; the job computes it anew. A table has one writer at a time.

Superseded day folders are never deleted: they move to ``_replaced/<attempt>/``
in the table folder, where readers do not look, and stay there for rollback
until the table's owner purges them.
"""

from __future__ import annotations

import datetime as dt
import json
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from alertlake.schemas import conform
from alertlake.sources.fs import FileSystem

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
STAGING = "_staging"
REPLACED = "_replaced"
COMMITS = "_commits"
PUBLISHING = "_publishing"
DEFINITION = "_definition.json"
_WRITE_ID = re.compile(r"part-\d+-([0-9a-f-]{36})")  # one write gives all its files one id


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


class Table:
    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 partition_by: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.fs = FileSystem(spark, self.path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Table:
        """The table at a path, by the definition stored with it."""
        stored = json.loads(FileSystem(spark, path).read_text(f"{path.rstrip('/')}/{DEFINITION}"))
        return cls(spark, path, T.StructType.fromJson(stored["schema"]), stored["partition_by"])

    # ---- reading -------------------------------------------------------------
    def exists(self) -> bool:
        return self.fs.exists(self.path)

    def has_data_files(self) -> bool:
        if not self.exists():
            return False
        if any(not n.startswith(("_", ".")) for n in self.fs.list_files(self.path)):
            return True
        return bool(self.partition_dirs())

    def read(self) -> DataFrame:
        """The table with its declared schema and column order; zero rows when
        missing or empty."""
        if not self.has_data_files():
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return self._whole_batches(df).select(*self.schema.fieldNames())

    def _whole_batches(self, df: DataFrame) -> DataFrame:
        """Leave out the rows of appends that are not fully moved in yet."""
        for plan in self._begun():
            if plan["write_id"]:
                df = df.where(~F.col("_metadata.file_name").contains(plan["write_id"]))
        return df

    def read_window(self, start: dt.date, end: dt.date) -> DataFrame:
        """The rows dated in [start, end], reading only those day partitions."""
        return self.read_days(d for d in self.partitions() if start <= d <= end)

    def read_days(self, days: Iterable[dt.date]) -> DataFrame:
        """The rows of these days: the folder names are listed once and only the matching
        folders are scanned, so planning does not list every file of a long table."""
        wanted = {f"{self.partition_by}={day.isoformat()}" for day in days}
        paths = [f"{self.path}/{name}" for name in self.partition_dirs() if name in wanted]
        if not paths:
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*paths)
        return self._whole_batches(df).select(*self.schema.fieldNames())

    def partition_dirs(self) -> dict[str, str]:
        """Partition folder name -> partition value text (NULL partition included)."""
        prefix = f"{self.partition_by}="
        out = {}
        for name in self.fs.list_dirs(self.path):
            if name.startswith(prefix):
                out[name] = name[len(prefix):]
        return out

    def partitions(self) -> list[dt.date]:
        """The non-NULL day partitions present, read from the folder listing."""
        days = []
        for value in self.partition_dirs().values():
            if value != NULL_PARTITION:
                days.append(dt.date.fromisoformat(value))
        return sorted(days)

    def is_empty(self) -> bool:
        return self.read().isEmpty()

    # ---- writing -------------------------------------------------------------
    def _writer(self, df: DataFrame):
        if self.partition_by:
            # Rebalance by day: few files per day, hot days split by adaptive execution.
            return df.hint("rebalance", self.partition_by).write.partitionBy(self.partition_by)
        return df.write

    def create(self) -> None:
        """Create the table with its definition if missing; an existing table is left as it is."""
        stored = f"{self.path}/{DEFINITION}"
        if not self.fs.exists(stored) and not self.has_data_files():
            self.fs.write_text(f"{stored}.new", json.dumps({"schema": self.schema.jsonValue(), "partition_by": self.partition_by}))
            self.fs.rename(f"{stored}.new", stored)

    def write_if_empty(self, df: DataFrame, run_key: str | None = None) -> None:
        """First load: refuse a target that already holds rows."""
        self.recover()
        if self.has_data_files() and not self.is_empty():
            raise ValueError(f"table {self.path} already holds rows")
        self.append(df, run_key)

    def stage(self, df: DataFrame, run_key: str) -> str:
        """Write ``df``, held to the table's schema, to a new staging attempt of ``run_key``."""
        attempt = f"{self.path}/{STAGING}/{run_key}-{uuid.uuid4().hex}"
        self._writer(conform(df, self.schema)).mode("errorifexists").parquet(attempt)
        return attempt

    def _begun(self) -> list[dict]:
        """What each publish that has begun and not ended is to do."""
        root = f"{self.path}/{PUBLISHING}"
        return [json.loads(self.fs.read_text(f"{root}/{name}"))
                for name in sorted(self.fs.list_files(root)) if name.endswith(".json")]

    def recover(self) -> None:
        """Finish every publish that a stopped run had begun. What is left of that run's
        staging folder stays, with the record of its publish, for the table's owner."""
        for plan in self._begun():
            self._carry_out(plan)
            self.fs.rename(self._record(plan), f"{self.path}/{plan['attempt']}/_published.json")

    def _record(self, plan: dict) -> str:
        return f"{self.path}/{PUBLISHING}/{plan['attempt'].rsplit('/', 1)[1]}.json"

    def _publish(self, attempt: str, swap: bool, emptied: Iterable[str] = (), commit: str | None = None) -> None:
        """Record what this publish will do, do it, and drop the staging attempt."""
        write_id = None
        if not swap:
            inside = [attempt, *(f"{attempt}/{name}" for name in self.fs.list_dirs(attempt)[:1])]
            found = [m for folder in inside for name in self.fs.list_files(folder) if (m := _WRITE_ID.match(name))]
            write_id = found[0].group(1) if found else None
        plan = {"attempt": attempt[len(self.path) + 1:], "swap": swap, "emptied": sorted(emptied),
                "write_id": write_id, "commit": commit}
        record = self._record(plan)
        self.fs.write_text(f"{record}.new", json.dumps(plan))
        self.fs.rename(f"{record}.new", record)
        self._carry_out(plan)
        self.fs.delete(record)
        self.fs.delete(attempt)

    def _carry_out(self, plan: dict) -> None:
        """Make the moves of a publish that are not made yet."""
        attempt = f"{self.path}/{plan['attempt']}"
        if plan["swap"]:
            for name in sorted(self.fs.list_dirs(attempt)):
                if name.startswith(f"{self.partition_by}="):
                    if self.fs.exists(f"{self.path}/{name}"):
                        self._retire(attempt, name)
                    self.fs.rename(f"{attempt}/{name}", f"{self.path}/{name}")
            for name in plan["emptied"]:
                if self.fs.exists(f"{self.path}/{name}"):
                    self._retire(attempt, name)
        else:
            self._move_staged_files(attempt)
        if plan["commit"]:
            self.fs.touch(f"{self.path}/{COMMITS}/{plan['commit']}")

    def _move_staged_files(self, attempt: str) -> None:
        """Move a staged batch's files into the table. A partition the table does
        not have yet moves as one folder; otherwise file by file. Files already
        moved by an interrupted attempt are simply no longer in staging."""
        self.create()
        existing = set(self.partition_dirs()) if self.partition_by else set()
        for name, is_dir in self.fs.children(attempt):
            if name.startswith(("_", ".")):
                continue
            if not is_dir:
                self.fs.rename(f"{attempt}/{name}", f"{self.path}/{name}")
            elif name not in existing:
                self.fs.rename(f"{attempt}/{name}", f"{self.path}/{name}")
            else:
                for file in self.fs.list_files(f"{attempt}/{name}"):
                    if not file.startswith(("_", ".")):
                        self.fs.rename(f"{attempt}/{name}/{file}", f"{self.path}/{name}/{file}")

    def committed(self, run_key: str) -> bool:
        return self.fs.exists(f"{self.path}/{COMMITS}/{run_key}")

    def commit_note(self, run_key: str) -> dict[str, str] | None:
        """The facts that ``append_staged`` recorded for ``run_key``, if it published."""
        prefix = f"{run_key}~"
        for name in self.fs.list_files(f"{self.path}/{COMMITS}"):
            if name.startswith(prefix):
                return dict(part.split("=", 1) for part in name[len(prefix):].split("~"))
        return None

    def append(self, df: DataFrame, run_key: str | None = None, exactly_once: bool = False) -> bool:
        """Append ``df`` as one batch, publishing it only after it is fully written.

        With ``exactly_once``, the ``run_key`` is recorded with the publish, and a
        replay of that key appends nothing. Returns whether this call appended."""
        self.recover()
        key = run_key or f"append-{uuid.uuid4().hex}"
        if exactly_once and self.committed(key):
            return False
        self._publish(self.stage(df, key), swap=False, commit=key if exactly_once else None)
        return True

    def append_staged(self, attempt: str, run_key: str, facts: dict[str, str]) -> None:
        """Append a staged batch and record with it that ``run_key`` published, with a
        few short facts, as an empty marker file whose name carries them."""
        text = "~".join(f"{k}={v}" for k, v in facts.items())
        self._publish(attempt, swap=False, commit=f"{run_key}~{text}")

    def read_staged(self, attempt: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(attempt).select(*self.schema.fieldNames())

    def _retire(self, attempt: str, name: str) -> None:
        """Move a partition folder aside into ``_replaced/<attempt id>/`` in the
        table folder. Readers skip ``_``-prefixed folders, so the day leaves the
        table; its files stay there for rollback until the owner purges them."""
        root = f"{self.path}/{REPLACED}/{attempt.rsplit('/', 1)[1]}"
        self.fs.mkdirs(root)
        self.fs.rename(f"{self.path}/{name}", f"{root}/{name.replace('=', '-')}")

    def replace_partitions(self, df: DataFrame, values: Iterable[str], run_key: str) -> None:
        """Replace the partitions of these values with ``df``, which holds all their rows to
        be. Call ``recover`` before reading what ``df`` is made from."""
        attempt = self.stage(df, run_key)
        staged = set(self.fs.list_dirs(attempt))
        self.create()
        old = {f"{self.partition_by}={value}" for value in values} & set(self.partition_dirs())
        self._publish(attempt, swap=True, emptied=old - staged)

    def replace_window(self, df: DataFrame, start: dt.date, end: dt.date, run_key: str) -> None:
        """Replace the partitions of [start, end] with ``df`` (rows dated in the window)."""
        self.replace_partitions(df, [v for v in self.partition_dirs().values()
                                     if v != NULL_PARTITION and start <= dt.date.fromisoformat(v) <= end], run_key)

    def compact(self, min_files: int = 2, run_key: str | None = None) -> list[str]:
        """Rewrite partitions holding ``min_files`` or more data files into few
        files each, leaving every row and its partition unchanged."""
        self.recover()
        col = self.partition_by
        frag = []
        for name, value in self.partition_dirs().items():
            files = [f for f in self.fs.list_files(f"{self.path}/{name}") if not f.startswith(("_", "."))]
            if len(files) >= min_files:
                frag.append(value)
        if not frag:
            return []
        days = [dt.date.fromisoformat(v) for v in frag if v != NULL_PARTITION]
        cond = F.col(col).isin(*days) if days else F.lit(False)
        if NULL_PARTITION in frag:
            cond = cond | F.col(col).isNull()
        self.replace_partitions(self.read().where(cond), frag, run_key or "compact")
        return sorted(frag)


class LayeredTable(Table):
    """A table whose changes are kept apart from the rows it starts from, which are only read.

    ``changing`` picks the days of ``base`` that a job may replace; only they are copied, into day folders of this table's
    own. Appended rows join them there. Reading gives all these folders together with the untouched rest of ``base``, so a
    trial run or a branch of a large table costs no more than the days it changes. Without ``changing``,
    nothing is copied, and rows can only be appended.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: str, base: DataFrame,
                 changing: Column | None = None):
        super().__init__(spark, path, schema, partition_by)
        changes = F.coalesce(changing, F.lit(False)) if changing is not None else F.lit(False)
        self.rest = base.select(*schema.fieldNames()).where(~changes)
        if changing is not None:
            self._writer(base.select(*schema.fieldNames()).where(changes)).parquet(self.path)

    def read(self) -> DataFrame:
        return super().read().unionByName(self.rest)


def opened(spark: SparkSession, table: str | Table, schema: T.StructType, partition_by: str) -> Table:
    """The table at a path, or the given one."""
    return table if isinstance(table, Table) else Table(spark, table, schema, partition_by)


def append_rows(spark: SparkSession, path: str, schema: T.StructType, rows: Iterable[tuple],
                run_key: str | None = None) -> None:
    """Append a few driver-side rows (such as one run-log entry) to a table. With a
    ``run_key`` the append happens once: a rerun with the same key adds nothing."""
    df = spark.createDataFrame(list(rows), schema).coalesce(1)
    Table(spark, path, schema).append(df, run_key, exactly_once=run_key is not None)
