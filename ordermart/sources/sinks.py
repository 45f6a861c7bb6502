"""Writers: day-partitioned warehouse tables, lookup tables and views.

A ``Warehouse`` is one catalog database whose tables live under one root
folder (on a cluster, a shared file system or object store). Tables are
created from declared schemas as ORC tables at explicit locations, so a new
session re-attaches to existing data instead of failing on it.

Every replacement writes its rows once, to a new folder below the table's, and
then points the table's partitions at it, each in one step. Replaced files stay
where they are, so a reader that planned its query before still finishes.
``replaced_folders`` lists what no table uses any more, for the storage's own
clean-up rules; the library deletes none of it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.dates import validate_day
from ordermart.operators.projections import conform
from ordermart.session import warehouse_dir
from ordermart.sources import folders

FORMAT = "orc"
# Each of them is a branch of one plan.
DAYS_PACKED_AT_ONCE = 100
# Marks a folder whose rows are complete and belong to the table.
COMMITTED = "_COMMITTED"
UNDONE = "undone: "  # begins the note of a release that takes back another one
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_IDENT_OK = set("abcdefghijklmnopqrstuvwxyz0123456789_")


def _check_ident(name: str) -> str:
    if not name or set(name.lower()) - _IDENT_OK:
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _ddl(schema: StructType, exclude: Iterable[str] = ()) -> str:
    skip = set(exclude)
    return ", ".join(
        f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name not in skip
    )


def _partition_spec(folder: str) -> str:
    """The SQL partition clause of a folder name such as ``day_id=20180429``."""
    column, value = folder.split("=", 1)
    value = unquote(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"PARTITION ({column} = " + ("NULL)" if value == NULL_PARTITION else f"'{value}')")


@dataclass(frozen=True)
class Warehouse:
    """A catalog database of ORC tables stored under ``root``."""

    spark: SparkSession
    database: str
    root: str

    @classmethod
    def for_source(cls, spark: SparkSession, source_folder: str, prefix: str = "ordermart") -> Warehouse:
        """The warehouse fed by one source folder, below the session's warehouse dir.

        The database name carries a short digest of the source path, so two
        source systems never write into each other's tables.
        """
        # An address such as s3a://... means the same from every working folder.
        place = source_folder.rstrip("/") if ":/" in source_folder else os.path.abspath(source_folder)
        digest = hashlib.sha1(place.encode()).hexdigest()[:10]
        database = f"{prefix}_{digest}"
        return cls(spark, database, f"{warehouse_dir(spark)}/{database}.db")

    # ------------------------------------------------------------ naming
    def name(self, table: str) -> str:
        return f"{_check_ident(self.database)}.{_check_ident(table)}"

    def location(self, table: str) -> str:
        return f"{self.root}/{_check_ident(table)}"

    def ensure_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_check_ident(self.database)} LOCATION '{self.root}'"
        )

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(table))

    # ------------------------------------------------------------ tables
    def ensure_table(
        self,
        table: str,
        schema: StructType,
        partitioned: bool = True,
        comment: str | None = None,
        partition_column: str = "day_id",
    ) -> None:
        """Create the table if absent; re-attach partitions already on storage."""
        self.ensure_database()
        if self.exists(table):
            return
        parts = f" PARTITIONED BY ({partition_column})" if partitioned else ""
        note = f" COMMENT '{comment.replace(chr(39), '')}'" if comment else ""
        columns = _ddl(schema, exclude=(partition_column,) if partitioned else ())
        if partitioned:
            columns += f", `{partition_column}` {schema[partition_column].dataType.simpleString()}"
        place = self.location(table)
        if not partitioned:
            place = next(iter(reversed(self._committed_writes(table))), place)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({columns}) USING {FORMAT}"
            f"{parts} LOCATION '{place}'{note}"
        )
        if partitioned:
            self._recover_partitions(table)

    def _recover_partitions(self, table: str) -> None:
        """Register the partitions already stored, each at its latest complete write."""
        try:
            self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
        except Exception as exc:
            text = str(exc)
            if "FileNotFound" not in text and "PATH_NOT_FOUND" not in text and "does not exist" not in text:
                raise
        self._point_partitions(table, self.places(table))

    # ------------------------------------------------------------ releases
    def places(self, table: str) -> dict[str, str]:
        """The folder of each partition, as the latest release and the writes since then have it."""
        release = self.latest_release()
        current = dict(release["after"].get(table, {})) if release else {}
        for write in self._committed_writes(table):
            entries = {name: changed for name, _, changed in folders.children(self.spark, write)}
            if release is None or entries[COMMITTED] > release["at"]:
                current |= {name: f"{write}/{name}" for name in entries if "=" in name}
        return current

    def _releases(self) -> list[tuple[str, int]]:
        """Paths of the release files and when they appeared, oldest first."""
        found = folders.children(self.spark, f"{self.root}/releases")
        return sorted((f"{self.root}/releases/{name}", at) for name, _, at in found if name.endswith(".json"))

    def _release(self, path: str, at: int) -> dict:
        return json.loads(folders.read_text(self.spark, path)) | {"at": at}

    def latest_release(self) -> dict | None:
        """The last switch of several tables at once, with all places before and after it."""
        found = self._releases()
        return self._release(*found[-1]) if found else None

    def snapshot(self, tables: Iterable[str]) -> Snapshot:
        """The tables as they are together at this moment; later changes don't show in it."""
        tables = list(tables)
        while True:
            before = self._releases()
            base = {table: self.places(table) for table in tables}
            if before == self._releases():  # else a release came in between
                return Snapshot(self.spark, self.database, self.root, base)

    def release(self, changes: dict[str, dict[str, str]], note: str) -> None:
        """Switch partitions of several tables to new folders, for all ``snapshot`` readers in one step.

        The step is the appearance of one file. The catalog follows partition by partition;
        ``finish_release`` completes that after a stop. Do not write these tables by other
        means at the same moment.
        """
        while True:
            number = len(self._releases())
            before = {table: self.places(table) for table in changes}
            after = {table: before[table] | places for table, places in changes.items()}
            others = (self.latest_release() or {"after": {}})["after"]
            kept = {table: self.places(table) for table in others if table not in changes}
            text = json.dumps({"note": note, "before": kept | before, "after": kept | after})
            if folders.publish_text(self.spark, f"{self.root}/releases/{number:08d}.json", text):
                break
        self.finish_release()

    def finish_release(self) -> None:
        """Make the catalog agree with the latest release."""
        release = self.latest_release()
        for table, after in (release["after"] if release else {}).items():
            before, current = release["before"].get(table, {}), self.places(table)
            changed = {n: p for n, p in after.items() if before.get(n) != p and current[n] == p}
            self._point_partitions(table, changed)

    def undo_release(self, note: str | None = None) -> None:
        """Take all tables back to what they held before the release with this note, by default the latest.

        Nothing is written again: the tables return to their earlier folders. Raises
        ``ValueError``, with nothing changed, if one of those is gone. After a stop, call it
        again with the same note.
        """
        found = [self._release(*r) for r in self._releases()]
        undone = {r["note"].removeprefix(UNDONE) for r in found if r["note"].startswith(UNDONE)}
        if note is not None and note in undone:
            self.finish_release()
            return
        able = [r for r in found if not r["note"].startswith(UNDONE) and r["note"] not in undone and note in (None, r["note"])]
        if not able:
            raise ValueError("there is no such release to undo")
        target = able[-1]
        earlier = {}
        for table, after in target["after"].items():
            places = dict(target["before"].get(table, {}))
            if places == after:
                continue
            if missing := [p for p in places.values() if not folders.exists(self.spark, p)]:
                raise ValueError(f"earlier rows are no longer kept: {missing[0]}")
            added = (set(after) | set(self.places(table))) - set(places)
            if added:
                empty = self._new_write(table)
                for name in added:
                    folders.make_folder(self.spark, f"{empty}/{name}")
                    places[name] = f"{empty}/{name}"
            earlier[table] = places
        self.release(earlier, UNDONE + target["note"])

    # ------------------------------------------------------------ writes
    def _new_write(self, table: str, note: str = "") -> str:
        """A folder for one write; names sort by time."""
        now = dt.datetime.now(dt.timezone.utc)
        return f"{self.location(table)}/write={now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}{note}"

    def _committed_writes(self, table: str) -> list[str]:
        found = folders.matching(self.spark, f"{self.location(table)}/write=*/{COMMITTED}")
        return [path.removesuffix(f"/{COMMITTED}") for path in found]

    def replaced_folders(self, table: str, retention: dt.timedelta) -> list[str]:
        """Folders that left a partitioned table longer ago than ``retention``.

        A folder leaves when a later write holds the same partition. Writes that
        never finished are listed too, so keep the retention longer than the
        longest write. Nothing is deleted here.
        """
        limit = (dt.datetime.now(dt.timezone.utc) - retention).timestamp() * 1000
        root, used = self.location(table), set(self.places(table).values())
        events = [(at, self._release(path, at)["after"].get(table, {})) for path, at in self._releases()]
        never_used = set()
        for write, _, changed in folders.children(self.spark, root):
            if write.startswith("write="):
                entries = {name: at for name, _, at in folders.children(self.spark, f"{root}/{write}")}
                parts = {name: f"{root}/{write}/{name}" for name in entries if "=" in name}
                if COMMITTED in entries:
                    events.append((entries[COMMITTED], parts))
                elif changed < limit:
                    never_used |= set(parts.values())
        left: dict[str, float] = {}
        current: dict[str, str] = {}
        for at, parts in sorted(events, key=lambda e: e[0]):
            never_used -= set(parts.values())
            left |= {current[n]: at for n, p in parts.items() if n in current and current[n] != p}
            current |= parts
        return sorted({p for p, at in left.items() if at < limit and p not in used} | never_used)

    def partition_folders(self, table: str) -> list[str]:
        """Names of the table's partitions, such as ``day_id=20180429``."""
        return [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()]

    def _point_partitions(self, table: str, places: dict[str, str]) -> None:
        """Make each named partition read from its new folder; one step per partition."""
        known = set(self.partition_folders(table)) if places else set()
        fresh = [f"{_partition_spec(n)} LOCATION '{p}'" for n, p in sorted(places.items()) if n not in known]
        if fresh:
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD IF NOT EXISTS {' '.join(fresh)}")
        for name in sorted(known & set(places)):
            self.spark.sql(
                f"ALTER TABLE {self.name(table)} {_partition_spec(name)} SET LOCATION '{places[name]}'"
            )
        self.spark.catalog.refreshTable(self.name(table))

    def _replace_partitions(
        self, df: DataFrame, table: str, column: str, emptied: Iterable[str] = (), note: str = ""
    ) -> None:
        """Replace every partition that ``df`` holds, and clear those of ``emptied`` that it lacks.

        ``df`` runs once and may read the table itself. A write that stops before its
        marker exists leaves the table as it was.
        """
        target = self._new_write(table, note)
        df.write.partitionBy(column).format(FORMAT).save(target)
        written = {name for name, _, _ in folders.children(self.spark, target) if "=" in name}
        for name in set(emptied) - written:
            folders.make_folder(self.spark, f"{target}/{name}")
        self._switch(table, target, {name: f"{target}/{name}" for name in written | set(emptied)})

    def _switch(self, table: str, write: str, places: dict[str, str]) -> None:
        """Make a finished write part of the table."""
        folders.make_marker(self.spark, f"{write}/{COMMITTED}")
        self._point_partitions(table, places)

    def read(
        self, table: str, days: Iterable[str] | None = None, schema: StructType | None = None
    ) -> DataFrame:
        """A stored table, optionally only some days, in ``schema``'s column order.

        The table's cached file listing is refreshed first: a streaming
        micro-batch writes through its own (cloned) session, and a read here
        must see those files.
        """
        self.spark.catalog.refreshTable(self.name(table))
        df = self.spark.table(self.name(table))
        if days is not None:
            df = df.where(F.col("day_id").isin(list(days)))
        if schema is not None:
            df = df.select(*schema.fieldNames())
        return df

    def overwrite_days(
        self,
        df: DataFrame,
        table: str,
        schema: StructType,
        days: Iterable[str] | None = None,
        comment: str | None = None,
        whole_table: bool = False,
        by_day: bool = False,
    ) -> list[str] | None:
        """Replace the given days of a day-partitioned table with ``df``'s rows.

        Only the listed days are touched: rows of other days in ``df`` are not
        written and other stored days survive. A listed day for which ``df``
        has no rows is cleared. With ``days=None`` every day present in ``df``
        is replaced. Rows are rebalanced by day before writing so each day is
        written as a few well-sized files; adaptive execution splits a large day
        across tasks. Returns the listed days (``None`` when none were listed).

        ``whole_table``, for ``days=None`` only, also clears the stored days that
        ``df`` lacks. ``by_day`` says that ``df`` has each day in few partitions already
        and is written as it lies.
        """
        if whole_table and days is not None:
            raise ValueError("whole_table replaces all days and takes no list of them")
        self.ensure_table(table, schema, partitioned=True, comment=comment)
        out = conform(df, schema)
        wanted = None if days is None else sorted({validate_day(d) for d in days})
        if wanted is not None:
            out = out.where(F.col("day_id").isin(wanted))
        if not by_day:
            out = out.hint("rebalance", "day_id")
        if wanted is None:
            emptied = self.partition_folders(table) if whole_table else []
            self._replace_partitions(out, table, "day_id", emptied)
            return None
        self._replace_partitions(out, table, "day_id", [f"day_id={d}" for d in wanted])
        return wanted

    def overwrite_partitions(
        self,
        df: DataFrame,
        table: str,
        schema: StructType,
        partition_column: str,
        values: Iterable[str],
    ) -> None:
        """Replace the listed partitions of a table partitioned by
        ``partition_column`` with ``df``'s rows for them; a listed partition
        without rows is cleared, all others are left untouched."""
        self.ensure_table(table, schema, partitioned=True, partition_column=partition_column)
        wanted = sorted(set(values))
        out = conform(df, schema).where(F.col(partition_column).isin(wanted)).hint("rebalance", partition_column)
        self._replace_partitions(out, table, partition_column, [f"{partition_column}={v}" for v in wanted])

    def overwrite_buckets(
        self, df: DataFrame, table: str, schema: StructType, comment: str | None = None
    ) -> None:
        """Replace the hash buckets present in ``df`` of a bucket-partitioned
        state table; buckets absent from ``df`` are left untouched."""
        self.ensure_table(table, schema, partitioned=True, comment=comment, partition_column="bucket")
        self._replace_partitions(conform(df, schema).hint("rebalance", "bucket"), table, "bucket")

    def pack_days(self, table: str, schema: StructType, target_bytes: int) -> list[str]:
        """Rewrite the days kept in more files than ``target_bytes`` each would need.

        Returns the rewritten days. Days packed before to the same size stay as they
        are. Do not run it while another job writes the same table: its days would go
        back to the rows that this call has read.
        """
        note = f"-packed-{target_bytes}"
        wanted = []
        for place in sorted({path.rsplit("/", 1)[0] for path in self.read(table).inputFiles()}):
            write, day = place.rsplit("/", 2)[1:]
            sizes = [size for name, size, _ in folders.children(self.spark, place) if name[0] not in "._"]
            files = max(1, -(-sum(sizes) // target_bytes))
            if len(sizes) > files and not write.endswith(note):
                wanted.append((unquote(day.removeprefix("day_id=")), files))
        if not wanted:
            return []
        # A day's files are merged where they are read, so no row is exchanged.
        rows = self.read(table, schema=schema)
        # Spark merges branches of one task each into a single task, unless another kind is among them.
        nothing = rows.where("day_id = ''")
        for i in range(0, len(wanted), DAYS_PACKED_AT_ONCE):
            days = [rows.where(F.col("day_id") == day).coalesce(files) for day, files in wanted[i : i + DAYS_PACKED_AT_ONCE]]
            self._replace_partitions(reduce(DataFrame.union, days, nothing), table, "day_id", note=note)
        return [day for day, _ in wanted]

    def replace(self, df: DataFrame, table: str, schema: StructType, comment: str | None = None) -> None:
        """Replace an unpartitioned table's contents (lookups) in one step."""
        self.ensure_table(table, schema, partitioned=False, comment=comment)
        target = self._new_write(table)
        conform(df, schema).write.format(FORMAT).save(target)
        folders.make_marker(self.spark, f"{target}/{COMMITTED}")
        self.spark.sql(f"ALTER TABLE {self.name(table)} SET LOCATION '{target}'")
        self.spark.catalog.refreshTable(self.name(table))

    def day_counts(self, table: str, days: Iterable[str]) -> DataFrame:
        """Rows per listed day of a stored table, 0 for an empty day."""
        wanted = sorted(set(days))
        listed = self.spark.createDataFrame([(d,) for d in wanted], "day_id string")
        counts = self.read(table, wanted).groupBy("day_id").agg(F.count(F.lit(1)).alias("row_count"))
        return listed.join(counts, "day_id", "left").select(
            F.lit(table).alias("table_name"),
            "day_id",
            F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        )

    def publish_view(self, name: str, query: str, temporary: bool = False) -> None:
        """Create or replace a persistent (or temporary) view from SQL text."""
        if temporary:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {_check_ident(name)} AS {query}")
        else:
            self.ensure_database()
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(name)} AS {query}")


@dataclass(frozen=True)
class Snapshot(Warehouse):
    """Stored tables as they were at one moment, and what a run has written since, seen by that run alone.

    Tables must exist in the catalog. ``changes`` has the new folders, ready for ``Warehouse.release``.
    """

    base: dict[str, dict[str, str]]
    changes: dict[str, dict[str, str]] = field(default_factory=dict)

    def places(self, table: str) -> dict[str, str]:
        return self.base[table] | self.changes.get(table, {})

    def partition_folders(self, table: str) -> list[str]:
        return sorted(self.places(table))

    def _switch(self, table: str, write: str, places: dict[str, str]) -> None:
        self.changes.setdefault(table, {}).update(places)

    def read(self, table: str, days: Iterable[str] | None = None, schema: StructType | None = None) -> DataFrame:
        """As ``Warehouse.read``; only the folders of ``days`` are looked at."""
        declared = self.spark.table(self.name(table)).schema
        wanted = None if days is None else {f"day_id={d}" for d in days}
        chosen = [p for n, p in sorted(self.places(table).items()) if wanted is None or n in wanted]
        if chosen:
            reader = self.spark.read.schema(StructType([*declared.fields]).add("write", "string"))
            df = reader.format(FORMAT).option("basePath", self.location(table)).load(chosen)
        else:
            df = self.spark.createDataFrame([], declared)
        return df.select(*(schema or declared).fieldNames())


def save_table(df: DataFrame, table: str, mode: str, format: str = FORMAT) -> None:
    """Save a whole table by ``overwrite``, ``append`` or ``error`` (fail if it exists)."""
    if mode not in ("overwrite", "append", "error", "errorifexists", "ignore"):
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.format(format).mode(mode).saveAsTable(table)
