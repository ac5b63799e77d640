"""The stored star tables as a folder of Parquet tables.

Parquet has no keys, constraints or transactions, so the loaders keep the
rules themselves: every write is an insert of rows whose key is not stored
yet (so a rerun writes nothing twice) and parents are written before
children.

Each append is published atomically: the new rows are written once to a
staging folder and then moved into the table as the folder
``<table>/load_id=<id>`` with a single rename, so a reader (or a crashed
job) sees all of an append or none of it. The published folder is also what
the load returns, so its result does not change when the table grows later.

Files that lie in a table's folder without a load folder, written by other tools,
are read too.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from backbeat import schemas
from backbeat.functions.time import utc_month
from backbeat.sources.fs import (
    list_dirs,
    list_names,
    make_dirs,
    path_exists,
    read_text,
    rename_path,
    write_text,
)
from backbeat.sources.tables import scan_table

# Folder column naming the load that published a table's files.
LOAD_COLUMN = "load_id"

# Surrogate id column of tables whose new rows get increasing ids. Every
# published load folder records its largest id in a hidden marker file, so
# the next id is found by listing load folders, not by scanning the table.
ID_COLUMNS = {
    "fact_recently_played": "play_id",
    "dim_genres": "genre_id",
    "recently_played_tracks": "id",
    "listening_summary": "version",
}

# Tables stored in folders per value of a derived column. Tables of plays are
# split by the UTC month of the play, so a load's key lookup reads only the
# months its batch touches (an increment of recent polls: one or two).
# Months rather than days keep folders large enough to avoid small files.
PARTITIONS: dict[str, tuple[str, Callable[[], Column]]] = {
    name: ("play_month", lambda: utc_month(F.col("played_at")))
    for name in ("fact_recently_played", "recently_played_tracks")
} | {"listening_summary": ("summary_month", lambda: F.col("month"))}


class Warehouse:
    """Tables under ``root``: ``root/<table>`` is a Parquet folder.

    One job at a time may write. ``on_write`` is called with the table name after each table write; a
    caller can use it to report progress (or, in tests, to stop a load).
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        on_write: Callable[[str], None] | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.on_write = on_write

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def _data_schema(self, name: str) -> StructType:
        """Declared columns plus the table's partition column, if any."""
        schema = schemas.TABLES[name]
        if name in PARTITIONS:
            schema = StructType([*schema.fields, StructField(PARTITIONS[name][0], DateType())])
        return schema

    def _stored_schema(self, name: str) -> StructType:
        """As stored: the load folder column first in the path, then the partition."""
        fields = [*schemas.TABLES[name].fields, StructField(LOAD_COLUMN, StringType())]
        if name in PARTITIONS:
            fields.append(StructField(PARTITIONS[name][0], DateType()))
        return StructType(fields)

    def _content(self, name: str) -> str:
        """Folder of the table's rows. In the middle of a swap, those before it."""
        old = f"{self.root}/_replacing/{name}"
        return old if not self.exists(name) and path_exists(self.spark, old) else self.path(name)

    def read_stored(self, name: str) -> DataFrame:
        """The table with its partition column, if it has one."""
        folder = self._content(name)
        loads, loose = self._parts(folder)
        reader = self.spark.read.option("basePath", folder)
        stored = None
        if loads:
            stored = reader.schema(self._stored_schema(name)).parquet(f"{folder}/{LOAD_COLUMN}=*")
        if loose:
            rows = reader.schema(schemas.TABLES[name]).parquet(*loose).select(*schemas.TABLES[name].fieldNames())
            rows = rows.withColumn(LOAD_COLUMN, F.lit(None).cast("string"))
            if name in PARTITIONS:
                column, value = PARTITIONS[name]
                rows = rows.withColumn(column, value())
            stored = rows if stored is None else stored.unionByName(rows)
        return self.spark.createDataFrame([], self._stored_schema(name)) if stored is None else stored

    def _parts(self, folder: str) -> tuple[list[str], list[str]]:
        """Paths of the load folders in a table's folder, and of whatever else it holds."""
        loads, loose = [], []
        for entry in list_names(self.spark, folder):
            (loads if entry.startswith(f"{LOAD_COLUMN}=") else loose).append(f"{folder}/{entry}")
        return loads, loose

    def loads(self, name: str) -> list[str | None]:
        """Ids of the loads that the table holds, with None for files of other tools."""
        loads, loose = self._parts(self._content(name))
        return [path.rsplit("=", 1)[1] for path in loads] + [None] * bool(loose)

    def read(self, name: str) -> DataFrame:
        """The stored table, or an empty frame of its schema if never written."""
        return self.read_stored(name).select(*schemas.TABLES[name].fieldNames())

    def read_for(self, name: str, rows: DataFrame) -> DataFrame:
        """The stored rows in the partitions that ``rows`` would be written to.

        The distinct partition values of ``rows`` (for the fact table, the
        months of a batch: a handful) are broadcast into a semi join, which
        Spark turns into dynamic partition pruning of the scan.
        """
        if name not in PARTITIONS:
            return self.read(name)
        column, value = PARTITIONS[name]
        return self.read_parts(name, rows.select(value().alias(column)))

    def read_parts(self, name: str, values: DataFrame) -> DataFrame:
        """The stored rows whose partition value is in the only column of ``values``."""
        column = PARTITIONS[name][0]
        # the planner prunes only for a side that some comparison makes smaller
        known = F.col(column) >= F.lit("0001-01-01").cast("date")
        pruned = self.read_stored(name).join(F.broadcast(values.toDF(column).where(known).distinct()), column, "left_semi")
        return pruned.select(*schemas.TABLES[name].fieldNames())

    def _writer(self, name: str, rows: DataFrame):
        out = rows.select(*schemas.TABLES[name].fieldNames())
        if name in PARTITIONS:
            column, value = PARTITIONS[name]
            return out.withColumn(column, value()).write.partitionBy(column)
        return out.write

    def create_missing(self, names: Iterable[str] = schemas.STAR_TABLES) -> None:
        """Create empty tables for names not stored yet (CREATE TABLE IF NOT EXISTS)."""
        self._finish_swaps()
        for name in names:
            if not self.exists(name):
                make_dirs(self.spark, self.path(name))

    def stage(self, name: str, rows: DataFrame, load_id: str) -> DataFrame:
        """Write rows (not a table: violations, statuses) once under the load's
        folder and read them back, so later writes cannot change them."""
        target = f"{self.root}/_loads/{load_id}/{name}"
        rows.write.mode("overwrite").parquet(target)
        return self.spark.read.schema(rows.schema).parquet(target)

    def _publish(self, name: str, rows: DataFrame, load_id: str, table_path: str) -> str:
        staging = f"{self.root}/_staging/{load_id}/{name}"
        self._writer(name, rows).mode("overwrite").parquet(staging)
        if name in ID_COLUMNS:
            column = ID_COLUMNS[name]
            top = self.spark.read.schema(self._data_schema(name)).parquet(staging).agg(F.max(column)).first()[0]
            write_text(self.spark, f"{staging}/_max_{column}", "" if top is None else str(int(top)))
        target = f"{table_path}/{LOAD_COLUMN}={load_id}"
        if not rename_path(self.spark, staging, target):
            raise RuntimeError(f"could not publish {staging} as {target}")
        return target

    def append(self, name: str, rows: DataFrame, load_id: str) -> DataFrame:
        """Append rows to a table atomically. Returns the appended rows."""
        if not self.exists(name):
            self._finish_swaps()
        target = self._publish(name, rows, load_id, self.path(name))
        if self.on_write is not None:
            self.on_write(name)
        published = self.spark.read.schema(self._data_schema(name)).parquet(target)
        return published.select(*schemas.TABLES[name].fieldNames())

    def replace(self, name: str, rows: DataFrame) -> None:
        """Replace a table's content with rows computed from the stored table.

        The new content is written to a side folder first and swapped in by
        renames, so readers never see a half-written table. The content before
        stays under ``_replaced``. A swap that broke off is undone or finished
        by the next job that writes; until then readers get the content before.
        """
        token = uuid.uuid4().hex
        side = f"{self.root}/_replace/{token}/{name}"
        self._publish(name, rows, token, side)
        if self.exists(name):
            self._move(self.path(name), f"{self.root}/_replacing/{name}")
        try:
            self._move(side, self.path(name))
        finally:
            self._finish_swaps()
        if self.on_write is not None:
            self.on_write(name)

    def _move(self, source: str, target: str) -> None:
        if path_exists(self.spark, target) or not rename_path(self.spark, source, target):
            raise RuntimeError(f"could not move {source} to {target}")

    def _finish_swaps(self) -> None:
        """Put a table back whose successor never came; file away one that has it."""
        for name in list_dirs(self.spark, f"{self.root}/_replacing"):
            old = f"{self.root}/_replacing/{name}"
            if self.exists(name):
                self._move(old, f"{self.root}/_replaced/{uuid.uuid4().hex}/{name}")
            else:
                self._move(old, self.path(name))

    def largest_id(self, name: str) -> int:
        """The largest stored surrogate id of a table (0 when empty).

        Reads each load folder's marker; only what has none (written by other
        tools) is scanned, and only its id column.
        """
        column = ID_COLUMNS[name]
        loads, unmarked = self._parts(self._content(name))
        best = 0
        for folder in loads:
            marker = read_text(self.spark, f"{folder}/_max_{column}")
            if marker is None:
                unmarked.append(folder)
            elif marker:
                best = max(best, int(marker))
        if unmarked:
            reader = self.spark.read.schema(schemas.TABLES[name]).option("recursiveFileLookup", "true")
            best = max(best, int(reader.parquet(*unmarked).agg(F.max(column)).first()[0] or 0))
        return best

    def new_load_id(self) -> str:
        """An id for a job that is about to write. Broken-off swaps are settled first."""
        self._finish_swaps()
        return uuid.uuid4().hex

    @classmethod
    def restore(
        cls,
        spark: SparkSession,
        snapshot_root: str,
        root: str,
        names: Iterable[str] = schemas.STAR_TABLES,
    ) -> Warehouse:
        """Create a warehouse at ``root`` from a snapshot folder of tables."""
        wh = cls(spark, root)
        for name in names:
            wh._publish(name, scan_table(spark, snapshot_root, name), "restore", wh.path(name))
        return wh
