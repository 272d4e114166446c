"""Warehouse tables that change together.

A load writes its rows to new folders, ``{root}/{layer}/{table}/{time}_{run}_{n}``, and never to
folders that readers use.  Which folders make up each table is one small list.  Publishing
writes the next list, so any number of tables change in one step: a reader sees all of them as before or all as
after, and a load that fails or stops leaves only folders that no list names.

SQL users read the same lists.  Every folder is a partition of an external table, and the
view ``layer.table`` picks the partitions that the view ``tables.published`` names for it.  Replacing that one view
switches all tables, and the gold views over them, at once.

Lists of processes that publish at the same moment follow one another, each with the tables of the one before.  Folders of earlier lists stay, so the tables can be read as they were.
"""

from __future__ import annotations

import itertools
import json
import threading
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidewater.operators.audit import RunStamp

ROOT_SETTING = "spark.tidewater.warehouse.root"
PUBLISHED = T.StructType().add("name", "string").add("schema", "string").add("folders", T.ArrayType(T.StringType()))

_counter = itertools.count()
_publishing = threading.RLock()


def warehouse_root(spark: SparkSession, root: str | None = None) -> str:
    """The warehouse folder: ``root`` if given, else the session setting, else under the SQL warehouse."""
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(ROOT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/tidewater"


def _text(value: str) -> str:
    """``value`` as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _schema(text: str) -> T.StructType:
    return T.StructType.fromJson(json.loads(text))


class TableStore:
    """The tables under one warehouse root."""

    def __init__(self, spark: SparkSession, root: str | None = None, register: bool = True):
        self.spark = spark
        self.root = warehouse_root(spark, root)
        self.register = register
        self._known: tuple[str, dict[str, tuple[str, list[str]]]] = ("", {})

    # -- files -------------------------------------------------------------
    def _status(self, path: str):
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs.getFileStatus(p) if fs.exists(p) else None

    def modified(self, path: str) -> int:
        """When the file or folder at ``path`` was last changed, in milliseconds."""
        return self._status(path).getModificationTime()

    def subfolders(self, path: str) -> list[str]:
        """The folders directly below ``path``, by name, without hidden ones."""
        if self._status(path) is None:
            return []
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        found = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
        names = [x.getPath().getName() for x in found if x.isDirectory()]
        return [f"{path}/{name}" for name in sorted(names) if name[0] not in "._"]

    # -- reading -----------------------------------------------------------
    def published(self) -> dict[str, tuple[str, list[str]]]:
        """Schema and folders of each published table, by ``layer.table``: the newest list that was written whole."""
        for path in reversed(self.subfolders(f"{self.root}/published")):
            if path == self._known[0]:
                break
            if self._status(f"{path}/_SUCCESS") is not None:
                rows = self.spark.read.schema(PUBLISHED).json(path).collect()  # one row for each table
                self._known = path, {r.name: (r.schema, list(r.folders)) for r in rows}
                break
        return self._known[1]

    def folders(self, layer: str, name: str) -> list[str]:
        """The folders that make up a table now; none for one that isn't published."""
        return self.published().get(f"{layer}.{name}", ("", []))[1]

    def exists(self, layer: str, name: str) -> bool:
        return f"{layer}.{name}" in self.published()

    def read(self, layer: str, name: str) -> DataFrame:
        return self.read_all(layer, [name])[name]

    def read_all(self, layer: str, names: list[str]) -> dict[str, DataFrame]:
        """Several tables of a layer, all as one load published them."""
        published, out = self.published(), {}
        for name in names:
            if f"{layer}.{name}" not in published:
                raise FileNotFoundError(f"{layer}.{name} is not published under {self.root}")
            schema, folders = published[f"{layer}.{name}"]
            out[name] = self.spark.read.schema(_schema(schema)).parquet(*folders)
        return out

    # -- writing -----------------------------------------------------------
    def stage(
        self, df: DataFrame, layer: str, name: str, run: RunStamp | None = None, partition_by: tuple[str, ...] = (), mark: str = ""
    ) -> str:
        """Write ``df`` to a new folder that no reader knows yet, and return its path, which ends with ``mark``."""
        run = run or RunStamp()
        path = f"{self.root}/{layer}/{name}/{int(time.time() * 1000):013d}_{run.run_id}_{next(_counter):04d}{mark}"
        df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
        return path

    def publish(self, tables: dict[str, str | list[str]], schemas: dict[str, T.StructType] | None = None) -> None:
        """Make ``tables``, folders by ``layer.table``, current in one step; all other tables stay as they are.

        A table's schema is that of its folders, unless ``schemas`` has it.
        """
        changed = {}
        for name, folders in tables.items():
            folders = [folders] if isinstance(folders, str) else folders
            schema = (schemas or {}).get(name) or self.spark.read.parquet(*folders).schema
            changed[name] = (schema.json(), folders)
        with _publishing:
            while not self._publish_next(changed):
                pass
            if self.register:
                self.attach()

    def _publish_next(self, changed: dict[str, tuple[str, list[str]]]) -> bool:
        """Publish the list that follows the current one; false if another process published in the meantime."""
        lists = self.subfolders(f"{self.root}/published")  # looked up first, so that a list which comes now is not passed over
        following = int(lists[-1].rpartition("/")[2]) + 1 if lists else 0
        rows = [(name, schema, folders) for name, (schema, folders) in {**self.published(), **changed}.items()]
        own, place = f"_{uuid.uuid4().hex}", f"{self.root}/published/{following:012d}"
        self.spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.json(f"{self.root}/published/{own}")
        if self._status(place) is not None:
            return False
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        source = path(f"{self.root}/published/{own}")
        source.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).rename(source, path(place))
        if self._status(place) is None:
            raise OSError(f"cannot rename {source.toString()} to {place}")
        # A folder that is renamed to an existing one stays as it is or lands inside it, where readers pass over its name.
        return self._status(source.toString()) is None and self._status(f"{place}/{own}") is None

    def write(self, df: DataFrame, layer: str, name: str, run: RunStamp | None = None) -> DataFrame:
        """Replace the table's whole content with ``df`` and return the new content read back."""
        self.publish({f"{layer}.{name}": self.stage(df, layer, name, run)})
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str, part: str) -> str:
        """Add ``df`` as partition ``part`` of an append-only table (rerunning a part replaces only it)."""
        path = f"{self.root}/{layer}/{name}/part={part}"
        df.write.mode("overwrite").parquet(path)
        return path

    def read_appended(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{layer}/{name}")

    # -- catalog -----------------------------------------------------------
    def attach(self) -> None:
        """Let the session's catalog show this root's tables, as the last list has them."""
        spark, published = self.spark, self.published()
        for layer in ["tables", *{name.partition(".")[0] for name in published}]:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        shown = {}
        if spark.catalog.tableExists("tables.published"):
            shown = {r.name: list(r.folders) for r in spark.table("tables.published").collect()}
        views = []
        for name, (schema, folders) in published.items():
            fields = _schema(schema).fields
            own = "tables." + name.replace(".", "_")
            if shown.get(name) != folders and self._add_folders(own, fields, folders) or not spark.catalog.tableExists(name):
                current = f"(SELECT folders FROM tables.published WHERE name = {_text(name)})"
                listed = ", ".join(f"`{f.name}`" for f in fields)
                views.append(f"CREATE OR REPLACE VIEW {name} AS SELECT {listed} FROM {own} WHERE array_contains({current}, folder)")
        rows = ", ".join(f"({_text(n)}, array({', '.join(map(_text, folders))}))" for n, (_, folders) in published.items())
        spark.sql(f"CREATE OR REPLACE VIEW tables.published AS SELECT * FROM VALUES {rows} AS t(name, folders)")
        for view in views:
            spark.sql(view)
        for name in shown.keys() - published.keys():  # of another root, whose tables the catalog no longer shows
            spark.sql(f"DROP VIEW IF EXISTS {name}")

    def _add_folders(self, table: str, fields: list[T.StructField], folders: list[str]) -> bool:
        """Make ``folders`` partitions of an external table; true if the table is new or had other columns."""
        spark = self.spark
        columns = [(f.name, f.dataType) for f in fields]
        new = not spark.catalog.tableExists(table) or [(f.name, f.dataType) for f in spark.table(table).schema[:-1]] != columns
        if new:
            spark.sql(f"DROP TABLE IF EXISTS {table}")  # its files stay, as it is external
            listed = ", ".join(f"`{name}` {kind.simpleString()}" for name, kind in columns)
            place = _text(f"{self.root}/{table.partition('.')[2]}")
            spark.sql(f"CREATE TABLE {table} ({listed}, folder string) USING parquet PARTITIONED BY (folder) LOCATION {place}")
        parts = " ".join(f"PARTITION (folder={_text(x)}) LOCATION {_text(x)}" for x in folders)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
        return new
