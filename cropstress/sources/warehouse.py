"""Warehouse tables: a metric table that loads change month by month, plus JDBC and
SQL-table writers with the fixed warehouse column types.

Every load writes new files, one folder per month of data, and a snapshot: a list of the
folders that make up the table now. Months that a load does not touch keep their files. Next
to the list stand the tags of the loads it contains, so a restarted load can skip what was
already applied.

Snapshots are numbered views, and the catalog creates a view only if its name is free. So of
several loads that start from the same snapshot one becomes the next, and the others apply
their rows again on top of it. The table's own name is a view over the newest snapshot:
readers see the old or the new content, and a job that fails earlier changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropstress.operators.ordering import number_rows
from cropstress.schemas import BUSINESS_KEY, METRIC_COLUMNS, METRIC_HISTORY, WAREHOUSE_COLUMN_TYPES
from cropstress.session import materialize

# The month of a row's date as a number such as 202103; 0 without a date.
MONTH = "CAST(coalesce(year(date) * 100 + month(date), 0) AS INT)"
PARTS = "month INT, load STRING, clean BOOLEAN, last_id BIGINT"
# The order in which new rows get their ids.
NEW_ROW_ORDER = ("ts", *BUSINESS_KEY)
# True of every part. Spark skips the folders of other parts only if a join's small side is filtered.
ANY_MONTH = "month >= 0"


def _quote_name(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the schema of a schema-qualified table name when absent."""
    if "." not in name:
        return
    db = name.split(".")[0]
    clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{clause}")


class SnapshotTable:
    """A metric table below the folder ``root``, read by its name in the catalog."""

    def __init__(self, spark: SparkSession, name: str, root: str, seed: DataFrame | None = None):
        """``seed`` is the content of a table not created yet (for example the
        history the first commit starts from)."""
        self.spark = spark
        self.name = name
        self.root = root.rstrip("/")
        self.seed = seed

    def newest(self) -> int:
        """The number of the newest snapshot, 0 before the first."""
        database, _, table = self.name.rpartition(".")
        if database and not self.spark.catalog.databaseExists(database):
            return 0
        place = f"IN {_quote_name(database)} " if database else ""
        views = self.spark.sql(f"SHOW VIEWS {place}LIKE '{table}_snapshot_*'").select("viewName").collect()
        return max((int(v[0].rpartition("_")[2]) for v in views), default=0)

    def exists(self) -> bool:
        return self.newest() > 0

    def read(self, number: int | None = None) -> DataFrame:
        """The newest content, or that of snapshot ``number``."""
        number = self.newest() if number is None else number
        if not number:
            return self.spark.createDataFrame([], METRIC_HISTORY) if self.seed is None else self.seed
        return self.spark.table(f"{self.name}_snapshot_{number}")

    def _listed(self, what: str, schema: str, number: int | None) -> DataFrame:
        """A list of a snapshot, empty before the first."""
        number = self.newest() if number is None else number
        if not number:
            return self.spark.createDataFrame([], schema)
        view = _quote_name(f"{self.name}_snapshot_{number}")
        snap = self.spark.sql(f"SHOW TBLPROPERTIES {view} ('snapshot')").first()["value"]
        return self.spark.read.schema(schema).parquet(f"{snap}/{what}")

    def loads(self, number: int | None = None) -> DataFrame:
        """One row (``tag``) per load contained in the table."""
        return self._listed("loads", "tag STRING", number)

    def parts(self, number: int | None = None) -> DataFrame:
        """The folders that make up the table: month, load that wrote it, whether it has been
        cleaned since, and its highest id."""
        return self._listed("parts", PARTS, number)

    def holds(self, tag: str) -> bool:
        """Whether the table contains the load ``tag``."""
        return not self.loads().where(F.col("tag") == tag).isEmpty()

    def last_id(self, number: int | None = None) -> int:
        """The highest id in the table, 0 when empty."""
        number = self.newest() if number is None else number
        return max_id(self.parts(number).select(F.col("last_id").alias("id")) if number else self.read(0))

    def commit(self, rows: DataFrame | None = None, clean: Callable[[DataFrame], DataFrame] | None = None,
               tags: DataFrame | tuple[str, ...] = (), replacing: str | None = None,
               order: Sequence[str] = NEW_ROW_ORDER) -> DataFrame:
        """Add ``rows``, clean, and make the result the newest snapshot.

        Rows without a column ``id`` get new ids above every id in the table, in ``order``.
        Rows may have a column ``tag``: those whose tag the table already holds are left out.
        ``clean`` takes rows and returns those to keep, looking at each date by itself. It is
        applied to the months that ``rows`` fall in and to months not cleaned since they last
        grew; other months keep their files. ``tags`` (a sequence, or a table with the column
        ``tag``) join the tags already applied, without those that start with ``replacing``.

        Other jobs may commit at the same time. If one was first, this load is applied again
        on top of it; each such round ends with one load less to wait for.
        """
        if not isinstance(tags, DataFrame):
            tags = self.spark.createDataFrame([(t,) for t in tags], "tag STRING")
        numbered = None if rows is None or "id" in rows.columns else number_rows(rows, order, name="id")
        while True:
            base = self.newest()
            added = rows
            if numbered is not None:
                added = numbered.withColumn("id", F.col("id") + F.lit(self.last_id(base)))
            if added is not None and "tag" in added.columns:
                added = added.join(self.loads(base), "tag", "left_anti")
            snap = self._prepare(base, added, clean, tags, replacing)
            if self._publish(base + 1, snap):
                return self.read()

    def _prepare(self, base: int, rows: DataFrame | None, clean, tags: DataFrame, replacing: str | None) -> str:
        """Write the files and lists of the snapshot after ``base``; return its folder."""
        stay, load = self.parts(base), f"load-{uuid.uuid4().hex}"
        content = [] if rows is None else [rows]
        if not base:
            content += [] if self.seed is None else [self.seed]
            # keeps the folder readable while the table is empty
            self.spark.createDataFrame([], METRIC_HISTORY).write.parquet(f"{self.root}/rows/load=none-{load}/month=0")
        elif clean is not None:
            grown = stay.where("NOT clean").select("month")
            if rows is not None:
                grown = grown.union(rows.selectExpr(MONTH))
            old = materialize(stay.join(grown.distinct(), "month", "left_semi"), "parts")
            stay = stay.join(old, ["month", "load"], "left_anti")
            stored = self.spark.read.parquet(f"{self.root}/rows")
            content.append(stored.join(old.where(ANY_MONTH), ["month", "load"], "left_semi"))
        columns = METRIC_HISTORY.fieldNames()
        whole = reduce(DataFrame.unionByName, [c.select(*columns) for c in content], self.spark.createDataFrame([], METRIC_HISTORY))
        whole = whole if clean is None else clean(whole)
        written = f"{self.root}/rows/load={load}"
        whole.withColumn("month", F.expr(MONTH)).hint("rebalance", "month").write.partitionBy("month").parquet(written)
        fresh = self.spark.read.schema("id BIGINT, month INT").parquet(written).groupBy("month").agg(F.max("id").alias("last_id"))
        fresh = fresh.select("month", F.lit(load).alias("load"), F.lit(clean is not None).alias("clean"), "last_id")

        snap = f"{self.root}/snapshot-{uuid.uuid4().hex}"
        stay.select(*fresh.columns).union(fresh).coalesce(1).write.parquet(f"{snap}/parts")
        earlier = self.loads(base)
        if replacing is not None:
            earlier = earlier.where(~F.col("tag").startswith(replacing))
        earlier.union(tags.select("tag")).distinct().write.parquet(f"{snap}/loads")
        return snap

    def _publish(self, number: int, snap: str) -> bool:
        """Make ``snap`` snapshot ``number``, unless another load has become it."""
        ensure_database(self.spark, self.name, f"{self.root}/_schema")
        columns = ", ".join(METRIC_HISTORY.fieldNames())
        view = _quote_name(f"{self.name}_snapshot_{number}")
        if not _created(self.spark, (
            f"CREATE VIEW {view} TBLPROPERTIES ('snapshot' = '{snap}') AS SELECT {columns} FROM parquet.`{self.root}/rows` "
            f"LEFT SEMI JOIN (SELECT month, load FROM parquet.`{snap}/parts` WHERE {ANY_MONTH}) USING (month, load)"
        )):
            return False
        shown = 0
        while shown < (number := self.newest()):  # another load may have pointed the name elsewhere
            content = f"SELECT {columns} FROM {_quote_name(f'{self.name}_snapshot_{number}')}"
            if not _created(self.spark, f"CREATE VIEW {_quote_name(self.name)} AS {content}"):
                self.spark.sql(f"ALTER VIEW {_quote_name(self.name)} AS {content}")
            shown = number
        return True


def _created(spark: SparkSession, statement: str) -> bool:
    """Run a CREATE statement; False if the name is taken."""
    try:
        spark.sql(statement)
    except AnalysisException as error:
        if error.getCondition() != "TABLE_OR_VIEW_ALREADY_EXISTS":
            raise
        return False
    return True


def create_sql_table(spark: SparkSession, name: str, location: str,
                     column_types: dict = WAREHOUSE_COLUMN_TYPES, replace: bool = False) -> None:
    """Create a Parquet-backed SQL table from a column-name-to-type map; with
    ``replace`` an existing table of that name is dropped first."""
    ensure_database(spark, name, location.rstrip("/") + "_schema")
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_quote_name(name)}")
    # The stored stamps are wall-clock times without a zone.
    cols = ", ".join(
        f"`{c}` {'TIMESTAMP_NTZ' if t.upper() == 'TIMESTAMP' else t}" for c, t in column_types.items()
    )
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote_name(name)} ({cols}) USING parquet LOCATION '{location}'")


def append_sql_table(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    """Append the eight metric columns to a SQL table, by position in table order."""
    rows.select(*METRIC_COLUMNS).write.insertInto(name, overwrite=False)
    return spark.table(name)


def replace_sql_table(spark: SparkSession, name: str, location_root: str, rows: DataFrame,
                      column_types: dict = WAREHOUSE_COLUMN_TYPES) -> DataFrame:
    """Drop the table if present, create it with the declared types at a fresh
    location, and fill it. Running it again leaves the same table."""
    location = f"{location_root.rstrip('/')}/table-{uuid.uuid4().hex}"
    create_sql_table(spark, name, location, column_types, replace=True)
    return append_sql_table(spark, name, rows)


def jdbc_column_types(column_types: dict = WAREHOUSE_COLUMN_TYPES) -> str:
    """``createTableColumnTypes`` text for Spark's JDBC writer."""
    return ", ".join(f"{c} {t}" for c, t in column_types.items())


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                batch_size: int = 1000, connections: int = 6) -> None:
    """Append metric rows to a table over JDBC (optionally ``schema.table``),
    ``batch_size`` rows per statement on at most ``connections`` connections."""
    (rows.select(*METRIC_COLUMNS).write.mode("append")
     .option("batchsize", batch_size).option("numPartitions", connections)
     .jdbc(url, table, properties=properties or {}))


def replace_jdbc(rows: DataFrame, url: str, table: str, properties: dict | None = None,
                 column_types: dict = WAREHOUSE_COLUMN_TYPES, batch_size: int = 1000,
                 connections: int = 6) -> None:
    """Drop and recreate a JDBC table with the declared column types, then fill it."""
    (rows.select(*METRIC_COLUMNS).write.mode("overwrite")
     .option("truncate", "false").option("createTableColumnTypes", jdbc_column_types(column_types))
     .option("batchsize", batch_size).option("numPartitions", connections)
     .jdbc(url, table, properties=properties or {}))


def with_new_ids(rows: DataFrame, after: int, order) -> DataFrame:
    """Give rows consecutive ids after ``after`` in ``order``."""
    return number_rows(rows, order, start=after + 1, name="id")


def max_id(history: DataFrame) -> int:
    """Highest id in a history table, 0 when empty (one aggregated row)."""
    value = history.agg(F.max("id")).first()[0]
    return int(value) if value is not None else 0
