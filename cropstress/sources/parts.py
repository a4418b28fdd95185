"""Tables that change part by part without ever being half written.

A table's rows lie in parts, one folder per month for example. A change writes the parts it
touches as new files and then a new list of all parts. The newest list that is complete is the
table, so a stop before it leaves the table as it was.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropstress.session import path_exists


class PartTable:
    """A table below the folder ``path`` with one writer. ``keys`` name its parts: ``year``
    and ``month`` of the column ``date``, and columns of its own."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType | str, keys: list[str]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = keys
        self.schema = spark.createDataFrame([], schema).schema
        kinds = {"year": T.IntegerType(), "month": T.IntegerType()}
        placed = [T.StructField(k, kinds[k] if k in kinds else self.schema[k].dataType) for k in keys]
        self.part = T.StructType([*placed, T.StructField("load", T.StringType())])

    def _few(self, schema: T.StructType, rows: list[tuple] = ()) -> DataFrame:
        """A DataFrame of a few ``rows``, by way of Arrow: from a plain list, each task that reads
        them would start a Python worker."""
        columns = zip(*rows) if rows else [()] * len(schema)
        return self.spark.createDataFrame(pa.table(dict(zip(schema.names, map(pa.array, map(list, columns))))), schema)

    @staticmethod
    def any_of(parts: list[dict]) -> Column:
        """Whether a row lies in one of ``parts``, however many."""
        if not parts:
            return F.lit(False)
        return F.concat_ws("/", *parts[0]).isin(["/".join(map(str, part.values())) for part in parts])

    def _parts(self) -> tuple[int, DataFrame]:
        """The number of the newest list and its parts."""
        lists = f"{self.path}/parts"
        if not path_exists(self.spark, lists):
            return 0, self._few(self.part)
        every = self.spark.read.schema(T.StructType([*self.part, T.StructField("number", T.IntegerType())])).parquet(lists)
        newest = every.agg(F.max("number")).first()[0] or 0
        return newest, every.where(F.col("number") == newest).drop("number")

    def read(self, where: Column | None = None) -> DataFrame:
        """The rows of the table, of the parts that meet ``where`` if it is given."""
        number, parts = self._parts()
        if not number:
            return self._few(self.schema)
        others = [f for f in self.part if f.name not in self.schema.names]
        rows = self.spark.read.schema(T.StructType([*self.schema, *others])).parquet(f"{self.path}/rows")
        if where is not None:
            rows, parts = rows.where(where), parts.where(where)
        return rows.join(parts, self.part.names, "left_semi").select(*self.schema.names)

    def is_empty(self) -> bool:
        """Whether nothing was ever written."""
        return not self._parts()[0]

    def replace(self, rows: DataFrame, parts: list[dict] | None = None) -> None:
        """Put ``rows`` in the place of all that ``parts`` hold now; by default the parts that
        ``rows`` fall in, so that no rows change nothing."""
        number, stored = self._parts()
        load = uuid.uuid4().hex
        dated = rows.withColumns({k: getattr(F, k)("date") for k in self.keys if k not in self.schema.names})
        # each part in few files, rather than one from every task
        dated.hint("rebalance", *self.keys).write.partitionBy(*self.keys).parquet(f"{self.path}/rows/load={load}")
        if parts is None:
            placed = T.StructType([f for f in self.part if f.name in self.keys])
            written = self.spark.read.schema(placed).parquet(f"{self.path}/rows/load={load}")
            parts = [row.asDict() for row in written.distinct().collect()]
            if not parts:
                return
        added = self._few(self.part, [(*(part[k] for k in self.keys), load) for part in parts])
        # one file, which appears as a whole
        stored.where(~self.any_of(parts)).union(added).coalesce(1).write.parquet(f"{self.path}/parts/number={number + 1}")
