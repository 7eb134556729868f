"""Layer tables (raw, bronze, silver, gold) registered in the session catalog.

Tables are external Parquet tables under one root folder on shared storage,
one namespace per layer.  Dropping a table only unregisters it; its files
stay where the run wrote them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clinlake.context import shared_work_dir

LAYERS = ("raw", "bronze", "silver", "gold")


@dataclass
class Lakehouse:
    spark: SparkSession
    root: str
    namespaces: dict[str, str] = field(default_factory=lambda: {l: l for l in LAYERS})
    fmt: str = "parquet"

    @classmethod
    def isolated(cls, spark: SparkSession, purpose: str) -> "Lakehouse":
        """A lakehouse of its own: fresh folder and namespaces suffixed with a run token.

        Jobs that stage tables for one run use it so concurrent or repeated
        runs in the same session never share a table name.
        """
        token = uuid.uuid4().hex[:10]
        return cls(spark, shared_work_dir(spark, purpose),
                   namespaces={l: f"{l}_{token}" for l in LAYERS})

    def namespace(self, layer: str) -> str:
        return self.namespaces[layer]

    def name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.{table}"

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{self.namespace(layer)}/{table}"

    def ensure(self, layer: str) -> None:
        ns = self.namespace(layer)
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{ns}` LOCATION '{self.root.rstrip('/')}/{ns}.db'")

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def append(self, df: DataFrame, layer: str, table: str, partition_by: tuple[str, ...] = ()) -> None:
        """Create the table on first write, append afterwards; every row is kept.

        Each append is one Spark write job, committed as a whole: a failed
        append adds nothing and leaves earlier rows in place.
        """
        self.ensure(layer)
        if self.exists(layer, table):
            df.write.format(self.fmt).mode("append").saveAsTable(self.name(layer, table))
            # Rows of a stream's batch are written by a session of their own; this one may remember the old files.
            self.spark.catalog.refreshTable(self.name(layer, table))
            return
        w = df.write.format(self.fmt).mode("append").option("path", self._new_version(layer, table))
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.saveAsTable(self.name(layer, table))

    def overwrite(self, df: DataFrame, layer: str, table: str) -> None:
        """Replace the whole table so only this write is visible.

        The rows go to a fresh version folder first; only after that write has
        committed is the table pointed at it.  A failed write leaves the
        previous version readable, and a job may overwrite a table it reads.
        """
        self.ensure(layer)
        target = self._new_version(layer, table)
        df.write.format(self.fmt).mode("errorifexists").save(target)
        name = self.name(layer, table)
        if self.exists(layer, table):
            if _shape(self.spark.table(name).schema) == _shape(df.schema):
                self.spark.sql(f"ALTER TABLE {self._quoted(layer, table)} SET LOCATION '{target}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {self._quoted(layer, table)}")
        self.spark.catalog.createTable(name, path=target, source=self.fmt, schema=df.schema)

    def replace_parts(self, df: DataFrame, layer: str, table: str, by: str) -> list[str]:
        """Write rows into the parts of a table that their value of ``by`` names; return these values.

        A part that occurs in ``df`` holds just these rows afterwards, and every
        other part keeps its files.  As in :meth:`overwrite`, parts are pointed at
        the new files only once all of them are written; old files stay.  ``by``
        must have few values, such as a bucket number.
        """
        self.ensure(layer)
        target = self._new_version(layer, table)
        df.hint("rebalance", by).write.format(self.fmt).partitionBy(by).save(target)
        if not self.exists(layer, table):
            (df.limit(0).write.format(self.fmt).partitionBy(by).option("path", self._new_version(layer, table))
             .saveAsTable(self.name(layer, table)))
        written = self.spark.read.schema(df.schema).format(self.fmt).load(target).select(by).distinct()
        parts = sorted(str(row[0]) for row in written.collect())
        known = {row[0] for row in self.spark.sql(f"SHOW PARTITIONS {self._quoted(layer, table)}").collect()}
        alter = f"ALTER TABLE {self._quoted(layer, table)}"
        added = [f"PARTITION ({by} = '{p}') LOCATION '{target}/{by}={p}'" for p in parts if f"{by}={p}" not in known]
        if added:
            self.spark.sql(f"{alter} ADD {' '.join(added)}")
        for part in parts:
            if f"{by}={part}" in known:
                self.spark.sql(f"{alter} PARTITION ({by} = '{part}') SET LOCATION '{target}/{by}={part}'")
        self.spark.catalog.refreshTable(self.name(layer, table))
        return parts

    def part_version(self, layer: str, table: str, by: str, part: str) -> str | None:
        """Name of the write that a part's rows come from, None without such a part."""
        if (f"{by}={part}",) not in self.spark.sql(f"SHOW PARTITIONS {self._quoted(layer, table)}").collect():
            return None
        rows = self.spark.sql(f"DESCRIBE EXTENDED {self._quoted(layer, table)} PARTITION ({by} = '{part}')").collect()
        return next(r.data_type for r in rows if r.col_name == "Location").rstrip("/").split("/")[-2]

    def drop(self, layer: str, table: str) -> None:
        """Unregister a table; its files stay."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self._quoted(layer, table)}")

    def note(self, layer: str, table: str, key: str, value: str | None = None) -> str | None:
        """Store a property with a table, or read it: None if the table has no such property."""
        if value is not None:
            self.spark.sql(f"ALTER TABLE {self._quoted(layer, table)} SET TBLPROPERTIES ('{key}' = '{value}')")
            return value
        notes = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self._quoted(layer, table)}").collect()}
        return notes.get(key)

    def _new_version(self, layer: str, table: str) -> str:
        return f"{self.path(layer, table)}/v-{uuid.uuid4().hex[:12]}"

    def _quoted(self, layer: str, table: str) -> str:
        return f"`{self.namespace(layer)}`.`{table}`"

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def tables(self, layer: str) -> list[str]:
        ns = self.namespace(layer)
        if not self.spark.catalog.databaseExists(ns):
            return []
        return [t.name for t in self.spark.catalog.listTables(ns) if not t.isTemporary]

    def reset(self, layers: tuple[str, ...] = ("bronze", "silver", "gold")) -> DataFrame:
        """Create missing layer namespaces and drop every table in them.

        Running it twice is not an error.  Returns one row per namespace with
        the number of tables left in it.
        """
        for layer in layers:
            self.ensure(layer)
            for t in self.tables(layer):
                self.spark.sql(f"DROP TABLE IF EXISTS `{self.namespace(layer)}`.`{t}`")
        rows = [(self.namespace(l), len(self.tables(l))) for l in layers]
        return self.spark.createDataFrame(rows, "namespace string, tables bigint")


def _shape(schema) -> list[tuple[str, str]]:
    """Column names and types, ignoring nullability (Parquet stores every column as nullable)."""
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]
