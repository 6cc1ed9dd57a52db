"""Snapshot tables in the Spark catalog, and the shared folder for intermediate data.

The application keeps three stored tables: the cleaned hours (``horas``),
the coerced plan (``alocacao``) and the refresh stamp (``metadata``).  Each
load replaces a whole table, data and schema together.  The stamp is written
only after the hours.

Every load writes a numbered version of its own, and the table's name is a view
of the latest one.  Replacing that view is a single step in the catalog, so a
reader sees the old or the new table at every moment, and earlier versions stay
readable.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.functions import format_stamp

# Partition column of tables that grow by batches; readers of the table never see it.
BATCH = "lote"
# Properties of a version: when it was stored, and the version that it replaced.
_SINCE, _BEFORE, _VERSION = "horimetro.desde", "horimetro.anterior", "horimetro.versao"
# Names and notes repeat, so a dictionary of them stays worthwhile far above the usual 1 MB.
_COMPACT = {"compression": "zstd", "parquet.dictionary.page.size": str(16 << 20)}
# Files that a task keeps open while it splits its rows by part; with more parts it sorts the rest.
_OPEN_FILES, _OPEN_FILES_SETTING = 128, "spark.sql.maxConcurrentOutputFileWriters"


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Cluster jobs must name one that every executor can reach.  Only a local
    session without the setting gets a fresh local folder, registered as its
    checkpoint folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="horimetro-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder of its own for one run, under the shared folder."""
    return f"{shared_folder(spark)}/horimetro/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a run folder of its own under the shared folder and read it back.

    This cuts the lineage: later jobs read the written files instead of
    recomputing ``df``, and the files survive the loss of any executor.
    Use it for compact intermediate results that several later steps read.
    """
    folder = new_run_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _text(value: str) -> str:
    """``value`` as a text literal of SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class TableStore:
    """Named snapshot tables in one catalog database.

    ``location`` places the database (and so its managed tables) in a given
    folder; without it the session's warehouse is used.
    """

    def __init__(self, spark: SparkSession, database: str = "horimetro", location: str | None = None):
        self.spark = spark
        self.database = database
        self.location = location
        where = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "store") -> TableStore:
        """A store with a database and folder of its own, under the shared folder."""
        folder = new_run_folder(spark, label)
        return cls(spark, database=f"horimetro_{folder.rsplit('-', 1)[-1]}", location=folder)

    def qualified(self, name: str) -> str:
        return f"{_quote(self.database)}.{_quote(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def properties(self, table: str) -> dict[str, str]:
        """Properties of a table or view; empty when it doesn't exist."""
        if not self.exists(table):
            return {}
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").collect()}

    def version(self, name: str) -> str | None:
        """Name of the table that holds the current version of ``name``."""
        return self.properties(name).get(_VERSION)

    def read(self, name: str, as_of: str | None = None) -> DataFrame | None:
        """The whole table, or ``None`` when it was never written ("no data").

        ``as_of`` (``YYYY-MM-DD HH:MM:SS``) gives the table as it was stored at that
        moment.  Rows that a stream added to a version count from that version's start.
        """
        if not self.exists(name):
            return None
        if as_of is None:
            return self.spark.table(self.qualified(name)).drop(BATCH)
        version = self.version(name)
        while version:
            about = self.properties(version)
            if about[_SINCE] <= as_of:
                return self.spark.table(self.qualified(version)).drop(BATCH)
            version = about.get(_BEFORE)
        return None

    def scan(self, name: str) -> DataFrame:
        """The whole table; a table that was never written reads as no rows (and no columns)."""
        table = self.read(name)
        if table is None:
            return self.spark.createDataFrame([], "")
        return table

    def overwrite(
        self,
        df: DataFrame,
        name: str,
        required: tuple[str, ...] = (),
        allow_empty: bool = False,
        partition_by: tuple[str, ...] = (),
        since: str | None = None,
        cluster_by: tuple[str, ...] = (),
    ) -> None:
        """Replace table ``name`` by ``df``, data and schema together.

        The new data becomes a version of its own and the table's name is then
        switched to it, so a write that fails midway leaves the old table as
        it was.  Missing required columns and (unless ``allow_empty``) an input
        with no rows fail before anything is written.  Earlier versions stay where
        they are.  ``since`` is the moment from which the version counts, by default now.

        ``cluster_by`` sorts the rows by these columns over all files and adds Bloom
        filters of them, so that a filter on any of them skips most row groups.  That
        costs one shuffle of the whole table.
        """
        S.require_columns(df, required, f"table {name!r}")
        if not allow_empty and df.isEmpty():
            raise S.EmptyInputError(f"no rows to store in {name!r}; the stored table was kept")
        version = f"{name}__{uuid.uuid4().hex[:12]}"
        folder = self.folder_of(version)
        if cluster_by:
            # The hash spreads rows with equal values, however many there are, over several tasks.
            ranges = df.repartitionByRange(*cluster_by, F.xxhash64(*df.columns))
            df = ranges.sortWithinPartitions(*partition_by, *cluster_by)
        blooms = {f"parquet.bloom.filter.enabled#{c}": "true" for c in cluster_by}
        df.write.options(**_COMPACT, **blooms).partitionBy(*partition_by).parquet(folder)
        self.spark.catalog.createTable(f"{self.database}.{version}", path=folder, source="parquet")
        if partition_by:
            self.spark.catalog.recoverPartitions(f"{self.database}.{version}")
        self._switch(name, version, since)

    def folder_of(self, version: str) -> str:
        return f"{self.spark.catalog.getDatabase(self.database).locationUri.rstrip('/')}/{version}"

    def overwrite_parts(
        self,
        df: DataFrame,
        name: str,
        key: str,
        changed: list[str],
        kept: dict[str, str],
        since: str | None = None,
        properties: dict[str, str] | None = None,
        before_switch: Callable[[dict[str, str]], None] = lambda places: None,
    ) -> dict[str, str]:
        """Replace table ``name``, writing only the rows whose ``key`` is in ``changed``.

        The parts in ``kept`` (value of the key and folder) are taken
        over from an earlier version as they are.  Parts in neither are gone.  The
        catalog holds an entry for every part, so keys are few, such as months.  Returns
        the folder of every part; ``before_switch`` gets them before readers see the new
        version, to write what belongs to it.

        Each task writes the rows that it reads straight to the files of their parts, without
        a shuffle or a sort, so a part has at most one file for each task that met it.
        """
        version = f"{name}__{uuid.uuid4().hex[:12]}"
        folder = self.folder_of(version)
        # Folders are numbered, so that any text can be a key.
        numbers = self.spark.createDataFrame(list(enumerate(changed)), f"__part int, {_quote(key)} string")
        rows = df.join(F.broadcast(numbers), key).select("__part", *[c for c in df.columns if c != key])
        before = self.spark.conf.get(_OPEN_FILES_SETTING)
        self.spark.conf.set(_OPEN_FILES_SETTING, str(_OPEN_FILES))
        try:
            rows.write.options(**_COMPACT).partitionBy("__part").parquet(folder)
        finally:
            self.spark.conf.set(_OPEN_FILES_SETTING, before)
        columns = ", ".join(f"{_quote(f.name)} {f.dataType.simpleString()}" for f in df.schema.fields)
        table = self.qualified(version)
        self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({_quote(key)}) LOCATION {_text(folder)}")
        places = {**kept, **{k: f"{folder}/__part={i}" for i, k in enumerate(changed)}}
        if places:
            parts = " ".join(f"PARTITION ({_quote(key)} = {_text(k)}) LOCATION {_text(v)}" for k, v in places.items())
            self.spark.sql(f"ALTER TABLE {table} ADD {parts}")
        before_switch(places)
        self._switch(name, version, since, properties)
        return places

    def _switch(self, name: str, version: str, since: str | None, properties: dict[str, str] | None = None) -> None:
        """Make ``version``, which is complete, the current one: the only step that readers notice."""
        before = self.version(name)
        moment = since or self.spark.sql("SELECT date_format(current_timestamp(), 'yyyy-MM-dd HH:mm:ss')").first()[0]
        about = {**(properties or {}), _SINCE: moment, **({_BEFORE: before} if before else {})}
        listed = ", ".join(f"{_text(k)} = {_text(v)}" for k, v in about.items())
        self.spark.sql(f"ALTER TABLE {self.qualified(version)} SET TBLPROPERTIES ({listed})")
        self._publish(name, version)

    def _publish(self, name: str, version: str) -> None:
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} TBLPROPERTIES ({_text(_VERSION)} = {_text(version)}) "
            f"AS SELECT * FROM {self.qualified(version)}"
        )

    def append_batch(self, df: DataFrame, name: str, batch: str) -> None:
        """Add the rows of ``df`` to table ``name`` as ``batch``, each batch once.

        Adding the same batch again replaces its own rows, so a writer may repeat
        its last batch after a failure.  A table stored by :meth:`overwrite` keeps its
        rows and is laid out by batch from then on.
        """
        if df.isEmpty():
            if not self.exists(name):
                self.overwrite(df, name, allow_empty=True)
            return
        target = self.qualified(self.version(name) or name)
        if self.exists(name) and BATCH in self.spark.table(target).columns:
            columns = ", ".join(_quote(c) for c in self.read(name).columns)
            df.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {target} PARTITION ({BATCH} = '{batch}') SELECT {columns} FROM {{rows}}", rows=df
            )
            self.spark.catalog.refreshTable(target)
            return
        rows = df.withColumn(BATCH, F.lit(batch))
        if self.exists(name):
            # Read in the session of ``df``: a stream's batches have their own.
            stored = df.sparkSession.table(target)
            rows = stored.withColumn(BATCH, F.lit("base")).unionByName(rows)
        self.overwrite(rows, name, partition_by=(BATCH,))

    def tables(self) -> list[str]:
        return sorted(t.name for t in self.spark.catalog.listTables(self.database) if t.tableType == "VIEW" and not t.isTemporary)

    def inventory(self) -> DataFrame:
        """One row per stored table: ``tabela``, row count ``linhas`` and column count ``colunas``."""
        parts = []
        for name in self.tables():
            table = self.read(name)
            parts.append(
                table.agg(F.count(F.lit(1)).alias("linhas")).select(
                    F.lit(name).alias("tabela"), "linhas", F.lit(len(table.columns)).alias("colunas")
                )
            )
        if not parts:
            return self.spark.createDataFrame([], "tabela string, linhas bigint, colunas int")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def stamp_refresh(self, clock: _dt.datetime | str | None = None) -> DataFrame:
        """Replace the stamp table by one row holding ``clock`` (local time of the session), or the current time.

        Call it only after the hours table was written.  Returns the stored
        stamp with its printed form ``updated_at_txt``.
        """
        if isinstance(clock, _dt.datetime):
            clock = clock.strftime("%Y-%m-%d %H:%M:%S.%f")
        moment = F.current_timestamp() if clock is None else F.to_timestamp(F.lit(clock))
        stamp = self.spark.range(1).select(moment.alias("updated_at"))
        # Exactly one row by construction, so no emptiness check (and no extra job) is needed.
        self.overwrite(stamp, S.STAMP_TABLE, allow_empty=True)
        stored = self.read(S.STAMP_TABLE)
        return stored.select("updated_at", format_stamp("updated_at").alias("updated_at_txt"))

    def latest_refresh(self) -> DataFrame | None:
        """The stored stamp, or ``None`` when the hours or the stamp table is missing."""
        if not (self.exists(S.HOURS_TABLE) and self.exists(S.STAMP_TABLE)):
            return None
        return latest_stamp(self.read(S.STAMP_TABLE).select(format_stamp("updated_at").alias("updated_at")))


def latest_stamp(stamps: DataFrame) -> DataFrame:
    """The greatest ``updated_at`` text stamp (and its ``registros`` when present); no rows when empty.

    Text stamps ``YYYY-MM-DD HH:MM:SS`` sort in time order.  A global
    aggregate keeps one partial row per task, so the log can be any size.
    """
    aggs = [F.max("updated_at").alias("updated_at")]
    if "registros" in stamps.columns:
        aggs.append(F.max_by("registros", "updated_at").alias("registros"))
    return stamps.agg(*aggs).where(F.col("updated_at").isNotNull())
