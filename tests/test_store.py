"""Stored snapshot tables: replacement, rejected loads, stamps and the inventory."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.operators.cleaning import clean_hours
from horimetro.plans import ingest, jobs
from horimetro.sources.store import TableStore, latest_stamp

from tests import fixtures as FX


@pytest.fixture()
def store(spark):
    return TableStore.fresh(spark, "test-store")


def test_refresh_replaces_hours_and_stamps_after(spark, store):
    assert store.read(S.HOURS_TABLE) is None and store.latest_refresh() is None
    raw = FX.raw_hours(spark)
    stored = ingest.refresh_hours(store, raw, "2026-01-31 18:05:09")
    assert stored.count() == len(FX.RAW_HOURS)
    ingest.refresh_hours(store, raw, "2026-02-01 08:00:00")
    assert store.read(S.HOURS_TABLE).count() == len(FX.RAW_HOURS)
    stamp = store.read(S.STAMP_TABLE)
    assert stamp.count() == 1 and stamp.columns == ["updated_at"]
    assert store.latest_refresh().first().updated_at == "2026-02-01 08:00:00"
    assert stored.columns == list(S.CLEANED_HOURS_COLUMNS)


def test_rejected_loads_keep_the_old_table(spark, store):
    raw = FX.raw_hours(spark)
    ingest.refresh_hours(store, raw, "2026-01-31 18:05:09")
    with pytest.raises(S.EmptyInputError):
        ingest.refresh_hours(store, raw.limit(0), "2026-02-01 00:00:00")
    with pytest.raises(S.MissingColumnsError):
        ingest.refresh_hours(store, raw.drop(S.HORAS), "2026-02-01 00:00:00")
    assert store.read(S.HOURS_TABLE).count() == len(FX.RAW_HOURS)
    assert store.latest_refresh().first().updated_at == "2026-01-31 18:05:09"
    with pytest.raises(S.MissingColumnsError):
        ingest.load_allocation(store, FX.raw_plan(spark).drop(S.HORAS_MES))
    assert store.read(S.PLAN_TABLE) is None


def test_replacement_changes_schema_too(spark, store):
    store.overwrite(spark.createDataFrame([(1, "a")], "x int, y string"), "t")
    store.overwrite(spark.createDataFrame([(2.5,)], "z double"), "t")
    back = store.read("t")
    assert back.columns == ["z"] and [r.z for r in back.collect()] == [2.5]


def test_inventory_lists_only_written_tables(spark, store):
    ingest.refresh_hours(store, FX.raw_hours(spark), "2026-01-31 18:05:09")
    spark.range(3).createOrReplaceTempView("not_a_stored_table")
    inventory = {r.tabela: (r.linhas, r.colunas) for r in store.inventory().collect()}
    assert inventory == {"horas": (12, 11), "metadata": (1, 1)}
    ingest.load_allocation(store, FX.raw_plan(spark))
    inventory = {r.tabela: (r.linhas, r.colunas) for r in store.inventory().collect()}
    assert inventory["alocacao"] == (len(FX.PLAN), 8)


def test_latest_stamp_of_a_log(spark):
    log = spark.createDataFrame(
        [("2024-01-02 10:00:00", 5), ("2025-03-01 09:00:00", 7), ("2023-12-31 23:59:59", 9)],
        "updated_at string, registros long",
    )
    assert tuple(latest_stamp(log).first()) == ("2025-03-01 09:00:00", 7)
    assert latest_stamp(log.limit(0)).count() == 0


def test_refresh_counts_rows_while_writing(spark, store):
    from pyspark.sql import Observation

    seen = Observation("refresh")
    ingest.refresh_hours(store, FX.raw_hours(spark), "2026-01-31 18:05:09", observation=seen)
    assert seen.get == {"carregadas": 12, "validas": 9}


def test_frozen_report_does_not_follow_later_loads(spark, store):
    import datetime

    from horimetro.operators.allocation import coerce_allocation_columns
    from horimetro.operators.cleaning import valid_periods
    from horimetro.plans import report

    hours = ingest.refresh_hours(store, FX.raw_hours(spark), "2026-01-31 18:05:09")
    plan = coerce_allocation_columns(FX.raw_plan(spark))
    frozen = report.report_tables(valid_periods(hours), plan, datetime.date(2026, 1, 31)).freeze(store)
    before = tuple(frozen.summary.first())
    ingest.refresh_hours(store, FX.raw_hours(spark).limit(3), "2026-02-01 00:00:00")
    assert tuple(frozen.summary.first()) == before
    assert before[1:4] == (9, 23.7, 4) and before[4] == 36.3


def test_dashboard_and_report_from_the_store(spark, store):
    import datetime

    from horimetro.operators.allocation import coerce_allocation_columns
    from horimetro.operators.cleaning import clean_hours, valid_periods
    from horimetro.plans import dashboard, report

    assert dashboard.dashboard_from_store(store) is None
    ingest.refresh_hours(store, FX.raw_hours(spark), "2026-01-31 18:05:09", partition_by_period=True)
    without_plan = dashboard.dashboard_from_store(store)
    assert without_plan.comparison is None
    ingest.load_allocation(store, FX.raw_plan(spark))
    stored = dashboard.dashboard_from_store(store, periods=["03/2025", "02/2025"])
    direct = dashboard.dashboard(
        valid_periods(clean_hours(FX.raw_hours(spark))), coerce_allocation_columns(FX.raw_plan(spark)),
        periods=["03/2025", "02/2025"],
    )
    def rows(df):
        return sorted(tuple((x is None, x) for x in r) for r in df.collect())

    assert rows(stored.long_table()) == rows(direct.long_table())
    day = datetime.date(2026, 1, 31)
    from_store = report.report_from_store(store, day)
    assert tuple(from_store.summary.first())[1:5] == (9, 23.7, 4, 36.3)


def test_failed_write_keeps_the_stored_table(spark, scratch):
    store = TableStore(spark, database="horimetro_failed_write", location=scratch)
    store.overwrite(spark.range(3), "numeros")
    broken = spark.range(100, numPartitions=4).select(F.expr("if(id = 99, raise_error('made to fail'), id)").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        store.overwrite(broken, "numeros", allow_empty=True)
    assert sorted(r.id for r in store.read("numeros").collect()) == [0, 1, 2]


def test_readers_see_the_old_or_the_new_table(spark, store, monkeypatch):
    store.overwrite(spark.range(3), "numeros", since="2026-01-01 00:00:00")
    opened = store.read("numeros")

    def stop(*_):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as m:
        m.setattr(store, "_publish", stop)
        with pytest.raises(RuntimeError):
            store.overwrite(spark.range(5), "numeros")
    assert store.read("numeros").count() == 3 and store.tables() == ["numeros"]
    store.overwrite(spark.range(7), "numeros", since="2026-02-01 00:00:00")
    assert (store.read("numeros").count(), opened.count()) == (7, 3)
    # The version that never became current isn't part of the history.
    counts = [store.read("numeros", as_of=f"{day} 12:00:00") for day in ("2025-12-31", "2026-01-15", "2026-02-01")]
    assert [c and c.count() for c in counts] == [None, 3, 7]


def _rows(df):
    return sorted((tuple((x is None, x) for x in r) for r in df.collect()), key=repr)


def _month_files(store):
    stored = store.spark.table(store.qualified(store.version(S.HOURS_TABLE)))  # views don't show files
    paths = stored.select(S.MES_ANO, F.col("_metadata.file_path").alias("file")).distinct().collect()
    return {(r[0], r[1]) for r in paths}


def test_only_changed_months_are_rewritten(spark, store):
    raw = FX.raw_hours(spark)
    first = ingest.refresh_changed_months(store, raw, "2026-01-01 00:00:00").collect()
    assert all(r.alterado and r.registros_antes == 0 for r in first) and len(first) == len(set(FX.EXPECTED_PERIODS))
    before = _month_files(store)
    # One note changes in February, one entry of March is sent twice, and December leaves the worksheet.
    later = raw.withColumn(S.DESCRICAO, F.when(F.col(S.HORAS) == "10,5", "new").otherwise(F.col(S.DESCRICAO)))
    later = later.where(F.trim(S.MES) != "12").union(later.where(F.col(S.HORAS) == "3")).repartition(3)
    changes = {r.mes_ano: tuple(r)[1:] for r in ingest.refresh_changed_months(store, later, "2026-01-02 00:00:00").collect()}
    assert {m for m, c in changes.items() if c[2]} == {"02/2025", "03/2025", "12/2024"}
    assert changes["02/2025"] == (2, 2, True) and changes["03/2025"] == (3, 4, True) and changes["12/2024"] == (1, 0, True)
    after = _month_files(store)
    assert {m for m, _ in after - before} == {"02/2025", "03/2025"}
    whole = ingest.refresh_hours(TableStore.fresh(spark), later, "2026-01-02 00:00:00")
    assert store.read(S.HOURS_TABLE).columns == whole.columns and _rows(store.read(S.HOURS_TABLE)) == _rows(whole)
    assert _rows(store.read(S.HOURS_TABLE, as_of="2026-01-01 09:00:00")) == _rows(
        ingest.refresh_hours(TableStore.fresh(spark), raw, "2026-01-01 00:00:00")
    )
    again = ingest.refresh_changed_months(store, later, "2026-01-03 00:00:00")
    assert again.where("alterado").isEmpty() and _month_files(store) == after
    assert store.latest_refresh().first().updated_at == "2026-01-03 00:00:00"
    with pytest.raises(S.EmptyInputError):
        ingest.refresh_changed_months(store, raw.limit(0), "2026-01-04 00:00:00")
    assert _month_files(store) == after


def test_parts_are_written_where_their_rows_are_read(spark, store):
    rows = spark.range(0, 400, 1, 4).select("id", (F.col("id") % 3).cast("string").alias("mes"))
    places = store.overwrite_parts(rows, "numeros", "mes", ["0", "1", "2"], {})
    assert sorted(r.id for r in store.read("numeros").collect()) == list(range(400)) and len(places) == 3
    files = spark.table(store.qualified(store.version("numeros"))).select(F.floor(F.col("id") / 100).alias("task"), "_metadata.file_path")
    assert files.distinct().count() == files.select("file_path").distinct().count() == 12


def test_repeated_names_take_little_room(spark, store):
    names = F.sha2((F.xxhash64("id") % 20000).cast("string"), 256)  # in no order, 2.5 MB of different ones
    store.overwrite(spark.range(0, 400000, 1, 1).select(names.alias("nome")), "nomes")
    folder = store.folder_of(store.version("nomes")).removeprefix("file:")
    columns = [pq.ParquetFile(f).metadata.row_group(0).column(0) for f in glob.glob(f"{folder}/*.parquet")]
    assert sum(c.total_compressed_size for c in columns) < 4_000_000


def test_a_table_stored_whole_is_compared_too(spark, store):
    raw = FX.raw_hours(spark)
    ingest.refresh_hours(store, raw, "2026-01-01 00:00:00")
    assert ingest.refresh_changed_months(store, raw, "2026-01-02 00:00:00").where("alterado").isEmpty()
    assert store.read(S.HOURS_TABLE).count() == len(FX.RAW_HOURS)


def test_summary_of_loads_serves_the_dashboard(spark, store):
    from horimetro.plans import dashboard

    stored = ingest.refresh_hours(store, FX.raw_hours(spark), "2026-01-31 18:05:09")
    ingest.load_allocation(store, FX.raw_plan(spark))
    early = F.col(S.PROFISSIONAL) < "B"
    ingest.add_to_cube(store, stored.where(early), replace=True)
    cube = ingest.add_to_cube(store, stored.where(~early))
    assert cube.agg(F.sum("registros")).first()[0] == sum(FX.EXPECTED_VALID)
    for selection in ({}, {"professionals": ["Ana", ""], "periods": ["01/2025", "03/2025"]}):
        usual, fast = (dashboard.dashboard_from_store(store, use_cube=c, **selection).long_table() for c in (False, True))
        assert _rows(fast) == _rows(usual)
        assert f".{S.HOURS_TABLE}__" not in fast._jdf.queryExecution().toString()


def test_clustered_hours_are_read_in_part(spark, sf001):
    raw = jobs.read_input(spark, sf001, S.RAW_HOURS)
    store, setting = TableStore.fresh(spark, "test-clusters"), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small data would end up in a single file
    try:
        stored = ingest.refresh_hours(store, raw, "2026-01-31 18:05:09", cluster=True)
    finally:
        spark.conf.set(setting, before)
    plain = clean_hours(raw)
    assert stored.exceptAll(plain).isEmpty() and plain.exceptAll(stored).isEmpty()
    folder = store.folder_of(store.version(S.HOURS_TABLE)).removeprefix("file:")
    place = stored.columns.index(S.CLIENTE_CONCATENADO)
    groups = []
    for name in glob.glob(f"{folder}/*.parquet"):
        about = pq.ParquetFile(name).metadata
        groups += [about.row_group(i).column(place).statistics for i in range(about.num_row_groups)]
    assert len(groups) == 8
    clients = stored.groupBy(S.CLIENTE_CONCATENADO).count().where(f"{S.CLIENTE_CONCATENADO} IS NOT NULL").orderBy("count").limit(20)
    for client, _ in clients.collect():
        assert sum(g.min <= client <= g.max for g in groups) <= 2
