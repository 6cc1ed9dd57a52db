"""Physical plans: built-in functions only, pushdown into Parquet, one scan where one is enough."""

import os

import pytest

from horimetro import schema as S
from horimetro.operators import aggregates as A
from horimetro.operators import selection as SEL
from horimetro.operators.cleaning import valid_periods
from horimetro.plans import ingest, jobs
from horimetro.session import shuffle_partitions_for
from horimetro.sources.store import TableStore

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _final_plan(df):
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    return text.split("+- == Initial Plan ==")[0]


@pytest.mark.parametrize(
    "name",
    ["kpis", "dashboard_breakdowns", "assignment_status", "facet_values", "order_by_hours", "report_sections",
     "scan_csv_auto_delimiter", "explore_profile", "hours_by_client_period", "share_of_max"],
)
def test_no_python_in_job_plans(spark, sf001, name):
    fn = getattr(jobs, name, None) or getattr(jobs, f"{name}_job")
    plan = _final_plan(fn(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_fact_aggregates_have_no_window(spark, sf001):
    for fn in (jobs.kpis, jobs.hours_by_professional, jobs.dashboard_breakdowns, jobs.hours_by_pair):
        assert "Window" not in _final_plan(fn(spark, sf001))


def test_breakdowns_scan_the_facts_once(spark, sf001):
    plan = _final_plan(jobs.dashboard_breakdowns(spark, sf001))
    assert plan.count("lancamentos.parquet") == 1


def test_explorer_scans_a_table_once(spark, sf001):
    hours = jobs.cleaned_hours(spark, sf001)
    plan = _final_plan(A.column_statistics(hours, [SEL.dynamic_predicate(hours, {S.HORAS: (1.0, 2.0)}, set())]))
    assert plan.count("lancamentos.parquet") == 1


def test_selections_reach_the_stored_table_scan(spark, sf001):
    store = TableStore.fresh(spark, "test-pushdown")
    ingest.refresh_hours(store, jobs.read_input(spark, sf001, S.RAW_HOURS), "2026-01-31 18:05:09",
                         partition_by_period=True)
    stored = valid_periods(store.read(S.HOURS_TABLE))
    sliced = SEL.slice_dashboard(stored, professionals=["x", "y"], periods=["01/2025", "02/2025"])
    plan = _final_plan(A.kpis(sliced))
    pushed = plan.split("PushedFilters: [")[1].split(", ReadSchema")[0]
    assert "In(profissional, [x,y])" in pushed
    assert "PartitionFilters: [" in plan and "mes_ano" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert "ReadSchema: struct<profissional:string,cliente_concatenado:string,horas_em_minutos:double>" in plan


def test_shuffle_partitions_grow_with_input():
    assert shuffle_partitions_for(0, 8) == 16
    assert shuffle_partitions_for(100 * 2**40, 8) == 100 * 2**40 // (128 * 2**20)


def test_tune_sizes_partitions_from_the_input(spark, sf001):
    from horimetro.session import ADAPTIVE_SETTINGS, input_bytes, tune

    keys = list(ADAPTIVE_SETTINGS) + ["spark.sql.shuffle.partitions"]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        path = f"{sf001}/lancamentos.parquet"
        assert input_bytes(spark, path) == os.path.getsize(path)
        parts = tune(spark, path)
        assert parts == 2 * spark.sparkContext.defaultParallelism
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(parts)
        assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
