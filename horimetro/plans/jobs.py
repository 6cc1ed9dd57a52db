"""Ready-to-run jobs over a folder of raw input tables.

Each function takes a ``SparkSession`` and the folder holding the raw
Parquet tables (``lancamentos``, ``alocacao_csv``, ``planos_csv``,
``atualizacoes``) and returns a lazy DataFrame.  Jobs that store tables
write them into a store of their own under the shared folder named by
``spark.checkpoint.dir``, so runs never overwrite each other.
"""

from __future__ import annotations

import logging

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.functions import (
    coerce_number,
    format_count,
    format_hours3,
    format_ptbr,
    format_report_date,
    format_whole_percent,
    is_valid_period,
    parse_decimal_comma,
    parse_number,
    period_key,
    report_file_name,
    round1,
    stamp_date,
    strip_white_space,
)
from horimetro.operators import aggregates as A
from horimetro.operators import allocation as AL
from horimetro.operators import ranking as R
from horimetro.operators import reshape as RS
from horimetro.operators import selection as SEL
from horimetro.operators.cleaning import clean_hours, invalid_period_rows, sheet_grid, valid_entries
from horimetro.plans import dashboard as D
from horimetro.plans import explore as E
from horimetro.plans import ingest as I
from horimetro.plans import report as RP
from horimetro.sources import uploads as U
from horimetro.sources.store import TableStore, latest_stamp, stage

# Clock used by jobs that stamp a refresh, in the session's local time.
REFRESH_CLOCK = "2026-01-31 18:05:09"
# Date printed on reports built by these jobs.
REPORT_DATE = _dt.date(2026, 1, 31)

# Example explorer selections used by the filter jobs.
AREA_VALUES = ["Dados", "BI", "Suporte", ""]
HOURS_RANGE = (1.0, 4.0)
DYNAMIC_FILTERS = {
    S.AREA: ["Dados", "Suporte", "BI", ""],
    S.HORAS: (0.5, 8.0),
    S.MINUTO: (30.0, 480.0),
}
PLAN_FILTERS = {S.MES_ATUAL: (0.0, 100.0)}

log = logging.getLogger(__name__)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw input table of the folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cleaned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every time entry of the folder, cleaned (invalid periods included)."""
    return clean_hours(read_input(spark, data_dir, S.RAW_HOURS))


def valid_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned time entries whose period label is well formed: what every report reads."""
    return valid_entries(read_input(spark, data_dir, S.RAW_HOURS))


def valid_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid entries reduced to counts and hours per professional, client, period and area.

    Jobs that need several views of the hours (spent per pair, name lists,
    breakdowns) read it; it is written once to the shared folder, so they
    scan the facts once.
    """
    keys = [S.PROFISSIONAL, S.CLIENTE_CONCATENADO, S.MES_ANO, S.AREA]
    valid = valid_hours(spark, data_dir)
    return stage(A.hours_cube(valid, keys), "hours-cube")


def coerced_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staffing plan of the folder with its numeric columns parsed."""
    return AL.coerce_allocation_columns(read_input(spark, data_dir, S.RAW_PLAN))


def _stored_hours(spark: SparkSession, data_dir: str) -> tuple[TableStore, DataFrame]:
    store = TableStore.fresh(spark)
    stored = I.refresh_hours(store, read_input(spark, data_dir, S.RAW_HOURS), REFRESH_CLOCK)
    return store, stored


# --- KPIs and breakdowns -------------------------------------------------------------------


def kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry count, total hours and distinct professionals of the valid entries."""
    return A.kpis(valid_hours(spark, data_dir))


def hours_by_professional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours per professional of the valid entries."""
    return A.hours_by(valid_hours(spark, data_dir), S.PROFISSIONAL)


def hours_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours per client of the valid entries."""
    return A.hours_by(valid_hours(spark, data_dir), S.CLIENTE_CONCATENADO)


def hours_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours per period label with its calendar position; empty months are absent."""
    return A.hours_by_period(valid_hours(spark, data_dir)).select(S.MES_ANO, "horas", "ordem")


def hours_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours per business area of the valid entries."""
    return A.hours_by(valid_hours(spark, data_dir), S.AREA)


def hours_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total hours per professional and client: the spent side of every plan comparison."""
    return A.hours_by(valid_hours(spark, data_dir), S.PROFISSIONAL, S.CLIENTE_CONCATENADO)


def hours_by_professional_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours and entry counts per professional."""
    return A.hours_by(valid_hours(spark, data_dir), S.PROFISSIONAL, S.MES_ANO, counts=True)


def hours_by_client_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly hours, entry counts and distinct professionals per client."""
    return A.hours_by(
        valid_hours(spark, data_dir), S.CLIENTE_CONCATENADO, S.MES_ANO, counts=True, professionals=True
    )


def dashboard_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs and hours per professional, client, period, area and pair as one long table."""
    return A.breakdowns(SEL.slice_dashboard(valid_hours(spark, data_dir)))


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selectable filter values (professionals, clients, periods) with their sort positions."""
    return A.facet_values(valid_hours(spark, data_dir))


def period_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last period of the valid entries in calendar order."""
    return A.period_span(valid_hours(spark, data_dir))


def section_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals and group counts under the report's professional and client sections."""
    return A.section_totals(valid_hours(spark, data_dir))


def late_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per professional and period: entries submitted more than a week after their work day."""
    return A.late_submissions(valid_hours(spark, data_dir))


def approx_distinct_professionals(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct professionals of the valid entries."""
    return A.approx_distinct_professionals(valid_hours(spark, data_dir))


def approx_professionals_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct professionals of each period."""
    return A.approx_professionals_by_period(valid_hours(spark, data_dir))


# --- Cleaning steps ------------------------------------------------------------------------


def parse_decimal_comma_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hours cell with its parsed value (decimal comma accepted), rounded to one place."""
    raw = read_input(spark, data_dir, S.RAW_HOURS)
    return raw.select(S.HORAS, parse_decimal_comma(S.HORAS).alias("horas"))


def coerce_number_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each minutes cell with its parsed value (no comma handling), rounded to one place."""
    raw = read_input(spark, data_dir, S.RAW_HOURS)
    return raw.select(S.MINUTO, coerce_number(S.MINUTO).alias("minutos"))


def round1_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hours cell's parsed value before and after rounding to one place, ties to even."""
    raw = read_input(spark, data_dir, S.RAW_HOURS)
    value = parse_number(F.translate(S.HORAS, ",", "."))
    return raw.select(S.HORAS, value.alias("valor"), round1(value).alias("arredondado"))


def trim_period_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month and year cells before and after stripping surrounding white space."""
    grid = sheet_grid(read_input(spark, data_dir, S.RAW_HOURS).select(S.MES, S.ANO))
    return grid.select(
        F.col(S.MES).alias("mes_bruto"),
        F.col(S.ANO).alias("ano_bruto"),
        strip_white_space(S.MES).alias(S.MES),
        strip_white_space(S.ANO).alias(S.ANO),
    )


def period_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stripped month and year cells with the MM/YYYY period label built from them."""
    grid = sheet_grid(read_input(spark, data_dir, S.RAW_HOURS).select(S.MES, S.ANO))
    mes, ano = strip_white_space(S.MES), strip_white_space(S.ANO)
    return grid.select(mes.alias(S.MES), ano.alias(S.ANO), period_key(mes, ano).alias(S.MES_ANO))


def valid_periods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned entries whose period label is two digits, a slash and four digits."""
    return valid_hours(spark, data_dir)


def invalid_period_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: cleaned entries hidden from reports because their period is malformed."""
    return invalid_period_rows(cleaned_hours(spark, data_dir))


def scan_sheet_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time entries as a worksheet text grid: text kept exactly, nulls as empty text."""
    return sheet_grid(read_input(spark, data_dir, S.RAW_HOURS))


# --- Selections and explorer ---------------------------------------------------------------


def slice_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard detail rows with every selection set to all values."""
    return SEL.slice_dashboard(valid_hours(spark, data_dir))


def slice_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows behind the report with every selection set to all values."""
    return SEL.slice_report(valid_hours(spark, data_dir))


def slice_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan lines kept by the dashboard's default selections (names with valid hours)."""
    return SEL.slice_allocation(coerced_plan(spark, data_dir), valid_cube(spark, data_dir))


def filter_by_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entries whose area is one of a few values."""
    return SEL.filter_by_values(cleaned_hours(spark, data_dir), S.AREA, AREA_VALUES)


def filter_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entries whose hours lie in a closed range."""
    return SEL.filter_by_range(cleaned_hours(spark, data_dir), S.HORAS, *HOURS_RANGE)


def filter_dynamic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored entries kept by the explorer's combined value-list and range filters."""
    return SEL.filter_dynamic(cleaned_hours(spark, data_dir), DYNAMIC_FILTERS)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows stored, rows passing the period check, and valid rows with positive hours."""
    return A.row_counts(
        cleaned_hours(spark, data_dir), is_valid_period(S.MES_ANO), F.col(S.HORAS) > 0
    )


def numeric_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range and constancy of every numeric column of the stored hours and plan."""
    hours = A.numeric_bounds(cleaned_hours(spark, data_dir)).select(F.lit("horas").alias("tabela"), "*")
    plan = A.numeric_bounds(coerced_plan(spark, data_dir)).select(F.lit("alocacao").alias("tabela"), "*")
    return hours.unionByName(plan)


def explore_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer profile of the stored hours: distinct counts of text columns, ranges of numeric ones."""
    return A.profile_columns(cleaned_hours(spark, data_dir))


def explore_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explorer over the stored hours and the stored plan: column profiles with total and kept rows."""
    parts = []
    for name, table, filters in (
        ("horas", cleaned_hours(spark, data_dir), DYNAMIC_FILTERS),
        ("alocacao", coerced_plan(spark, data_dir), PLAN_FILTERS),
    ):
        found = E.explore(table, filters)
        parts.append(A.attach_scalars(found.profile, found.counts).select(F.lit(name).alias("tabela"), "*"))
    return parts[0].unionByName(parts[1])


# --- Plan versus actual --------------------------------------------------------------------


def coerce_allocation_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan with each known numeric column parsed, failures as 0, unrounded."""
    return coerced_plan(spark, data_dir)


def allocated_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each plan line's allocated hours for the current month."""
    return AL.with_allocated_hours(coerced_plan(spark, data_dir)).select(
        S.PROFISSIONAL, S.CLIENTE, S.MES_ATUAL, S.HORAS_MES, S.HORAS_ALOCADAS
    )


def plan_vs_actual_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard comparison: selected plan lines, spent hours, balance floored at zero."""
    return D.plan_vs_actual_dashboard(coerced_plan(spark, data_dir), valid_cube(spark, data_dir))


def plan_vs_actual_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comparison: every plan line, spent hours, signed balance."""
    return RP.plan_vs_actual_report(coerced_plan(spark, data_dir), SEL.slice_report(valid_hours(spark, data_dir)))


def plan_vs_actual_concat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report comparison matching professional and client glued into one text key."""
    return RP.plan_vs_actual_report(coerced_plan(spark, data_dir), valid_hours(spark, data_dir), key=AL.CONCAT_KEY)


def assignment_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every plan line: allocated, spent, signed balance, percent used and status."""
    return RP.assignment_status(coerced_plan(spark, data_dir), valid_hours(spark, data_dir))


def remaining_clipped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard balance of each plan line, never below zero."""
    return plan_vs_actual_dashboard(spark, data_dir).select(
        S.PROFISSIONAL, S.CLIENTE, S.HORAS_ALOCADAS, S.HORAS_GASTAS, S.HORAS_RESTANTES
    )


def remaining_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report balance of each plan line, negative when over budget."""
    return plan_vs_actual_report(spark, data_dir).select(
        S.PROFISSIONAL, S.CLIENTE, S.HORAS_ALOCADAS, S.HORAS_GASTAS, S.HORAS_RESTANTES
    )


def utilization_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of each plan line's allocation used, with its budget status."""
    return AL.with_utilization(plan_vs_actual_report(spark, data_dir)).select(
        S.PROFISSIONAL, S.CLIENTE, S.HORAS_ALOCADAS, S.HORAS_GASTAS, S.PCT_USADO, "codigo", "status"
    )


def total_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net remaining hours of the whole plan; overruns offset slack."""
    return AL.total_remaining(plan_vs_actual_report(spark, data_dir))


def comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard's comparison table with a 'professional / client' label."""
    return AL.comparison_table(plan_vs_actual_dashboard(spark, data_dir))


def unpivot_spent_remaining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stacked-bar rows of the dashboard comparison: spent and remaining per plan line."""
    return RS.unpivot_spent_remaining(plan_vs_actual_dashboard(spark, data_dir))


def order_by_stack_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison labels ranked by spent plus remaining hours."""
    return R.order_by_stack_total(unpivot_spent_remaining(spark, data_dir))


# --- Matrix, ordering and shares -----------------------------------------------------------


def pivot_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Professional-by-client grid of hours, missing pairs as 0."""
    return RS.pivot_matrix(hours_by_pair(spark, data_dir))


def hours_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of every professional with every client, in blocks of 100 client columns."""
    return RS.hours_matrix(stage(hours_by_pair(spark, data_dir), "hours-by-pair"))


def unpivot_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart cells of the professional-by-client grid: pairs with positive hours."""
    return RS.unpivot_positive(hours_by_pair(spark, data_dir))


def order_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid periods with their calendar position."""
    return R.order_periods(valid_hours(spark, data_dir))


def order_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients ranked by total hours, largest first."""
    return R.order_by_hours(hours_by_client(spark, data_dir), S.CLIENTE_CONCATENADO).select(
        S.CLIENTE_CONCATENADO, "horas", "posicao"
    )


def _share_of_max(by_professional: DataFrame) -> DataFrame:
    top = by_professional.agg(F.max("horas").alias("__max"))
    with_top = A.attach_scalars(by_professional, top)
    pct = F.when(F.col("__max") > 0, F.col("horas") / F.col("__max") * F.lit(100.0)).otherwise(F.lit(0.0))
    return with_top.withColumn("pct", pct).drop("__max")


def share_of_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each professional's hours as a percentage of the largest professional's hours."""
    shares = _share_of_max(hours_by_professional(spark, data_dir))
    return shares.select(S.PROFISSIONAL, "horas", "pct", format_whole_percent("pct").alias("pct_txt"))


# --- Printed forms -------------------------------------------------------------------------


def format_ptbr_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client hour totals printed in Brazilian number format."""
    return hours_by_client(spark, data_dir).select(
        S.CLIENTE_CONCATENADO, "horas", format_ptbr("horas").alias("horas_txt")
    )


def format_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per professional: hours with three decimals, share as a whole percent, entry count with commas."""
    rows = valid_hours(spark, data_dir)
    per_prof = A.hours_by(rows, S.PROFISSIONAL, counts=True)
    shares = _share_of_max(per_prof)
    return shares.select(
        S.PROFISSIONAL,
        format_hours3("horas").alias("horas_txt"),
        format_whole_percent("pct").alias("pct_txt"),
        format_count("registros").alias("registros_txt"),
    )


def format_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh stamps printed as the report date and the report file-name date."""
    stamps = read_input(spark, data_dir, S.RAW_STAMPS)
    day = stamp_date("updated_at")
    return stamps.select(
        "updated_at", format_report_date(day).alias("data_txt"), report_file_name(day).alias("nome_arquivo")
    )


# --- Stored tables -------------------------------------------------------------------------


def refresh_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the time entries, replace the stored hours table and stamp the refresh."""
    return _stored_hours(spark, data_dir)[1]


def overwrite_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the cleaned entries twice under one name; the second write replaces the first."""
    store = TableStore.fresh(spark)
    cleaned = cleaned_hours(spark, data_dir)
    store.overwrite(cleaned, S.HOURS_TABLE, required=S.HOURS_REQUIRED)
    store.overwrite(cleaned, S.HOURS_TABLE, required=S.HOURS_REQUIRED)
    return store.read(S.HOURS_TABLE)


def stamp_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh stamp written after storing the hours, with its printed form."""
    store, _ = _stored_hours(spark, data_dir)
    stamp = store.read(S.STAMP_TABLE)
    return stamp.select("updated_at", F.date_format("updated_at", "yyyy-MM-dd HH:mm:ss").alias("updated_at_txt"))


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored hours read back by name after a refresh."""
    store, _ = _stored_hours(spark, data_dir)
    return store.read(S.HOURS_TABLE)


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the stored hours, plan and stamp tables."""
    store, _ = _stored_hours(spark, data_dir)
    I.load_allocation(store, read_input(spark, data_dir, S.RAW_PLAN))
    return store.inventory()


def latest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent refresh stamp of the log and the rows it loaded."""
    return latest_stamp(read_input(spark, data_dir, S.RAW_STAMPS))


def load_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plan cells coerced and stored as the plan table."""
    return I.load_allocation(TableStore.fresh(spark), read_input(spark, data_dir, S.RAW_PLAN))


def load_allocation_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest uploaded plan file parsed, coerced and stored; a rejected file stores nothing."""
    return I.load_allocation_upload(TableStore.fresh(spark), read_input(spark, data_dir, S.RAW_UPLOADS))


def scan_csv_auto_delimiter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text cells of every readable uploaded plan file, by file and line; unreadable files are logged."""
    lines = read_input(spark, data_dir, S.RAW_UPLOADS)
    problems = stage(U.upload_problems(lines), "upload-problems")
    for problem in problems.toLocalIterator():
        log.warning("plan file %s can't be read: %s", problem["arquivo_id"], problem["motivo"])
    return U.parse_uploads(lines, problems=problems)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten smallest rows of the plan upload before coercion, with their positions."""
    return R.preview(read_input(spark, data_dir, S.RAW_PLAN).select(*S.PLAN_COLUMNS))


# --- Dashboard, report, explorer -----------------------------------------------------------


def dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard with every selection 'all': breakdowns plus one row per compared plan line."""
    return D.dashboard(valid_hours(spark, data_dir), coerced_plan(spark, data_dir)).long_table()


def _report(spark: SparkSession, data_dir: str, *tables: str) -> RP.Report:
    report = RP.report_tables(valid_hours(spark, data_dir), coerced_plan(spark, data_dir), REPORT_DATE)
    return report.freeze(TableStore.fresh(spark, "report"), tables=tables)


def report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header for every period and professional, stored as a snapshot."""
    return _report(spark, data_dir, "summary").summary


def report_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked report sections for every period and professional, stored as a snapshot."""
    return _report(spark, data_dir, "sections").sections


def report_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's plan statuses, with the net balance and period span of the header attached."""
    report = _report(spark, data_dir, "summary", "sections", "statuses")
    header = report.summary.select("periodo", "saldo", "data_txt")
    return A.attach_scalars(report.statuses, header)
