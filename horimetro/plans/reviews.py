"""Reviews of plans, hours and names beyond the dashboard and the report.

Each function takes a ``SparkSession`` and the folder with the raw tables.
Hours are summed per key before any join, so a person or client with very many
entries costs one row there.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from horimetro import schema as S
from horimetro.functions import format_ptbr, is_valid_period, parse_decimal_comma, period_key, round1, strip_white_space
from horimetro.functions.numbers import NUMBER_PATTERN
from horimetro.functions.periods import period_order_key
from horimetro.operators import allocation as AL
from horimetro.operators.aggregates import WORK_DAY_PATTERN, distinct_values
from horimetro.operators.ranking import with_positions
from horimetro.plans import jobs
from horimetro.sources import uploads as U
from horimetro.sources.store import TableStore

PLAN_LINES_TABLE = "linhas_de_planos"


def _planned(plan: DataFrame, *keys: str) -> DataFrame:
    return plan.groupBy(*keys).agg(round1(F.sum(AL.allocated_hours_column())).alias(S.HORAS_ALOCADAS))


def _spent(rows: DataFrame, *keys: Column | str) -> DataFrame:
    return rows.groupBy(*keys).agg(round1(F.sum(S.HORAS)).alias(S.HORAS_GASTAS))


def utilization_by_professional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocated and spent hours of everyone in the plan over all clients, with the budget status.

    Hours spent on clients outside the plan count too, each entry once.
    """
    plan = jobs.coerced_plan(spark, data_dir).where(F.col(S.PROFISSIONAL).isNotNull())
    spent = _spent(jobs.valid_hours(spark, data_dir), S.PROFISSIONAL)
    both = _planned(plan, S.PROFISSIONAL).join(spent, S.PROFISSIONAL, "left").fillna(0.0, [S.HORAS_GASTAS])
    return AL.with_utilization(both).drop("codigo")


def unplanned_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours and entries of every professional and client that no plan line names together."""
    pairs = jobs.valid_hours(spark, data_dir).groupBy(S.PROFISSIONAL, S.CLIENTE_CONCATENADO)
    worked = pairs.agg(round1(F.sum(S.HORAS)).alias("horas"), F.count(F.lit(1)).alias("registros"))
    planned = jobs.read_input(spark, data_dir, S.RAW_PLAN).select(
        S.PROFISSIONAL, F.col(S.CLIENTE).alias(S.CLIENTE_CONCATENADO)
    )
    return worked.join(planned, [S.PROFISSIONAL, S.CLIENTE_CONCATENADO], "left_anti")


def report_plan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's plan table as printed: hours in Brazilian format and the status of every plan line."""
    printed = {"alocadas": S.HORAS_ALOCADAS, "gastas": S.HORAS_GASTAS, "restantes": S.HORAS_RESTANTES}
    return jobs.assignment_status(spark, data_dir).select(
        S.PROFISSIONAL, S.CLIENTE, *(format_ptbr(round1(c)).alias(name) for name, c in printed.items()), "status"
    )


def engagement_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, spent and remaining hours of every planned engagement, and the month in which it went over.

    Later corrections don't take an overrun back.
    """
    pair, total = [S.PROFISSIONAL, S.CLIENTE], F.col(S.HORAS_TOTAIS)
    plan = jobs.coerced_plan(spark, data_dir).where(F.col(S.PROFISSIONAL).isNotNull() & F.col(S.CLIENTE).isNotNull())
    engaged = plan.groupBy(*pair).agg(round1(F.sum(S.HORAS_TOTAIS)).alias(S.HORAS_TOTAIS))
    months = jobs.valid_hours(spark, data_dir).groupBy(
        S.PROFISSIONAL, F.col(S.CLIENTE_CONCATENADO).alias(S.CLIENTE), S.MES_ANO
    )
    worked = engaged.join(months.agg(F.sum(S.HORAS).alias("hours")), pair, "left")
    so_far = round1(F.sum("hours").over(Window.partitionBy(*pair).orderBy(period_order_key(S.MES_ANO))))
    month = F.struct(period_order_key(S.MES_ANO).alias("key"), S.MES_ANO)
    over = worked.withColumn("over", F.when((total > 0) & (so_far > total), month))
    spent = round1(F.coalesce(F.sum("hours"), F.lit(0.0))).alias(S.HORAS_GASTAS)
    return over.groupBy(*pair, S.HORAS_TOTAIS).agg(spent, F.min("over").alias("over")).select(
        *pair, S.HORAS_TOTAIS, S.HORAS_GASTAS,
        round1(total - F.col(S.HORAS_GASTAS)).alias(S.HORAS_RESTANTES),
        F.col(f"over.{S.MES_ANO}").alias("mes_excedido"),
    )


def _current_team_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each team's latest upload for each month, with numbers parsed."""
    lines = jobs.read_input(spark, data_dir, S.RAW_TEAM_PLANS)
    latest = lines.groupBy(S.EQUIPE, S.MES_ANO).agg(F.max(U.ARQUIVO_ID).alias(U.ARQUIVO_ID))
    return AL.coerce_allocation_columns(lines.join(latest, latest.columns, "left_semi"))


def monthly_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each professional's month is planned over all teams and clients, and what is free."""
    plan = _current_team_plans(spark, data_dir).where(F.col(S.PROFISSIONAL).isNotNull())
    share = round1(F.sum(S.MES_ATUAL))
    return plan.groupBy(S.MES_ANO, S.PROFISSIONAL).agg(
        share.alias("ocupacao_pct"),
        round1(100.0 - share).alias("livre_pct"),
        round1(F.sum(AL.allocated_hours_column())).alias(S.HORAS_ALOCADAS),
        F.count_distinct(S.CLIENTE).alias("clientes"),
        F.count_distinct(S.EQUIPE).alias("equipes"),
    )


def monthly_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned hours of each month, professional and client against the hours spent in that month.

    A team's plan of a month is its latest upload for that month.
    """
    plan = _current_team_plans(spark, data_dir)
    current = plan.where(F.col(S.PROFISSIONAL).isNotNull() & F.col(S.CLIENTE).isNotNull())
    keys = [S.MES_ANO, S.PROFISSIONAL, S.CLIENTE]
    spent = _spent(
        jobs.valid_hours(spark, data_dir), S.MES_ANO, S.PROFISSIONAL, F.col(S.CLIENTE_CONCATENADO).alias(S.CLIENTE)
    )
    both = _planned(current, *keys).join(spent, keys, "left").fillna(0.0, [S.HORAS_GASTAS])
    balance = both.withColumn(S.HORAS_RESTANTES, AL.remaining_signed())
    return AL.with_utilization(balance).drop("codigo")


def plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours of every assignment in each upload of a team and in the team's upload before it.

    The lines of all uploads are kept in a stored table.  Hours are null where the
    upload doesn't have the assignment: new ones have none before, removed ones none now.
    """
    store = TableStore.fresh(spark, "plan-history")
    store.overwrite(
        AL.coerce_allocation_columns(jobs.read_input(spark, data_dir, S.RAW_TEAM_PLANS)), PLAN_LINES_TABLE, allow_empty=True
    )
    lines = store.read(PLAN_LINES_TABLE)
    upload, pair = [S.EQUIPE, U.ARQUIVO_ID], [S.PROFISSIONAL, S.CLIENTE]
    following = F.lead(U.ARQUIVO_ID).over(Window.partitionBy(S.EQUIPE).orderBy(U.ARQUIVO_ID))
    uploads = lines.select(*upload).distinct().withColumn("seguinte", following)
    hours = _planned(lines, *upload, *pair).join(uploads, upload)
    # Each assignment counts for its own upload and, as the hours before, for the next one.
    none = F.lit(None).cast("double")
    now = F.struct(F.col(U.ARQUIVO_ID).alias("id"), F.col(S.HORAS_ALOCADAS).alias("now"), none.alias("before"))
    later = F.struct(F.col("seguinte").alias("id"), none.alias("now"), F.col(S.HORAS_ALOCADAS).alias("before"))
    both = hours.select(S.EQUIPE, *pair, F.explode(F.array(now, later)).alias("e")).where("e.id IS NOT NULL")
    return both.groupBy(S.EQUIPE, F.col("e.id").alias(U.ARQUIVO_ID), *pair).agg(
        F.max("e.now").alias(S.HORAS_ALOCADAS), F.max("e.before").alias("horas_anteriores")
    )


def _work_day() -> Column:
    """The work day as a date; null unless the cell is an existing day written ``dd/mm/yyyy``."""
    return F.when(F.col(S.DATA).rlike(WORK_DAY_PATTERN), F.try_to_date(S.DATA, "dd/MM/yyyy"))


def hours_as_of_refresh(spark: SparkSession, data_dir: str, time_zone: str = "UTC") -> DataFrame:
    """Entries, hours and professionals of each month as every past refresh saw them.

    A refresh saw what was submitted by then.  Lines typed by hand count from the start of
    their work day, and from the first refresh on if that day can't be read.  ``time_zone``
    is that of the refresh stamps and work days.

    Each entry is given the first refresh that saw it, found among those of its day or the
    next day with any.  Only the sums of each month then run on from refresh to refresh.
    """
    zone = F.lit(f" {time_zone}")
    at = F.unix_micros(F.concat("updated_at", zone).cast("timestamp"))
    stamps = jobs.read_input(spark, data_dir, S.RAW_STAMPS).select("updated_at").distinct().withColumn("at", at)
    refreshes = with_positions(stamps, ["at", "updated_at"], "refresh")
    start, count = refreshes.agg(F.min("at"), F.count(F.lit(1))).first()

    def day(moment: Column | str) -> Column:
        return F.floor(F.col(moment) / 86_400_000_000)

    # One row per calendar day, however many refreshes there are.
    days = refreshes.groupBy(day("at").alias("day")).agg(F.array_sort(F.collect_list(F.struct("at", "refresh"))).alias("next"))
    before = F.lag("day").over(Window.orderBy("day"))
    days = days.withColumn("before", before).select(F.explode(F.sequence(F.coalesce(F.col("before") + 1, "day"), "day")).alias("day"), "next")

    typed = F.concat(_work_day().cast("string"), F.lit(" 00:00:00"), zone).cast("timestamp")
    sent = F.greatest(F.unix_micros(F.coalesce(S.CARIMBO, typed)), F.lit(start).cast("long"))
    entries = jobs.valid_hours(spark, data_dir).select(S.MES_ANO, S.PROFISSIONAL, S.HORAS, sent.alias("sent"))
    saw = F.filter("next", lambda r: r["at"] >= F.col("sent"))
    first = F.coalesce(F.get(saw, F.lit(0))["refresh"], F.element_at("next", -1)["refresh"] + 1)
    seen = entries.withColumn("day", day("sent")).join(days, "day").withColumn("refresh", first).where(F.col("refresh") <= count)

    people = seen.groupBy(S.MES_ANO, S.PROFISSIONAL, "refresh").agg(F.count(F.lit(1)).alias("n"), F.sum(S.HORAS).alias("hours"))
    new = F.col("refresh") == F.min("refresh").over(Window.partitionBy(S.MES_ANO, S.PROFISSIONAL))
    added = people.withColumn("new", new).groupBy(S.MES_ANO, "refresh").agg(
        F.sum("n").alias("n"), F.sum("hours").alias("hours"), F.count_if("new").alias("new")
    )
    by_month = Window.partitionBy(S.MES_ANO).orderBy("refresh")
    figures = added.select(
        S.MES_ANO,
        F.sum("n").over(by_month).alias("registros"),
        round1(F.sum("hours").over(by_month)).alias("horas"),
        F.sum("new").over(by_month).alias("profissionais"),
        "refresh",
        F.coalesce(F.lead("refresh").over(by_month) - 1, F.lit(count)).alias("last"),
    )
    each = figures.withColumn("refresh", F.explode(F.sequence(F.col("refresh").cast("long"), F.col("last").cast("long"))))
    return each.join(refreshes, "refresh").select("updated_at", S.MES_ANO, "registros", "horas", "profissionais")


def _working_days_before(day: Column) -> Column:
    """How many days from Monday to Friday lie between a fixed Monday and ``day``."""
    passed = F.date_diff(day, F.lit("1970-01-05").cast("date"))
    return F.floor(passed / 7) * 5 + F.least(F.pmod(passed, F.lit(7)), F.lit(5))


def timesheet_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of working days between two logged days for which a professional logged nothing.

    All spellings of a name count as one person.  Holidays aren't known.
    """
    names = reconcile_names(spark, data_dir).where(F.col("campo") == "profissional")
    raw = jobs.read_input(spark, data_dir, S.RAW_HOURS).select(F.col(S.PROFISSIONAL).alias("grafia"), _work_day().alias("day"))
    # Entries shrink to days before names are looked up, so someone with very many costs little.
    logged = raw.where("grafia IS NOT NULL AND day IS NOT NULL").distinct()
    days = logged.join(names, "grafia").select(F.col("nome").alias(S.PROFISSIONAL), "day").distinct()
    before = F.lag("day").over(Window.partitionBy(S.PROFISSIONAL).orderBy("day"))
    start, end = F.date_add("before", 1), F.date_sub("day", 1)
    missing = _working_days_before(F.col("day")) - _working_days_before(start)
    gaps = days.withColumn("before", before).withColumn("dias_uteis", missing.cast("int")).where("dias_uteis > 0")
    # Weekends at either end aren't part of the gap; weekday 0 is Monday.
    return gaps.select(
        S.PROFISSIONAL,
        F.when(F.weekday(start) > 4, F.date_add(start, 7 - F.weekday(start))).otherwise(start).alias("inicio"),
        F.when(F.weekday(end) > 4, F.date_sub(end, F.weekday(end) - 4)).otherwise(end).alias("fim"),
        "dias_uteis",
    )


def worksheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worksheet lines to correct at the source, as typed, with what is wrong with each.

    ``horas_perdidas``: the hours can't be read and count as 0.  ``periodo_oculto``: no
    report shows the line.  ``periodo_divergente``: its month isn't that of its work day.
    """
    raw = jobs.read_input(spark, data_dir, S.RAW_HOURS)
    mes, ano, typed = (F.coalesce(F.col(c), F.lit("")) for c in (S.MES, S.ANO, S.HORAS))
    day = F.col(S.DATA)
    is_day = _work_day().isNotNull()
    checked = raw.select(
        S.CARIMBO, S.PROFISSIONAL, S.CLIENTE_CONCATENADO, S.DATA, S.MES, S.ANO, S.HORAS,
        period_key(strip_white_space(mes), strip_white_space(ano)).alias(S.MES_ANO),
        F.when(is_day, F.substring(day, 4, 7)).alias("mes_trabalho"),
        ((strip_white_space(typed) != "") & ~F.translate(typed, ",", ".").rlike(NUMBER_PATTERN)).alias("horas_perdidas"),
    )
    checks = checked.withColumn("periodo_oculto", ~is_valid_period(S.MES_ANO)).withColumn(
        "periodo_divergente", F.coalesce(F.col("mes_trabalho") != F.col(S.MES_ANO), F.lit(False))
    )
    return checks.where("horas_perdidas OR periodo_oculto OR periodo_divergente")


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every submitted line, flagged when an equal one came at most ten minutes before it.

    Quick repeats form a chain whose first line is the original; only that one keeps
    its hours.  Lines are compared by a digest, so long notes aren't moved.
    """
    lines = jobs.read_input(spark, data_dir, S.RAW_SUBMISSIONS)
    content = [c for c in lines.columns if c not in (S.LINHA_ID, S.CARIMBO)]
    hours = parse_decimal_comma(S.HORAS)
    # JSON leaves null cells out, so they differ from empty ones.
    keyed = lines.select(S.LINHA_ID, S.CARIMBO, hours.alias("horas"), F.sha2(F.to_json(F.struct(*content)), 256).alias("key"))
    # A line that very many share is split by the hour; those without a time stand alone.
    hour = F.coalesce(F.floor(F.unix_seconds(S.CARIMBO) / 3600), F.xxhash64(S.LINHA_ID))
    equal = Window.partitionBy("key", "hour").orderBy(S.CARIMBO, S.LINHA_ID)
    wait = F.expr("INTERVAL 10 MINUTES")
    line = F.struct(S.CARIMBO, S.LINHA_ID)
    soon = F.coalesce(F.col(S.CARIMBO) <= F.lag(S.CARIMBO).over(equal) + wait, F.lit(False))
    chained = keyed.withColumn("hour", hour).withColumn("soon", soon).withColumn("start", F.when(~F.col("soon"), line))
    # One row per line and hour tells whether the hour's first chain began in an earlier hour, and where.
    ends = (F.min(line).alias("first"), F.max(S.CARIMBO).alias("last"), F.max("start").alias("latest"))
    hours = chained.where(F.col(S.CARIMBO).isNotNull()).groupBy("key", "hour").agg(*ends)
    by_hour = Window.partitionBy("key").orderBy("hour")
    goes_on = F.coalesce(F.col(f"first.{S.CARIMBO}") <= F.lag("last").over(by_hour) + wait, F.lit(False))
    begun = F.when((F.col("latest") > F.col("first")) | ~F.col("goes_on"), F.col("latest"))
    hours = hours.withColumn("goes_on", goes_on).withColumn("open", F.last(begun, ignorenulls=True).over(by_hour))
    earlier = hours.withColumn("earlier", F.lag("open").over(by_hour)).where("goes_on").select("key", "hour", "first", "earlier")
    own = chained.withColumn("own", F.last("start", ignorenulls=True).over(equal.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    both = own.join(earlier, ["key", "hour"], "left")
    repeated = F.col("soon") | F.coalesce(F.col("start") == F.col("first"), F.lit(False))
    original = F.when(F.col("own") == F.col("first"), F.col("earlier")).otherwise(F.col("own"))
    return both.select(
        S.LINHA_ID,
        repeated.alias("repetida"),
        original[S.LINHA_ID].alias("original_id"),
        F.when(repeated, F.lit(0.0)).otherwise(F.col("horas")).alias("horas"),
    )


# Unicode white space.  Python also strips the separators U+001C to U+001F, which are none.
WHITE_SPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f")


@F.arrow_udf(StringType())
def _same_name(spelling: pa.Array) -> pa.Array:
    """What all spellings of a name share: composed characters, no outer white space, lower case."""
    return pa.array([unicodedata.normalize("NFC", s).strip(WHITE_SPACE).lower() for s in spelling.to_pylist()], pa.string())


def reconcile_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a professional or client with the most frequent spelling of the same name."""

    def spellings(table: str, client: str) -> DataFrame:
        fields = {"profissional": S.PROFISSIONAL, "cliente": client}
        cells = F.array(*(F.struct(F.lit(f).alias("campo"), F.col(c).alias("grafia")) for f, c in fields.items()))
        return jobs.read_input(spark, data_dir, table).select(F.inline(cells)).where("grafia IS NOT NULL")

    both = spellings(S.RAW_HOURS, S.CLIENTE_CONCATENADO).unionByName(spellings(S.RAW_PLAN, S.CLIENTE))
    counted = both.groupBy("campo", "grafia").agg(F.count(F.lit(1)).alias("registros"))
    named = counted.withColumn("key", _same_name("grafia")).where("key <> ''")
    usual = Window.partitionBy("campo", "key").orderBy(F.desc("registros"), "grafia")
    return named.select("campo", "grafia", F.first("grafia").over(usual).alias("nome"), "registros")


def explore_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted distinct values of every text column of the hours and the plan."""
    tables = {S.HOURS_TABLE: jobs.cleaned_hours(spark, data_dir), S.PLAN_TABLE: jobs.coerced_plan(spark, data_dir)}
    hours, plan = (distinct_values(t).select(F.lit(name).alias("tabela"), "*") for name, t in tables.items())
    return with_positions(hours.unionByName(plan), ["valor"], partition_by=["tabela", "coluna"]).select(
        "tabela", "coluna", "valor", "posicao"
    )


def plan_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, filled cells and range of every column of each readable plan upload."""
    return U.column_types(jobs.read_input(spark, data_dir, S.RAW_UPLOADS))


def plan_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why plan uploads are rejected, and which of their numbers would silently become 0."""
    return U.upload_findings(jobs.read_input(spark, data_dir, S.RAW_UPLOADS), S.PLAN_REQUIRED)
