"""KPIs, hour breakdowns and table profiles.

Every grouped sum adds rows that were already rounded to one place and
rounds the sum again, which removes summation-order noise: the result does
not depend on how rows are spread over tasks.  Aggregations run as partial
(map-side) plus final hash aggregates, so a professional holding a large
share of the rows reaches the shuffle as one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from horimetro import schema as S
from horimetro.functions import period_order_key, round1
from horimetro.operators.ranking import with_period_positions, with_positions

HORAS = "horas"


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast and matched on a constant key, so this is
    a broadcast hash join whose build side is exactly one row.
    """
    left = df.withColumn("__one", F.lit(1))
    right = scalars.withColumn("__one", F.lit(1))
    return left.join(F.broadcast(right), "__one").drop("__one")


def _entries(counts: str | None) -> Column:
    """Entry count: rows of fact input, or the sum of a count column of cube input."""
    if counts is None:
        return F.count(F.lit(1))
    return F.coalesce(F.sum(counts), F.lit(0)).cast("long")


def hours_cube(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Entry count ``registros`` and hour sum per combination of ``keys``.

    Dashboards and reports read many breakdowns of the same selection; all
    of them can be derived from this compact table (one row per key
    combination that occurs), so the fact rows are scanned once.  Hours stay
    in ``horas_em_minutos`` (now a sum), so the hour aggregates work on the
    cube unchanged; counts must sum ``registros`` (pass ``counts="registros"``).
    """
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("registros"), F.sum(S.HORAS).alias(S.HORAS))


def kpis(rows: DataFrame, counts: str | None = None) -> DataFrame:
    """One row: entry count, total hours (0.0 when empty) and distinct professionals.

    ``rows`` are fact rows, or a cube from :func:`hours_cube` with
    ``counts="registros"``.
    """
    return rows.agg(
        _entries(counts).alias("registros"),
        round1(F.coalesce(F.sum(S.HORAS), F.lit(0.0))).alias(HORAS),
        F.count_distinct(S.PROFISSIONAL).alias("profissionais"),
    )


def hours_by(rows: DataFrame, *keys: str, counts: bool = False, professionals: bool = False) -> DataFrame:
    """Hours per group of ``keys`` (null keys dropped), rounded to one place.

    ``counts`` adds the group's entry count ``registros`` and
    ``professionals`` its distinct professionals ``profissionais``.
    """
    aggs: list[Column] = [round1(F.sum(S.HORAS)).alias(HORAS)]
    if counts:
        aggs.append(F.count(F.lit(1)).alias("registros"))
    if professionals:
        aggs.append(F.count_distinct(S.PROFISSIONAL).alias("profissionais"))
    keyed = rows
    for k in keys:
        keyed = keyed.where(F.col(k).isNotNull())
    return keyed.groupBy(*keys).agg(*aggs)


def hours_by_period(rows: DataFrame) -> DataFrame:
    """Hours per period label with its calendar position ``ordem``; empty months are absent."""
    per_period = hours_by(rows, S.MES_ANO)
    return with_period_positions(per_period)


def breakdowns(rows: DataFrame, counts: str | None = None) -> DataFrame:
    """KPIs and hours per professional, client, period, area and pair, as one long table.

    A single grouping-sets aggregation produces every breakdown from one scan
    and one shuffle.  The total row is always present (0 and 0.0 for an
    empty selection), and its ``profissionais`` is the number of rows of the
    professional breakdown, i.e. the exact distinct count.  ``rows`` may be
    fact rows or a cube (``counts="registros"``).
    """
    p, c, m, a = S.PROFISSIONAL, S.CLIENTE_CONCATENADO, S.MES_ANO, S.AREA
    if counts is None:
        # Pre-aggregate before expanding: the grouping sets then multiply cube
        # rows (one per key combination) instead of fact rows.
        rows, counts = hours_cube(rows, [p, c, m, a]), "registros"
    grouped = rows.groupingSets(
        [[p], [c], [m], [a], [p, c], []],
        p,
        c,
        m,
        a,
    ).agg(
        _entries(counts).alias("registros"),
        F.sum(S.HORAS).alias("__sum"),
        F.grouping_id().alias("__gid"),
    )
    # grouping_id bits follow the column order (p, c, m, a); a set bit means "not grouped".
    dims = {
        0b0111: ("profissional", F.col(p), F.lit(None).cast("string")),
        0b1011: ("cliente", F.col(c), F.lit(None).cast("string")),
        0b1101: ("periodo", F.col(m), F.lit(None).cast("string")),
        0b1110: ("area", F.col(a), F.lit(None).cast("string")),
        0b0011: ("par", F.col(p), F.col(c)),
    }
    dim = F.lit(None).cast("string")
    key1 = F.lit(None).cast("string")
    key2 = F.lit(None).cast("string")
    for gid, (name, k1, k2) in dims.items():
        is_gid = F.col("__gid") == gid
        dim = F.when(is_gid, F.lit(name)).otherwise(dim)
        key1 = F.when(is_gid, k1).otherwise(key1)
        key2 = F.when(is_gid, k2).otherwise(key2)
    groups = grouped.where(F.col("__gid") != 0b1111).select(
        dim.alias("dimension"),
        key1.alias("key1"),
        key2.alias("key2"),
        "registros",
        round1(F.col("__sum")).alias(HORAS),
        F.lit(None).cast("long").alias("profissionais"),
    )
    # One global aggregate over the grouped rows gives the total row, always
    # exactly one row; it reads the same aggregate as the groups, so Spark
    # reuses that exchange instead of scanning the input again.
    is_total = F.col("__gid") == 0b1111
    total = grouped.agg(
        F.lit("total").alias("dimension"),
        F.lit(None).cast("string").alias("key1"),
        F.lit(None).cast("string").alias("key2"),
        F.coalesce(F.sum(F.when(is_total, F.col("registros"))), F.lit(0)).cast("long").alias("registros"),
        round1(F.coalesce(F.sum(F.when(is_total, F.col("__sum"))), F.lit(0.0))).alias(HORAS),
        F.count_if(F.col("__gid") == 0b0111).cast("long").alias("profissionais"),
    )
    return groups.unionByName(total)


def facet_values(valid: DataFrame) -> DataFrame:
    """Sorted distinct non-null values of professional, client and period, by field.

    The distinct (professional, client, period) combinations are taken
    first (partially aggregated before the shuffle), then the three columns
    are stacked and de-duplicated, so the stack multiplies combinations, not
    fact rows.  Professionals and clients sort in code-point order, periods by
    year then month.
    """
    combos = valid.select(S.PROFISSIONAL, S.CLIENTE_CONCATENADO, S.MES_ANO).distinct()
    stacked = combos.select(
        F.explode(
            F.array(
                F.struct(F.lit("profissional").alias("campo"), F.col(S.PROFISSIONAL).alias("valor")),
                F.struct(F.lit("cliente").alias("campo"), F.col(S.CLIENTE_CONCATENADO).alias("valor")),
                F.struct(F.lit("periodo").alias("campo"), F.col(S.MES_ANO).alias("valor")),
            )
        ).alias("f")
    ).select("f.campo", "f.valor")
    distinct = stacked.where(F.col("valor").isNotNull()).distinct()
    sort_key = F.when(F.col("campo") == "periodo", period_order_key("valor")).otherwise(F.col("valor"))
    return with_positions(distinct, [sort_key, F.col("valor")], partition_by=["campo"]).select(
        "campo", "valor", "posicao"
    )


def period_span(rows: DataFrame) -> DataFrame:
    """One row: ``first – last`` period in calendar order, or ``–`` without rows."""
    key = period_order_key(S.MES_ANO)
    agg = rows.agg(F.min_by(S.MES_ANO, key).alias("__first"), F.max_by(S.MES_ANO, key).alias("__last"))
    return agg.select(
        F.coalesce(F.concat(F.col("__first"), F.lit(" – "), F.col("__last")), F.lit("–")).alias(
            "periodo"
        )
    )


def section_totals(rows: DataFrame) -> DataFrame:
    """Total hours and group count under the professional and client sections.

    One grouping-sets pass yields both breakdowns; the totals add the
    rounded group sums.  Both sections always have a row (0.0 and 0 groups
    when nothing is selected).
    """
    p, c = S.PROFISSIONAL, S.CLIENTE_CONCATENADO
    pairs = rows.groupBy(p, c).agg(F.sum(S.HORAS).alias(S.HORAS))
    grouped = pairs.groupingSets([[p], [c]], p, c).agg(
        F.sum(S.HORAS).alias("__sum"), F.grouping_id().alias("__gid")
    )
    per_group = grouped.select(
        F.when(F.col("__gid") == 0b01, F.lit("profissional")).otherwise(F.lit("cliente")).alias("secao"),
        F.when(F.col("__gid") == 0b01, F.col(p)).otherwise(F.col(c)).alias("__key"),
        round1(F.col("__sum")).alias(HORAS),
    ).where(F.col("__key").isNotNull())
    sums = per_group.groupBy("secao").agg(
        F.sum(HORAS).alias("__total"), F.count(F.lit(1)).alias("__groups")
    )
    spark = rows.sparkSession
    sections = spark.createDataFrame([("profissional",), ("cliente",)], "secao string")
    return sections.join(F.broadcast(sums), "secao", "left").select(
        "secao",
        round1(F.coalesce(F.col("__total"), F.lit(0.0))).alias("total"),
        F.coalesce(F.col("__groups"), F.lit(0)).cast("long").alias("grupos"),
    )


def row_counts(stored: DataFrame, valid_predicate: Column, filter_predicate: Column) -> DataFrame:
    """One row: all stored rows, rows passing the period check, and valid rows also passing a filter."""
    return stored.agg(
        F.count(F.lit(1)).alias("carregadas"),
        F.count_if(valid_predicate).alias("validas"),
        F.count_if(valid_predicate & filter_predicate).alias("filtradas"),
    )


def numeric_columns(table: DataFrame) -> list[str]:
    return [f.name for f in table.schema.fields if isinstance(f.dataType, T.NumericType)]


def text_columns(table: DataFrame) -> list[str]:
    return [f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)]


def numeric_bounds(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Minimum, maximum and constancy of numeric columns, one row per column.

    All bounds come from one aggregation (one scan); the one-row result is
    then unpivoted into a row per column.
    """
    cols = list(columns) if columns is not None else numeric_columns(table)
    spark = table.sparkSession
    if not cols:
        return spark.createDataFrame([], "coluna string, minimo double, maximo double, constante boolean")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo{i}"), F.max(F.col(c).cast("double")).alias(f"hi{i}")]
    wide = table.agg(*aggs)
    entries = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("coluna"), F.col(f"lo{i}").alias("minimo"), F.col(f"hi{i}").alias("maximo"))
                for i, c in enumerate(cols)
            ]
        )
    )
    return wide.select(entries.alias("e")).select(
        "e.coluna", "e.minimo", "e.maximo", (F.col("e.minimo") == F.col("e.maximo")).alias("constante")
    )


def distinct_values(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct non-null values of the given text columns, or of all: ``(coluna, valor)``."""
    cols = list(columns) if columns is not None else text_columns(table)
    cells = F.array(*[F.struct(F.lit(c).alias("coluna"), F.col(c).alias("valor")) for c in cols])
    return table.select(F.inline(cells)).where(F.col("valor").isNotNull()).distinct()


def text_profile(table: DataFrame) -> DataFrame:
    """Distinct non-null values of every text column, one row per column (see :func:`profile_columns`)."""
    spark = table.sparkSession
    texts = text_columns(table)
    schema = "coluna string, tipo string, valores bigint, minimo double, maximo double, constante boolean"
    if not texts:
        return spark.createDataFrame([], schema)
    # Long texts are counted by their digests, so the texts themselves aren't moved.
    short = table.select([F.when(F.length(c) > 32, F.sha2(F.col(c), 256)).otherwise(F.col(c)).alias(c) for c in texts])
    counted = distinct_values(short).groupBy("coluna").agg(F.count(F.lit(1)).alias("valores"))
    names = spark.createDataFrame([(c,) for c in texts], "coluna string")
    return names.join(F.broadcast(counted), "coluna", "left").select(
        "coluna",
        F.lit("texto").alias("tipo"),
        F.coalesce(F.col("valores"), F.lit(0)).cast("long").alias("valores"),
        F.lit(None).cast("double").alias("minimo"),
        F.lit(None).cast("double").alias("maximo"),
        F.lit(None).cast("boolean").alias("constante"),
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Explorer profile: distinct count of each text column, range and constancy of numeric ones.

    Distinct counts are exact.  Text columns are stacked into (column,
    value) pairs and de-duplicated with a partial aggregation before the
    shuffle, so one pass handles every column and a column with a dominant
    value does not concentrate in one task.  The broadcast side of the
    final join is one row per text column.
    """
    nums = numeric_columns(table)
    profile = text_profile(table)
    if nums:
        profile = profile.unionByName(
            numeric_bounds(table, nums).select(
                "coluna",
                F.lit("numero").alias("tipo"),
                F.lit(None).cast("long").alias("valores"),
                "minimo",
                "maximo",
                "constante",
            )
        )
    return profile


def column_statistics(table: DataFrame, conditions: Sequence[Column] = ()) -> DataFrame:
    """Everything the explorer shows of a table, from one scan and one shuffle of its distinct values.

    One row per text column (``coluna``) with its distinct non-null values (``valores``).
    The rows with a null ``coluna`` split the table by which of ``conditions`` hold:
    ``passou`` has a ``1`` or ``0`` for each, ``linhas`` counts the rows, and ``lo0``,
    ``hi0``, ``lo1`` ... are the bounds of the numeric columns in their order.  There are
    only as many of them as combinations that occur.  An empty table gives no rows.
    """
    numbers = numeric_columns(table)
    places = [f"n{i}" for i in range(len(numbers))]
    no_numbers = [F.lit(None).cast("double").alias(n) for n in places]
    # Long texts are counted by their digests, so the texts themselves aren't moved.
    short = lambda c: F.when(F.length(c) > 32, F.sha2(F.col(c), 256)).otherwise(F.col(c))
    cells = [F.struct(F.lit(c).alias("coluna"), short(c).alias("valor"), *no_numbers) for c in text_columns(table)]
    passed = F.concat(F.lit(""), *[F.when(p, "1").otherwise("0") for p in conditions])
    own = [F.col(c).cast("double").alias(n) for c, n in zip(numbers, places, strict=True)]
    cells.append(F.struct(F.lit(None).cast("string").alias("coluna"), passed.alias("valor"), *own))
    bounds = [f(n).alias(f"{name}{n[1:]}") for n in places for name, f in (("lo", F.min), ("hi", F.max))]
    distinct = table.select(F.inline(F.array(*cells))).groupBy("coluna", "valor").agg(F.count(F.lit(1)).alias("linhas"), *bounds)
    again = [f(f"{name}{n[1:]}").alias(f"{name}{n[1:]}") for n in places for name, f in (("lo", F.min), ("hi", F.max))]
    return distinct.groupBy("coluna", F.when(F.col("coluna").isNull(), F.col("valor")).alias("passou")).agg(
        F.count("valor").alias("valores"), F.sum("linhas").alias("linhas"), *again
    )


# A work-day cell is a date only when it has the shape dd/mm/yyyy.
WORK_DAY_PATTERN = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def late_submissions(rows: DataFrame, max_days: int = 7) -> DataFrame:
    """Entries submitted more than ``max_days`` after their work day, per professional and period.

    Only entries with a submission timestamp and a work day of the form
    dd/mm/yyyy count (``registros``).  ``atrasados`` are those whose UTC
    submission day is more than ``max_days`` after the work day, with their
    hours (``horas_atrasadas``) and the longest delay in days
    (``atraso_maximo``, null when none).  One partial-plus-final aggregation.
    """
    day = F.when(F.col(S.DATA).rlike(WORK_DAY_PATTERN), F.try_to_date(S.DATA, "dd/MM/yyyy"))
    dated = rows.where(F.col(S.CARIMBO).isNotNull()).select(
        S.PROFISSIONAL,
        S.MES_ANO,
        S.HORAS,
        F.datediff(utc_day(S.CARIMBO), day).alias("__delay"),
    ).where(F.col("__delay").isNotNull())
    late = F.col("__delay") > max_days
    return dated.groupBy(S.PROFISSIONAL, S.MES_ANO).agg(
        F.count(F.lit(1)).alias("registros"),
        F.count_if(late).alias("atrasados"),
        round1(F.coalesce(F.sum(F.when(late, F.col(S.HORAS))), F.lit(0.0))).alias("horas_atrasadas"),
        F.max(F.when(late, F.col("__delay"))).alias("atraso_maximo"),
    )


def approx_distinct_professionals(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct professionals (0 without rows).

    The sketch is merged across tasks instead of shuffling every distinct
    name, and its memory is fixed by ``rsd`` whatever the data size.
    """
    return rows.agg(F.approx_count_distinct(S.PROFISSIONAL, rsd).cast("long").alias("estimativa"))


def approx_professionals_by_period(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct professionals per period label."""
    return (
        rows.where(F.col(S.MES_ANO).isNotNull())
        .groupBy(S.MES_ANO)
        .agg(F.approx_count_distinct(S.PROFISSIONAL, rsd).cast("long").alias("estimativa"))
    )
