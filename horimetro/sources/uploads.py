"""Uploaded staffing-plan CSV files, parsed from their raw lines.

Uploads arrive as raw lines ``(arquivo_id, linha, texto)``.  Each file has
its own delimiter, guessed from its header line, so a single ``spark.read.csv``
with one ``sep`` cannot read them; the lines are split with Spark's regular
expressions instead, which keeps the whole parse in the JVM:

* the header line (``linha = 1``, without a leading byte-order mark or a
  trailing ``\\r``) picks the delimiter and names the columns, matched to
  the known plan columns without regard to case;
* other non-empty lines are split on the delimiter outside double quotes,
  ``""`` inside quotes is one quote, an empty field is null, and short lines
  are padded with nulls;
* a file with a line holding more cells than its header is unreadable and
  gives no rows; it is listed by :func:`upload_problems`.

The per-file header table has one row per file and joins back to the lines
on ``arquivo_id``; adaptive execution broadcasts it when it is small, and a
file with very many lines is just a large key on the probe side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from horimetro import schema as S
from horimetro.functions import parse_number, strip_white_space
from horimetro.functions.numbers import NUMBER_PATTERN

# Candidate delimiters in tie-break order: comma, semicolon, tab, pipe.
DELIMITERS = (",", ";", "\t", "|")

# Split only where the rest of the line holds an even number of double quotes.
_OUTSIDE_QUOTES = r'(?=(?:[^"]*"[^"]*")*[^"]*\z)'

ARQUIVO_ID = "arquivo_id"
LINHA = "linha"
TEXTO = "texto"
_MISFIT = "__linha_fora_do_padrao"


def _count(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def guess_delimiter(header: Column) -> Column:
    """The candidate delimiter occurring most often in the header (ties: candidate order)."""
    counts = [_count(header, d) for d in DELIMITERS]
    best = F.greatest(*counts)
    out = F.lit(DELIMITERS[-1])
    for d, n in reversed(list(zip(DELIMITERS[:-1], counts[:-1]))):
        out = F.when(n == best, F.lit(d)).otherwise(out)
    return out


def _split_pattern(delimiter: Column) -> Column:
    escaped = F.when(delimiter == "|", F.lit(r"\|")).when(delimiter == "\t", F.lit(r"\t")).otherwise(delimiter)
    return F.concat(escaped, F.lit(_OUTSIDE_QUOTES))


def _unquote(cell: Column) -> Column:
    inner = F.replace(F.regexp_extract(cell, r'(?s)\A"(.*)"\z', 1), F.lit('""'), F.lit('"'))
    value = F.when(cell.rlike(r'(?s)\A".*"\z'), inner).otherwise(cell)
    return F.when(value == "", F.lit(None).cast("string")).otherwise(value)


def split_cells(text: Column, delimiter: Column) -> Column:
    """Array of the line's cells: split outside quotes, unquoted, empty cells as null."""
    return F.transform(F.split(text, _split_pattern(delimiter), -1), _unquote)


def _strip_line_end(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its delimiter and header names, lower-cased and as written."""
    head = lines.where(F.col(LINHA) == 1).select(
        ARQUIVO_ID, _strip_line_end(F.regexp_replace(TEXTO, "\\A\ufeff", "")).alias("__header")
    )
    delim = guess_delimiter(F.col("__header"))
    return head.select(
        ARQUIVO_ID,
        delim.alias("delimitador"),
        F.transform(split_cells(F.col("__header"), delim), lambda c: F.lower(c)).alias("cabecalho"),
        split_cells(F.col("__header"), delim).alias("colunas"),
    )


def _data_cells(lines: DataFrame, heads: DataFrame) -> DataFrame:
    data = (
        lines.where(F.col(LINHA) > 1)
        .select(ARQUIVO_ID, LINHA, _strip_line_end(F.col(TEXTO)).alias("__text"))
        .where(F.col("__text") != "")
    )
    return data.join(heads, ARQUIVO_ID).select(
        ARQUIVO_ID,
        LINHA,
        split_cells(F.col("__text"), F.col("delimitador")).alias("celulas"),
        "cabecalho",
    )


def upload_problems(lines: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Files that cannot be used, with the reason: ``(arquivo_id, motivo)``.

    A file is unreadable when a line holds more cells than its header; with
    ``required`` names, a header lacking any of them also rejects the file.
    """
    heads = headers(lines)
    widest = (
        _data_cells(lines, heads)
        .groupBy(ARQUIVO_ID)
        .agg(F.max(F.size("celulas")).alias("__widest"))
    )
    status = heads.join(widest, ARQUIVO_ID, "left")
    too_wide = F.coalesce(F.col("__widest") > F.size("cabecalho"), F.lit(False))
    reasons = [F.when(too_wide, F.lit("linha com mais células que o cabeçalho"))]
    for name in required:
        reasons.append(
            F.when(
                ~F.array_contains(F.col("cabecalho"), name.lower()),
                F.lit(f"cabeçalho sem a coluna {name.upper()}"),
            )
        )
    return status.select(ARQUIVO_ID, F.concat_ws("; ", *reasons).alias("motivo")).where(F.col("motivo") != "")


def parse_uploads(
    lines: DataFrame,
    columns: tuple[str, ...] = S.PLAN_COLUMNS,
    keep_header: bool = False,
    problems: DataFrame | None = None,
) -> DataFrame:
    """Text cells of every readable upload: ``arquivo_id``, ``linha`` and the named columns.

    Each output column takes the cell under the header of the same name
    (case aside); absent columns are null and unknown ones are dropped.
    ``keep_header`` adds the file's lower-cased header names as
    ``cabecalho``, so later steps can tell an absent column from an empty cell.
    ``problems`` are the unreadable files, where :func:`upload_problems` has found
    them already.
    """
    heads = headers(lines)
    cells = _data_cells(lines, heads)
    problems = upload_problems(lines) if problems is None else problems
    readable = cells.join(problems, ARQUIVO_ID, "left_anti")
    picked = [
        F.try_element_at(
            F.col("celulas"),
            F.when(F.array_position("cabecalho", name) > 0, F.array_position("cabecalho", name).cast("int")),
        ).alias(name)
        for name in columns
    ]
    extra = ["cabecalho"] if keep_header else []
    return readable.select(ARQUIVO_ID, LINHA, *picked, *extra)


def column_types(lines: DataFrame) -> DataFrame:
    """Each header cell of every readable upload with its type, filled cells and range.

    A column is ``numero`` when all its filled cells are plain numbers, also when
    none is filled, and ``texto`` otherwise.
    """
    heads = headers(lines)
    filled = (
        _data_cells(lines, heads)
        .select(ARQUIVO_ID, F.posexplode("celulas").alias("place", "cell"))
        .where(F.col("cell").isNotNull())
        .groupBy(ARQUIVO_ID, "place")
        .agg(
            F.count(F.lit(1)).alias("preenchidas"),
            F.bool_and(F.col("cell").rlike(NUMBER_PATTERN)).alias("numeric"),
            F.min(parse_number("cell")).alias("low"),
            F.max(parse_number("cell")).alias("high"),
        )
    )
    named = heads.join(upload_problems(lines), ARQUIVO_ID, "left_anti").select(
        ARQUIVO_ID, F.posexplode("colunas").alias("place", "coluna")
    )
    numeric = F.coalesce(F.col("numeric"), F.lit(True))
    return named.join(filled, [ARQUIVO_ID, "place"], "left").select(
        ARQUIVO_ID,
        (F.col("place") + 1).alias("posicao"),
        "coluna",
        F.when(numeric, F.lit("numero")).otherwise(F.lit("texto")).alias("tipo"),
        F.coalesce("preenchidas", F.lit(0)).cast("long").alias("preenchidas"),
        F.when(numeric, F.col("low")).alias("minimo"),
        F.when(numeric, F.col("high")).alias("maximo"),
    )


def upload_findings(lines: DataFrame, required: tuple[str, ...] = ()) -> DataFrame:
    """Everything wrong in the uploads, one row per finding, unreadable files included.

    ``coluna_ausente``: the header lacks a ``required`` column.  ``celulas_demais``: a line has
    more cells than the header.  ``numero_perdido``: a filled cell of a numeric plan column isn't
    a plain number and would count as 0.  ``rejeitado`` tells whether the file can't be loaded.
    """
    heads = headers(lines)
    none = F.lit(None).cast("string")
    lacking = F.filter(F.array(*(F.lit(c.upper()) for c in required)).cast("array<string>"), lambda c: ~F.array_contains("cabecalho", F.lower(c)))
    absent = heads.select(ARQUIVO_ID, F.lit(1).alias(LINHA), F.lit("coluna_ausente").alias("problema"), F.explode(lacking).alias("coluna"), none.alias(TEXTO))

    def lost(cell: Column, name: Column) -> Column:
        filled = cell.isNotNull() & (strip_white_space(cell) != "") & ~cell.rlike(NUMBER_PATTERN)
        return F.when(name.isin(*S.PLAN_NUMERIC_COLUMNS) & filled, cell)

    def finding(problem: str, name: Column, text: Column) -> Column:
        return F.struct(F.lit(problem).alias("problema"), name.alias("coluna"), text.alias(TEXTO))

    # Only cells with a finding leave the line, so clean files give no rows to move.
    cells = F.zip_with("celulas", "cabecalho", lambda cell, name: finding("numero_perdido", F.upper(name), lost(cell, name)))
    too_wide = F.size("celulas") > F.size("cabecalho")
    found = F.when(too_wide, F.array(finding("celulas_demais", none, none))).otherwise(F.filter(cells, lambda c: c[TEXTO].isNotNull()))
    in_lines = _data_cells(lines, heads).select(ARQUIVO_ID, LINHA, F.inline(found))
    rejected = upload_problems(lines, required).select(ARQUIVO_ID, F.lit(True).alias("rejeitado"))
    return absent.unionByName(in_lines).join(rejected, ARQUIVO_ID, "left").fillna(False, ["rejeitado"])


def coerce_upload(parsed: DataFrame) -> DataFrame:
    """Parse the known numeric plan columns of uploaded cells; columns the file lacks stay null.

    A column present in the file's header is coerced like a stored plan
    (cells that are not plain numbers, empty ones included, become 0); a
    column the header does not name stays null.  Needs ``cabecalho`` (see
    :func:`parse_uploads`).
    """
    numeric = set(S.PLAN_NUMERIC_COLUMNS)
    cols = []
    for c in parsed.columns:
        if c == "cabecalho":
            continue
        if c in numeric:
            present = F.array_contains(F.col("cabecalho"), c)
            cols.append(F.when(present, parse_number(c)).otherwise(F.lit(None).cast("double")).alias(c))
        else:
            cols.append(F.col(c))
    return parsed.select(cols)


def latest_upload(lines: DataFrame) -> DataFrame:
    """Lines of the latest upload (largest ``arquivo_id``).

    Only the one-number maximum reaches the driver; the lines are then
    selected with a filter that Parquet can push down.
    """
    latest = lines.agg(F.max(ARQUIVO_ID)).first()[0]
    if latest is None:
        return lines.where(F.lit(False))
    return lines.where(F.col(ARQUIVO_ID) == F.lit(latest))


def pick_delimiter(header: str) -> str:
    """The candidate delimiter occurring most often in a header line (ties: candidate order)."""
    counts = [header.count(d) for d in DELIMITERS]
    return DELIMITERS[counts.index(max(counts))]


class UnreadableFile(ValueError):
    """A line of the file has more cells than its header."""


def read_plan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one plan CSV file, guessing its delimiter from its first line.

    Only the first line reaches the driver (to pick the delimiter); the file
    itself is read by Spark's CSV reader, with doubled quotes unescaped, line
    breaks kept within quotes, a leading byte-order mark dropped, empty fields as
    null and short lines padded with nulls.  Header names are lower-cased.  The known
    plan columns stay text; the others get the type that all their cells have.  A line
    with more cells than the header raises :class:`UnreadableFile`.
    """
    first = spark.read.text(path).first()
    delimiter = pick_delimiter((first[0] if first is not None else "").lstrip("\ufeff").rstrip("\r"))
    options = {"sep": delimiter, "header": True, "escape": '"', "multiLine": True}
    found = spark.read.csv(path, inferSchema=True, **options).schema
    if not len(found):
        return spark.createDataFrame([], found)
    known = StructType([StructField(c.name, StringType() if c.name.lower() in S.PLAN_COLUMNS else c.dataType) for c in found])
    # Spark keeps the text of lines that don't fit the header: short ones are fine, long ones are not.
    text = StructType([*(StructField(c.name, StringType()) for c in found), StructField(_MISFIT, StringType())])
    lines = spark.read.csv(path, schema=text, columnNameOfCorruptRecord=_MISFIT, **options)
    cells = F.size(F.split(_MISFIT, _split_pattern(F.lit(delimiter)), -1))
    long = lines.where(cells > len(found)).select(lines[0], _MISFIT).first()
    if long is not None:
        raise UnreadableFile(f"{path}: a line has more than {len(found)} cells: {long[_MISFIT][:80]!r}")
    return spark.read.csv(path, schema=known, **options).toDF(*(c.name.lower() for c in found))
