"""Plan uploads parsed by Spark against a line-by-line parse in plain Python."""

import pytest
from pyspark.sql import functions as F

from horimetro import schema as S
from horimetro.plans import ingest
from horimetro.sources import uploads as U
from horimetro.sources.store import TableStore

LINES_SCHEMA = "arquivo_id long, linha int, texto string"


def _split(text, delim):
    cells, cur, quoted = [], [], False
    for ch in text:
        if ch == '"':
            quoted = not quoted
        if ch == delim and not quoted:
            cells.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    cells.append("".join(cur))
    out = []
    for c in cells:
        if len(c) >= 2 and c[0] == '"' and c[-1] == '"':
            c = c[1:-1].replace('""', '"')
        out.append(c if c != "" else None)
    return out


def brute_force(rows):
    """Parse every file the way the upload format describes, one line at a time."""
    files = {}
    for aid, linha, texto in rows:
        files.setdefault(aid, {})[linha] = texto
    result, bad = [], set()
    for aid, lines in files.items():
        if 1 not in lines:
            continue
        header = lines[1]
        if header.startswith("﻿"):
            header = header[1:]
        if header.endswith("\r"):
            header = header[:-1]
        counts = [header.count(d) for d in U.DELIMITERS]
        delim = U.DELIMITERS[counts.index(max(counts))]
        names = [(c or "").lower() if c is not None else None for c in _split(header, delim)]
        parsed = []
        for linha in sorted(k for k in lines if k > 1):
            text = lines[linha]
            if text.endswith("\r"):
                text = text[:-1]
            if text == "":
                continue
            cells = _split(text, delim)
            if len(cells) > len(names):
                bad.add(aid)
            row = {}
            for col in S.PLAN_COLUMNS:
                row[col] = cells[names.index(col)] if col in names and names.index(col) < len(cells) else None
            parsed.append((aid, linha, *[row[c] for c in S.PLAN_COLUMNS]))
        if aid not in bad:
            result.extend(parsed)
    return result, bad


# Made-up uploads for the test: every delimiter, a byte-order mark, \r line ends,
# doubled quotes, a short line, a too-long line, a title instead of a header.
HAND_MADE = [
    (1, 1, "PROFISSIONAL,CLIENTE,MES_ATUAL,HORAS_MES,OBSERVACAO"),
    (1, 2, 'Ana,Alfa,50,160,"diz ""oi"", depois"'),
    (1, 3, "Bia,Beta,25"),
    (1, 4, ""),
    (2, 1, "﻿profissional;cliente;mes_atual;horas_mes\r"),
    (2, 2, "Ana;Alfa;12,5;168,0\r"),
    (3, 1, "PROFISSIONAL\tCLIENTE\tMES_ATUAL\tHORAS_MES"),
    (3, 2, "Caio\tGama\t100\t8"),
    (4, 1, "PROFISSIONAL|CLIENTE|MES_ATUAL|HORAS_MES"),
    (4, 2, "Ana|Alfa|50|160|extra"),
    (5, 1, "Plano de alocação"),
    (5, 2, "Ana,Alfa,50,160"),
    (6, 1, "PROFISSIONAL,CLIENTE,MES_ATUAL"),
    (6, 2, "Ana,Alfa,50"),
]


def _spark_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_hand_made_uploads(spark):
    lines = spark.createDataFrame(HAND_MADE, LINES_SCHEMA)
    got = _spark_rows(U.parse_uploads(lines))
    want, bad = brute_force(HAND_MADE)
    assert got == sorted(want)
    assert bad == {4, 5}
    by_line = {(r[0], r[1]): r for r in got}
    assert by_line[(1, 2)][-1] == 'diz "oi", depois'
    assert by_line[(1, 3)][2:] == ("Bia", "Beta", None, "25", None, None, None, None)
    assert by_line[(2, 2)][2:6] == ("Ana", "Alfa", None, "12,5")
    problems = {r.arquivo_id: r.motivo for r in U.upload_problems(lines, required=S.PLAN_REQUIRED).collect()}
    assert set(problems) == {4, 5, 6}
    assert "HORAS_MES" in problems[6]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_uploads_match_line_by_line_parse(spark, data_root, which):
    lines = spark.read.parquet(f"{data_root}/{which}/planos_csv.parquet")
    got = _spark_rows(U.parse_uploads(lines))
    want, bad = brute_force([tuple(r) for r in lines.collect()])
    assert got == sorted(want)
    assert {r.arquivo_id for r in U.upload_problems(lines).collect()} == bad


def test_latest_upload_is_loaded_or_rejected(spark):
    store = TableStore.fresh(spark, "test-upload")
    good = spark.createDataFrame(HAND_MADE[:4] + [(9, 1, "PROFISSIONAL,CLIENTE,MES_ATUAL,HORAS_MES"), (9, 2, "Ana,Alfa,50,160")], LINES_SCHEMA)
    plan = ingest.load_allocation_upload(store, good).collect()
    # The file has no HORAS_TOTAIS column, so that value stays null rather than 0.
    assert [(r.profissional, r.cliente, r.mes_atual, r.horas_mes, r.horas_totais) for r in plan] == [("Ana", "Alfa", 50.0, 160.0, None)]
    rejected = spark.createDataFrame(HAND_MADE + [(10, 1, "PROFISSIONAL|CLIENTE|MES_ATUAL|HORAS_MES"), (10, 2, "a|b|1|2|3")], LINES_SCHEMA)
    assert ingest.load_allocation_upload(store, rejected).count() == 0
    kept = store.read(S.PLAN_TABLE).collect()
    assert [(r.profissional, r.mes_atual) for r in kept] == [("Ana", 50.0)]
    with pytest.raises(ingest.RejectedUpload):
        ingest.parse_latest_upload(rejected)
    assert U.latest_upload(rejected).select(F.max("arquivo_id")).first()[0] == 10


def test_header_only_upload_stores_an_empty_plan(spark):
    store = TableStore.fresh(spark, "test-upload-empty")
    lines = spark.createDataFrame([(1, 1, "PROFISSIONAL;CLIENTE;MES_ATUAL;HORAS_MES"), (1, 2, "")], LINES_SCHEMA)
    assert ingest.load_allocation_upload(store, lines).count() == 0
    assert store.read(S.PLAN_TABLE).columns == list(S.PLAN_COLUMNS)


def test_upload_coercion_keeps_absent_columns_null(spark):
    lines = spark.createDataFrame(
        [(7, 1, "PROFISSIONAL;CLIENTE;MES_ATUAL;HORAS_MES;HORAS_TOTAIS"), (7, 2, "Ana;Alfa;50%;;12,5")], LINES_SCHEMA
    )
    row = ingest.parse_latest_upload(lines).first()
    # Present columns are coerced (bad or empty cells become 0); absent ones stay null.
    assert (row.mes_atual, row.horas_mes, row.horas_totais) == (0.0, 0.0, 0.0)
    assert (row.mes_anterior, row.proximo_mes, row.observacao) == (None, None, None)
