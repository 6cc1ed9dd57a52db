"""Column names and layouts of the raw inputs and the stored tables."""

from __future__ import annotations

# Time entries (worksheet export).  Every cell is text except the submission
# timestamp; the cleaned table turns minutes and hours into doubles and adds
# the period label.
CARIMBO = "carimbo"
PROFISSIONAL = "profissional"
CLIENTE_CONCATENADO = "cliente_concatenado"
AREA = "area"
MES = "mes"
ANO = "ano"
DATA = "data"
MINUTO = "minuto"
HORAS = "horas_em_minutos"
DESCRICAO = "descricao"
MES_ANO = "mes_ano"

HOURS_TEXT_COLUMNS = (PROFISSIONAL, CLIENTE_CONCATENADO, AREA, MES, ANO, DATA, MINUTO, HORAS, DESCRICAO)
HOURS_REQUIRED = (PROFISSIONAL, CLIENTE_CONCATENADO, AREA, MES, ANO, MINUTO, HORAS)
CLEANED_HOURS_COLUMNS = (
    CARIMBO, PROFISSIONAL, CLIENTE_CONCATENADO, AREA, MES, ANO, DATA, MINUTO, HORAS, DESCRICAO, MES_ANO,
)

# Staffing plan (CSV cells).
CLIENTE = "cliente"
MES_ANTERIOR = "mes_anterior"
MES_ATUAL = "mes_atual"
PROXIMO_MES = "proximo_mes"
HORAS_TOTAIS = "horas_totais"
HORAS_MES = "horas_mes"
OBSERVACAO = "observacao"

PLAN_NUMERIC_COLUMNS = (MES_ANTERIOR, MES_ATUAL, PROXIMO_MES, HORAS_TOTAIS, HORAS_MES)
PLAN_REQUIRED = (PROFISSIONAL, CLIENTE, MES_ATUAL, HORAS_MES)
PLAN_COLUMNS = (PROFISSIONAL, CLIENTE, MES_ANTERIOR, MES_ATUAL, PROXIMO_MES, HORAS_TOTAIS, HORAS_MES, OBSERVACAO)

# Derived plan-versus-actual columns.
HORAS_ALOCADAS = "horas_alocadas"
HORAS_GASTAS = "horas_gastas"
HORAS_RESTANTES = "horas_restantes"
PCT_USADO = "pct_usado"

# Stored table names.
HOURS_TABLE = "horas"
PLAN_TABLE = "alocacao"
STAMP_TABLE = "metadata"
CUBE_TABLE = "resumo_horas"

# Raw input table names.
RAW_HOURS = "lancamentos"
RAW_PLAN = "alocacao_csv"
RAW_UPLOADS = "planos_csv"
RAW_STAMPS = "atualizacoes"
RAW_TEAM_PLANS = "planos_mensais"
RAW_SUBMISSIONS = "envios"

# Columns of the team plans and of the form submissions.
EQUIPE = "equipe"
LINHA_ID = "linha_id"


class MissingColumnsError(ValueError):
    """An input lacks columns that a job needs; nothing was written."""


class EmptyInputError(ValueError):
    """An input has no rows; the stored table was left as it was."""


def require_columns(df, required, what: str) -> None:
    """Fail with :class:`MissingColumnsError` when ``df`` lacks any required column."""
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")
