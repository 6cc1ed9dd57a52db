"""Hand-made input rows covering the cleaning and comparison edge cases.

All names are made up for the tests.
"""

from pyspark.sql import DataFrame, SparkSession

RAW_HOURS_SCHEMA = (
    "carimbo timestamp, profissional string, cliente_concatenado string, area string, mes string, "
    "ano string, data string, minuto string, horas_em_minutos string, descricao string"
)

# (profissional, cliente, area, mes, ano, minuto, horas)
RAW_HOURS = [
    ("Ana", "Alfa", "Dados", "1", "2025", "90", "1,5"),  # decimal comma, zero fill
    ("Ana", "Alfa", "Dados", " 12 ", "2024 ", "450", "7.5"),  # trimming, order across years
    ("Ana", "Beta", "BI", "2", "2025", "15", "0,25"),  # half to even
    ("Bia", "Alfa", "BI", "02", "2025", "7,5", "10,5"),  # comma in minutes is 0
    ("Bia", "Beta", "BI", "", "2025", "", "2"),  # blank month
    ("Bia", "Beta", "BI", "13", "2025", "60", "1.234,5"),  # month 13, grouped number
    ("Caio", "Alfa", "Dados", "123", "2025", "60", "1"),  # long month is not cut
    ("Caio", "Alfa", "Dados", "jan", "2025", "60", "1"),  # month name
    ("Caio", "Alfa", "Dados", "3", "25", "60", "1"),  # short year
    ("", "Alfa", "", "3", "2025", "abc", "8d"),  # blank key, try_cast trap
    ("AnaB", "eta", "BI", "3", "2025", "180", "3"),  # glued-key collision with row 3
    ("Bia", "Gama", "BI", "3", "2025", "-60", "-1"),  # negative cell
]

EXPECTED_MINUTES = [90.0, 450.0, 15.0, 0.0, 0.0, 60.0, 60.0, 60.0, 60.0, 0.0, 180.0, -60.0]
EXPECTED_HOURS = [1.5, 7.5, 0.2, 10.5, 2.0, 0.0, 1.0, 1.0, 1.0, 0.0, 3.0, -1.0]
EXPECTED_PERIODS = [
    "01/2025", "12/2024", "02/2025", "02/2025", "00/2025", "13/2025",
    "123/2025", "jan/2025", "03/25", "03/2025", "03/2025", "03/2025",
]
EXPECTED_VALID = [True, True, True, True, True, True, False, False, False, True, True, True]

PLAN_SCHEMA = (
    "profissional string, cliente string, mes_anterior string, mes_atual string, proximo_mes string, "
    "horas_totais string, horas_mes string, observacao string"
)

# (profissional, cliente, mes_atual, horas_mes) with expected
# (allocated, spent, signed, status, floored or None when the dashboard hides the line)
PLAN = [
    (("Ana", "Alfa", "50", "20"), (10.0, 9.0, 1.0, "Atenção", 1.0)),  # exactly 90%
    (("Ana", "Alfa", "50", "18"), (9.0, 9.0, 0.0, "Atenção", 0.0)),  # exactly 100%, repeated pair
    (("Ana", "Beta", "25", "16"), (4.0, 0.2, 3.8, "No prazo", 3.8)),  # glued-key collision
    (("Bia", "Alfa", "50", "20"), (10.0, 10.5, -0.5, "Excedido", 0.0)),  # overrun
    (("Bia", "Beta", "50%", "160"), (0.0, 2.0, -2.0, "No prazo", 0.0)),  # zero allocation
    (("Ana", "Gama", "25", "40"), (10.0, 0.0, 10.0, "No prazo", 10.0)),  # known names, unmatched pair
    (("Caio", "Alfa", "100", "8"), (8.0, 0.0, 8.0, "No prazo", None)),  # no valid hours
    (("Bia", None, "10", "160"), (16.0, 0.0, 16.0, "No prazo", None)),  # null key
]


def raw_hours(spark: SparkSession) -> DataFrame:
    # The work-day cell carries the row number so tests can line results up with the rows above.
    rows = [(None, p, c, a, m, y, str(i), mi, h, "") for i, (p, c, a, m, y, mi, h) in enumerate(RAW_HOURS)]
    return spark.createDataFrame(rows, RAW_HOURS_SCHEMA)


def raw_plan(spark: SparkSession) -> DataFrame:
    rows = [(p, c, None, m, None, None, hm, None) for ((p, c, m, hm), _) in PLAN]
    return spark.createDataFrame(rows, PLAN_SCHEMA)
