"""horimetro: timesheet and staffing-plan analytics on Spark.

Cleans worksheet time entries and staffing-plan CSVs, stores them as
snapshot tables, and computes KPIs, hour breakdowns, plan-versus-actual
comparisons with budget status, report tables and a schema-driven table
explorer, all as DataFrame transformations on Spark's built-in functions.
"""

__version__ = "0.1.0"
