"""DuckDB statements that state what the jobs return, used to check them.

Each ``sql/<job>.sql`` file holds the statement of one job in
:mod:`horimetro.plans.jobs`, written against the raw tables (``lancamentos``,
``alocacao_csv``, ``atualizacoes``) registered as views.  The shared cleaning
steps live in ``sql/_prelude.sql``, a ``WITH`` list that every statement
extends; a statement that starts with ``,`` adds its own definitions to it.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


@cache
def _read(name: str) -> str:
    return (SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8").strip()


def names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql") if not p.stem.startswith("_"))


def statement(name: str) -> str:
    """The complete DuckDB statement of job ``name``."""
    prelude = "\n".join(line for line in _read("_prelude").splitlines() if not line.startswith("--"))
    return f"{prelude}\n{_read(name)}"


def statements() -> dict[str, str]:
    return {name: statement(name) for name in names()}
