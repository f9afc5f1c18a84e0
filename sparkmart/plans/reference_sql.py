"""Reference SQL for DuckDB, stating what several jobs return, used to test them.

Each ``sql/<job>.sql`` file is a query over the input tables registered as views by their names.
A file may embed another job's query as ``{{job}}``.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{\{(\w+)\}\}")


def sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _REF.sub(lambda m: sql(m.group(1)), text)


def all_sql() -> dict[str, str]:
    return {p.stem: sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql"))}
