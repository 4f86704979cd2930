"""Reference SQL texts kept beside the plans, for checking results with another engine.

Each ``<name>.sql`` file under ``carebook/plans`` states in plain SQL what the
job of that name returns over the raw tables (registered as views under their
table names). ``{other}`` placeholders pull in another file as a subquery.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "plans"


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()

    def sub(m: re.Match) -> str:
        return "(" + reference_sql(m.group(1)) + ")"

    return re.sub(r"\{([a-z_]+)\}", sub, text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
