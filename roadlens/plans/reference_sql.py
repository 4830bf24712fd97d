"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<name>.sql`` states, in plain DuckDB SQL over the tables
registered as views under their own names, what the job of the same name
returns.  ``<<other>>`` inlines another statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DIR = Path(__file__).parent / "sql"
_REF = re.compile(r"<<(\w+)>>")


@cache
def reference_sql(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text(encoding="utf-8")
    body = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _REF.sub(lambda m: reference_sql(m.group(1)), body).strip().rstrip(";")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
