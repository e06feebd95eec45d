"""SQL text kept beside the plans that it states, as .sql files.

Steps that many statements share lie in .cte files; ``{cleaned}`` in a
statement stands for the text of ``cleaned.cte``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent


def sql_text(name: str) -> str:
    """Text of ``<name>.sql`` in this folder, shared steps included."""
    shared = lambda step: (_HERE / f"{step[1]}.cte").read_text().rstrip()
    return re.sub(r"\{([a-z_]+)\}", shared, (_HERE / f"{name}.sql").read_text())


def sql_names() -> list[str]:
    """Names of all .sql files in this folder."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
