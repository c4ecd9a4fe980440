"""Reference SQL (DuckDB dialect) stating what report queries return.

Each ``<name>.sql`` file holds one query written the literal way, over the
landed tables registered as views under their own names. The staging rules
every query builds on live in ``staged_ledger.sql`` as a ``WITH`` prelude;
:func:`reference_query` puts the two together.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
PRELUDE = "staged_ledger"


def _text(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def staged_ledger() -> str:
    """The staging rules as a ``WITH`` list that further queries can go on from."""
    return _text(PRELUDE).strip()


def reference_query(name: str) -> str:
    body = _text(name).strip()
    if body.startswith("--standalone"):
        return body
    prelude = staged_ledger()
    if body[:4].upper() == "WITH":
        own = body[4:].lstrip()
        if own[:9].upper() == "RECURSIVE":
            prelude, own = re.sub(r"(?m)^WITH$", "WITH RECURSIVE", prelude, count=1), own[9:].lstrip()
        return prelude + ",\n" + own
    return prelude + "\n" + body


def reference_queries() -> dict[str, str]:
    return {p.stem: reference_query(p.stem) for p in sorted(_HERE.glob("*.sql")) if p.stem != PRELUDE}
