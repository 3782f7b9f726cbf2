"""DuckDB statements for the named jobs, one ``.sql`` file per job.

Each file is a complete statement over the raw tables registered as views
(``subscription_extract``, ``drop_files``, ``load_runs``).  Files starting
with ``_`` are shared common-table-expression blocks; ``{{name}}`` pulls one in.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _expand(text: str) -> str:
    return _INCLUDE.sub(lambda m: _expand((_HERE / f"_{m.group(1)}.sql").read_text()), text)


def expected_rows_sql() -> dict[str, str]:
    """Job name -> DuckDB statement."""
    return {p.stem: _expand(p.read_text()) for p in sorted(_HERE.glob("[a-z]*.sql"))}
