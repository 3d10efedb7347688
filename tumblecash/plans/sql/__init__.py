"""DuckDB statements stating what some jobs return, for checking them.

Each ``.sql`` file here computes one job's result with plain SQL over the
input tables registered as views under their names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The statement in ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()
