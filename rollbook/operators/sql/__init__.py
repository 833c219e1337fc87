"""Reference SQL (DuckDB dialect) stating what some queries return; used by tests."""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The reference SQL of one query, read from ``<name>.sql`` beside this file."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
