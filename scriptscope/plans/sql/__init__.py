"""Reference SQL (DuckDB dialect) stating what each job returns, used to test the Spark jobs.

Each ``<job>.sql`` file is the final query of one job. Its first line may name shared
fragments (``-- uses: credits, writers``) from ``common/``; a fragment may name others the same
way. ``reference_sql`` wraps a job's query in a WITH clause holding every fragment it needs, in
dependency order, over tables registered as views under their own names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
COMMON = HERE / "common"


def _uses(text: str) -> list[str]:
    first = text.lstrip().splitlines()[0] if text.strip() else ""
    if not first.startswith("-- uses:"):
        return []
    return [name.strip() for name in first.removeprefix("-- uses:").split(",") if name.strip()]


def _fragment(name: str) -> str:
    return (COMMON / f"{name}.sql").read_text()


def _ordered(names: list[str], seen: dict[str, None]) -> None:
    for name in names:
        if name in seen:
            continue
        _ordered(_uses(_fragment(name)), seen)
        seen[name] = None


def compose(text: str) -> str:
    """A runnable query: ``text`` preceded by the fragments it uses."""
    order: dict[str, None] = {}
    _ordered(_uses(text), order)
    if not order:
        return text
    parts = [f"{name} AS (\n{_fragment(name).strip()}\n)" for name in order]
    return "WITH " + ",\n".join(parts) + f"\nSELECT * FROM (\n{text.strip()}\n) AS result"


@cache
def reference_sql() -> dict[str, str]:
    """Job name -> runnable DuckDB query."""
    return {path.stem: compose(path.read_text()) for path in sorted(HERE.glob("*.sql"))}
