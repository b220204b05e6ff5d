"""Reference SQL for the batch jobs, one statement per file.

Each file states one result in portable SQL over the raw tables
(shoppers, products, shop_orders, order_lines, reviews, user_events). A
first line ``-- needs: a, b`` names other files whose results it reads;
``statement(name)`` inlines them as common table expressions. Tests run
these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_HERE = Path(__file__).parent
_NEEDS = "-- needs:"


@cache
def _body(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def _needs(name: str) -> list[str]:
    first = _body(name).splitlines()[0]
    if not first.startswith(_NEEDS):
        return []
    return [n.strip() for n in first[len(_NEEDS):].split(",") if n.strip()]


def names() -> list[str]:
    """Every result with reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """Self-contained SQL for ``name``, its dependencies inlined as CTEs."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _needs(n):
            visit(dep)
        if n not in order:
            order.append(n)

    for dep in _needs(name):
        visit(dep)
    if not order:
        return _body(name)
    ctes = ",\n".join(f"{n} AS (\n{_body(n)}\n)" for n in order)
    return f"WITH {ctes}\n{_body(name)}"
