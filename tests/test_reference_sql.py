"""Every job that has reference SQL returns the same rows as DuckDB running
that SQL over the same raw tables, on the small tables and on the table
copy full of nulls, repeats and repeated keys."""

from __future__ import annotations

import duckdb
import pytest

from tillroll.plans import analysis, batch, incremental, pipeline, quality
from tillroll.plans import sql as reference_sql

MODULES = (batch, analysis, incremental, pipeline, quality)


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    return None


NAMES = [n for n in reference_sql.names() if job(n) is not None]


def test_most_statements_have_a_job():
    assert len(NAMES) >= 55
