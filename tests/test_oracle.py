"""Every query with reference SQL matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from compare import diff, duck_rows
from feedgate.plans import intake, intake_sql, profiles, profiles_sql, validation, validation_sql

CASES = [(validation, validation_sql, n) for n in dir(validation_sql) if n.endswith("_SQL")]
CASES += [(profiles, profiles_sql, n) for n in dir(profiles_sql) if n.endswith("_SQL")]
CASES += [(intake, intake_sql, n) for n in dir(intake_sql) if n.endswith("_SQL")]
# Each query once, from the module that states it.
CASES = list({c[2]: c for c in reversed(CASES)
              if not c[2].startswith("_") and hasattr(c[0], c[2][:-4].lower())}.values())


def _check(spark, folder, module, sql_module, name):
    query = getattr(module, name[:-4].lower())
    df = query(spark, folder)
    cols, expected = duck_rows(folder, getattr(sql_module, name))
    assert df.columns == cols
    problem = diff(df.collect(), expected)
    assert not problem, problem


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_small_scale(spark, small_dir, module, sql_module, name):
    _check(spark, small_dir, module, sql_module, name)


@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_odd_tables(spark, odd_dir, module, sql_module, name):
    _check(spark, odd_dir, module, sql_module, name)
