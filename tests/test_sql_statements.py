"""Every job that has a plain-SQL statement of its result matches it on DuckDB."""

import importlib

import pytest

from tests.compare import compare

MODULES = ["sparkprep.jobs.purchases", "sparkprep.jobs.customers", "sparkprep.jobs.predictions",
           "sparkprep.jobs.splits"]


def _pairs():
    out = []
    for name in MODULES:
        mod = importlib.import_module(name)
        for attr in sorted(dir(mod)):
            if attr.endswith("_SQL") and attr.isupper():
                job = attr[:-4].lower()
                if hasattr(mod, job):
                    out.append((name, job, attr))
    return out


@pytest.mark.parametrize("module,job,sql", _pairs(), ids=[p[1] for p in _pairs()])
def test_job_matches_sql(spark, sf001, module, job, sql):
    mod = importlib.import_module(module)
    assert compare(getattr(mod, job)(spark, sf001), sf001, getattr(mod, sql)) is None


@pytest.mark.parametrize("module,job,sql", _pairs(), ids=[p[1] for p in _pairs()])
def test_job_matches_sql_on_odd_tables(spark, data_root, module, job, sql):
    import os
    odd = os.path.join(data_root, "odd")
    if not os.path.exists(odd):
        pytest.skip("no odd tables")
    mod = importlib.import_module(module)
    assert compare(getattr(mod, job)(spark, odd), odd, getattr(mod, sql)) is None
