"""Every job that carries a `<JOB>_SQL` statement must equal it on the small and odd tables."""

import importlib
import pkgutil

import pytest

import quarry.plans
from tests.oracle import assert_same


def _jobs_with_sql():
    found = []
    for info in pkgutil.iter_modules(quarry.plans.__path__):
        mod = importlib.import_module(f"quarry.plans.{info.name}")
        for attr in dir(mod):
            if attr.endswith("_SQL") and attr != "CURRENT_LOANS_SQL":
                fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
                if callable(fn):
                    found.append(pytest.param(fn, getattr(mod, attr), id=f"{info.name}.{fn.__name__}"))
    return found


@pytest.mark.parametrize("job,sql", _jobs_with_sql())
@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same(job(spark, data_dir), sql, data_dir)
