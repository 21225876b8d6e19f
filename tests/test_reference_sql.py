"""Every job that has reference SQL returns exactly what the SQL returns."""

import os

import pytest

from appmotif.plans import audit, catalog, embed, journeys, stats, usage

from sql_compare import assert_same, duck

MODULES = [catalog, stats, usage, audit, embed, journeys]
CASES = [(m, name[:-4].lower()) for m in MODULES for name in dir(m)
         if name.endswith("_SQL") and callable(getattr(m, name[:-4].lower(), None))]


@pytest.fixture(scope="module")
def connections(data_root):
    return {}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.split('.')[-1]}.{n}" for m, n in CASES])
def test_query_matches_reference_sql(spark, data_root, connections, folder, module, name):
    tables = os.path.join(data_root, folder)
    if folder not in connections:
        connections[folder] = duck(tables)
    df = getattr(module, name)(spark, tables)
    assert_same(df, connections[folder], getattr(module, f"{name.upper()}_SQL"))
