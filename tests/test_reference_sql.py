"""Every query that has a DuckDB reference statement returns the same rows as that statement."""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from tradelens.plans import reference_sql, reference_sql_names, reports, sweep, tracker, trades

MODULES = [trades, tracker, reports, sweep]


def _query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


def _roots() -> list[str]:
    base = os.environ["TEST_DATA_DIR"]
    roots = [os.path.join(base, "sf0.001")]
    odd = os.path.join(base, "odd")
    if os.path.isdir(odd):
        roots.append(odd)
    return roots


@pytest.mark.parametrize("root", _roots(), ids=lambda r: os.path.basename(r))
@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, name, root):
    assert_same(_query(name)(spark, root), root, reference_sql(name))
