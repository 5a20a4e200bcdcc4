"""Each job with reference SQL equals it on the sample and odd tables."""

import pytest

from coinlens.jobs import batch, ingest, live, snapshots
from coinlens.plans.reference_sql import available, reference_sql
from support import assert_same


def _job(name):
    for module in (batch, ingest, live, snapshots):
        if hasattr(module, f"{name}_job"):
            return getattr(module, f"{name}_job")
    raise LookupError(name)


@pytest.mark.parametrize("report", available())
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, report, folder):
    tables_dir = f"{data_root}/{folder}"
    df = _job(report)(spark, tables_dir)
    assert_same(df, tables_dir, reference_sql(report))
