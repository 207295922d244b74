"""Every job with reference SQL returns the same bag of rows as the SQL run
by DuckDB over the same tables."""

import pytest

from rebill.plans import jobs
from rebill.plans.reference_sql import names, reference_sql
from tests.helpers import assert_same_bag, duckdb_rows

SQL_JOBS = names()


def test_every_sql_has_a_job():
    for name in SQL_JOBS:
        assert callable(getattr(jobs, name)), name


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", SQL_JOBS)
def test_job_matches_reference_sql(spark, data_dir, dataset, name):
    folder = f"{data_dir}/{dataset}"
    columns, rows = duckdb_rows(folder, reference_sql(name))
    if name == "reset_invoices":
        _, resets = duckdb_rows(folder, "SELECT 1 FROM solicitudes_validacion WHERE operation = 'reset'")
        if not resets:
            with pytest.raises(ValueError):
                jobs.reset_invoices(spark, folder)
            return
    df = getattr(jobs, name)(spark, folder)
    assert_same_bag(df, columns, rows)
    if dataset == "sf0.001" and name in ("dup_attention", "all_step_hits", "winning_hits", "validate_invoices"):
        assert rows, "the data must exercise this job"
