"""Every job that has reference SQL returns the same multiset of rows as the SQL."""

import pytest

from tallyhall.plans import building_blocks, jobs, reference_sql, reference_sql_names
from tests.helpers import data_folder, diff_multisets, duck_rows, spark_rows

SCALES = ("sf0.01",)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", reference_sql_names())
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_folder(scale)
    job = getattr(jobs, name, None) or getattr(building_blocks, name)
    df = job(spark, folder)
    want = duck_rows(reference_sql(name), folder, df.columns)
    got = spark_rows(df)
    assert not diff_multisets(got, want), diff_multisets(got, want)
