"""Test every job that has an exact result against its reference SQL query."""

from importlib import resources

import pytest

from ebbtide.catalogue import JOBS
from ebbtide.plans import feature_reports, sql
from tests.support import assert_matches_sql, collect_column

JOBS_WITH_SQL = [
    job
    for job in JOBS
    if resources.files(sql).joinpath(f"{job.__name__}.sql").is_file()
]

# These reports list every feature or rule even for empty input, whereas their SQL derives the names from the rows.
FIXED_ROW_REPORTS = {
    feature_reports.threshold_rule_f1: ("f1", [0.0] * 4),
    feature_reports.feature_auc_ranking: ("auc", [0.5] * 73),
    feature_reports.feature_correlations: ("correlation", [None] * 2628),
    feature_reports.feature_drift: ("psi", [None] * 72),
}


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(spark, rough_dir, job):
    assert_matches_sql(job(spark, rough_dir), rough_dir, sql.load_query(job.__name__))


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_on_empty_tables(spark, empty_dir, job):
    if job in FIXED_ROW_REPORTS:
        column, expected = FIXED_ROW_REPORTS[job]
        assert collect_column(job(spark, empty_dir), column) == expected
    else:
        assert_matches_sql(
            job(spark, empty_dir), empty_dir, sql.load_query(job.__name__)
        )
