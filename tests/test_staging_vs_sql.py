"""Staging profiles, validations and star checks agree with their reference SQL."""

import os

import pytest

from salescope.plans import reference_sql, staging
from tests.compare import duck, same_rows

CASES = {
    "missing_values": staging.missing_values,
    "duplicate_summary": staging.duplicate_summary,
    "dataset_overview": staging.dataset_overview,
    "describe_numeric": staging.describe_numeric,
    "basic_statistics": staging.basic_statistics,
    "iqr_outliers": staging.iqr_outliers,
    "decimal_scale_profile": staging.decimal_scale_profile,
    "derived_column_check": staging.derived_column_check,
    "catalogs": staging.catalogs,
    "category_frequencies": staging.category_frequencies,
    "domain_check": staging.domain_check,
    "range_check": staging.range_check,
    "check_constraints": staging.check_constraints,
    "key_violations": staging.key_violations,
    "collapse_customer_copies": staging.collapse_customer_copies,
    "staged_quality_report": staging.staged_quality_report,
    "orphan_rows": staging.orphan_rows,
    "control_totals": staging.control_totals,
}


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, data_root, folder_name, name):
    folder = os.path.join(data_root, folder_name)
    got = CASES[name](spark, folder)
    expected = duck(folder).execute(reference_sql(name))
    assert [c.lower() for c in got.columns] == [d[0].lower() for d in expected.description]
    problems = same_rows(got.collect(), expected.fetchall(), tol=1e-6)
    assert not problems, problems
