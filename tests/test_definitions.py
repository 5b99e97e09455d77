"""Test that each job with a SQL definition returns the same columns, types and rows as that query."""

import pytest

from bidtrail.cli import all_jobs
from bidtrail.definitions import get_job_sql
from tests.comparison import assert_matches_sql

# These jobs would overwrite tables in the shared destination with different column types, or need an empty destination.
JOBS_NEEDING_OWN_DESTINATION = {"normalize_amounts", "build_analytics_layer"}


@pytest.mark.parametrize(
    "job",
    ["source_funnel", "tiered_outcomes", "category_source_summary", "untracked_wins"],
)
def test_job_matches_sql_definition_without_materialized_tables(spark, tangled, job):
    assert_matches_sql(all_jobs()[job](spark, tangled), get_job_sql(job), tangled)


def test_edge_case_tables_cover_every_branch(refreshed, tangled):
    study = refreshed(tangled)

    def collect_distinct(df, column):
        return {row[0] for row in df.select(column).distinct().collect()}

    assert collect_distinct(study.outcomes, "match_type") == {
        "strict",
        "relaxed",
        "unmatched",
        "winning",
        "synthetic",
    }
    assert collect_distinct(study.outcomes, "user_source") == {
        "partner",
        "other",
        "email",
        None,
    }
    assert collect_distinct(study.uplift, "calculation_method") == {
        "no_partner_bid",
        "none_valid",
        "partner_first",
        "prior_bid",
        "opening_price",
    }
