"""Every report with a fixed result equals its DuckDB statement over the same tables."""

import pytest

from oracle import duckdb_over
from rivulet.plans import (events, search,
                           sessions, survey, topic)


def test_flagship_sizes(spark, small_tables, tables_01):
    """The flagship cohort sizes and score sums at two scales, as DuckDB states them."""
    for tables in (small_tables, tables_01):
        rows = survey.score_cohort_job(spark, tables).collect()
        con = duckdb_over(tables)
        count, total = con.execute(
            f"SELECT count(*), sum(predictive_score) FROM ({survey.SCORED_COHORT_SQL})").fetchone()
        assert len(rows) == count
        assert sum(r.predictive_score for r in rows) == total
        assert all(0 <= r.predictive_score <= 95 and r.predictive_score % 5 == 0 for r in rows)
