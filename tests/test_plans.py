"""Physical plan checks: pushdown, pruning, no Python in hot paths, no needless shuffles."""

import re

import pytest

from rivulet.session import read_export
from rivulet.plans import events, models, prices, search, sessions, survey, survey_reports


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()   # the final adaptive plan
    return df._jdf.queryExecution().executedPlan().toString()


def _single_partition_parents(plan: str) -> list[list[str]]:
    """For every single-partition exchange, the operator lines above it up to the root."""
    lines = plan.splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    found = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        parents, level = [], depth[i]
        for j in range(i - 1, -1, -1):
            if depth[j] < level:
                parents.append(lines[j].strip(" :+-"))
                level = depth[j]
        found.append(parents)
    return found


def test_flagship_pushes_filters_prunes_columns_and_never_shuffles(spark, small_tables):
    plan = _plan(survey.score_cohort(read_export(spark, small_tables, "survey_export")))
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(gender), IsNotNull(country), EqualTo(gender,Female)" in plan
    assert "days_indoors" not in plan.split("ReadSchema:")[1]


def test_daily_users_combine_map_side(spark, small_tables):
    plan = _plan(sessions.daily_active_users(spark, small_tables))
    assert "partial_max_by" in plan
    assert "PythonUDF" not in plan


@pytest.mark.parametrize("report, unused", [
    (sessions.daily_active_users, ["pages_visited", "actions", "device", "end_time"]),
    (search.search_zero_result_daily, ["query_text", "filters", "user_id"]),
    (prices.price_latest_change, []),
    (survey_reports.treatment_rate_by_country, ["gender", "occupation", "care_options"]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_scans_read_only_the_columns_they_use(spark, small_tables, report, unused):
    read_schemas = [part.split("ReadSchema:")[1].split("\n")[0]
                    for part in _plan(report(spark, small_tables)).split("FileScan")[1:]]
    assert read_schemas
    for schema in read_schemas:
        for column in unused:
            assert f"{column}:" not in schema


def test_duplicate_lines_are_not_sent_whole_to_every_executor(spark, small_tables):
    plan = _plan(survey_reports.survey_duplicate_lines(spark, small_tables))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


@pytest.mark.parametrize("report", [sessions.page_visit_counts, sessions.page_transition_counts], ids=lambda f: f.__name__)
def test_page_counts_keep_no_entry_for_every_page_of_a_session(spark, small_tables, report):
    keys = re.findall(r"Aggregate\(keys?=\[([^\]]*)\]", _plan(report(spark, small_tables)))
    assert keys and not [k for k in keys if "session_id" in k and "page" in k]


def test_session_clusters_read_the_sessions_once(spark, small_tables):
    assert "FileScan" not in _plan(models.kmeans_session_clusters(spark, small_tables))
