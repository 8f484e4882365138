"""Physical plans: no Python in the hot path besides matrix products of whole blocks, filters at the scan, no global windows."""

from __future__ import annotations

from dinerec.plans import jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_recommendation_plan_runs_in_the_jvm(spark, medium_dir):
    text = plan_text(jobs.recommend_content(spark, medium_dir))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in text
    # The matrix products over blocks of users and tag sets are the only step in Python.
    assert text.count("FlatMapCoGroupsInPandas") == text.count("FlatMapCoGroupsInPandas [_block") > 0


def test_catalog_filters_reach_the_scan(spark, medium_dir):
    text = plan_text(jobs.filter_category(spark, medium_dir)) + plan_text(jobs.filter_city(spark, medium_dir))
    assert "PushedFilters: [IsNotNull(categories), StringContains(categories,Restaurants)]" in text
    assert "EqualTo(city,Montréal)" in text


def test_review_scan_reads_only_used_columns(spark, medium_dir):
    text = plan_text(jobs.ratings_per_user(spark, medium_dir))
    assert "ReadSchema: struct<user_id:string,business_id:string,stars:double>" in text


def test_ranking_window_is_partitioned_by_user(spark, medium_dir):
    text = plan_text(jobs.top_k(spark, medium_dir))
    windows = [line for line in text.splitlines() if "Window [row_number()" in line]
    # The ranking window orders by the rounded prediction (_w0): it must be per user.
    ranking = [line for line in windows if "_w0" in line]
    assert ranking and all("windowspecdefinition(user_id#" in line for line in ranking)
    # A per-user limit runs before any shuffle of the ranked rows.
    assert "WindowGroupLimit [user_id#" in text


def test_close_places_are_never_broadcast(spark, medium_dir):
    text = plan_text(jobs.duplicate_businesses(spark, medium_dir))
    assert "SortMergeJoin [x#" in text
    assert "BroadcastExchange" not in text
