"""Physical plans: no pair explosion, no row-at-a-time Python, pruning reaches the scans."""

from __future__ import annotations

import pytest

from cinelake.plans import activity, catalog, favorites, operations, search

QUERIES = [
    activity.top_liked_titles, activity.event_type_counts, activity.user_activity_summary,
    activity.orphan_like_ids, activity.approx_unique_viewers, activity.activity_stream_consume,
    catalog.etl_stage_counts, catalog.duplicate_catalog_ids, catalog.catalog_missing_values,
    catalog.catalog_record_listing, favorites.favorites_with_posters, favorites.title_id_resolution,
    favorites.user_favorite_lists,
    search.title_search_batch, search.title_substring_search,
    search.title_lookup_by_name, operations.deploy_durations,
    
]


def plan_text(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_pair_explosion_or_row_udfs(spark, sf_dir, query):
    text = plan_text(query(spark, sf_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text, bad


def test_lake_reports_prune_folders_and_columns(spark, sf_dir):
    text = plan_text(activity.top_liked_titles(spark, sf_dir))
    assert "PartitionFilters: [isnotnull(kind" in text and "movies_likes" in text
    assert "folder" in text.split("PartitionFilters: ", 1)[1].split("\n")[0]
    assert "ReadSchema: struct<line:string,event_type:string>" in text
    assert "WindowGroupLimit" in text
    counts = plan_text(activity.event_type_counts(spark, sf_dir))
    assert "ReadSchema: struct<event_type:string>" in counts
