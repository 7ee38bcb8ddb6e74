"""Physical plans: native expressions, pushed filters, pruned columns and early limits."""

from __future__ import annotations

import pytest

from dealsmith.operators import search
from dealsmith.plans import catalogue, events

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        catalogue.search_by_discount, catalogue.search_by_price, catalogue.cheapest_per_category,
        catalogue.merchant_deal_stats, catalogue.deal_quality_report, catalogue.unique_counts,
        catalogue.merchant_directory, catalogue.unwrap_api_pages, events.affinity_scores,
        events.affinity_tally, events.trending_now, events.purchase_feed, events.describe_purchases,
        events.user_locations, events.category_co_subscription,
    ],
)
def test_no_python_in_plan(spark, base_dir, job):
    kwargs = {"max_share": None} if job is catalogue.deal_quality_report else {}
    text = plan_text(job(spark, base_dir, **kwargs))
    assert not any(node in text for node in PYTHON_NODES), text


def test_key_lookup_pushes_its_filter_to_the_scan(spark, base_dir):
    text = plan_text(catalogue.lookup_by_key(spark, base_dir))
    pushed = [line for line in text.splitlines() if "PushedFilters" in line]
    assert any("EqualTo(merchant_id,77)" in line for line in pushed), text


def test_version_window_reads_only_needed_columns(spark, base_dir):
    text = plan_text(catalogue.cheapest_per_category(spark, base_dir))
    scans = [line for line in text.splitlines() if "FileScan parquet" in line]
    assert scans and all("description" not in s and "merchant_name" not in s for s in scans)


def test_rank_limits_run_before_the_shuffle(spark, base_dir):
    text = plan_text(catalogue.cheapest_per_category(spark, base_dir))
    assert "WindowGroupLimit [sub_category" in text and "Partial" in text


def test_searches_take_top_k_before_numbering(spark, base_dir, monkeypatch):
    found, attach = [], search.attach_text
    monkeypatch.setattr(search, "attach_text", lambda winners, flat: found.append(winners) or attach(winners, flat))
    catalogue.search_by_price(spark, base_dir)
    assert "TakeOrderedAndProject(limit=10" in plan_text(found[0])


def test_searches_push_the_winning_ids_to_the_scan_of_texts(spark, base_dir):
    text = plan_text(catalogue.search_by_price(spark, base_dir))
    scans = [line for line in text.splitlines() if "FileScan" in line and "description" in line]
    assert scans and all("In(id, [" in line for line in scans), text


def test_heavy_hitters_shuffle_sketches_only(spark, base_dir):
    text = plan_text(events.heavy_hitter_categories(spark, base_dir))
    assert "hashpartitioning(category" in text and "hashpartitioning(event_id" not in text


def test_affinity_scores_aggregate_map_side(spark, base_dir):
    text = plan_text(events.affinity_scores(spark, base_dir))
    assert "partial_min" in text and "partial_max" in text
    assert "hashpartitioning(event_id" not in text


def test_recent_trends_narrow_by_event_time_first(spark, base_dir):
    text = plan_text(events.trending_now(spark, base_dir))
    assert "2016-02-16 11:58:00" in text


@pytest.mark.parametrize(
    "job, partial",
    [
        (catalogue.merchant_deal_stats, "partial_count"),
        (events.trending_now, "partial_count"),
        (events.category_co_subscription, "partial_count"),
        (events.approx_distinct_subscribers, "partial_approx_count_distinct"),
    ],
)
def test_hot_keys_are_combined_map_side(spark, base_dir, job, partial):
    text = plan_text(job(spark, base_dir))
    assert partial in text, text


def test_labelling_purchases_shuffles_no_message(spark, base_dir):
    text = plan_text(events.describe_purchases(spark, base_dir))
    assert "hashpartitioning(msg_id" not in text and "Join" not in text


def test_taxonomy_joins_are_broadcast(spark, base_dir):
    text = plan_text(catalogue.category_price_summary(spark, base_dir))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
