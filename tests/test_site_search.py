"""Serving tables: searches read few files and give the answers of the whole catalogue."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import functions as F

from dealsmith.operators import search, text_index
from dealsmith.plans import catalogue, jobs


def test_word_search_ignores_case_order_and_repeats(spark, tmp_path):
    # Deals made up for the test.
    deals = [(1, "Crème brûlée night", "<b>Family</b> dinner"), (2, "Night night NIGHT", None), (3, None, "weekend"), (4, None, None)]
    text_index.write_word_index(spark.createDataFrame(deals, "id bigint, title string, description string"), str(tmp_path))
    searches = ("night family", "FAMILY, family... Night!", "creme", "", "crème")
    got = text_index.search_words(spark, str(tmp_path), searches).collect()
    by_search = {s: sorted((r.rank, r.id, r.score) for r in got if r.search == s) for s in searches}
    assert by_search[searches[0]] == by_search[searches[1]] and [i for _, i, _ in by_search[searches[0]]] == [1, 2]
    assert not by_search["creme"] and not by_search[""] and [i for _, i, _ in by_search["crème"]] == [1]
    plan = spark.read.parquet(f"{tmp_path}/words").where(F.col("word").isin("night"))._jdf.queryExecution().toString()
    assert re.search(r"PushedFilters: .*word", plan)


def test_search_jobs_answer_from_a_serving_refresh(spark, base_dir, tmp_path):
    root = str(tmp_path / "serving")
    jobs.serving_refresh_job(spark, base_dir, root).count()
    for job, asked in (
        (catalogue.search_by_discount, {}),
        (catalogue.search_by_price, {}),
        (catalogue.search_deals_by_label, {}),
        (catalogue.search_deals_by_label, {"priority": "price"}),
        (catalogue.search_deals_by_label, {"label": "No such name"}),
    ):
        assert sorted(job(spark, base_dir, served=root, **asked).collect()) == sorted(job(spark, base_dir, **asked).collect())
