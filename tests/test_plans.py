"""Plan checks: the main text and feed jobs stay in the JVM and push work to the scan."""

from __future__ import annotations

import pytest

from latentspark.plans import corpus, feed, features, posts, records

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [
    corpus.line_word_counts, corpus.document_terms, posts.hashtag_totals,
    posts.post_parse, feed.feed_source_parents, feed.feed_auditor_children,
    records.daily_item_amounts, records.delimited_key_payload, features.hashed_term_counts,
])
def test_no_python_in_hot_path(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(records.delimited_key_payload(spark, small_dir))
    assert "ReadSchema: struct<line_no:bigint,line:string>" in plan
    plan = plan_of(posts.hashtag_totals(spark, small_dir))
    assert "received_at" not in plan.split("ReadSchema:")[1].split("\n")[0]
