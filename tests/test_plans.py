"""Physical-plan checks: pushdown, shared exchanges, no single-partition steps on big tables."""

import re

from factorlab.plans import catalog, panel, research, runs
from tests.conftest import data_dir

PYTHON_NODES = r"(ArrowEvalPython|BatchEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonUDF)"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    p = plan(panel.panel_history(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(datetime,2008-01-01)" in p
    p = plan(runs.log_counts(spark, data_dir("sf0.01")))
    assert "In(stream_name, [stderr,stdout])" in p
    assert "ReadSchema: struct<run_id:string,seq:bigint,stream_name:string,is_chunk:boolean,payload:binary>" in p


def test_factor_set_shares_one_instrument_exchange(spark):
    p = plan(research.factor_values(spark, data_dir("sf0.01")))
    assert len(re.findall(r"Exchange hashpartitioning\(instrument#\d+, \d+\)", p)) == 1
    assert len(re.findall(r"Exchange hashpartitioning", p)) == 2
    assert not re.search(PYTHON_NODES, p)


def test_no_single_partition_step_over_records_or_bars(spark):
    folder = data_dir("sf0.01")
    for df in (runs.log_line_numbers(spark, folder), runs.console_merge(spark, folder),
               runs.failure_tails(spark, folder), research.factor_ic(spark, folder),
               research.factor_rank_ic(spark, folder), runs.events(spark, folder)):
        assert "SinglePartition" not in plan(df)


def final_plan(df):
    """The adaptive plan as run: shared exchanges show up as ReusedExchange."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_python_only_in_the_json_walk(spark):
    # The catalog reads the walk's output twice (per-file offsets and per-row
    # ranks); the walk must run once, its exchange reused.
    p = final_plan(catalog.catalog_dedup(spark, data_dir("sf0.01")))
    assert len(re.findall(PYTHON_NODES, p)) == 1 and "MapInPandas" in p and "ReusedExchange" in p
    assert len(re.findall(PYTHON_NODES, final_plan(runs.summaries(spark, data_dir("sf0.01"))))) == 1
    assert not re.search(PYTHON_NODES, plan(research.factor_sharpe(spark, data_dir("sf0.01"))))


def test_broadcast_hint_only_within_the_bound(spark):
    from factorlab.operators.sizing import broadcast_bounded
    big = spark.range(1000).withColumnRenamed("id", "k")
    small = spark.range(10).withColumnRenamed("id", "k")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = big.join(broadcast_bounded(small, 10, limit=100), "k", "left_semi")
        unhinted = big.join(broadcast_bounded(small, 10_000, limit=100), "k", "left_semi")
        assert "BroadcastHashJoin" in plan(hinted)
        assert "BroadcastHashJoin" not in plan(unhinted)
        assert hinted.count() == unhinted.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_failure_tails_do_not_shuffle_lines_by_run(spark):
    p = final_plan(runs.failure_tails(spark, data_dir("sf0.01")))
    assert "SortMergeJoin" not in p and "BroadcastHashJoin" in p


def test_jobs_give_the_same_rows_past_the_broadcast_limit(spark, monkeypatch):
    from factorlab.operators import sizing
    from tests.compare import spark_rows
    folder = data_dir("sf0.01")
    jobs = (panel.bar_gaps, panel.universe_size, panel.panel_sample, runs.failure_tails,
            runs.frequent_stderr_lines, catalog.new_factors)
    def rows(df):
        return sorted(map(repr, spark_rows(df)))

    hinted = [rows(job(spark, folder)) for job in jobs]
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "BROADCAST_ROW_LIMIT", 0)
    try:
        for job, want in zip(jobs, hinted):
            df = job(spark, folder)
            assert "BroadcastHashJoin" not in plan(df), job.__name__
            assert rows(df) == want, job.__name__
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
