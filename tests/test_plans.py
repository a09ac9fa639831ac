"""Physical plans: one scan per export, pruned reads, pushed filters, checked broadcasts."""

import re

from fanout.plans import jobs
from fanout.plans.restaurants import classify
from fanout.sources.tables import table
from tests.helpers import plan_text


def test_export_plan_reads_nine_columns_once(spark, tables_root):
    df = classify(table(spark, f"{tables_root}/sf0.001", "restaurants"))
    plan = plan_text(df)
    assert plan.count("FileScan parquet") == 1
    assert "ReadSchema: struct<res_id:bigint,name:string,establishment:string,address:string,city:string," \
           "locality:string,cuisines:string,timings:string,rating_text:string>" in plan
    assert "EvalPython" not in plan


def test_city_filter_is_pushed_into_the_scan(spark, tables_root):
    plan = plan_text(jobs.restaurants_in_cities(spark, f"{tables_root}/sf0.001"))
    assert "PushedFilters: [In(city" in plan


def test_rule_table_lookup_is_broadcast(spark, tables_root):
    plan = plan_text(jobs.value_map_lookup(spark, f"{tables_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "SortMergeJoin" not in plan


def test_single_state_reads_only_its_cities(spark, tables_root):
    from fanout.functions.rules import BUILTIN_STATE_RULES, first_match
    from fanout.operators.conform import keep_in
    cities = [c for c, s in first_match(BUILTIN_STATE_RULES).items() if s == "Karnataka"]
    plan = plan_text(keep_in(table(spark, f"{tables_root}/sf0.001", "restaurants"), "city", cities))
    assert "PushedFilters: [In(city, [Bangalore,Mangalore,Mysore,Udupi])]" in plan


def test_reconcile_shuffles_aggregates_not_rows(spark, tables_root):
    plan = plan_text(jobs.rerun_scope(spark, f"{tables_root}/sf0.001"))
    exchanges = re.findall(r"Exchange hashpartitioning.*?\n(.*?)\n", plan)
    assert exchanges and all("partial_count" in below for below in exchanges)


def test_rule_hits_and_slug_guard_read_the_table_once(spark, tables_root):
    for job in (jobs.rule_hits, jobs.slug_guard):
        assert plan_text(job(spark, f"{tables_root}/sf0.001")).count("restaurants.parquet") == 1


def test_reading_one_state_prunes_the_other_directories(spark, tables_root):
    plan = plan_text(jobs.csv_partitioned(spark, f"{tables_root}/sf0.001").filter("State = 'Tamil Nadu'"))
    assert "PartitionFilters: [isnotnull(State" in plan


def test_inventory_aggregates_are_hash_based(spark, tables_root):
    plan = plan_text(jobs.listing_manifest(spark, f"{tables_root}/sf0.001"))
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_rule_case_is_guarded_by_one_hash_set(spark, tables_root):
    plan = plan_text(classify(table(spark, f"{tables_root}/sf0.001", "restaurants")))
    assert plan.count("INSET") >= 1
    assert "CASE WHEN city" in plan and "EvalPython" not in plan
