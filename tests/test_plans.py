"""Physical plans: pushed filters, no cartesian products, no row-at-a-time Python."""

import pytest

from cyclebook.operators import controls, reports, routing, staging, statements
from cyclebook.plans import queries as q
from tests.conftest import bag


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def run(spark, small):
    return q.open_run(spark, small)


def test_staging_filters_reach_the_scan(spark, run):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    p = plan(staging.stage(run.inputs.transactions, "transactions", run.mark, run.run_ts))
    assert "PushedFilters" in p
    assert "GreaterThanOrEqual(ingestion_ref_date" in p
    assert "GreaterThan(ingestion_timestamp" in p
    assert "LessThanOrEqual(ingestion_timestamp" in p


def test_reports_read_only_needed_columns(spark, small):
    p = plan(q.file_identity(spark, small))
    assert "desc_transacao" not in p


def _transformations(run, spark, small):
    return {
        "route_invoices": routing.route_invoices(run.staged("accounts"), run.inputs.master,
                                                 run.run_ts),
        "route_statements": routing.route_statements_from_pairs(run.pairs, run.printable),
        "statement_summary": statements.statement_summary(run.routed_statements),
        "control_totals": controls.control_totals(run.routed_invoices, run.routed_transactions,
                                                  run.routed_statements, run.summary, run.run_ts),
        "route_counts": reports.route_counts(run.routed_invoices, run.routed_transactions,
                                             run.routed_statements),
        "feed_quality_profile": q.feed_quality_profile(spark, small),
        "latest_invoices": q.latest_invoices(spark, small),
        "hot_accounts": q.hot_accounts(spark, small),
        "approx_heavy_accounts": q.approx_heavy_accounts(spark, small),
        "self_delta_filter": q.self_delta_filter(spark, small),
    }


def test_no_cartesian_product_or_row_udf(spark, small, run):
    for name, df in _transformations(run, spark, small).items():
        p = plan(df)
        assert "CartesianProduct" not in p, name
        assert "BroadcastNestedLoopJoin" not in p, name
        assert "BatchEvalPython" not in p, name


def test_statement_join_is_salted_for_heavy_accounts(run):
    p = plan(routing.route_statements_from_pairs(run.pairs, run.printable, rows_per_salt=50))
    assert "_salt" in p


def test_statement_join_is_plain_when_no_key_needs_salting(run):
    p = plan(routing.route_statements_from_pairs(run.pairs, run.printable))
    assert "_salt" not in p


def test_invoices_shuffle_once_for_dedup_and_lookup(spark, run):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(routing.route_invoices(run.staged("accounts"), run.inputs.master, run.run_ts))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    invoice_side = [line for line in p.splitlines() if "Exchange hashpartitioning(CONTA_CONTA" in line]
    assert len(invoice_side) == 1


def test_detail_keys_need_no_global_window(run):
    p = plan(statements.statement_detail(run.routed_statements))
    assert "row_number" not in p


def test_control_subjects_share_the_invoice_aggregate(run):
    df = controls.control_totals(run.routed_invoices, run.routed_transactions,
                                 run.routed_statements, run.summary, run.run_ts)
    df.collect()
    assert plan(df).count("ReusedExchange") >= 2


def test_repeated_rows_are_counted_without_shuffling_them(spark, run):
    p = plan(reports.duplicate_summary(run.inputs.transactions, "t"))
    assert p.count("Exchange hashpartitioning") == 1
    assert "Exchange hashpartitioning(_digest" in p


def test_summary_comes_from_marked_pairs_without_a_shuffle(spark, run):
    marked = statements.marked_summary(run.pairs)
    assert "Exchange" not in plan(marked)
    joined = statements.statement_summary_from_pairs(run.pairs, routing.transaction_keys(run.printable))
    assert bag(marked.collect()) == bag(joined.collect())
    twice = statements.mark_summary_rows(run.pairs.unionByName(run.pairs).drop(statements.IN_SUMMARY),
                                         routing.transaction_keys(run.printable))
    assert bag(statements.marked_summary(twice).collect()) == bag(joined.collect())


def test_each_side_of_the_statement_join_is_shuffled_once(spark, run):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        p = plan(routing.route_statements_from_pairs(run.pairs, run.printable))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert p.count("Exchange hashpartitioning") == 2
