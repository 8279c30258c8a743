"""Physical-plan checks: what Spark is asked to run, not only what it returns."""

import pytest

from framekit.plans import lines, notes, order_sequences, orders, samples, states, values


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    orders.orders_per_month, orders.customer_summary, orders.latest_order_per_customer,
    orders.top_freight_per_employee, orders.freight_percentiles_by_employee, orders.employee_monthly_running_freight,
    orders.city_name_normalize, orders.vowel_city_like, orders.orders_by_shipped_date,
    order_sequences.customer_order_neighbors, order_sequences.prior_order_asof, order_sequences.next_shipped_date,
    order_sequences.first_last_shipped, lines.order_line_windows, lines.monthly_revenue, lines.orphan_order_lines,
    samples.sample_prior_reading, samples.basin_extremes, samples.sample_time_truncations,
    notes.note_contact_mask, notes.amount_text_parse, notes.culture_date_parse, notes.note_payload_decode,
    states.territory_fuzzy_search, states.territory_lists_normalized, values.value_distinct_count,
]


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir.rstrip('/')}/sf0.01"


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_pairwise_joins_and_python_only_for_jaro_winkler(spark, root, job):
    plan = plan_of(job(spark, root))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    if job is not states.territory_fuzzy_search:
        assert "EvalPython" not in plan
        assert "PythonUDF" not in plan


def test_split_sequences_plan_no_pairwise_join(spark, root):
    for job in [order_sequences.customer_order_neighbors, order_sequences.shipped_date_carry_forward]:
        plan = plan_of(job(spark, root, max_rows_per_task=50))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_lookup_list_and_null_safe_filter_reach_the_scan(spark, root):
    assert "PushedFilters: [In(orderid" in plan_of(lines.order_lines_lookup(spark, root))
    null_param = plan_of(orders.orders_by_shipped_date(spark, root))
    assert "IsNull(shippeddate)" in null_param.split("PushedFilters")[1]
    import datetime as dt

    date_param = plan_of(orders.orders_by_shipped_date(spark, root, shipped_on=dt.date(2022, 3, 1)))
    assert "EqualNullSafe(shippeddate" in date_param.split("PushedFilters")[1]


def test_scans_read_only_needed_columns(spark, root):
    plan = plan_of(orders.orders_per_month(spark, root))
    assert "ReadSchema: struct<orderid:bigint,orderdate:date>" in plan


def test_top_n_limits_each_group_before_the_shuffle(spark, root):
    plan = plan_of(orders.top_freight_per_employee(spark, root))
    assert "WindowGroupLimit" in plan


def test_line_jobs_shuffle_once_on_orderid(spark, root):
    plan = plan_of(lines.order_line_windows(spark, root))
    assert plan.count("Exchange") == 1
