"""Order jobs against their SQL statements run by DuckDB, on two data sets."""

import pytest

from framekit.plans import order_sequences as QS
from framekit.plans import orders as Q
from tests.compare import assert_same

CASES = [
    (Q.orders_per_month, Q.ORDERS_PER_MONTH_SQL),
    (Q.orders_per_sunday_week, Q.ORDERS_PER_SUNDAY_WEEK_SQL),
    (Q.orders_by_employee_count, Q.ORDERS_BY_EMPLOYEE_COUNT_SQL),
    (Q.customer_summary, Q.CUSTOMER_SUMMARY_SQL),
    (Q.monthly_order_calendar, Q.MONTHLY_ORDER_CALENDAR_SQL),
    (Q.employee_monthly_running_freight, Q.EMPLOYEE_MONTHLY_RUNNING_FREIGHT_SQL),
    (Q.late_shipments_by_week, Q.LATE_SHIPMENTS_BY_WEEK_SQL),
    (Q.latest_order_per_customer, Q.LATEST_ORDER_PER_CUSTOMER_SQL),
    (Q.top_freight_per_employee, Q.TOP_FREIGHT_PER_EMPLOYEE_SQL),
    (Q.sort_orders, Q.SORT_ORDERS_SQL),
    (Q.order_date_parts, Q.ORDER_DATE_PARTS_SQL),
    (Q.order_due_dates, Q.ORDER_DUE_DATES_SQL),
    (Q.days_to_ship, Q.DAYS_TO_SHIP_SQL),
    (Q.order_entry_dates, Q.ORDER_ENTRY_DATES_SQL),
    (Q.order_messages, Q.ORDER_MESSAGES_SQL),
    (Q.orders_by_shipped_date, Q.ORDERS_BY_SHIPPED_DATE_SQL),
    (Q.shipped_off_required_date, Q.SHIPPED_OFF_REQUIRED_DATE_SQL),
    (Q.ship_destination, Q.SHIP_DESTINATION_SQL),
    (Q.ship_labels, Q.SHIP_LABELS_SQL),
    (Q.postal_code_mask, Q.POSTAL_CODE_MASK_SQL),
    (Q.address_replace, Q.ADDRESS_REPLACE_SQL),
    (Q.distinct_ship_cities, Q.DISTINCT_SHIP_CITIES_SQL),
    (Q.city_name_normalize, Q.CITY_NAME_NORMALIZE_SQL),
    (Q.vowel_city_like, Q.VOWEL_CITY_SQL),
    (Q.vowel_city_regex, Q.VOWEL_CITY_SQL),
    (Q.employee_order_ids_json, Q.EMPLOYEE_ORDER_IDS_JSON_SQL),
    (Q.customer_orders_json_export, Q.CUSTOMER_ORDERS_JSON_EXPORT_SQL),
    (Q.orders_per_quarter, Q.ORDERS_PER_QUARTER_SQL),
    (QS.customer_order_neighbors, QS.CUSTOMER_ORDER_NEIGHBORS_SQL),
    (QS.prior_order_asof, QS.PRIOR_ORDER_ASOF_SQL),
    (QS.customer_order_gaps, QS.CUSTOMER_ORDER_GAPS_SQL),
    (QS.next_shipped_date, QS.NEXT_SHIPPED_DATE_SQL),
    (QS.shipped_date_carry_forward, QS.SHIPPED_DATE_CARRY_FORWARD_SQL),
    (QS.first_last_shipped, QS.FIRST_LAST_SHIPPED_SQL),
    (QS.customer_running_freight, QS.CUSTOMER_RUNNING_FREIGHT_SQL),
    (QS.customer_monthly_freight_filled, QS.CUSTOMER_MONTHLY_FREIGHT_FILLED_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, dataset, job, sql):
    root = f"{data_dir.rstrip('/')}/{dataset}"
    assert_same(job(spark, root), root, sql)


SEQUENCE_CASES = [
    (QS.customer_order_neighbors, QS.CUSTOMER_ORDER_NEIGHBORS_SQL),
    (QS.prior_order_asof, QS.PRIOR_ORDER_ASOF_SQL),
    (QS.customer_order_gaps, QS.CUSTOMER_ORDER_GAPS_SQL),
    (QS.next_shipped_date, QS.NEXT_SHIPPED_DATE_SQL),
    (QS.shipped_date_carry_forward, QS.SHIPPED_DATE_CARRY_FORWARD_SQL),
    (QS.first_last_shipped, QS.FIRST_LAST_SHIPPED_SQL),
    (QS.customer_running_freight, QS.CUSTOMER_RUNNING_FREIGHT_SQL),
    (QS.customer_monthly_freight_filled, QS.CUSTOMER_MONTHLY_FREIGHT_FILLED_SQL),
]


@pytest.mark.parametrize("job,sql", SEQUENCE_CASES, ids=[c[0].__name__ for c in SEQUENCE_CASES])
def test_split_hot_keys_matches_sql(spark, data_dir, job, sql):
    """With a tiny per-task limit every busy customer is split into buckets."""
    root = f"{data_dir.rstrip('/')}/sf0.01"
    assert_same(job(spark, root, max_rows_per_task=7), root, sql)
