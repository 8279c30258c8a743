"""Sample, line, note, state and value jobs against SQL run by DuckDB."""

import pytest

from framekit.plans import lines as L
from framekit.plans import notes as N
from framekit.plans import samples as SA
from framekit.plans import states as ST
from framekit.plans import values as V
from tests.compare import assert_same, assert_same_large

CASES = [
    (SA.sample_extremes, SA.SAMPLE_EXTREMES_SQL),
    (SA.basin_extremes, SA.BASIN_EXTREMES_SQL),
    (SA.samples_per_hour, SA.SAMPLES_PER_HOUR_SQL),
    (SA.sample_time_truncations, SA.SAMPLE_TIME_TRUNCATIONS_SQL),
    (SA.sample_prior_reading, SA.SAMPLE_PRIOR_READING_SQL),
    (SA.sample_dedup, SA.SAMPLE_DEDUP_SQL),
    (L.order_line_windows, L.ORDER_LINE_WINDOWS_SQL),
    (L.order_lines_lookup, L.ORDER_LINES_LOOKUP_SQL),
    (L.order_price_product, L.ORDER_PRICE_PRODUCT_SQL),
    (L.order_price_log_product, L.ORDER_PRICE_LOG_PRODUCT_SQL),
    (L.orphan_order_lines, L.ORPHAN_ORDER_LINES_SQL),
    (L.monthly_revenue, L.MONTHLY_REVENUE_SQL),
    (N.note_collapse_whitespace, N.NOTE_COLLAPSE_WHITESPACE_SQL),
    (N.note_first_email, N.NOTE_FIRST_EMAIL_SQL),
    (N.note_first_phone_digits, N.NOTE_FIRST_PHONE_DIGITS_SQL),
    (N.note_first_number, N.NOTE_FIRST_NUMBER_SQL),
    (N.note_first_digit_position, N.NOTE_FIRST_DIGIT_POSITION_SQL),
    (N.note_contact_mask, N.NOTE_CONTACT_MASK_SQL),
    (N.note_tag_split, N.NOTE_TAG_SPLIT_SQL),
    (N.note_tag_split_ordinal, N.NOTE_TAG_SPLIT_ORDINAL_SQL),
    (N.error_detail_text, N.ERROR_DETAIL_TEXT_SQL),
    (ST.territory_state_lists_ordered, ST.TERRITORY_STATE_LISTS_ORDERED_SQL),
    (ST.state_with_territory_list, ST.STATE_WITH_TERRITORY_LIST_SQL),
    (ST.territory_lists_normalized, ST.TERRITORY_LISTS_NORMALIZED_SQL),
    (ST.territory_base64_roundtrip, ST.TERRITORY_BASE64_ROUNDTRIP_SQL),
    (V.value_distinct_count, V.VALUE_DISTINCT_COUNT_SQL),
    (SA.samples_per_90_minutes, SA.SAMPLES_PER_90_MINUTES_SQL),
    (SA.basin_monthly_extremes, SA.BASIN_MONTHLY_EXTREMES_SQL),
    (L.order_lines_json, L.ORDER_LINES_JSON_SQL),
    (N.note_tags_clean, N.NOTE_TAGS_CLEAN_SQL),
    (N.note_reference_codes, N.NOTE_REFERENCE_CODES_SQL),
    (SA.samples_sentinel_share, SA.SAMPLES_SENTINEL_SHARE_SQL),
]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, dataset, job, sql):
    root = f"{data_dir.rstrip('/')}/{dataset}"
    assert_same(job(spark, root), root, sql)


def test_prior_reading_split_matches_sql(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.01"
    assert_same(SA.sample_prior_reading(spark, root, max_rows_per_task=50), root, SA.SAMPLE_PRIOR_READING_SQL)


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_gap_fill_matches_sql(spark, data_dir, dataset):
    root = f"{data_dir.rstrip('/')}/{dataset}"
    assert_same_large(spark, SA.basin_hourly_gap_fill(spark, root), root, SA.BASIN_HOURLY_GAP_FILL_SQL)


def test_gap_fill_split_matches_sql(spark, data_dir):
    root = f"{data_dir.rstrip('/')}/sf0.001"
    job = SA.basin_hourly_gap_fill(spark, root, max_rows_per_task=5000)
    assert_same_large(spark, job, root, SA.BASIN_HOURLY_GAP_FILL_SQL)
