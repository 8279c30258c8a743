"""Edge cases of the column functions, on small rows built here (odd rows included)."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from framekit.functions import dates as D
from framekit.functions import predicates as P
from framekit.functions import text as T
from framekit.operators import aggregates as A
from framekit.operators import fuzzy as Z
from framekit.sources import series as SR


def one(spark, expr, schema="x string", rows=((None,),)):
    return [r[0] for r in spark.createDataFrame(list(rows), schema).select(expr).collect()]


def test_concat_forms(spark):
    df = spark.createDataFrame([("a", None, "7")], "a string, b string, c string")
    r = df.select(
        T.concat_skip_nulls("a", "b", "c"), T.concat_strict("a", "b", "c"), T.concat_separator("-", "a", F.lit(""), "b", F.lit("b"))
    ).first()
    assert tuple(r) == ("a7", None, "a--b")


def test_trim_chars_and_lengths(spark):
    df = spark.createDataFrame([("xyhixy?yx", "ab  ", "a😀")], "s string, t string, e string")
    r = df.select(T.trim_chars("s", "yx"), T.length_ignoring_trailing_spaces("t"), T.utf16_bytes("e"), T.utf16_units("e")).first()
    assert tuple(r) == ("hixy?", 2, 6, 3)


def test_splice_and_substring(spark):
    df = spark.createDataFrame([("54536",), ("791 43",), ("7",), (None,)], "p string")
    got = [r[0] for r in df.select(T.splice("p", 2, 3, "***")).collect()]
    assert got == ["5***6", "7***43", None, None]
    assert one(spark, T.substring_from(F.lit("Error: boom"), 8)) == ["boom"]
    with pytest.raises(ValueError):
        T.substring_from("x", 0)


def test_like_classes(spark):
    rows = [("Bolt",), ("box",), ("dot",), ("Oslo ",), ("Évry",), ("A",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").filter(T.like_match("s", "[a-c]%[^x]")).collect()]
    assert got == ["Bolt"]
    vowel = [r[0] for r in spark.createDataFrame(rows, "s string").filter(T.like_match("s", "[AEIOU]%[^AEIOU]")).collect()]
    assert vowel == ["Oslo "]


def test_regex_first_count_position(spark):
    text = "Order ABC-12345-XY was shipped at 2114 on the 19th"
    df = spark.createDataFrame([(text,), ("none",), ("😀1",), (None,)], "s string")
    r = df.select(T.first_match("s", T.NUMBER_PATTERN), T.match_count("s", T.NUMBER_PATTERN), T.first_position("s", "0-9")).collect()
    assert [tuple(x) for x in r] == [("12345", 3, 11), (None, 0, 0), ("1", 1, 2), (None, None, None)]


def test_phone_and_email(spark):
    # Made-up contact details for the test.
    s = "call (555) 867-5309 ext. 42 or mail jo.doe@example.co.uk today"
    df = spark.createDataFrame([(s,)], "s string")
    r = df.select(T.digits_only(T.first_match("s", T.PHONE_PATTERN)), T.first_match("s", T.EMAIL_PATTERN)).first()
    assert tuple(r) == ("555867530942", "jo.doe@example.co.uk")


def test_replace_pattern_literal_replacement(spark):
    assert one(spark, T.replace_pattern(F.lit("a b"), " ", "$1\\"))[0] == "a$1\\b"


def test_format_message(spark):
    df = spark.createDataFrame([(6, 10248, None)], "e int, o bigint, c string")
    assert df.select(T.format_message("Emp %i order %i to %s", "e", "o", "c")).first()[0] == "Emp 6 order 10248 to (null)"


def test_null_predicates(spark):
    df = spark.createDataFrame([(None, None), (1, None), (1, 1), (1, 2)], "a int, b int")
    r = df.select(P.not_distinct("a", "b"), P.is_distinct("a", "b"), P.equal_or_both_null("a", "b"), (F.col("a") == F.col("b"))).collect()
    assert [tuple(x) for x in r] == [(True, False, True, None), (False, True, False, None), (True, False, True, True), (False, True, False, False)]


def test_date_buckets(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 6),), (dt.date(2024, 1, 7),), (dt.date(1899, 12, 31),)], "d date")
    assert [r[0] for r in df.select(D.sunday_week_start("d")).collect()] == [dt.date(2023, 12, 31), dt.date(2024, 1, 7), dt.date(1899, 12, 31)]
    df = spark.createDataFrame([(dt.date(2022, 5, 17),), (dt.date(2022, 8, 1),)], "d date")
    assert [r[0] for r in df.select(D.date_bucket_months("d", 7, "2022-01-31")).collect()] == [dt.date(2022, 1, 31), dt.date(2022, 1, 31)]
    assert [r[0] for r in df.select(D.date_bucket_months("d", 12)).collect()] == [dt.date(2022, 1, 1), dt.date(2022, 1, 1)]


def test_hour_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 59), dt.datetime(2024, 1, 1, 1, 1))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(D.boundaries_crossed("hour", "a", "b")).first()[0] == 1


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata", "UTC"])
def test_truncation_is_zone_free(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 2, 30, 15, 123456),), (dt.datetime(2024, 11, 3, 1, 30),)], "t timestamp_ntz")
        got = df.select(D.floor_ntz("t", "hour"), D.floor_ntz("t", "millisecond"), D.floor_month_ntz("t"), D.add_units("t", "hour", 36)).collect()
        assert tuple(got[0]) == (
            dt.datetime(2024, 3, 10, 2, 0), dt.datetime(2024, 3, 10, 2, 30, 15, 123000), dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 11, 14, 30, 15, 123456),
        )
        assert got[1][0] == dt.datetime(2024, 11, 3, 1, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_series(spark):
    assert [r[0] for r in SR.series_int(spark, 1, 100).collect()] == list(range(1, 101))
    assert [r[0] for r in SR.series_int(spark, 1, 100, 5).collect()][-1] == 96
    assert [r[0] for r in SR.series_int(spark, 10, 1).collect()] == list(range(10, 0, -1))
    assert SR.series_int(spark, 1, 10, -1).count() == 0
    with pytest.raises(ValueError):
        SR.series_int(spark, 1, 10, 0)
    d = [r[0] for r in SR.series_decimal(spark, "0.25", "6", "0.75").collect()]
    assert len(d) == 8 and d[-1] == Decimal("5.50")


def test_split_rows(spark):
    df = spark.createDataFrame([(1, "a..b."), (2, None), (3, "")], "k int, s string")
    got = [(r["k"], r["ordinal"], r["value"]) for r in SR.split_rows_ordinal(df, "s", ".").orderBy("k", "ordinal").collect()]
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (1, 4, ""), (3, 1, "")]
    assert SR.split_rows(df, "s", ".").count() == 5


def test_fill_defaults_keeps_explicit_null(spark):
    df = spark.createDataFrame([(1, None)], "a int, b int")
    out = SR.fill_defaults(df, {"b": 0, "c": 0}).first()
    assert (out["b"], out["c"]) == (None, 0)


def test_products(spark):
    df = spark.createDataFrame([(1, 2.0), (1, -3.0), (1, None), (2, 2.0), (2, 0.0), (2, 3.0), (3, None)], "g int, v double")
    got = {r[0]: (r[1], r[2]) for r in df.groupBy("g").agg(A.product("v"), A.log_product("v")).collect()}
    assert got[1][0] == -6.0 and got[1][1] is None
    assert got[2][0] == 0.0 and got[2][1] is None
    assert got[3] == (None, None)


def test_percentiles(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 10]], "g int, v double")
    grid, n = A.percentile_cont_parts("v")
    r = df.groupBy("g").agg(grid.alias("gr"), n.alias("n"), A.percentile_disc("v", [0.5]).alias("d")).select(
        A.percentile_cont_from_parts("gr", "n", 0.5), F.col("d")[0]
    ).first()
    assert tuple(r) == (2.5, 2.0)


def test_json_object_rejects_repeated_and_null_keys(spark):
    ok = spark.createDataFrame([("b", None), ("a", "é")], "k string, v string").agg(A.json_object("k", "v")).first()[0]
    assert ok == '{"a":"é","b":null}'
    with pytest.raises(Exception):
        spark.createDataFrame([("a", "x"), ("a", "y")], "k string, v string").agg(A.json_object("k", "v")).collect()
    with pytest.raises(Exception):
        spark.createDataFrame([(None, "x")], "k string, v string").agg(A.json_object("k", "v")).collect()


def test_fuzzy_scores(spark):
    assert Z.jaro_winkler_score("martha", "marhta") == 96
    assert Z.jaro_winkler_score("", "x") == 0 and Z.jaro_winkler_score(None, "x") is None
    df = spark.createDataFrame([("ab", "ba"), ("", ""), ("Midwest", "Mid west")], "a string, b string")
    got = [tuple(r) for r in df.select(Z.edit_distance("a", "b"), Z.edit_similarity("a", "b"), Z.jaro_winkler("a", "b")).collect()]
    assert got[0][:2] == (2, 0) and got[1][:2] == (0, 100) and got[2][:2] == (1, 88)


def test_utc_clock_in_the_repeated_hour(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.sql("SELECT timestamp'2024-11-03 05:30:00Z' AS t UNION ALL SELECT timestamp'2024-11-03 06:30:00.123456Z'")
        found = sorted(str(r[0]) for r in instants.select(D.utc_clock(F.col("t"))).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == ["2024-11-03 05:30:00", "2024-11-03 06:30:00.123456"]


def test_dotless_i_is_no_vowel(spark):
    df = spark.createDataFrame([("\u0131xb",), ("Izmir",), ("\u00c9vry",)], "s string")
    assert [tuple(r) for r in df.select(T.like_match("s", "[aeiou]%"), T.regex_match("s", "^[AEIOU]", "i")).collect()] == [
        (False, False), (True, True), (False, False),
    ]


def test_dotted_capital_i_is_no_vowel(spark):
    df = spark.createDataFrame([("İzmir",), ("Izmir",), ("izmiR",), ("ızmir",)], "city string")
    for found in (T.like_match("city", "[aeiou]%"), T.regex_match("city", "^[aeiou]", "i")):
        assert [r[0] for r in df.select(found).collect()] == [False, True, True, False]
    assert df.where(T.like_match("city", "İ%")).count() == df.where(T.regex_match("city", "^İ", "i")).count() == 1
