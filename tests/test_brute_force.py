"""Jobs without a SQL twin, checked against plain-Python versions over whole tables."""

import base64
import binascii
import datetime as dt
import json
import math
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pyarrow.parquet as pq
import pytest

from framekit.operators.fuzzy import jaro_winkler_score
from framekit.plans import cities, notes, orders, samples, states, values


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir.rstrip('/')}/{request.param}"


def rows(root, table):
    return pq.read_table(f"{root}/{table}.parquet").to_pylist()


def distinct_orders(root):
    return {r["orderid"]: r for r in rows(root, "sales_orders")}


NUM = re.compile(r"[ \t\n\r\x0b\f]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\x0b\f]*")


def py_amount(t):
    if t is None or not NUM.fullmatch(t):
        return None
    try:
        d = Decimal(t.strip(" \t\n\r\x0b\f")).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    return d if abs(d) < Decimal("1e10") else None


def test_amount_text_parse(spark, root):
    want = {r["note_id"]: py_amount(r["amount_text"]) for r in rows(root, "order_notes")}
    got = {r["note_id"]: (r["amount"], r["is_valid"], r["amount_text"]) for r in notes.amount_text_parse(spark, root).collect()}
    assert {k: v[0] for k, v in got.items()} == want
    assert all(v[1] == (v[2] is None or v[0] is not None) for v in got.values())


def test_amount_text_strict_fails_naming_a_value(spark, root):
    with pytest.raises(Exception, match="invalid amount text"):
        notes.amount_text_strict_cast(spark, root).collect()


DATE = re.compile(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}")


def py_date(text, culture):
    if text is None or culture is None or not DATE.fullmatch(text):
        return None
    c = culture.strip(" ").lower()
    a, b, y = (int(x) for x in text.split("/"))
    try:
        if c == "en-us":
            return dt.date(y, a, b)
        if c == "fr-fr":
            return dt.date(y, b, a)
    except ValueError:
        return None
    return None


def test_culture_date_parse(spark, root):
    want = {r["note_id"]: py_date(r["date_text"], r["culture"]) for r in rows(root, "order_notes")}
    got = {r["note_id"]: r["parsed_date"] for r in notes.culture_date_parse(spark, root).collect()}
    assert got == want


def test_note_payload_decode(spark, root):
    want = {}
    for r in rows(root, "order_notes"):
        b = None
        t = r["payload_b64"]
        if t is not None and re.fullmatch(r"[A-Za-z0-9+/=]*", t) and len(t) % 4 == 0:
            try:
                b = base64.b64decode(t, validate=True)
            except binascii.Error:
                b = None
        try:
            s = b.decode("utf-8") if b is not None else None
        except UnicodeDecodeError:
            s = None
        want[r["note_id"]] = (b, s)
    got = {r["note_id"]: (bytes(r["payload_bytes"]) if r["payload_bytes"] is not None else None, r["payload_text"])
           for r in notes.note_payload_decode(spark, root).collect()}
    assert got == want


def utf16(s):
    return None if s is None else len(s.encode("utf-16-le"))


def test_note_trim_lengths(spark, root):
    want = {}
    for r in rows(root, "order_notes"):
        t = r["note_text"]
        if t is None:
            want[r["note_id"]] = (None,) * 6
            continue
        a, b = t.strip(" "), t.strip(" \t")
        want[r["note_id"]] = (a, b, utf16(t), utf16(a), utf16(b), len(t.rstrip(" ")))
    got = {r[0]: tuple(r[1:]) for r in notes.note_trim_lengths(spark, root).collect()}
    assert got == want


def test_state_territory_map_json(spark, root):
    st = sorted(rows(root, "states"), key=lambda r: r["state_code"])
    want = json.dumps({r["state_code"]: r["sales_territory"] for r in st}, separators=(",", ":"), ensure_ascii=False)
    got = states.state_territory_map_json(spark, root).collect()
    assert len(got) == 1 and json.loads(got[0][0]) == json.loads(want)
    assert list(json.loads(got[0][0])) == [r["state_code"] for r in st]


def test_territory_state_lists_unordered(spark, root):
    want = {}
    for r in rows(root, "states"):
        want.setdefault(r["sales_territory"], set()).add(r["state_code"])
    got = {r[0]: set(r[1].split(",")) for r in states.territory_state_lists(spark, root).collect()}
    assert got == want


def lev(a, b):
    prev = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        cur = [i]
        for j, y in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (x != y)))
        prev = cur
    return prev[-1]


def sim(a, b):
    m = max(len(a), len(b))
    return 100 if m == 0 else int(Decimal(100 * (m - lev(a, b))) / Decimal(m) + Decimal("0.5"))


def test_territory_fuzzy_search(spark, root):
    want = []
    for r in rows(root, "states"):
        t = r["sales_territory"]
        if t is None or sim(t, "Midwest") <= 10:
            continue
        want.append((r["state_code"], t, lev(t, "Midwest"), sim(t, "Midwest"), jaro_winkler_score(t, "Midwest")))
    want.sort(key=lambda x: (-x[3], x[0]))
    got = [tuple(r) for r in states.territory_fuzzy_search(spark, root).collect()]
    assert got == want


def norm_key(s):
    s = re.sub(r"^[ \t\n\r\x0b\f]+|[ \t\n\r\x0b\f]+$", "", s)
    return re.sub(r"[ \t\n\r\x0b\f]+", " ", s).lower()


def test_city_name_clusters_against_all_pairs(spark, root):
    keys = sorted({norm_key(r["shipcity"]) for r in distinct_orders(root).values() if r["shipcity"] is not None})
    parent = {k: k for k in keys}

    def find(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if sim(a, b) >= 80:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    comp = {k: find(k) for k in keys}
    size = {}
    for c in comp.values():
        size[c] = size.get(c, 0) + 1
    want = {k: (min(x for x in keys if comp[x] == comp[k]), size[comp[k]]) for k in keys}
    got = {r[0]: (r[1], r[2]) for r in cities.city_name_clusters(spark, root).collect()}
    assert got == want


def exact_disc(vals, p):
    v = sorted(vals)
    n = len(v)
    return v[max(0, math.ceil(p * n) - 1)]


def exact_cont(vals, p):
    v = sorted(vals)
    p = min(max(p, 0.0), 1.0)
    h = p * (len(v) - 1)
    lo = math.floor(h)
    hi = min(lo + 1, len(v) - 1)
    return v[lo] + (h - lo) * (v[hi] - v[lo])


def within(x, lo, hi):
    return lo - 1e-9 <= x <= hi + 1e-9


def test_freight_percentiles(spark, root):
    by_emp = {}
    for r in distinct_orders(root).values():
        if r["freight"] is not None:
            by_emp.setdefault(r["empid"], []).append(float(r["freight"]))
    cont = {r[0]: r[1:] for r in orders.freight_percentiles_by_employee(spark, root).collect()}
    disc = {r[0]: r[1:] for r in orders.freight_percentile_disc(spark, root).collect()}
    for e, vals in by_emp.items():
        for p, got in zip([0.25, 0.5, 0.75, 0.95, 0.99], cont[e]):
            assert within(got, exact_cont(vals, p - 0.002), exact_cont(vals, p + 0.002)), (e, p)
        for p, got in zip([0.5, 0.9], disc[e]):
            assert float(got) in vals
            assert within(float(got), exact_disc(vals, p - 0.002), exact_disc(vals, p + 0.002)), (e, p)


def test_shipping_delay_percentiles(spark, root):
    by = {}
    for r in distinct_orders(root).values():
        if r["shippeddate"] is not None:
            by.setdefault(r["shipperid"], []).append((r["shippeddate"] - r["orderdate"]).days)
    for s, n, *ps in (tuple(r) for r in orders.shipping_delay_percentiles(spark, root).collect()):
        assert n == len(by[s])
        for p, got in zip([0.5, 0.9, 0.99], ps):
            assert got in by[s] and within(got, exact_disc(by[s], p - 0.002), exact_disc(by[s], p + 0.002))


def test_basin_test_quantiles(spark, root):
    tests = ["browning_test", "richter_test", "kelvin_test", "harris_test", "patel_test"]
    by = {}
    seen = set()
    for r in rows(root, "water_samples"):
        if r["sample_id"] in seen:
            continue
        seen.add(r["sample_id"])
        vals = [r[t] for t in tests if r[t] is not None]
        if vals:
            by.setdefault(r["basin_id"], []).append(max(vals))
    got = {r[0]: r[1:] for r in samples.basin_test_quantiles(spark, root).collect()}
    assert set(got) == set(by)
    for b, (n, med, p95) in got.items():
        assert n == len(by[b])
        for p, x in [(0.5, med), (0.95, p95)]:
            assert x in by[b] and within(x, exact_disc(by[b], p - 0.002), exact_disc(by[b], p + 0.002))


def test_approx_distinct_counts(spark, root):
    vals = {r["some_int"] for r in rows(root, "large_values") if r["some_int"] is not None}
    est = values.value_approx_distinct_count(spark, root).first()[0]
    assert abs(est - len(vals)) <= 0.02 * len(vals)
    months = {}
    for r in distinct_orders(root).values():
        months.setdefault(r["orderdate"].replace(day=1), set()).add(r["custid"])
    for m, approx, _n in (tuple(r) for r in orders.approx_distinct_customers_per_month(spark, root).collect()):
        exact = len(months[m])
        assert abs(approx - exact) <= max(1, 0.02 * exact)


def test_employee_orders_json_rows(spark, root):
    want = {}
    for r in distinct_orders(root).values():
        want.setdefault(r["empid"], set()).add(r["orderid"])
    for e, doc in (tuple(r) for r in orders.employee_orders_json_rows(spark, root).collect()):
        objs = json.loads(doc)
        assert " " not in doc
        assert sorted(o["orderid"] for o in objs) == sorted(want[e])


def test_current_date_stamp_laws(spark, root):
    start = dt.datetime.now()
    got = orders.current_date_stamp(spark, root).collect()
    assert len({(r[1], r[2], r[3]) for r in got}) == 1
    _, on, local, utc = got[0]
    assert on == local.date()
    assert len(got) == len(distinct_orders(root))
    assert abs((local - start).total_seconds()) < 3600 * 30 and utc is not None


def test_territory_states_json(spark, root):
    want = {}
    for r in sorted(rows(root, "states"), key=lambda r: r["state_code"]):
        if r["sales_territory"] is not None:
            want.setdefault(r["sales_territory"], []).append({"state_code": r["state_code"], "state_name": r["state_name"]})
    got = {t: json.loads(doc) for t, doc in (tuple(r) for r in states.territory_states_json(spark, root).collect())}
    assert got == want


def test_log_product_equals_product_for_positive_prices(spark, root):
    from framekit.plans import lines

    prod = {r[0]: r[1] for r in lines.order_price_product(spark, root).collect()}
    checked = 0
    for orderid, logp, nonpos in (tuple(r) for r in lines.order_price_log_product(spark, root).collect()):
        if nonpos:
            assert logp is None
        elif logp is not None and prod[orderid] not in (None, float("inf")):
            assert math.isclose(logp, prod[orderid], rel_tol=1e-9)
            checked += 1
    assert checked > 0
