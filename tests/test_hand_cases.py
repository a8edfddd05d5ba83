"""Small hand-built inputs whose expected rows are worked out by hand.

Every row here is made up for the tests.
"""

import datetime as dt


from shoptrail.functions import split_id_list
from shoptrail.operators import ads
from shoptrail.schema import RAW_ACTION_SCHEMA, AD_RECORD_SCHEMA


def _actions(spark, rows):
    """Action rows from dicts; missing columns are null."""
    names = [f.name for f in RAW_ACTION_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows],
                                 RAW_ACTION_SCHEMA)


def _act(session, t, page=1, click=-1, order=None, pay=None, product=-1, city=None):
    return {"date": "2026-03-05", "user_id": "1", "session_id": session, "page_id": page,
            "action_time": f"2026-03-05 10:00:{t:02d}", "click_category_id": click,
            "click_product_id": product, "order_category_ids": order,
            "pay_category_ids": pay, "city_id": city}


CATEGORY_ROWS = [
    _act("s1", 1, click=1),
    _act("s1", 2, click=1),                    # repeated click
    _act("s2", 3, click=2, order="1"),         # click wins over order
    _act("s2", 4, order="1,2,2"),              # repeat counts twice / once
    _act("s3", 5, order="3", pay="1"),         # order wins over payment
    _act("s3", 6, pay="2,3,"),                 # trailing comma
    _act("s3", 7),                             # search is ignored
]


def _area_rows(spark):
    cities = spark.createDataFrame(
        [(1, "A", "X"), (2, "B", "X"), (3, "C", "X"), (4, "D", "X"), (5, None, "X")],
        "city_id long, city_name string, area string")
    products = spark.createDataFrame(
        [(i, f"P{i}", "self_operated") for i in range(1, 6)],
        "product_id long, product_name string, extend_info string")
    clicks = {1: {1: 3, 2: 2, 3: 1, 4: 1}, 2: {1: 4, 2: 1}, 3: {1: 1, 2: 1},
              4: {1: 1, 5: 1}, 5: {1: 1}}
    rows, t = [], 0
    for product, per_city in clicks.items():
        for city, n in per_city.items():
            for _ in range(n):
                t += 1
                rows.append(_act("s", t % 60, click=9, product=product, city=city))
    return _actions(spark, rows), cities, products


def test_ad_record_acceptance(spark):
    ts = dt.datetime(2026, 3, 1)
    values = ["1,a,b,u,9,extra", "x,a,b,u,9", "1,a", "1,a,b,u,", "1.5,a,b,u,9", "",
              "2,a,,u,3", " 3,a,b,u,4", "4,a,b,u,5\n"]
    recs = spark.createDataFrame([("ads_log", 0, i, ts, v) for i, v in enumerate(values)],
                                 AD_RECORD_SCHEMA)
    accepted = {r.offset: (r.city_name, r.ad_id) for r in ads.parse_ad_clicks(recs).collect()}
    assert accepted == {0: ("b", "9"), 6: ("", "3"), 8: ("b", "5\n")}
    rejected = {r.offset for r in ads.ad_click_rejects(recs).collect()}
    assert rejected == {1, 2, 3, 4, 5, 7}
    assert {r.offset for r in ads.epoch_to_day(recs).collect()} == {0, 2, 3, 6, 8}
