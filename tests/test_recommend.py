"""Recommendations on invented shoppers of two separate tastes."""

from pyspark.sql import functions as F

from shoptrail.operators.recommend import product_recommendations
from shoptrail.schema import RAW_ACTION_SCHEMA


def test_users_get_unclicked_products_of_their_own_taste(spark):
    # Users 1-12 like products 1-8, users 13-24 products 9-16; each has left out two.
    rows = [(str(u), base + p) for u in range(1, 25) for base in [1 if u <= 12 else 9]
            for p in range(8) if p not in (u % 8, (u + 3) % 8)]
    rows += [("26", p) for p in range(1, 16)]   # clicked all products but one
    rows += [("anonymous", 1), (None, 1), ("1", 999), ("777", 2)]
    made = spark.createDataFrame(rows, "user_id string, click_product_id long")
    actions = made.select(*(
        F.col(f.name) if f.name in made.columns
        else F.lit(1 if f.name == "click_category_id" else None).cast(f.dataType).alias(f.name)
        for f in RAW_ACTION_SCHEMA))
    users = spark.createDataFrame([(u,) for u in [*range(1, 27), 1]], "user_id long")
    products = spark.createDataFrame([(p,) for p in range(1, 17)], "product_id long")
    found = {}
    for r in product_recommendations(actions, users, products, k=2, rank=4).collect():
        found.setdefault(r.user_id, {})[r.place] = r.product_id
    assert set(found) == set(range(1, 27))
    for u in range(1, 25):
        base = 1 if u <= 12 else 9
        assert set(found[u].values()) == {base + u % 8, base + (u + 3) % 8}
    assert found[26] == {1: 16}
    assert sorted(found[25]) == [1, 2]   # no interest shown: the most popular products
    assert product_recommendations(actions.limit(0), users, products).count() == 0
