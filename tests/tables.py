"""Small raw tables built by hand for the edge-case tests. Every id, time and
value here is made up for the tests."""

from __future__ import annotations

import datetime as dt

from ordertrail import schemas
from ordertrail.sources.raw import type_table

LOAD = dt.datetime(2024, 1, 1)


def order(order_id, customer="c1", status="delivered", purchase="2023-01-01 10:00:00", approved="2023-01-01 22:00:00",
          carrier="2023-01-03 10:00:00", delivered="2023-01-06 16:00:00", promised="2023-01-06 00:00:00"):
    return (order_id, customer, status, purchase, approved, carrier, delivered, promised)


def item(order_id, n, product="p1", seller="s1", freight=10.0):
    return (order_id, n, product, seller, "2023-01-02 00:00:00", 1.0, freight)


def raw(spark, name, rows):
    return spark.createDataFrame(rows, schemas.RAW[name])


def typed(spark, name, rows):
    return type_table(raw(spark, name, rows), name)


def tables(spark, orders, items=(), products=(("p1", "cat_a", 1),), translation=(("cat_a", "Cat A"),),
           customers=(("c1", "u1", "01310", "city", "AA", LOAD),), sellers=(("s1", "01311", "city", "BB", LOAD),), reviews=()):
    data = {
        "shop_orders": orders, "order_items": list(items), "products": list(products), "category_translation": list(translation),
        "customers": list(customers), "sellers": list(sellers), "order_reviews": list(reviews),
    }
    return {name: typed(spark, name, rows) for name, rows in data.items()}
