"""Small raw tables built in the tests, with the dirt the real loads carry.

All ids, names and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from mercato.schemas import ALL_TABLES, spec_for


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def frame(spark, table: str, rows: list[tuple]):
    """A raw table: every source field text, plus loaded_at."""
    spec = spec_for(table)
    return spark.createDataFrame(rows, spec.text_schema(with_stamp=True))


def empty_tables(spark) -> dict:
    return {s.name: frame(spark, s.name, []) for s in ALL_TABLES}


def history_tables(spark) -> dict:
    """Four days of loads with re-deliveries, late lines, late customers and orphans."""
    d1, d2, d3, d4 = "2024-01-01 02:00:00", "2024-01-02 02:00:00", "2024-01-03 02:00:00", "2024-01-04 02:00:00"
    orders = [
        # o1 shipped on day 1, delivered again on day 3
        ("o1", "c1", "shipped", "2023-12-30 10:00:00", None, None, None, "2024-01-09 00:00:00", ts(d1)),
        ("o1", "c1", "delivered", "2023-12-30 10:00:00", None, None, "2024-01-03 09:00:00", "2024-01-09 00:00:00", ts(d3)),
        # o2 arrives on day 1, its lines only on day 2
        ("o2", "c2", "delivered", "2023-12-31 23:00:00", None, None, "2024-01-01 01:00:00", "2024-01-05 00:00:00", ts(d1)),
        # o3 exact repeat within the day-2 load
        ("o3", "c3", "delivered", "2024-01-01 08:00:00", None, None, "2024-01-02 10:00:00", "2024-01-02 00:00:00", ts(d2)),
        ("o3", "c3", "delivered", "2024-01-01 08:00:00", None, None, "2024-01-02 10:00:00", "2024-01-02 00:00:00", ts(d2)),
        # o4 loaded on day 4 with a bad purchase time: a load reject
        ("o4", "c4", "created", "not-a-date", None, None, None, None, ts(d4)),
        # o5 arrives on day 3, after its orphan line of day 1
        ("o5", "c5", " Delivered ", "2023-12-29 12:00:00", None, None, None, "2024-01-10 00:00:00", ts(d3)),
        # o6 arrives on day 2 with a line; its customer only on day 4
        ("o6", "c6", "invoiced", "2024-01-02 11:00:00", None, None, None, None, ts(d2)),
    ]
    items = [
        ("o1", "1", "p1", "s1", None, "10.00", "1.00", ts(d1)),
        ("o1", "2", "p2", "s1", None, "5.50", None, ts(d1)),
        ("o2", "1", "p1", "s2", None, "20.00", "2.00", ts(d2)),
        ("o3", "1", "p3", "s2", None, "7.00", "0.00", ts(d2)),
        ("o5", "1", "p9", "s9", None, "-4.00", "1.00", ts(d1)),
        ("o6", "1", "p1", "s1", None, "12,50", "1.00", ts(d2)),
        ("o6", "2", "p2", "s1", None, "3.00", "1.00", ts(d2)),
        ("o7", "1", "p2", "s3", None, "9.99", "1.00", ts(d4)),
        # a line added to o1 on day 4: missed until o1 is delivered again
        ("o1", "3", "p3", "s2", None, "1.00", "1.00", ts(d4)),
    ]
    customers = [
        ("c1", "u1", "01001", " sao paulo ", "sp", ts(d1)),
        ("c2", "u1", "20040", "rio", "rj", ts(d1)),
        ("c3", "u2", "30110", "bh", " mg", ts(d2)),
        ("c3", "u2", "30110", "bh", " mg", ts(d3)),
        ("c5", None, "40010", "salvador", "ba", ts(d3)),
        ("c6", "u3", "50010", "recife", "pe", ts(d4)),
    ]
    payments = [("o1", "1", "credit_card", "1", "16.50", ts(d1))]
    tables = empty_tables(spark)
    tables["raw_orders"] = frame(spark, "raw_orders", orders)
    tables["raw_order_items"] = frame(spark, "raw_order_items", items)
    tables["raw_customers"] = frame(spark, "raw_customers", customers)
    tables["raw_payments"] = frame(spark, "raw_payments", payments)
    return tables


def edge_fixture(spark) -> dict:
    """A tiny marketplace covering the tricky cases: fan-out, late on the day, orphans."""
    t1 = ts("2018-03-01 00:00:00")
    customers = [
        ("c1", "u1", "01001", " sao paulo ", "sp", t1),
        ("c2", "u1", "20040", "rio de janeiro", "rj", t1),
        ("c3", "u1", "30110", "belo horizonte", "mg", t1),
        ("c4", "u2", "40010", "salvador", " ba", t1),
        ("c5", "u3", "80010", "curitiba", "pr", t1),
        ("c6", "u4", "90010", "porto alegre", "rs", t1),
    ]
    orders = [
        ("o1", "c1", "delivered", "2018-01-01 23:00:00", None, None, "2018-01-02 01:00:00", "2018-01-10 00:00:00", t1),
        ("o2", "c2", " Delivered ", "2018-01-05 10:00:00", None, None, "2018-01-10 09:00:00", "2018-01-10 00:00:00", t1),
        ("o3", "c3", "canceled", "2018-01-20 08:00:00", None, None, "2018-01-22 00:00:00", "2018-01-22 00:00:00", t1),
        ("o4", "c4", "delivered", "2018-02-01 12:00:00", None, None, None, "2018-02-11 00:00:00", t1),
        ("o5", "c5", "unavailable", "2018-02-02 12:00:00", None, None, None, "2018-02-12 00:00:00", t1),
        ("o6", "c6", "delivered", "2018-02-03 12:00:00", None, None, "2018-02-06 12:00:00", None, t1),
    ]
    items = [
        ("o1", "1", "p1", "s1", None, "10.00", "2.00", t1),
        ("o1", "2", "p1", "s1", None, "10.00", "2.00", t1),
        ("o1", "3", "p2", "s2", None, "5.005", "1.00", t1),
        ("o2", "1", "p2", "s1", None, "50.00", "5.00", t1),
        ("o3", "1", "p3", "s2", None, "12.01", "1.00", t1),
        ("o4", "1", "p1", "s1", None, "20.00", None, t1),
        ("o4", "2", "p2", "s1", None, "7.00", "1.00", t1),
        ("o6", "1", "p3", "s2", None, "30.00", "0.00", t1),
        ("o9", "1", "p9", "s9", None, "-4.00", "1.00", t1),
    ]
    payments = [
        ("o1", "1", "credit_card", "3", "20.01", t1),
        ("o1", "2", " Voucher ", "1", "5.00", t1),
        ("o1", "3", "voucher", "1", "5.00", t1),
        ("o2", "1", "boleto", "1", "55.00", t1),
    ]
    reviews = [
        ("r1", "o1", "5", "  ", " bom ", None, None, t1),
        ("r1", "o2", "1", None, "atrasou", None, None, t1),
    ]
    products = [
        ("p1", " livros ", None, None, None, "250", None, None, None, t1),
        ("p2", "jogos", None, None, None, "900", None, None, None, t1),
        ("p3", None, None, None, None, None, None, None, None, t1),
    ]
    names = [("livros", " books ", t1)]
    sellers = [("s1", "04001", " sao paulo", " sp ", t1), ("s2", "13010", "campinas", "SP", t1)]
    return {
        "raw_customers": frame(spark, "raw_customers", customers),
        "raw_orders": frame(spark, "raw_orders", orders),
        "raw_order_items": frame(spark, "raw_order_items", items),
        "raw_payments": frame(spark, "raw_payments", payments),
        "raw_reviews": frame(spark, "raw_reviews", reviews),
        "raw_products": frame(spark, "raw_products", products),
        "raw_category_names": frame(spark, "raw_category_names", names),
        "raw_sellers": frame(spark, "raw_sellers", sellers),
    }
