"""Reports without exact reference SQL, checked against direct computations."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from mercato.operators.reports import lane_lateness_by_month
from mercato.operators.wide_lines import category_demand_forecast, late_delivery_causes
from mercato.operators.words import city_name_catalog
from mercato.plans import jobs
from mercato.plans.models import Models

from .builders import edge_fixture
from .conftest import data_dir


def test_lane_lateness_counts_and_percentile(spark):
    m = Models.at(spark, data_dir("odd"))
    got = lane_lateness_by_month(m.line_details, m.seller_state, m.dim_customers).collect()
    person_state = {
        r["customer_unique_id"]: (r["customer_state"].strip(" ") if r["customer_state"] is not None else None)
        for r in m.dim_customers.where(F.col("customer_unique_id").isNotNull()).collect()
    }
    seller_state = {r["seller_id"]: r["seller_state"] for r in m.seller_state.collect()}
    lanes = defaultdict(list)
    for r in m.line_details.where(F.col("is_delivered") & F.col("order_purchased_at").isNotNull()).collect():
        month = r["order_purchased_at"].date().replace(day=1)
        key = (month, seller_state.get(r["seller_id"]), person_state.get(r["customer_unique_id"]))
        lanes[key].append(r)
    assert len(got) == len(lanes)
    for row in got:
        lines = lanes[(row["month"], row["seller_state"], row["customer_state"])]
        late = [x for x in lines if x["is_late"]]
        assert row["delivered_lines"] == len(lines)
        assert row["late_lines"] == len(late)
        overs = sorted(x["days_to_deliver_actual"] - x["days_to_deliver_estimated"] for x in late)
        if overs:
            assert row["p90_days_over"] in overs
        else:
            assert row["p90_days_over"] is None


def test_product_history_merged_load_by_load(spark):
    import datetime as dt

    from mercato.operators.audits import merge_product_history, product_history
    from mercato.operators.staging import stg_products

    from .builders import frame
    from .conftest import normalise

    def t(day):
        return dt.datetime(2024, 1, day, 2)

    # Made-up product deliveries: a corrected weight, an exact repeat, a same-stamp variant.
    rows = [
        ("p1", "livros", "10", "100", "1", "250", "1", "1", "1", t(1)),
        ("p1", "livros", "10", "100", "1", "260", "1", "1", "1", t(3)),
        ("p1", "livros", "10", "100", "1", "260", "1", "1", "1", t(3)),
        ("p2", "jogos ", "10", "100", "1", "900", "1", "1", "1", t(1)),
        ("p2", "JOGOS", "10", "100", "1", "900", "1", "1", "1", t(1)),
        ("p3", None, None, None, None, None, None, None, None, t(2)),
        ("p1", "livros", "10", "100", "1", "255", "1", "1", "1", t(4)),
        ("p1", "livros", "10", "100", "2", "255", "1", "1", "1", t(4)),
    ]
    staged = stg_products(frame(spark, "raw_products", rows), keep_loaded_at=True)
    history = None
    for day in (1, 2, 3, 4):
        load = staged.where(F.to_date("loaded_at") == F.lit(dt.date(2024, 1, day)))
        history = merge_product_history(history, load).checkpoint(eager=True)
    expected = product_history(staged)
    assert normalise(history.select(*expected.columns).collect()) == normalise(expected.collect())
    current = {(r["product_id"], str(r["product_weight_g"])) for r in history.where("is_current").collect()}
    assert current == {("p1", "255.00"), ("p2", "900.00"), ("p3", "None")}


def test_repeat_intervals_have_the_right_ranks(spark):
    root = data_dir("sf0.001")
    first = {}
    for r in jobs.fct_orders(spark, root).where("order_purchased_at is not null").collect():
        first[r.customer_unique_id] = min(r.order_purchased_at, first.get(r.customer_unique_id, r.order_purchased_at))
    gaps = defaultdict(list)
    for r in jobs.days_between_orders(spark, root).collect():
        gaps[first[r.customer_unique_id].date().replace(day=1)].append(r.gap_days)
    found = jobs.repeat_purchase_interval_quantiles(spark, root).collect()
    assert {r.cohort_month: r.gaps for r in found} == {m: len(v) for m, v in gaps.items()}
    for r in found:
        own = gaps[r.cohort_month]
        for value, share in ((r.p50_days, 0.5), (r.p90_days, 0.9)):
            assert value in own
            assert sum(x < value for x in own) <= share * len(own) + 1 and sum(x <= value for x in own) >= share * len(own) - 1


def test_spellings_of_a_city_share_one_name(spark):
    # Made-up addresses: case, accents (composed or not) and white space vary.
    customers = [("São Paulo", "sp "), ("São Paulo", "SP"), ("SAO\u00a0 PAULO", "SP"), ("Sa\u0303o Paulo", "SP"), ("Sao Paulo", "RJ"), (None, "SP"), ("\t", "SP")]
    sellers = [("natal", None), ("Natal", None)]
    found = city_name_catalog(
        spark.createDataFrame(customers, "customer_city string, customer_state string"),
        spark.createDataFrame(sellers, "seller_city string, seller_state string"),
    )
    assert {(r.state, r.city_text): (r.address_rows, r.standard_name) for r in found.collect()} == {
        ("SP", "São Paulo"): (2, "são paulo"), ("SP", "SAO\u00a0 PAULO"): (1, "são paulo"), ("SP", "Sa\u0303o Paulo"): (1, "são paulo"),
        ("RJ", "Sao Paulo"): (1, "sao paulo"), (None, "natal"): (1, "natal"), (None, "Natal"): (1, "natal"),
    }


def test_forecast_is_near_the_real_demand(spark):
    root = data_dir("sf0.1")
    wide = jobs.order_lines_wide(spark, root)
    month = F.trunc(F.to_date("order_purchased_at"), "month").alias("month")
    real = {(r.product_category, r.month): r["count"] for r in wide.groupBy("product_category", month).count().collect()}
    found = category_demand_forecast(wide).collect()
    actual = [real.get((r.product_category, r.month), 0) for r in found]
    assert len({r.month for r in found}) == 3 and min(r.forecast_lines for r in found) >= 0
    assert sum(abs(r.forecast_lines - n) for r, n in zip(found, actual)) <= 0.22 * sum(actual)


def test_late_delivery_causes_join_only_what_they_need(spark):
    causes = late_delivery_causes(Models(edge_fixture(spark)).order_lines_wide)
    plan = causes._jdf.queryExecution().optimizedPlan().toString()
    assert "product_category_name" not in plan and "seller_state" not in plan
    assert {(r.seller_id, r.lines, r.late_lines, r.unknown_late_lines) for r in causes.collect()} == {("s1", 5, 1, 1), ("s2", 3, 0, 0), ("s9", 1, 0, 0)}
