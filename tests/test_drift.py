"""The distance of loads from earlier ones, against exact shares; all amounts are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np

from mercato.operators.drift import add_summaries, drift


def _distance(load, before):
    amounts = np.concatenate([load, before])
    share = lambda values: np.searchsorted(np.sort(values), amounts, "right") / len(values)
    return np.abs(share(load) - share(before)).max()


def test_distances_are_near_the_exact_ones_and_shifted_loads_stand_out(spark, tmp_path):
    rng = np.random.default_rng(4)
    stamp = lambda i: dt.datetime(2024, 1, 1 + i, 2)
    loads = [np.round(rng.lognormal(4, 1, n), 2) for n in (3000, 1, 5000, 200, 20_000, 4000)]
    loads[5] = np.round(loads[5] * 1.5, 2)  # prices in another currency
    loads[4][:6000] = 9.9  # one amount that a third of the load shares
    frame = lambda chosen: spark.createDataFrame([(stamp(i), float(v)) for i in chosen for v in loads[i]] + [(stamp(9), None)], "loaded_at timestamp_ntz, amount double")
    path = str(tmp_path / "summaries")
    first = {r.loaded_at: r for r in drift(add_summaries(path, {"price": (frame([0, 1, 2]), "amount")})).collect()}
    # Later loads are judged by the summaries alone, and change nothing of the earlier ones.
    found = {r.loaded_at: r for r in drift(add_summaries(path, {"price": (frame([2, 3, 4, 5]), "amount")})).collect()}
    assert len(found) == 6 and all(found[s] == r for s, r in first.items())
    assert found[stamp(0)].distance is None and found[stamp(0)].earlier_values == 0
    for i in range(1, 6):
        before = np.concatenate(loads[:i])
        row = found[stamp(i)]
        assert (row.load_values, row.earlier_values) == (len(loads[i]), len(before))
        assert abs(row.distance - _distance(loads[i], before)) < 0.02
    assert found[stamp(5)].distance > 3 * found[stamp(2)].distance
