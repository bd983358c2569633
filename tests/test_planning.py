import datetime as dt
from itertools import permutations

import numpy as np
import pandas as pd

from fleetlake.plans import planning
from fleetlake.sources.tables import Tables
from tests.oracle import duck_rows


def test_best_assignment_equals_trying_every_one():
    random = np.random.default_rng(5)
    for rows, columns in ((1, 1), (2, 4), (3, 3), (4, 6), (5, 7)) * 8:
        gain = random.integers(0, 9, (rows, columns)).astype(float)
        found = planning.best_assignment(gain)
        assert len(set(found.tolist())) == rows and found.min() >= 0
        best = max(sum(gain[r, c] for r, c in enumerate(p)) for p in permutations(range(columns), rows))
        assert gain[np.arange(rows), found].sum() == best


def test_trucks_share_no_place(spark):
    options = pd.DataFrame([(1, 10, 9.0), (1, 11, 8.0), (1, 12, 7.0), (2, 10, 9.0), (3, 10, 1.0)],
                           columns=["truck_id", "location_id", "expected_sales"]).assign(primary_city="x", country="y")
    plan = {tuple(r) for r in planning.place_trucks(options)[["truck_id", "location_id"]].to_numpy().tolist()}
    assert plan == {(1, 11), (1, 12), (2, 10)}


def test_placement_plan_keeps_its_rules(spark, data_root, odd_dir):
    for folder in (odd_dir, f"{data_root}/sf0.1"):
        plan = planning.truck_placement_plan(spark, folder).toPandas()
        _, rows = duck_rows(folder, planning.EXPECTED_SALES_SQL)
        sales = {(truck, place): value for truck, place, _, _, value in rows}
        assert len(plan) and plan.location_id.is_unique and plan.groupby("truck_id").size().max() <= 2
        assert all(abs(sales[p.truck_id, p.location_id] - p.expected_sales) < 1e-6 * p.expected_sales for p in plan.itertuples())
        trucks = plan.groupby("primary_city").truck_id.nunique()
        for city in trucks[trucks == 1].index:  # a truck alone gets its two best places
            own = plan[plan.primary_city == city]
            best = sorted((v for (t, _), v in sales.items() if t == own.truck_id.iloc[0]), reverse=True)[:2]
            assert abs(own.expected_sales.sum() - sum(best)) < 1e-6 * sum(best)
