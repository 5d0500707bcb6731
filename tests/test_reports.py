"""Tests for reports, using a small sales history with hand-calculated expected values.

Shop a receives 10, 20, 10 and 20 units on the Mondays and Wednesdays of 1 to 10 November 2021, and sells
8, 20, 10 and 20. Shop b receives 4, 4 and 40 on 1 to 3 October, and sells 4, 4 and 34. Shop c had one
delivery a year earlier. 11 November is a holiday, and there is no uplift.
"""

from datetime import date
from math import log

import pytest

from loafcast.jobs import discover_jobs
from loafcast.settings import SalesRules
from tests import samples
from tests.samples import DAILY, line
from tests.support import assert_same_rows

RULES = SalesRules(more_dates_than=2, uplifts={}, default_uplift=1)
OCT = {day: date(2021, 10, day) for day in range(1, 32)}
NOV = {day: date(2021, 11, day) for day in range(1, 31)}
A, B = ("a", "P0"), ("b", "P0")


def test_lag_correlations_and_uplift_tradeoff_for_alternating_series(spark, tmp_path):
    lines = [
        line(*A, day, 10 + 10 * (i % 2))
        for i, day in enumerate(samples.days_from(OCT[1], 34))
    ]
    data_dir = samples.write_tables(
        tmp_path, deliveries=lines, product_returns=[], product_catalog=samples.CATALOG
    )
    correlations_df = discover_jobs()["lag_correlations"](spark, data_dir, rules=RULES)
    assert_same_rows(
        correlations_df, [("P0", lag, 4, (-1) ** lag) for lag in range(1, 31)]
    )

    # After the first week, 14 days have sales of 20 (100 / 7 planned) and 13 have sales of 10 (110 / 7 planned).
    assert_same_rows(
        discover_jobs()["uplift_tradeoff"](
            spark, data_dir, percents=[0, 40], rules=RULES
        ),
        [
            (DAILY, 0, 27, 200 + 1430 / 7, 410, 520 / 7, 80),
            (DAILY, 40, 27, 566, 410, 156, 0),
        ],
    )
