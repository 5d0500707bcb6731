"""Tests that check join, ordering and feature operators against brute-force results and each other."""

import json
import random
from datetime import date, timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from loafcast.history import History
from loafcast.operators import features, joins
from loafcast.operators.dictionaries import decode_ids, encode_ids, season_code
from loafcast.operators.ordering import with_running_total
from loafcast.panel import Panel
from loafcast.plans.demand import demand_factors
from loafcast.settings import SERIES_KEY
from tests.samples import days_from
from tests.support import assert_same_rows, get_physical_plan, create_df

START = date(2021, 1, 1)


@pytest.fixture(scope="module")
def panel(spark, dirty_dir):
    return Panel.of(History(spark, dirty_dir))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_dimension_over_broadcast_limit_uses_equivalent_salted_join(
    spark, monkeypatch, how
):
    fact_df = spark.range(600).select(
        "id", F.when(F.col("id") % 3 > 0, F.col("id") % 11).otherwise(0).alias("key")
    )
    dim_df = spark.range(8).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("twice")
    )
    broadcast_df = joins.join_dimension(fact_df, dim_df, ["key"], how)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    salted_df = joins.join_dimension(fact_df, dim_df, ["key"], how)

    assert_same_rows(salted_df, broadcast_df)
    assert "_salt" in get_physical_plan(salted_df) and "_salt" not in get_physical_plan(
        broadcast_df
    )


def test_as_of_join_matches_brute_force_search(spark):
    rng = random.Random(1)
    series_days = {
        (rng.choice("ab"), "p", START + timedelta(days=rng.randrange(30)))
        for _ in range(20)
    }
    lookups = [
        (point, "p", day)
        for point in "abc"
        for day in days_from(START - timedelta(days=1), 32)
    ] * 2

    def find_nearest(point, _, as_of):
        dates = [day for row_point, _, day in series_days if row_point == point]
        return max((d for d in dates if d <= as_of), default=None), min(
            (d for d in dates if d > as_of), default=None
        )

    key_ddl = "delivery_point_id string, product_id string"
    joined_df = joins.join_as_of(
        create_df(spark, lookups, f"{key_ddl}, asked date"),
        create_df(spark, series_days, f"{key_ddl}, date date"),
        "asked",
    )
    assert_same_rows(
        joined_df.select(*SERIES_KEY, "asked", "previous.date", "following.date"),
        [(*row, *find_nearest(*row)) for row in lookups],
    )


def test_running_totals_continue_across_partitions(spark, as_if_large):
    df = spark.range(0, 900, 1, 5).select(
        (F.col("id") > 10).alias("group"), "id", (F.col("id") % 4).alias("weight")
    )
    expected = []
    for ids in (range(11), range(11, 900)):
        *prefix_sums, group_total = accumulate(
            (row_id % 4 for row_id in ids), initial=0
        )
        expected += [
            (row_id, prefix_sum, group_total)
            for row_id, prefix_sum in zip(ids, prefix_sums)
        ]
    totals_df = with_running_total(df, ["group"], ["id"], F.col("weight"))
    assert_same_rows(totals_df.select("id", "weight_before", "weight_in_all"), expected)


def test_id_encoding_round_trips(panel):
    series_df = panel.sales.select(*SERIES_KEY).distinct()
    encoded_df = encode_ids(series_df, panel.dictionaries).drop(*SERIES_KEY)
    assert_same_rows(
        decode_ids(encoded_df, panel.dictionaries).select(*SERIES_KEY), series_df
    )


def test_unseen_season_gets_next_unused_code(spark):
    entries = [("season", "spring", 0), ("season", "winter", 1), ("point", "summer", 0)]
    dictionaries_df = create_df(
        spark, entries, "dimension string, label string, code int"
    )
    days_df = create_df(
        spark, [(date(2021, month, 1),) for month in (4, 1, 7)], "day date"
    )
    assert [
        code
        for (code,) in days_df.select(season_code(dictionaries_df, "day")).collect()
    ] == [0, 1, 2]


@pytest.mark.parametrize("target", features.TARGETS, ids=lambda target: target.name)
def test_causal_training_features_match_previous_day_scoring_features(panel, target):
    day = date(2021, 12, 20)
    training_df = (
        panel.training_rows(target)
        .where(F.col("date") == day)
        .select(*SERIES_KEY, *target.features)
    )
    recent_df = features.recent_history(panel.sales.where(F.col("date") < day))
    scoring_df = features.with_recent_features(
        features.quantity_scoring_rows(recent_df, panel.dictionaries, panel.calendar),
        features.GAP,
    )
    expected = training_df.collect()
    assert len(expected) > 3
    keys = {tuple(row[:2]) for row in expected}
    assert_same_rows(
        [
            row
            for row in scoring_df.select(*training_df.columns).collect()
            if tuple(row[:2]) in keys
        ],
        expected,
    )
