"""Test that integer cents match decimal amounts and that marts aggregate in cents."""

import math

import pytest
from pyspark.sql.functions import col

from tests.support import make_df, ingested
from tillwater.functions.money import from_cents, to_cents, to_money
from tillwater.plans.build import REFRESHED_TABLES
from tillwater.schemas import MONEY


def test_cents_match_decimal_rounding_at_boundaries(spark):
    boundaries = [
        units + thousandths / 1000
        for units in (0, 1, 1024, 99_999_999)
        for thousandths in range(1001)
    ]
    near_boundaries = [
        math.nextafter(value, towards)
        for value in boundaries
        for towards in (-math.inf, value, math.inf)
    ]
    amounts = [
        sign * amount
        for amount in (*near_boundaries, 1e300, 1.7e308, math.inf, math.nan)
        for sign in (1, -1)
    ]
    df = spark.createDataFrame(
        [(value,) for value in (*amounts, None)], "amount double"
    )
    amount = col("amount")
    actual, expected = zip(
        *df.select(from_cents(to_cents(amount), MONEY), to_money(amount)).collect(),
        strict=True,
    )
    assert actual == expected


@pytest.mark.parametrize("name", REFRESHED_TABLES)
def test_refreshed_marts_sum_cents_instead_of_decimals(spark, capsys, name):
    REFRESHED_TABLES[name](make_df(spark, [ingested(amount=1.005)])).explain()
    plan = capsys.readouterr().out
    assert "partial_sum(cents" in plan and "partial_sum(amount" not in plan
