"""Salted joins equal plain joins, whichever keys are treated as hot."""

import pytest

from fleetchurn.operators import skew


@pytest.fixture(scope="module")
def tables(spark):
    # made-up purchases: card "hot" carries most rows; one row has no card
    big = [(f"t{i}", "hot" if i % 3 else f"c{i % 7}", i) for i in range(300)] + [("tn", None, 1)]
    lookup = [("hot", "Active"), ("c1", "Inactive"), ("c2", None), ("c5", "Suspended")]
    return (
        spark.createDataFrame(big, "transaction_id string, card_id string, amount int"),
        spark.createDataFrame(lookup, "card_id string, status string"),
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", [[], ["hot"], ["hot", "c1", "missing"]])
def test_salted_join_equals_plain_join(tables, how, hot):
    big, lookup = tables
    plain = big.join(lookup, "card_id", how)
    salted = skew.salted_join(big, lookup, "card_id", hot, "transaction_id", how, salts=8)
    def key(row):
        return tuple((v is None, str(v)) for v in row)

    assert sorted(salted.select(*plain.columns).collect(), key=key) == sorted(plain.collect(), key=key)


def test_sampled_hot_keys_find_the_busy_card(tables):
    big, _ = tables
    assert skew.sampled_hot_keys(big.select("card_id"), "card_id", max_hot_keys=10) == ["hot"]
