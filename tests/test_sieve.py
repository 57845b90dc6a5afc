import pytest
from tests.support import collect_sorted_rows
from wardstar.operators import sieve


@pytest.fixture(autouse=True)
def always_sifted(monkeypatch):
    monkeypatch.setattr(sieve, "FEW_KEYS", 0)


@pytest.mark.parametrize(("words", "most"), [(sieve.MAX_WORDS, 600), (1, 4000)])
def test_bloom_filter_split_has_no_false_negatives_or_dropped_rows(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(sieve, "MAX_WORDS", words)
    df = spark.range(4000).selectExpr("nullif(id % 2000, 0) AS key", "id")
    keys_df = spark.range(100).selectExpr("int(nullif(id, 0)) AS key")
    candidates, unmatched = (
        collect_sorted_rows(split_df, "id")
        for split_df in sieve.split_by_bloom_filter(df, keys_df, ["key"])
    )
    assert sorted(candidates + unmatched) == [(i,) for i in range(4000)]
    assert {(i,) for i in range(4000) if i % 2000 < 100} <= set(candidates)
    assert len(candidates) <= most
