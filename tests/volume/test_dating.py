"""Shuffle volume tests for headline year prediction, using synthetic headlines."""

from tallymark.learning import dating
from tallymark.sources.tables import SCHEMAS
from tests.helpers import make_df, collect_sorted


def test_per_year_scores_are_not_shuffled(spark, shuffled, monkeypatch):
    years = [str(year) for year in range(1900, 2000)]
    rows = [(None, f"news today in{year}") for year in years * 5]
    rows += [(f"{year}0101", f"news today in{year}") for year in years]
    headlines_df = make_df(
        spark, [(i, *row) for i, row in enumerate(rows)], SCHEMAS["headlines"]
    )
    stopwords_df = make_df(spark, [("the",)], "term string")
    expected = [(i, None, year) for i, year in enumerate(years * 5)]

    with shuffled() as metrics:
        assert (
            collect_sorted(dating.predict_headline_year(headlines_df, stopwords_df, 25))
            == expected
        )
    assert metrics.rows < len(expected) * len(years) / 4

    monkeypatch.setattr(dating, "BROADCAST_WEIGHTS", 2 * len(years))
    monkeypatch.setattr(dating, "WEIGHTS_PER_TASK", 10_000)
    repartitioned_df = dating.predict_headline_year(headlines_df, stopwords_df, 25)
    assert collect_sorted(repartitioned_df) == expected
    assert repartitioned_df.rdd.getNumPartitions() == 20
