import pytest
from pyspark.sql.functions import shiftright

from starsift.operators.sampling import is_held_out, sample_rows, split_rows

NUM_KEYS = 4000


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with two rows per key."""
    return spark.range(2 * NUM_KEYS).select(shiftright("id", 1).alias("key"))


def collect_sorted_keys(df):
    return sorted(row.key for row in df.collect())


def test_splits_are_disjoint_complete_and_proportional_to_weights(rows):
    splits = [
        collect_sorted_keys(split_df)
        for split_df in split_rows(rows, ["key"], weights=(6, 0, 3, 1))
    ]
    assert sorted(key for split in splits for key in split) == collect_sorted_keys(rows)
    assert sum(len(set(split)) for split in splits) == NUM_KEYS
    assert [len(set(split)) / NUM_KEYS for split in splits] == pytest.approx(
        [0.6, 0, 0.3, 0.1], abs=0.03
    )


def test_split_is_independent_of_partitioning_and_other_rows(rows):
    _, test_df = split_rows(rows, ["key"])
    _, subset_test_df = split_rows(rows.filter("key < 1000").repartition(5), ["key"])
    assert collect_sorted_keys(subset_test_df) == [
        key for key in collect_sorted_keys(test_df) if key < 1000
    ]
    assert collect_sorted_keys(
        rows.filter(is_held_out(["key"]))
    ) == collect_sorted_keys(test_df)


def test_larger_samples_contain_smaller_ones(rows):
    empty, small, large, full = (
        set(collect_sorted_keys(sample_rows(rows, ["key"], fraction)))
        for fraction in (0, 0.05, 0.2, 1)
    )
    assert set() == empty < small < large < full == set(range(NUM_KEYS))
    assert small != set(collect_sorted_keys(sample_rows(rows, ["key"], 0.05, seed=1)))


def test_split_ratio_is_preserved_after_sampling(rows):
    train_df, test_df = split_rows(sample_rows(rows, ["key"], 0.25), ["key"])
    assert test_df.count() / (train_df.count() + test_df.count()) == pytest.approx(
        0.2, abs=0.04
    )


def test_invalid_fraction_and_weights_are_rejected(rows):
    with pytest.raises(ValueError, match="fraction"):
        sample_rows(rows, ["key"], 5)
    with pytest.raises(ValueError, match="weights"):
        split_rows(rows, ["key"], weights=(1, -1))
