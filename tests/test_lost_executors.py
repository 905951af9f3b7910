"""Test that results are unchanged when a simulated executor loss invalidates shuffle output mid-query."""

import pytest

from larder.catalog import catalog
from tests.support import as_if_large, assert_same_rows, losing_shuffle_output


@pytest.mark.parametrize(
    "name",
    ["build_silver", "recipe_families", "similar_recipes", "recipe_version_history"],
)
def test_result_is_unchanged_after_shuffle_output_loss(spark, sample, name):
    expected = catalog()[name](spark, sample).toArrow()
    with as_if_large(spark), losing_shuffle_output(spark):
        assert_same_rows(catalog()[name](spark, sample), expected)
