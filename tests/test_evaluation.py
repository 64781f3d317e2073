"""Test the shuffle cost of evaluating the fill methods on every cell."""

import numpy as np

from sensorgrid import FillSettings
from sensorgrid.plans.evaluation import tier_holdout_errors
from tests.support import assert_rows_equal, collect, noting_stages, write_series


def test_donor_estimates_are_scored_without_being_shuffled(spark, tmp_path):
    rng = np.random.default_rng(1)
    series = 30 + rng.normal(size=1000) + 0.3 * rng.normal(size=(12, 1000))
    tables = write_series(tmp_path, series, cities="aaaaaaaaabbb")
    with noting_stages(spark) as stages:
        scores = collect(tier_holdout_errors(spark, tables.folder))
    assert [row["cells"] for row in scores if row["method"] == "spatial"] == [
        series.size
    ]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 3.05 * series.size
    assert_rows_equal(
        tier_holdout_errors(
            spark, tables.folder, settings=FillSettings(panel_sensors=3)
        ),
        scores,
    )
