"""Processing a streaming backlog must not shuffle a row per published slot."""

from sensorgrid.streaming.provisional import stream_provisional_fill
from tests.support import collect, noting_stages, write_series
from tests.test_whole_series import make_hourly_series


def test_backlog_is_published_without_per_slot_shuffle(spark, tmp_path):
    series = make_hourly_series()
    series[0, -24:] = float("nan")
    tables = write_series(tmp_path, series, cities="aaa")
    with noting_stages(spark) as stages:
        rows = collect(stream_provisional_fill(spark, tables.folder))
    assert len(rows) == series.size
    assert [row["sensor"] for row in rows if row["is_open"]] == [0] * 24
    assert max(stage.shuffleWriteRecords() for stage in stages) < series.size / 4
