"""Group sensors into networks of potential donors and build their shared time axis.

Each city is one network. Its *axis* for a metric is the set of slots in which any of its sensors has
a value. The axis is stored as 64-slot bitmaps (one per ``word``), so a city-year takes 1,643 rows and
a slot's position is computed with a bit count instead of sorting all slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.operators.ordered import explode_range
from sensorgrid.operators.shape import unpivot_metrics
from sensorgrid.settings import FillSettings


def sensor_cities(registry: DataFrame) -> DataFrame:
    """Return the sensor-to-city mapping, excluding sensors without a city."""
    return registry.where("city IS NOT NULL").select("sensor", "city")


def filter_by_location(
    df: DataFrame, city: str | None, country: str | None
) -> DataFrame:
    """Filter rows by city and country. None disables the corresponding filter."""
    for column, value in (("city", city), ("country", country)):
        if value is not None:
            df = df.where(F.col(column) == value)
    return df


def with_network(
    df: DataFrame, registry: DataFrame, settings: FillSettings
) -> DataFrame:
    """Add each sensor's ``city`` and the number of ``panels`` that the city's sensors are split into.

    Both are null for a sensor without a city.
    """
    cities = sensor_cities(registry)
    panel_counts = cities.groupBy("city").agg(
        *aliased_columns(panels=f"int(ceil(count(*) / {settings.panel_sensors}))")
    )
    return df.join(cities.join(panel_counts, "city"), "sensor", "left")


def _word_index(slot: str) -> str:
    return f"shiftright({slot}, 6)"


def _bit_index(slot: str) -> str:
    return f"int(({slot}) & 63)"


def build_time_axis(grid: DataFrame, settings: FillSettings) -> DataFrame:
    """Build the ``bits`` bitmap per network, metric and ``word``, with preceding and total axis slot counts."""
    bitmap_aggs = {
        metric: f"bit_or(IF({metric} IS NULL, 0L, shiftleft(1L, {_bit_index('slot')})))"
        for metric in settings.metrics
    }
    words = (
        grid.where("city IS NOT NULL")
        .groupBy(*settings.network_key, *aliased_columns(word=_word_index("slot")))
        .agg(*aliased_columns(bitmap_aggs))
    )
    window_prefix = f"PARTITION BY {', '.join(settings.network_key)}, metric ORDER BY word ROWS BETWEEN UNBOUNDED PRECEDING"
    return unpivot_metrics(
        words,
        settings.metrics,
        [*settings.network_key, "word"],
        where="{m} != 0",
        bits="{m}",
    ).select(
        "*",
        *aliased_columns(
            slots_before=f"coalesce(sum(bit_count(bits)) OVER ({window_prefix} AND 1 PRECEDING), 0)",
            axis_slots=f"sum(bit_count(bits)) OVER ({window_prefix} AND UNBOUNDED FOLLOWING)",
        ),
    )


def with_axis_run_length(
    gaps: DataFrame, axis: DataFrame, settings: FillSettings
) -> DataFrame:
    """Add ``run_slots``: the number of axis slots between a gap's ``known_before`` and ``known_after``.

    If one bound is null, the run extends to that end of the axis. Gaps with both bounds null are dropped.
    """
    join_key = [*settings.network_key, "metric", "word"]
    with_positions = gaps
    for bound in ("known_before", "known_after"):
        position = (
            f"slots_before + bit_count(shiftleft(bits, 63 - {_bit_index(bound)}))"
        )
        with_positions = (
            with_positions.select(
                "*",
                *aliased_columns(
                    word=_word_index(f"coalesce({bound}, known_before, known_after)")
                ),
            )
            .join(axis, join_key)
            .select(
                *with_positions.columns,
                *aliased_columns(
                    {f"{bound}_position": position, f"{bound}_of": "axis_slots"}
                ),
            )
        )
    run_length = "coalesce(known_after_position, known_before_of + 1) - coalesce(known_before_position, 0) - 1"
    return with_positions.select(*gaps.columns, *aliased_columns(run_slots=run_length))


def with_full_axis_length(
    gaps: DataFrame, axis: DataFrame, settings: FillSettings
) -> DataFrame:
    """Add the full axis length as ``run_slots``, for the unbounded gaps that :func:`with_axis_run_length` drops."""
    join_key = [*settings.network_key, "metric"]
    return gaps.join(
        axis.where("slots_before = 0").selectExpr(*join_key, "axis_slots AS run_slots"),
        join_key,
    )


def explode_axis_slots(
    spans: DataFrame, first: str, last: str, axis: DataFrame, settings: FillSettings
) -> DataFrame:
    """Explode each span into one row per ``slot`` on its network's axis from ``first`` to ``last``."""
    words = explode_range(spans, _word_index(first), _word_index(last), "word").join(
        axis, [*settings.network_key, "metric", "word"]
    )
    slots = explode_range(
        words, f"greatest({first}, word * 64)", f"least({last}, word * 64 + 63)", "slot"
    )
    return slots.where(f"bit_get(bits, {_bit_index('slot')}) = 1").select(
        *spans.columns, "slot"
    )
