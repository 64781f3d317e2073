"""Provisional fills for open gaps, updated when a gap closes or grows into another fill tier.

A provisional value depends only on data measured up to the end of its own week. New readings therefore affect only
recent rows, and the grid is independent of micro-batch boundaries. Earlier weeks are summarized as cumulative
moments per pair and weekly medians per sensor, so their slots do not need to be re-read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.operators import climatology, donors
from sensorgrid.operators.chain import with_outages_marked
from sensorgrid.operators.gaps import donors_may_fill, has_hole, list_gaps
from sensorgrid.operators.grid import interpolate, totals_to_means, compute_slot_totals
from sensorgrid.operators.merge import SLOT_KEY
from sensorgrid.operators.networks import sensor_cities, with_network
from sensorgrid.operators.ordered import explode_range
from sensorgrid.operators.shape import expand_metric_templates, to_output_schema
from sensorgrid.operators.tiles import TiledGrid
from sensorgrid.runtime import materialize, resolve_output_folder, run_concurrently
from sensorgrid.settings import DEFAULTS, WINDOWS, FillSettings, IngestWindows
from sensorgrid.sinks.keyed_table import KeyedTable, sensor_shard
from sensorgrid.sources.tables import read_table, sized_for
from sensorgrid.streaming.dropped import drop_reason, quarantine_dropped_readings
from sensorgrid.streaming.pair_history import ERA_DAYS, PairHistory
from sensorgrid.streaming.runner import AVAILABLE_NOW, TriggerSettings, run_stream
from sensorgrid.streaming.slot_state import ANY_READING, DayIndex, SlotState, grid_table


def _previous_known_slot_expr(channel: str, slot: str) -> str:
    """Return a SQL aggregate over the day index that finds a non-null slot before ``slot``, on the latest such day."""
    oldest_col = f"{channel}_oldest"
    newest_col = f"{channel}_newest"
    return f"max(CASE WHEN {newest_col} < {slot} THEN {newest_col} WHEN {oldest_col} < {slot} THEN {oldest_col} END)"


class _ProvisionalFillState:
    """Persistent stream state and the logic to recompute the rows affected by a micro-batch's slot totals."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        registry: DataFrame,
        settings: FillSettings,
    ):
        self._spark = spark
        self._registry = registry
        self._settings = settings
        self._slots = SlotState(spark, f"{folder}/slots", settings)
        self._days = DayIndex(spark, f"{folder}/days", self._slots)
        self._pairs = PairHistory(spark, f"{folder}/moments")
        self._era_slots = ERA_DAYS * self._slots.day_slots
        self._by_era = settings.but(
            scope=("era",), scope_minutes=self._era_slots * settings.slot_minutes
        )
        key_schema = {"sensor": "bigint", "era": "bigint", "week_hour": "int"}
        schema = key_schema | expand_metric_templates(
            {"median": "double"}, settings.metrics
        )
        self._medians = KeyedTable(
            spark,
            f"{folder}/medians",
            schema,
            tuple(key_schema),
            {"era": "era", "shard": sensor_shard()},
        )
        # A gap's fill tier can keep changing until the gap is long enough to count as an outage.
        self._settling = (
            max(settings.climatology_slots, settings.donor_slots)
            + 2 * settings.interpolation_slots
            + 1
        )

    def revise(self, totals: DataFrame, batch_id: int) -> DataFrame:
        """Merge the totals into the state and return the filled rows of every era they may affect."""
        settings = self._settings
        run_concurrently(
            self._spark,
            lambda: self._slots.add(totals, batch_id),
            lambda: self._days.add(totals),
        )
        days = self._days_of_touched_networks(totals)
        plan = materialize(self._plan(days, totals), "plan")
        grid = self._interpolated(days, plan)
        affected_rows = grid.where(f"slot >= from_slot + {self._settling}")
        gap_rows, _ = run_concurrently(
            self._spark,
            lambda: self._donor_filled(grid, affected_rows, plan),
            lambda: self._medians.upsert(
                climatology.compute_hourly_medians(affected_rows, self._by_era)
            ),
        )
        gap_rows = climatology.fill_from_medians(
            gap_rows, self._usual_values(gap_rows), self._by_era
        )
        filled = with_outages_marked(affected_rows, gap_rows, settings)
        output_rows = filled.select(
            "*", *aliased_columns(is_open="(slot > open_after) IS TRUE", revision="1")
        )
        return to_output_schema(output_rows, settings, keep=["is_open", "revision"])

    def _era(self, slot: str) -> str:
        return f"floor(({slot}) / {self._era_slots}D)"

    def _days_of_touched_networks(self, totals: DataFrame) -> DataFrame:
        """Return the day index for all sensors in a ``network`` with new readings.

        A sensor without a city forms its own network.
        """
        cities = sensor_cities(self._registry)
        updated_sensors = (
            totals.select("sensor").distinct().join(cities, "sensor", "left")
        )
        members = updated_sensors.unionByName(
            cities.join(updated_sensors.select("city"), "city", "left_semi")
        ).distinct()
        members = members.select(
            "sensor",
            *aliased_columns(
                network="struct(city, IF(city IS NULL, sensor, NULL) AS alone)"
            ),
        )
        members = materialize(members, "members")
        return self._days.read_beside(members).join(members, "sensor")

    def _plan(self, days: DataFrame, totals: DataFrame) -> DataFrame:
        """Build the recomputation plan, with one row per sensor.

        Each row holds the sensor's latest slots, its network's latest slot (``now``), the ``eras`` to recompute and
        the preceding ``settled_era``.

        A new value invalidates its channel back to the previous value or, if there is none, to the sensor's first
        slot. The network's grid must also be extended from the last reading before the new ones.
        """
        metrics = self._settings.metrics
        channels = self._days.channels
        first_new_slots = self._days.summarise(totals).groupBy("sensor")
        first_new_slots = first_new_slots.agg(
            *aliased_columns(
                expand_metric_templates({"new": "min({m}_oldest)"}, channels)
            )
        )
        days = days.join(first_new_slots, "sensor", "left")
        days = days.join(
            days.groupBy("network").agg(
                *aliased_columns(since=f"min({ANY_READING}_new)")
            ),
            "network",
        )
        first_slot_expr = f"min({ANY_READING}_oldest)"
        changed_from_exprs = [
            f"IF(count({m}_new) > 0, coalesce({_previous_known_slot_expr(m, f'{m}_new')}, {first_slot_expr}), NULL)"
            for m in metrics
        ]
        newest_aggs = expand_metric_templates({"newest": "max({m}_newest)"}, channels)
        sensors = days.groupBy("network", "sensor").agg(
            *aliased_columns(
                newest_aggs,
                changed=f"least(min(since), {', '.join(changed_from_exprs)})",
                clock=_previous_known_slot_expr(ANY_READING, "since"),
            )
        )
        networks = sensors.groupBy("network").agg(
            *aliased_columns(
                now=f"max({ANY_READING}_newest)",
                settled_era=f"{self._era(f'least(min(changed), max(clock)) - {self._settling}')} - 1",
            )
        )
        eras_expr = f"sequence(settled_era + 1, {self._era('now')})"
        return sensors.join(networks, "network").select(
            "sensor",
            *newest_aggs,
            "now",
            "settled_era",
            *aliased_columns(eras=eras_expr),
        )

    def _interpolated(self, days: DataFrame, plan: DataFrame) -> DataFrame:
        """Interpolate (Tier 1) the recomputed eras, with enough lookback to find where their short gaps start.

        Before that range, only each sensor's first day and its last day with a value for each metric are loaded.
        """
        settings = self._settings
        newest_cols = [f"{metric}_newest" for metric in self._settings.metrics]
        plan = plan.select(
            "*",
            *aliased_columns(
                from_slot=f"(settled_era + 1) * {self._era_slots} - {self._settling}"
            ),
        )
        days = days.join(plan.select("sensor", "from_slot", "now"), "sensor")
        is_before_range = f"{ANY_READING}_newest < from_slot"
        anchor_exprs = [
            "min(period)",
            *(f"max(IF({name} IS NULL, NULL, period))" for name in newest_cols),
        ]
        anchor_days = (
            days.where(is_before_range)
            .groupBy("sensor")
            .agg(*aliased_columns(days=f"array({', '.join(anchor_exprs)})"))
        )
        anchor_days = anchor_days.select(
            "sensor",
            *aliased_columns(period="explode(array_distinct(array_compact(days)))"),
        )
        days_to_load = materialize(
            days.where(f"NOT {is_before_range}")
            .select("sensor", "period")
            .unionByName(anchor_days),
            "days",
        )
        # Pad inactive sensors with an empty slot so their grid extends to the network's latest slot.
        padding_slots = plan.where(f"{ANY_READING}_newest < now").selectExpr(
            "sensor", "now AS slot"
        )
        slots = totals_to_means(
            self._slots.totals_of(days_to_load), settings
        ).unionByName(padding_slots, allowMissingColumns=True)
        # Keep this metadata small, as every grid row repeats it: a row is open once it is past any channel's last value.
        sensor_metadata = plan.select(
            "sensor",
            "from_slot",
            *aliased_columns(open_after=f"array_min(array({', '.join(newest_cols)}))"),
        )
        sensor_metadata = with_network(sensor_metadata, self._registry, settings)
        span_slots = plan.selectExpr(
            f"coalesce(max(now - from_slot), 0) + {len(anchor_exprs) * self._slots.day_slots}"
        ).first()[0]
        bounded_settings = settings.but(
            scope_minutes=span_slots * settings.slot_minutes
        )
        grid = interpolate(
            slots.join(sensor_metadata, "sensor"),
            bounded_settings,
            from_slot="from_slot",
            for_storing=True,
        )
        grid = materialize(
            grid.select("*", *aliased_columns(has_hole=has_hole(settings))), "grid"
        )
        return grid.select("*", *aliased_columns(era=self._era("slot")))

    def _donor_filled(
        self, grid: DataFrame, affected_rows: DataFrame, plan: DataFrame
    ) -> DataFrame:
        """Apply donor fills (Tier 2) to affected rows with missing values, using correlations as of each era's end."""
        settings = self._settings
        era_settings = self._by_era
        tiles = TiledGrid(affected_rows, era_settings)
        pairs = with_network(
            self._pairs.advance(tiles.moments(), plan), self._registry, settings
        )
        selected_donors = donors.select_donors(
            donors.symmetrize_pairs(
                donors.with_correlation(pairs, settings), era_settings
            ),
            settings,
        )
        gaps = list_gaps(
            grid.where("has_hole AND city IS NOT NULL"),
            settings,
            keep=["city", "panels", "first_slot"],
        )
        gaps = gaps.where(donors_may_fill("gap_last - gap_first + 1", settings)).drop(
            "known_before", "known_after"
        )
        gaps = explode_range(gaps, self._era("gap_first"), self._era("gap_last"), "era")
        fills = donors.compute_donor_fills(
            tiles, gaps, era_settings, selected_donors
        ).drop("era")
        short_gap_settings = settings.but(scope_minutes=settings.donor_minutes)
        return materialize(
            donors.merge_fills(
                affected_rows.where("has_hole"), fills, short_gap_settings
            ),
            "donor-filled",
        )

    def _usual_values(self, gap_rows: DataFrame) -> DataFrame:
        """Return the median of each sensor's weekly medians to date, for each hour eligible for a Tier 3 fill."""
        hour_key = ["sensor", "era", "week_hour"]
        eligible_rows = climatology.with_week_hour(
            climatology.filter_needing_medians(gap_rows, self._settings), self._settings
        )
        hours = eligible_rows.select(
            *hour_key, *aliased_columns(first_era=self._era("first_slot"))
        ).distinct()
        era_ranges = hours.groupBy("sensor", "first_era").agg(
            *aliased_columns(last_era="max(era)")
        )
        weekly_medians = self._medians.read_beside(
            explode_range(era_ranges, "first_era", "last_era", "era")
        )
        medians_to_date = hours.join(
            weekly_medians.withColumnRenamed("era", "week"), ["sensor", "week_hour"]
        ).where("week <= era")
        median_aggs = expand_metric_templates(
            {"median": "median({m}_median)"}, self._settings.metrics
        )
        return medians_to_date.groupBy(*hour_key).agg(*aliased_columns(median_aggs))


def _upsert_with_revision(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert new rows into the stored rows, incrementing ``revision`` only where values change."""
    values_struct = f"struct({', '.join(name for name in new.columns if name not in (*SLOT_KEY, 'revision'))})"
    stored_values = stored.selectExpr(
        *SLOT_KEY, f"{values_struct} AS before", "revision"
    )
    return stored_values.join(
        new.selectExpr(*SLOT_KEY, f"{values_struct} AS after"), list(SLOT_KEY), "full"
    ).selectExpr(
        *SLOT_KEY,
        "inline(array(coalesce(after, before)))",
        "coalesce(revision + IF(before != after, 1, 0), 1) AS revision",
    )


def stream_provisional_fill(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    *,
    settings: FillSettings = DEFAULTS,
    windows: IngestWindows = WINDOWS,
    pace: TriggerSettings = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain a filled grid up to each city's latest slot, with provisional values for open gaps.

    As a gap grows, the channel is first forward-filled, then filled from donors, then from its hourly median, and
    finally marked as an outage until it resumes. Each tier change, and the reading that closes the gap, updates
    previously published rows. ``is_open`` flags rows still waiting for that reading. ``revision`` counts a row's
    versions and is the only column that depends on micro-batch boundaries.

    A reading timestamped more than ``pause_minutes`` after its arrival would advance the latest slot for its whole
    city. Such readings are quarantined in ``dropped`` and counted in the micro-batch report, as are readings with a
    null sensor or timestamp.
    """
    folder = resolve_output_folder(spark, output)
    settings = settings.values_only().but(skip_unmeasured=True)
    state = _ProvisionalFillState(
        spark, folder, read_table(spark, tables, "sensor_registry"), settings
    )
    grid = grid_table(
        spark, f"{folder}/grid", settings, is_open="boolean", revision="int"
    )

    def process_batch(readings: DataFrame, batch_id: int) -> None:
        flagged_readings = readings.select(
            "*", *aliased_columns(reason=drop_reason(windows))
        )

        def update_grid() -> None:
            totals = materialize(
                compute_slot_totals(flagged_readings.where("reason IS NULL"), settings),
                "totals",
            )
            grid.upsert(
                state.revise(totals, batch_id), _upsert_with_revision, in_runs=True
            )

        run_concurrently(
            spark,
            update_grid,
            lambda: quarantine_dropped_readings(flagged_readings, folder, batch_id),
        )

    with sized_for(spark, tables, "readings"):
        run_stream(pace.read(spark, tables, "readings"), folder, process_batch, pace)
    return grid.read()
