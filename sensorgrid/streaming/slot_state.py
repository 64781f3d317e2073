"""Streaming aggregation state: running totals per sensor and slot, stored in place of raw readings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.functions.times import DAY_SECONDS, local_date
from sensorgrid.operators.grid import merge_slot_totals
from sensorgrid.operators.merge import SLOT_KEY
from sensorgrid.operators.shape import expand_metric_templates, slot_start
from sensorgrid.settings import METADATA_TYPES, FillSettings
from sensorgrid.sinks.keyed_table import KeyedTable, sensor_shard

# Pseudo-metric name for slots that have at least one reading, regardless of its metric values.
ANY_READING = "reading"


def filter_unmerged_rows(
    stored_df: DataFrame, updates_df: DataFrame, key_cols: Sequence[str], batch_id: int
) -> DataFrame:
    """Return the updates whose stored row does not yet include this micro-batch.

    Each stored row records the ID of the last micro-batch merged into it, so replays are not double-counted.
    """
    return updates_df.join(
        stored_df.where(f"batch_id >= {batch_id}"), list(key_cols), "left_anti"
    )


def grid_table(
    spark: SparkSession, path: str, settings: FillSettings, **extra_types: str
) -> KeyedTable:
    """Return a stream's output grid table, partitioned by day and sensor shard. ``extra_types`` adds columns."""
    column_types = {"sensor": "bigint", "ts": "timestamp"} | dict.fromkeys(
        settings.metrics, "double"
    )
    partition_exprs = {"day": local_date("ts", "UTC"), "shard": sensor_shard()}
    return KeyedTable(
        spark,
        path,
        column_types | {"data_source": "string"} | extra_types,
        SLOT_KEY,
        partition_exprs,
    )


class SlotState:
    """A keyed table of slot totals and their current means, partitioned by ``period`` and sensor shard.

    A period is one day of slots or, if the settings define a scope, five values of the single scope column.
    """

    def __init__(self, spark: SparkSession, path: str, settings: FillSettings):
        self.settings = settings
        self.day_slots = max(DAY_SECONDS // settings.slot_seconds, 1)
        self.period = (
            f"{settings.scope[0]} div 5"
            if settings.scope
            else f"floor(slot / {self.day_slots}D)"
        )
        key_cols = (*settings.series_key, "slot")
        column_types = dict.fromkeys(
            [*key_cols, "period", "batch_id", "reading_count"], "bigint"
        ) | {"ts": "timestamp"}
        for name in settings.metadata:
            column_types[f"{name}_first"] = (
                f"struct<ts: timestamp, no_id: boolean, id: bigint, value: {METADATA_TYPES[name]}>"
            )
        for metric in settings.metrics:
            column_types |= {
                metric: "double",
                f"{metric}_sum": "double",
                f"{metric}_count": "bigint",
            }
        self.table = KeyedTable(
            spark,
            path,
            column_types,
            key_cols,
            {"period": "period", "shard": sensor_shard()},
        )
        self._whole_table: DataFrame | None = None

    def add(self, totals_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's ``compute_slot_totals`` output into the state. Idempotent per ``batch_id``."""

        def merge_totals(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            combined_df = stored_df.unionByName(
                filter_unmerged_rows(stored_df, updates_df, self.table.key, batch_id)
            )
            return self._completed(
                merge_slot_totals(combined_df, self.settings, batch_id="max(batch_id)")
            )

        updates_df = self._completed(
            totals_df.select("*", *aliased_columns(batch_id=f"{batch_id}L"))
        )
        # The first micro-batch holds the backlog and is by far the largest. Reuse it to avoid reading it back.
        self._whole_table = (
            None if self.table.exists() else updates_df.select(*self.table.types)
        )
        self.table.upsert(updates_df, merge_totals)

    def totals_of(self, keys_df: DataFrame) -> DataFrame:
        """Join the stored totals to ``keys_df``, which must be distinct and include ``sensor`` and ``period``."""
        stored_df = (
            self.table.read_beside(keys_df)
            if self._whole_table is None
            else self._whole_table
        )
        return stored_df.join(
            keys_df, [name for name in keys_df.columns if name in self.table.types]
        )

    def spanning(self, periods_df: DataFrame) -> FillSettings:
        """Return the settings with ``scope_minutes`` set to the time spanned by the ``period`` values."""
        period_count = (
            periods_df.selectExpr("max(period) - min(period) + 1").first()[0] or 1
        )
        return self.settings.but(
            scope_minutes=period_count * self.day_slots * self.settings.slot_minutes
        )

    def _completed(self, totals_df: DataFrame) -> DataFrame:
        mean_exprs = {
            metric: f"try_divide({metric}_sum, {metric}_count)"
            for metric in self.settings.metrics
        }
        return totals_df.select(
            "*",
            *aliased_columns(
                mean_exprs, period=self.period, ts=slot_start(self.settings)
            ),
        )


class DayIndex:
    """An index of each channel's ``_oldest`` and ``_newest`` slot per sensor and day (``period``) of a slot state.

    Used to determine which slots a new reading can affect and which days to load.
    """

    def __init__(self, spark: SparkSession, path: str, state: SlotState):
        self._period = state.period
        self.channels = (ANY_READING, *state.settings.metrics)
        self._merged = expand_metric_templates(
            {"oldest": "min({m}_oldest)", "newest": "max({m}_newest)"}, self.channels
        )
        key_cols = ("sensor", "period")
        column_types = dict.fromkeys([*key_cols, *self._merged], "bigint")
        self._table = KeyedTable(
            spark, path, column_types, key_cols, folders={"shard": sensor_shard()}
        )

    def summarise(self, totals_df: DataFrame) -> DataFrame:
        """Aggregate slot totals into one index row per sensor and period."""
        observed_slot = "IF({m}_count > 0, slot, NULL)"
        bound_exprs = expand_metric_templates(
            {"oldest": f"min({observed_slot})", "newest": f"max({observed_slot})"},
            self.channels,
        )
        return totals_df.groupBy("sensor", *aliased_columns(period=self._period)).agg(
            *aliased_columns(bound_exprs)
        )

    def add(self, totals_df: DataFrame) -> None:
        def merge_bounds(stored_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return (
                stored_df.unionByName(updates_df)
                .groupBy(*self._table.key)
                .agg(*aliased_columns(self._merged))
            )

        self._table.upsert(self.summarise(totals_df), merge_bounds)

    def read_beside(self, sensors_df: DataFrame) -> DataFrame:
        """Read all index rows in the given sensors' shards, including rows for other sensors."""
        return self._table.read_beside(sensors_df)
