"""Log run statistics and save them alongside the job output."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession

from sensorgrid.functions.sql import aliased_columns
from sensorgrid.runtime import qualify_path
from sensorgrid.sinks.file_tasks import write_text

log = logging.getLogger("sensorgrid")


def count_by(df: DataFrame, group_expr: str) -> dict[str, int]:
    """Count rows per value of a low-cardinality expression."""
    return dict(
        sorted(df.groupBy(*aliased_columns(label=group_expr)).count().collect())
    )


def report_rows(df: DataFrame, folder: str, name: str) -> None:
    """Append rows that need manual review to ``reports/<name>`` as JSON Lines, and log the row count."""
    df.selectExpr("*", "now() AS reported_at").write.mode("append").json(
        f"{folder}/reports/{name}"
    )
    log.info("%s: %d, listed in %s/reports/%s", name, df.count(), folder, name)


def report_stats(spark: SparkSession, folder: str | None, name: str, **stats) -> None:
    """Log job statistics and, if ``folder`` is set, write them to ``reports/<name>.json`` under it."""
    log.info("%s: %s", name, json.dumps(stats))
    if folder:
        write_text(
            qualify_path(spark, folder),
            f"reports/{name}.json",
            json.dumps(stats, indent=2) + "\n",
        )
