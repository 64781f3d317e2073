"""Cleaning and gap-filling of air-quality sensor time series on Spark.

:func:`fill_gaps` accepts any DataFrame of readings. The jobs in :mod:`sensorgrid.plans`,
:mod:`sensorgrid.streaming` and :mod:`sensorgrid.models` read from a directory of tables and can be run
with ``python -m sensorgrid``.
"""

from sensorgrid.operators.chain import fill_gaps
from sensorgrid.runtime import build_session
from sensorgrid.settings import (
    CORE_METRICS,
    EXTENDED_METRICS,
    FillSettings,
    IngestWindows,
)

__all__ = [
    "CORE_METRICS",
    "EXTENDED_METRICS",
    "FillSettings",
    "IngestWindows",
    "build_session",
    "fill_gaps",
]
