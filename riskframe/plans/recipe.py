"""Feature engineering configuration."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

# Default fill value for missing numeric values.
SENTINEL = -99

# Monthly credit bureau statuses that indicate a late payment.
LATE_STATUSES = ("1", "2", "3", "4", "5")


@dataclass(frozen=True)
class FeatureConfig:
    """Options for handling missing values, zero denominators, overdue months and previous application categories."""

    fill: int | None = SENTINEL
    """Fill value for missing numeric values, also applied before averaging. ``None`` keeps nulls, which means ignore."""
    infinite_ratios: bool = True
    """Whether dividing an amount by a zero total yields infinity rather than a missing value."""
    overdue_statuses: Sequence[str] | None = None
    """Statuses that mark a month as overdue. ``None`` uses all but the first three distinct statuses in the table."""
    average_codes: bool = True
    """Whether categorical columns of previous applications aggregate to their mean code rather than a distinct count."""


CLASSIC_CONFIG = FeatureConfig()
"""The default configuration, which keeps results comparable with existing models."""

NULL_AWARE_CONFIG = FeatureConfig(
    fill=None,
    infinite_ratios=False,
    overdue_statuses=LATE_STATUSES,
    average_codes=False,
)
"""A configuration that depends on neither sentinels nor the row order of the history tables. Prefer it for new models."""
