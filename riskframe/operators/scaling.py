"""Min-max scaling of numeric columns to [0, 1]."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from riskframe.functions.numeric import finite_or_null


def min_max_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column by its finite min and max. Missing values, infinities and constant columns become null."""
    values = {name: finite_or_null(name) for name in columns}
    bounds = df.agg(
        *(
            struct(F.min(value), F.max(value)).alias(name)
            for name, value in values.items()
        )
    ).first()
    return df.withColumns(
        {name: _scale_value(value, *bounds[name]) for name, value in values.items()}
    )


def _scale_value(
    value: Column, min_value: float | None, max_value: float | None
) -> Column:
    if min_value is None or max_value is None or min_value == max_value:
        return lit(None).cast("double")
    if math.isinf(max_value - min_value):
        value = value / 2
        min_value = min_value / 2
        max_value = max_value / 2
    return (value - min_value) / (max_value - min_value)
