"""Number-to-text rendering for the exported reports."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def _shortest_decimal_comma(values: pd.Series) -> pd.Series:
    # Shortest digits that read back as the same double, positional (no exponent),
    # at least one digit after the mark; the mark becomes a comma.
    def render(x):
        if x is None or pd.isna(x):
            return "nan"
        return np.format_float_positional(float(x), unique=True, trim="0").replace(".", ",")

    return values.map(render)


def decimal_comma(col: Column) -> Column:
    """A double as report text: 4 gives '4,0', 1.75 gives '1,75', NULL gives 'nan'.

    The JVM's double-to-text is not always the shortest form and switches to exponent
    notation, so the final report columns are rendered in Arrow batches instead.
    """
    return _shortest_decimal_comma(col.cast("double"))


def plain_integer(col: Column) -> Column:
    """A whole number as digits with a leading minus when negative; NULL stays NULL."""
    return col.cast("bigint").cast("string")
