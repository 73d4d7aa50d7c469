"""User-supplied on-demand transformations.

Built-in derived features are column expressions.  For logic a user has
only as a pandas function, ``apply_on_demand`` runs it over Arrow batches
through a pandas UDF: a frame of the input columns in, a frame of the
declared output columns out, row for row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def apply_on_demand(
    df: DataFrame,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    inputs: Sequence[str],
    schema: str | T.StructType,
) -> DataFrame:
    """Add the columns of ``fn(frame of inputs)``, declared by ``schema``.

    ``fn`` must return one row per input row, in the same order.
    """
    out_type = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_type.fields]

    @F.pandas_udf(out_type)
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        result = fn(frame)
        if len(result) != len(frame):
            raise ValueError(f"on-demand function returned {len(result)} rows for {len(frame)}")
        return result.reset_index(drop=True)[names]

    packed = "__on_demand"
    return df.withColumn(packed, run(F.struct(*[F.col(c) for c in inputs]))).select(
        *df.columns, *[F.col(f"{packed}.{n}").alias(n) for n in names]
    )
