"""Text helpers used by several jobs, as built-in column expressions."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Marker joining first and last name in student exports (case-sensitive).
NAME_MARKER = "XX"


def split_student_name(name: Column) -> Column:
    """struct(first, last): text before the first marker (all of it without one) and
    the text between the first and second marker (null without a marker); null for null."""
    parts = F.split(name, NAME_MARKER, -1)
    return F.when(name.isNull(), F.lit(None)).otherwise(
        F.struct(F.get(parts, 0).alias("first"), F.get(parts, 1).alias("last"))
    )


NAME_STRUCT = T.StructType([T.StructField("first", T.StringType()),
                            T.StructField("last", T.StringType())])


@pandas_udf(NAME_STRUCT)
def name_parts(names: pd.Series) -> pd.DataFrame:
    """The same split as a vectorized Python function over Arrow batches.

    It returns a struct per value; a null name gives a row of nulls, which
    the caller turns into a null struct.
    """
    split = names.str.split(NAME_MARKER, n=2, regex=False)
    first = split.map(lambda p: p[0] if isinstance(p, list) else None)
    last = split.map(lambda p: p[1] if isinstance(p, list) and len(p) > 1 else None)
    return pd.DataFrame({"first": first, "last": last})
