"""One agreed spelling for each municipality."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from brasa.schema import ENTITY_KEY


@F.pandas_udf(T.StringType())
def same_name(names: pd.Series) -> pd.Series:
    """Names in composed form, without white space around them and in lower case."""
    return names.map(lambda name: unicodedata.normalize("NFC", name).strip().lower())


def municipality_spellings(lines: DataFrame) -> DataFrame:
    """Every spelling of a municipality's name with the most frequent one (``canonical``; ties:
    the first in binary order) and its own number of lines. Blank names are left out.

    Lines are counted by exact text first, so names are compared once per spelling.
    """
    counts = lines.where(F.col(ENTITY_KEY).isNotNull()).groupBy(ENTITY_KEY).agg(F.count("*").alias("detections"))
    named = counts.withColumn("name", same_name(ENTITY_KEY)).where("name <> ''")
    agreed = named.groupBy("name").agg(F.min(F.struct(-F.col("detections"), F.col(ENTITY_KEY).alias("canonical"))).alias("first"))
    return named.join(agreed, "name").select(ENTITY_KEY, "first.canonical", "detections")
