"""Bounded training samples for models that are fitted in one process."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 30


def training_rows(labelled: DataFrame, id_col: str, label: Column, per_label: int, keep: tuple[str, ...] = ()) -> DataFrame:
    """About ``per_label`` rows of each label: ``id, label, weight`` and the columns to ``keep``.

    A row is picked by a hash of its id, with a chance that makes a frequent label
    as large as asked for; rarer labels come whole. A weight is how many labelled
    rows a picked one stands for, so that a model fitted on the sample sees the true
    frequencies. Rows without an id or a label are left out.
    """
    rows = labelled.select(F.col(id_col).alias("id"), label.alias("label"), *keep).where("id is not null and label is not null")
    counts = rows.groupBy("label").agg(F.greatest(F.lit(1.0), F.count("*") / F.lit(per_label)).alias("weight"))
    chance = F.pmod(F.xxhash64("id"), F.lit(_RANGE)) * F.col("weight") < _RANGE
    return rows.join(counts, "label").where(chance).select("id", "label", "weight", *keep)
