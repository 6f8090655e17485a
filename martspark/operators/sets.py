"""Set operations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tagged_union(frames: Mapping[str, DataFrame], tag: str = "source") -> DataFrame:
    """Concatenate inputs, keeping duplicates, with a column naming each row's origin.
    Columns are matched by name; a column missing from an input is null there."""
    out = None
    for label, frame in frames.items():
        labelled = frame.select(F.lit(label).alias(tag), *frame.columns)
        out = labelled if out is None else out.unionByName(labelled, allowMissingColumns=True)
    if out is None:
        raise ValueError("tagged_union needs at least one input")
    return out
