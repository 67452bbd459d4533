"""Binning with left-open, right-closed intervals."""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, when


class Bin(NamedTuple):
    """The interval from ``low`` (exclusive) to ``high`` (inclusive)."""

    low: int
    high: int

    @property
    def label(self) -> str:
        """The bin in interval notation, such as ``(0, 10]``."""
        return f"({self.low}, {self.high}]"

    def holds(self, value: Column) -> Column:
        """Return whether the value falls in this bin."""
        return (value > self.low) & (value <= self.high)


def bins_from_edges(edges: Sequence[int]) -> list[Bin]:
    """Build one bin for each pair of consecutive edges."""
    bins = [Bin(low, high) for low, high in pairwise(edges)]
    if not bins or any(low >= high for low, high in bins):
        raise ValueError(f"bins need two or more ascending edges, not {list(edges)}")
    return bins


def bin_label(value: Column, edges: Sequence[int]) -> Column:
    """Return the label of the bin containing the value, or null if there is none."""
    labels = (when(bin_.holds(value), bin_.label) for bin_ in bins_from_edges(edges))
    return coalesce(*labels)
