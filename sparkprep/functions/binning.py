"""Equal-width binning expressions shared by histograms and missing maps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def equal_width_bin(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """0-based bin of ``x`` in ``bins`` equal bins over [lo, hi]; the last bin is closed.

    A zero-width range puts everything in bin 0.
    """
    width = hi - lo
    raw = F.floor((x - lo) * F.lit(bins) / width).cast("int")
    return F.when(width == 0, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1)))


def bin_edge(lo: Column, hi: Column, index: Column, bins: int) -> Column:
    """Left edge ``lo + index * (hi - lo) / bins`` of a bin."""
    return lo + index.cast("double") * (hi - lo) / F.lit(float(bins))
