"""Rio-marker weights and the exclusive climate type of a payment line.

A line marked with climate adaptation or climate mitigation as its principal objective
(marker 2) counts in full; a significant objective (marker 1) counts 40 %.  Any other
code, or no marker at all, counts nothing.  Adaptation and mitigation amounts overlap
and must not be added; the line's climate amount counts it once, at the larger weight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from climaid.config import DEFAULT_METHOD, Methodology

WEIGHT_TYPE = "decimal(2,1)"


def marker_weight(marker: Column, method: Methodology = DEFAULT_METHOD) -> Column:
    """Weight of one Rio marker as ``decimal(2,1)``: 2 -> 1.0, 1 -> 0.4, else 0."""
    return (
        F.when(marker == 2, F.lit(method.principal_weight))
        .when(marker == 1, F.lit(method.significant_weight))
        .otherwise(F.lit(0))
        .cast(WEIGHT_TYPE)
    )


def climate_type(wa: Column, wm: Column, method: Methodology = DEFAULT_METHOD) -> Column:
    """Exclusive climate type: both objectives marked -> cross-cutting, else the one
    that is marked, else ``'None'``."""
    return (
        F.when((wa > 0) & (wm > 0), F.lit(method.type_cross_cutting))
        .when(wa > 0, F.lit(method.type_adaptation))
        .when(wm > 0, F.lit(method.type_mitigation))
        .otherwise(F.lit(method.type_none))
    )
