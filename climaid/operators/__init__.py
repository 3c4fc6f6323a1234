"""Relational building blocks: roll-up-able partial sums, key-list membership with a
checked broadcast, pooled two-period ratios and label-by-year tables."""

from climaid.operators.partials import (
    LINES,
    nulls_of,
    sum_levels,
    sum_partials,
    strict_sum,
    skipping_sum,
    to_partials,
)
from climaid.operators.membership import (
    join_lookup,
    keep_listed,
    drop_listed,
)
from climaid.operators.periods import pooled_two_period_ratio, latest_rows
from climaid.operators.tables import label_rank, label_year_table, sort_bounded, strict_union_sum, wide_by_year

__all__ = [
    "LINES",
    "nulls_of",
    "sum_levels",
    "sum_partials",
    "strict_sum",
    "skipping_sum",
    "to_partials",
    "join_lookup",
    "keep_listed",
    "drop_listed",
    "pooled_two_period_ratio",
    "latest_rows",
    "label_rank",
    "label_year_table",
    "sort_bounded",
    "strict_union_sum",
    "wide_by_year",
]
