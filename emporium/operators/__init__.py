"""Relational building blocks composed from DataFrame operations."""

from emporium.operators.keys import group_numbers, latest_per_key, surrogate_key
from emporium.operators.ranking import dense_rank_in_group, top_n_with_ties
from emporium.operators.series import fill_gaps, period_spine, previous_period
from emporium.operators.aggregates import (
    distinct_key_count,
    reduce_grain,
)
from emporium.operators.diff import table_diff
from emporium.operators.joins import resolve_keys, scalar_summary, star_join
from emporium.operators.sequence import consecutive_pairs

__all__ = [
    "latest_per_key",
    "group_numbers",
    "surrogate_key",
    "dense_rank_in_group",
    "top_n_with_ties",
    "fill_gaps",
    "period_spine",
    "previous_period",
    "distinct_key_count",
    "reduce_grain",
    "table_diff",
    "scalar_summary",
    "consecutive_pairs",
    "resolve_keys",
    "star_join",
]
