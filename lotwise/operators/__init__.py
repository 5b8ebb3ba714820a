"""Reusable DataFrame operators: ordered numbering, running maxima, first-per-key, sized joins."""

from lotwise.operators.first import keep_first
from lotwise.operators.joins import lookup_join
from lotwise.operators.ordering import number_rows, plan_buckets, running_max_before

__all__ = ["keep_first", "lookup_join", "number_rows", "plan_buckets", "running_max_before"]
