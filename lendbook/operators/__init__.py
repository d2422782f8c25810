"""Reusable relational operators: best row per key, validity intervals,
as-of joins, semi/anti joins, the row-or-children join, reachability, marker labels and
salted joins for hot keys."""

from lendbook.operators.asof import valid_asof
from lendbook.operators.relational import (anti, first_label, flag_exists, row_counter, running_sum,
                                           self_or_children, semi, top1_per_key,
                                           valid_on)
from lendbook.operators.skew import hot_keys, salted_join

__all__ = ["anti", "first_label", "flag_exists", "hot_keys", "row_counter",
           "running_sum", "salted_join", "self_or_children", "semi", "top1_per_key", "valid_asof", "valid_on"]
