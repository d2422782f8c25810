"""Column helpers built from Spark's own functions (no Python UDFs)."""

from lendbook.functions.core import (MONEY, SUM_MONEY, contains_ci, date_part,
                                     date_spine, lit_date, money, not_contains_ci,
                                     payload_field, round_unit, starts_with)

__all__ = ["MONEY", "SUM_MONEY", "contains_ci", "date_part", "date_spine", "lit_date",
           "money", "not_contains_ci", "payload_field", "round_unit", "starts_with"]
