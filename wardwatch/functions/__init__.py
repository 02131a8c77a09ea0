"""Column expressions: categories, rates, number cleaning and labels.

Every function returns a ``Column`` built from Spark's built-in functions, so it runs
inside whole-stage code generation with no Python in the data path.
"""

from wardwatch.functions.categories import occupant_category, rank_category
from wardwatch.functions.labels import building_label, label_position
from wardwatch.functions.numbers import (
    alternating_share,
    coerce_decimal_to_long,
    coerce_double_to_long,
    coerce_text_to_long,
    zero_if_null,
)
from wardwatch.functions.rates import (
    percent_half_even,
    percent_half_up,
    prefix_percent,
    suffix_percent,
)

__all__ = [
    "occupant_category",
    "rank_category",
    "building_label",
    "label_position",
    "alternating_share",
    "coerce_decimal_to_long",
    "coerce_double_to_long",
    "coerce_text_to_long",
    "zero_if_null",
    "percent_half_even",
    "percent_half_up",
    "prefix_percent",
    "suffix_percent",
]
