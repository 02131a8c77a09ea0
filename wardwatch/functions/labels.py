"""Building display names and the report's row order."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardwatch.codes import DEFAULT_CODES, Codes


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def building_label(building_num: Column | str, codes: Codes = DEFAULT_CODES) -> Column:
    """The building's display name, or the unknown label (also for NULL).

    Names are returned exactly, stray spaces included; they are not keys.
    """
    mapping = F.create_map(
        *chain.from_iterable((F.lit(num), F.lit(label)) for num, label in codes.building_labels)
    )
    return F.coalesce(F.try_element_at(mapping, _col(building_num)), F.lit(codes.unknown_label))


def label_position(building_name: Column | str, codes: Codes = DEFAULT_CODES) -> Column:
    """1-based place of a name in the label list, or NULL when it is not listed."""
    order = F.array(*[F.lit(label) for label in codes.label_order])
    pos = F.array_position(order, _col(building_name))
    return F.when(pos > 0, pos)
