"""Places of pieces in a text, computed in time that hardly grows faster than their number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def running_totals(numbers: Column) -> Column:
    """Each number of an array plus all before it.

    The array is added to itself, shifted by 1, 2, 4 and so on, so no array grows item by item.
    """
    shifts = F.array(*(F.lit(1 << i) for i in range(31)))

    def add(totals: Column, shift: Column) -> Column:
        moved = F.transform(totals, lambda total, i: total + F.coalesce(F.get(totals, i - shift), F.lit(0)))
        return F.when(shift < F.size(totals), moved).otherwise(totals)

    return F.aggregate(shifts, numbers, add)


def placed(found: Column, between: Column) -> Column:
    """The array (start, end, value) of the pieces ``found`` in a text, given what stands before, between and after them.

    Positions count characters from 0, ends are exclusive.
    """
    ends = running_totals(F.zip_with(found, between, lambda f, b: F.length(b) + F.coalesce(F.length(f), F.lit(0))))
    place = lambda f, end: F.struct((end - F.length(f)).alias("start"), end.alias("end"), f.alias("value"))
    return F.filter(F.zip_with(found, ends, place), lambda s: s["value"].isNotNull())
