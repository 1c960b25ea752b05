"""Scalar column expressions.

Every helper returns a ``Column`` built from ``pyspark.sql.functions`` so it
stays inside whole-stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pitch result labels that mean the batter swung.  Matching is exact: other
# case, stray blanks and bunt labels (foul_bunt, missed_bunt) count as takes.
SWING_LABELS = (
    "swinging_strike",
    "swinging_strike_blocked",
    "foul",
    "foul_tip",
    "hit_into_play",
    "hit_into_play_score",
)

# Display order of ball-strike counts in the count comparison chart; any other
# count (2-0, 3-0, 0-2, ...) is shown after them in slot 9.
COUNT_DISPLAY_ORDER = ("0-0", "1-0", "0-1", "1-1", "2-1", "1-2", "3-1", "2-2", "3-2")
OTHER_COUNT_SLOT = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column) -> Column:
    """True when a double is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes null; Spark keeps the two apart, the jobs treat both as missing."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def swing_flag(description: str | Column = "description",
               labels: Iterable[str] = SWING_LABELS) -> Column:
    """1 when the label is exactly one of the swing labels, else 0 (null included)."""
    return F.when(_col(description).isin(*labels), F.lit(1)).otherwise(F.lit(0))


def _occupied(runner: Column) -> Column:
    return F.when(runner.isNotNull() & (runner != 0), F.lit("1")).otherwise(F.lit("0"))


def base_out_state(on_1b: str | Column = "on_1b", on_2b: str | Column = "on_2b",
                   on_3b: str | Column = "on_3b", outs: str | Column = "outs_when_up") -> Column:
    """State key such as ``101_2``: occupancy of first, second, third, then outs."""
    return F.concat(
        _occupied(_col(on_1b)), _occupied(_col(on_2b)), _occupied(_col(on_3b)),
        F.lit("_"), _col(outs).cast("int").cast("string"),
    )


def grid_cell(c: str | Column, size: float = 0.3) -> Column:
    """Index of the ``size``-ft cell holding a coordinate, rounding down.

    The division is done in double precision, so -2.1 falls in cell -8.
    A null or NaN coordinate gives null.
    """
    c = nan_to_null(c)
    return F.floor(c / F.lit(float(size))).cast("int")


def count_label(balls: str | Column = "balls", strikes: str | Column = "strikes") -> Column:
    """Ball-strike count as text, e.g. ``3-2``."""
    return F.concat(_col(balls).cast("string"), F.lit("-"), _col(strikes).cast("string"))


def count_slot(label: str | Column) -> Column:
    """0-based slot of a count label in the display order, else 9."""
    order = F.array(*[F.lit(x) for x in COUNT_DISPLAY_ORDER])
    pos = F.array_position(order, _col(label))
    return F.when(pos > 0, pos - 1).otherwise(F.lit(OTHER_COUNT_SLOT)).cast("int")


def per100(c: str | Column) -> Column:
    """Runs per pitch scaled to runs per 100 pitches."""
    return _col(c) * F.lit(100.0)


def round_hundredths(c: str | Column) -> Column:
    """Round to 2 places, ties to even, computed in double precision.

    ``F.round`` and ``F.bround`` round decimals and would turn 1.015 into 1.02;
    ``rint`` on the scaled double gives 1.01 as the scores require.
    """
    return F.rint(_col(c) * F.lit(100.0)) / F.lit(100.0)


def full_name(first: str | Column = "name_first", last: str | Column = "name_last") -> Column:
    """Given name, one space, family name, as stored; null when either is null."""
    return F.concat(_col(first), F.lit(" "), _col(last))
