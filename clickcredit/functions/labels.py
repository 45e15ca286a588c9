"""What a landing label points at: a category level or a deal, and its id.

A label is read with these rules: the category form is any ``L``, one
character and ``=`` anywhere in the label (``LIKE '%L_=%'``, so the underscore is
a wildcard here), tested first; the deal form is ``DEAL`` followed later by
``=``. The id runs from the first ``=`` to the end; for deals it skips a market
prefix of ``deal_prefix_length`` characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CATEGORY_FORM = "%L_=%"
DEAL_FORM = "%DEAL%=%"


def _first_equals(label: Column) -> Column:
    return F.instr(label, "=")


def label_target_id(label: Column, deal_prefix_length: int = 3) -> Column:
    """The text after the first ``=`` (category form) or after ``=`` and the prefix (deal form)."""
    p = _first_equals(label)
    return F.when(label.like(CATEGORY_FORM), F.substr(label, p + F.lit(1))).when(
        label.like(DEAL_FORM), F.substr(label, p + F.lit(1 + deal_prefix_length))
    )


def label_target_type(label: Column) -> Column:
    """``L`` plus the character before the first ``=``, or ``DEAL``, else NULL.

    Position 0 (an ``=`` at the very start) reads the first character.
    """
    p = _first_equals(label)
    return F.when(
        label.like(CATEGORY_FORM), F.concat(F.lit("L"), F.substr(label, p - F.lit(1), F.lit(1)))
    ).when(label.like(DEAL_FORM), F.lit("DEAL"))


def safe_int(text: Column) -> Column:
    """64-bit integer value of an optional sign and ASCII digits, NULL for anything else (never fails)."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))
