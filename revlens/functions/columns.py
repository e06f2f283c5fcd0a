"""Column expressions: date parsing, list splitting, banding and tidy-ups.

All of them are Spark built-ins, so they stay inside whole-stage codegen and
give the same answer with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw lists (categories, friends, elite years, check-in times) separate items
# with a comma followed by any amount of white space.
LIST_SEPARATOR = r",\s*"

# The first ten characters of a dated value: yyyy-MM-dd.
_DATE_HEAD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c: Column | str) -> Column:
    """Calendar date of raw date text, NULL for anything else.

    The text is trimmed; it must be a valid ``yyyy-MM-dd`` date, alone or
    followed by a space and more text. Impossible dates (2019-02-30), other
    layouts (07/08/2019), junk and NULL give NULL. The layout is checked on
    the first ten characters only and the date itself by Spark's own
    string-to-date cast, both cheap and code-generated.
    """
    text = F.trim(_col(c))
    head = F.substring(text, 1, 10)
    dated = F.regexp_like(head, F.lit(_DATE_HEAD)) & (
        (F.length(text) == 10) | (F.substring(text, 11, 1) == F.lit(" "))
    )
    return F.when(dated, head.try_cast("date"))


def split_list(c: Column | str) -> Column:
    """Split raw list text at each comma plus following white space.

    No trimming, case folding or de-duplication; ``''`` gives ``['']`` and a
    trailing comma gives a trailing empty item.
    """
    return F.split(_col(c), LIST_SEPARATOR, -1)


def list_size(c: Column | str, none_token: str | None = None) -> Column:
    """Number of items in raw list text; NULL (and ``none_token``) count 0."""
    col = _col(c)
    empty = col.isNull()
    if none_token is not None:
        empty = empty | (col == F.lit(none_token))
    return F.when(empty, F.lit(0)).otherwise(F.size(split_list(col))).cast("int")


def digits_or_null(c: Column) -> Column:
    """An integer for a run of ASCII digits, NULL for any other text."""
    return F.when(F.regexp_like(c, F.lit("^[0-9]+$")), c.try_cast("int"))


def strip_repr_quotes(c: Column | str) -> Column:
    """Remove one leading ``u'`` or ``'`` and one trailing ``'`` from a value."""
    return F.regexp_replace(F.regexp_replace(_col(c), r"^u?'", ""), r"'$", "")


def normalise_tag(c: Column | str) -> Column:
    """Outer white space trimmed and lower-cased (for category spelling)."""
    return F.lower(F.trim(_col(c)))


def band(c: Column | str, upper_bounds: Sequence[float], labels: Sequence[str]) -> Column:
    """Label of the first band whose inclusive upper bound holds the value.

    ``labels`` has one more entry than ``upper_bounds``: the last is for values
    above every bound. NULL values get NULL.
    """
    if len(labels) != len(upper_bounds) + 1:
        raise ValueError("need one label per bound plus one for the overflow band")
    col = _col(c)
    expr = None
    for bound, label in zip(upper_bounds, labels):
        cond = col <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    over = col.isNotNull()
    return expr.when(over, F.lit(labels[-1])) if expr is not None else F.when(over, F.lit(labels[-1]))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Spark's ``round``: half away from zero on the value's decimal form."""
    return F.round(_col(c), digits)
