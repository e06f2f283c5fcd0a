"""Column expressions shared by the cleaning rules and the reports."""

from revlens.functions.columns import (
    LIST_SEPARATOR,
    band,
    calendar_date,
    digits_or_null,
    list_size,
    normalise_tag,
    round_half_up,
    split_list,
    strip_repr_quotes,
)

__all__ = [
    "LIST_SEPARATOR",
    "band",
    "calendar_date",
    "digits_or_null",
    "list_size",
    "normalise_tag",
    "round_half_up",
    "split_list",
    "strip_repr_quotes",
]
