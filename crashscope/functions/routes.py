"""Interstate mentions in free-text crash descriptions.

Two readings exist. The *token* reading takes the description as written: the text from the first
``I-`` (failing that, the first ``Interstate``) up to the next space, punctuation kept, so ``I-70.``
and ``I-70`` are different tokens and ``WI-29`` yields ``I-29``. The *route* reading only accepts a
properly written number -- ``I-``, ``Interstate `` or ``Interstate-`` followed by digits, not glued
to a preceding letter, digit or underscore -- and names it ``I-<digits>``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashscope.functions._cols import col

# A route mention: not preceded by a letter, digit or underscore; group 2 holds the route number.
ROUTE_MENTION = r"(^|[^\p{L}\p{Nd}_])(?:I-|Interstate[ -])(\d+)"


def on_interstate(description) -> Column:
    """True when the description contains ``I-`` or ``Interstate`` (case-sensitive)."""
    d = col(description)
    return d.contains("I-") | d.contains("Interstate")


def _token_after(d: Column, marker: str) -> Column:
    tail = F.substr(d, F.instr(d, marker))
    return F.when(F.instr(tail, " ") > 0, F.substring_index(tail, " ", 1)).otherwise(F.lit(""))


def interstate_token(description) -> Column:
    """The route token as written, ``''`` when no space follows it, NULL for other descriptions."""
    d = col(description)
    return F.when(d.contains("I-"), _token_after(d, "I-")).when(
        d.contains("Interstate"), _token_after(d, "Interstate")
    )


def _may_mention(d: Column) -> Column:
    # Every route mention contains "I-" or "Interstate"; this substring test spares the regular
    # expression on most descriptions.
    return d.contains("I-") | d.contains("Interstate")


def first_route(description) -> Column:
    """``I-<digits>`` of the first properly written route mention, else NULL."""
    d = col(description)
    number = F.regexp_extract(d, ROUTE_MENTION, 2)
    return F.when(_may_mention(d) & (number != ""), F.concat(F.lit("I-"), number))


def mentioned_routes(description) -> Column:
    """Array of the route numbers (digits only) of every properly written mention."""
    d = col(description)
    found = F.regexp_extract_all(d, F.lit(ROUTE_MENTION), 2)
    return F.when(d.isNull(), F.lit(None)).when(_may_mention(d), found).otherwise(
        F.array().cast("array<string>")
    )


def names_route(description, route: str) -> Column:
    """True when any properly written mention is exactly ``route`` (``I-5`` does not match I-55)."""
    number = route[2:] if route.startswith("I-") else route
    return F.array_contains(mentioned_routes(description), number)
