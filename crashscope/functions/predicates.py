"""Row predicates shared by several queries."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashscope.functions._cols import col


def snowy(weather) -> Column:
    """Weather text contains ``Snow`` (case-sensitive): ``Light Snow`` yes, ``Blizzard`` no."""
    return col(weather).contains("Snow")


def snowy_or_blizzard(weather) -> Column:
    """Weather text contains ``Snow`` or ``Blizzard`` (case-sensitive)."""
    w = col(weather)
    return w.contains("Snow") | w.contains("Blizzard")


def mentions_word(text, term: str) -> Column:
    """Case-insensitive whole-word match: no letter or digit directly before or after the term.

    ``ice`` matches ``Black ice`` and ``ice-covered`` but not ``Police``; NULL text gives NULL.
    The text is lower-cased first, so the match does not depend on the regex engine's case folding;
    a plain substring test runs first, so the regular expression only sees texts holding the term.
    """
    lowered = F.lower(col(text))
    pattern = r"(^|[^\p{L}\p{Nd}])" + re.escape(term.lower()) + r"([^\p{L}\p{Nd}]|$)"
    return lowered.contains(term.lower()) & lowered.rlike(pattern)
