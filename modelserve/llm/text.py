"""Text helpers shared by the corpus operators.

White space is always the ASCII set ``[\\x20\\x09-\\x0D]`` and only A to Z are
lower-cased, so that results do not depend on a locale or a Unicode version.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
WHITE_SPACE_RUN = r"[\x20\x09-\x0D]+"
LOWER_BYTES = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def lower_words(text: str | None) -> list[bytes]:
    """The white-space separated words of a text in UTF-8, A to Z lower-cased."""
    return (text or "").encode().translate(LOWER_BYTES).split()


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; the built-in ``lower`` is used where it agrees."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def words(text: Column) -> Column:
    """The white-space separated words of a text; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE_RUN, -1), "")


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
