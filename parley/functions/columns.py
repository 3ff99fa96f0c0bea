"""Column expressions shared by the operators: names, shares, file extensions, keywords."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Group of one basename: optional leading dots, a first character that is not a dot, then the
# last dot and what follows it. It mirrors the usual "split extension" rule: 'x.tar.gz' -> '.gz',
# '.env' -> '', 'a.' -> '.'.
EXTENSION_PATTERN = r"(?:^|/)\.*[^./][^/]*(\.[^./]*)$"

# Content types that mark a stored channel row as settled (nothing left to fetch or upload).
SETTLED_TYPES = ("text", "web")


def display_name(first_name: Column, last_name: Column) -> Column:
    """``first_name + ' ' + last_name`` with a missing part printed as ``NA``.

    An empty part is kept, so the separating space stays (``'Ann '``).
    """
    return F.concat_ws(" ", F.coalesce(first_name, F.lit("NA")), F.coalesce(last_name, F.lit("NA")))


def _exact_div(a: Column, b: Column) -> Column:
    """Floor division of non-negative longs without leaving integer-exact arithmetic."""
    return ((a - F.pmod(a, b)) / b).cast("long")


def percent_half_up(n: Column, total: Column) -> Column:
    """``100 * n / total`` rounded half up to two decimals, as a double.

    Computed as ``((20000 n + total) div 2 total) / 100`` so that no binary fraction is rounded:
    23 of 160 gives 14.38, where ``round(100.0 * 23 / 160, 2)`` gives 14.37.
    """
    n = n.cast("long")
    total = total.cast("long")
    hundredths = _exact_div(n * F.lit(20000) + total, total * F.lit(2))
    return hundredths.cast("double") / F.lit(100.0)


def percent_half_even(n: Column, total: Column) -> Column:
    """``100 * n / total`` as a double rounded to two decimals, exact halves to even."""
    return F.bround(F.lit(100.0) * n.cast("double") / total.cast("double"), 2)


def file_extension(path: Column) -> Column:
    """Extension of the last path part, dot included, case kept; ``''`` if none or null."""
    return F.coalesce(F.regexp_extract(path, EXTENSION_PATTERN, 1), F.lit(""))


def storage_key(chat_id: Column, message_id: Column, file_name: Column) -> Column:
    """Destination key ``<chat_id>/<id><ext>`` of a message's media file."""
    return F.concat(chat_id.cast("string"), F.lit("/"), message_id.cast("string"), file_extension(file_name))


def contains_any(text: Column, keywords: Iterable[str]) -> Column:
    """True when ``text`` holds any keyword as a case-sensitive substring; null text is false."""
    words = list(keywords)
    if not words:
        return F.lit(False)
    hit = reduce(lambda acc, w: acc | text.contains(w), words[1:], text.contains(words[0]))
    return F.coalesce(hit, F.lit(False))


def is_settled(content_type: Column, uploaded: Column) -> Column:
    """A stored channel row is settled when uploaded, or typed text or web; null-safe."""
    return uploaded.isNotNull() | F.coalesce(content_type.isin(*SETTLED_TYPES), F.lit(False))


def code_points(text: Column) -> Column:
    """Number of Unicode code points, as ``bigint``; null stays null."""
    return F.length(text).cast("long")
