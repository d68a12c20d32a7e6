"""Text cleaning expressions. All run inside the JVM; none is a Python UDF."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions._cache import reusable

# Whitespace for trimming: Unicode white space (tabs, no-break spaces, ...)
# plus the ASCII separators U+001C..U+001F that Python also strips.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"

#: Cell values that mean "no value" in the landing files (compared in lower case).
DEFAULT_SENTINELS = ("n.a.",)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@reusable
def trim_ws(c: Column | str) -> Column:
    """Trim leading and trailing whitespace of any kind (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


@reusable
def clean_text(c: Column | str, sentinels: Iterable[str] = DEFAULT_SENTINELS) -> Column:
    """Trim; empty text and the sentinels (any case) become NULL."""
    t = trim_ws(c)
    bad = [s.lower() for s in sentinels]
    return F.when((t == "") | F.lower(t).isin(*bad), F.lit(None).cast("string")).otherwise(t)


@reusable
def blank_to_null(c: Column | str) -> Column:
    """Empty or whitespace-only text becomes NULL; other text is left as it is."""
    c = _col(c)
    return F.when(c.rlike(rf"^{_WS}*$"), F.lit(None).cast("string")).otherwise(c)


@reusable
def blank_to_empty(c: Column | str) -> Column:
    """Empty or whitespace-only text becomes ''; NULL and other text are left as they are."""
    c = _col(c)
    return F.when(c.rlike(rf"^{_WS}*$"), F.lit("")).otherwise(c)


def _fold(ch: str) -> str:
    decomposed = unicodedata.normalize("NFKD", ch)
    kept = "".join(x for x in decomposed if not unicodedata.combining(x))
    return "".join(x for x in kept if ord(x) < 128)


def _fold_tables() -> tuple[str, str, str, str]:
    """Accent-folding tables from ``unicodedata``, over all of Unicode.

    Characters that fold to one ASCII character, and what they fold to; then
    characters that fold to several, and those, with byte 1 in between.
    """
    folded = {chr(cp): _fold(chr(cp)) for cp in range(0x80, 0x110000) if not 0xD800 <= cp <= 0xDFFF}
    one = {ch: out for ch, out in folded.items() if len(out) == 1}
    several = {ch: out for ch, out in folded.items() if len(out) > 1}
    return "".join(one), "".join(one.values()), "".join(several), "\x01".join(several.values())


_FOLD_FROM, _FOLD_TO, _FOLD_SEVERAL, _FOLD_INTO = _fold_tables()


def _folded(c: Column) -> Column:
    """Fold what has an ASCII form; other characters stay. Expansions are looked up only in texts that still need it."""
    each = lambda text: F.regexp_extract_all(text, F.lit("(?s)."), F.lit(0))
    c = F.translate(c, _FOLD_FROM, _FOLD_TO)
    into = F.map_from_arrays(each(F.lit(_FOLD_SEVERAL)), F.split(F.lit(_FOLD_INTO), "\x01"))
    expanded = F.array_join(F.transform(each(c), lambda ch: F.coalesce(F.try_element_at(into, ch), ch)), "")
    return F.when(c.rlike(r"[^\x{00}-\x{7F}]"), expanded).otherwise(c)


@reusable
def fold_accents(c: Column | str) -> Column:
    """Folding to ASCII: decompose (NFKD), drop combining marks and any other non-ASCII character."""
    return F.regexp_replace(_folded(_col(c)), r"[^\x{00}-\x{7F}]", "")


@reusable
def strip_unprintable(c: Column | str) -> Column:
    """Delete every character that is neither printable ASCII nor in U+00C0..U+00FF."""
    return F.regexp_replace(_col(c), r"[^\x{20}-\x{7E}\x{C0}-\x{FF}]", "")


def slug_text(name: str) -> str:
    """A column name for a header: its words of letters and digits, folded to ASCII, in lower case, joined by ``_``.

    Symbols separate words like spaces do. Names never start with a digit or are empty (``c_2023``, ``col``).
    """
    plain = "".join(ch if ch.isascii() else _fold(ch) or " " * (not unicodedata.combining(ch)) for ch in name)
    words = re.findall("[a-z0-9]+", plain.lower())
    return "_".join(["c"] * words[0][0].isdigit() + words) if words else "col"


@reusable
def slug(c: Column | str) -> Column:
    """Column form of :func:`slug_text`, for headers held as data."""
    words = F.regexp_extract_all(F.lower(F.regexp_replace(_folded(_col(c)), r"\p{M}", "")), F.lit("[a-z0-9]+"), F.lit(0))
    joined = F.array_join(words, "_")
    return F.when(F.size(words) == 0, "col").when(joined.rlike("^[0-9]"), F.concat(F.lit("c_"), joined)).otherwise(joined)

