"""Tax-id and bank-name keys used to join banks, complaints and employers.

The five name keys differ on purpose: each is the key one of the unification
jobs joins on (literal, ASCII, substring, registry and employer profiles).
``name_key_registry`` (banks) and ``name_key_employer`` (employers) are the
matching pair of the warehouse job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierflow.functions._cache import reusable
from tierflow.functions.text import _col, clean_text, fold_accents


@reusable
def digits_only(c: Column | str) -> Column:
    """Delete every non-digit; leading zeros stay; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")


@reusable
def canonical_id(c: Column | str, null_as: str | None = "0") -> Column:
    """Tax-id root as integer text: digits only, leading zeros dropped, all zeros '0'.

    Empty digits give '0'. A NULL input gives ``null_as`` ('0' by default, so
    that joins can drop it with the other invalid ids; pass None to keep NULL).
    """
    d = digits_only(c)
    stripped = F.regexp_replace(d, r"^0+", "")
    out = F.when(d.isNull(), F.lit(null_as)).when(stripped == "", F.lit("0")).otherwise(stripped)
    return out


@reusable
def is_droppable_id(c: Column | str) -> Column:
    """True when an id cannot take part in a key join: NULL, empty or '0'."""
    c = _col(c)
    return c.isNull() | c.isin("", "0")


@reusable
def name_key_literal(c: Column | str) -> Column:
    """Delete '- PRUDENCIAL' then 'BANCO' (any case, anywhere), trim, upper-case.

    Inner spaces are not collapsed. NULL stays NULL.
    """
    s = F.regexp_replace(_col(c), r"(?i)- PRUDENCIAL", "")
    s = F.regexp_replace(s, r"(?i)BANCO", "")
    return F.upper(F.regexp_replace(s, r"^[\p{IsWhite_Space}\x{1C}-\x{1F}]+|[\p{IsWhite_Space}\x{1C}-\x{1F}]+$", ""))


@reusable
def name_key_ascii(c: Column | str) -> Column:
    """Fold accents, upper-case, delete company-form words and punctuation; NULL gives ''."""
    s = F.upper(fold_accents(_col(c)))
    s = F.regexp_replace(s, r"\bS\.A\b", "")
    s = F.regexp_replace(s, r"\bS/A\b", "")
    s = F.regexp_replace(s, r"\bLTDA\b", "")
    s = F.regexp_replace(s, r" - PRUDENCIAL", "")
    s = F.regexp_replace(s, r"\bBANCO\b", "")
    s = F.regexp_replace(s, r"\(BRASIL\)", "")
    s = F.regexp_replace(s, r"[^A-Z0-9 ]", "")
    s = F.trim(F.regexp_replace(s, r" +", " "))
    return F.coalesce(s, F.lit(""))


# Accented capitals mapped by the substring key, and their plain letters.
_SUBSTRING_ACCENTS = "ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇ"
_SUBSTRING_PLAIN = "AAAAAEEEEIIIIOOOOOUUUUC"


@reusable
def name_key_substring(c: Column | str) -> Column:
    """Upper-case, map accented capitals, keep A-Z, digits and spaces, then delete
    the substrings 'S A', 'S/A', 'LTDA', ' - PRUDENCIAL', 'BANCO', 'BRASIL' anywhere.

    Punctuation goes first, so the two patterns with punctuation never match.
    NULL stays NULL.
    """
    s = F.translate(F.upper(_col(c)), _SUBSTRING_ACCENTS, _SUBSTRING_PLAIN)
    s = F.regexp_replace(s, r"[^A-Z0-9 ]", "")
    for word in ("S A", "S/A", "LTDA", " - PRUDENCIAL", "BANCO", "BRASIL"):
        s = F.replace(s, F.lit(word), F.lit(""))
    return F.trim(F.regexp_replace(s, r"\s+", " "))


@reusable
def name_key_registry(c: Column | str) -> Column:
    """Registry-side matching key.

    Cleaned name (NULL as ''), upper-cased; a leading BANCO, the words LTDA and
    PRUDENCIAL (with any '-' or spaces before it) and the word SA (any dots,
    slashes or spaces between or after its letters) become spaces; every other
    run of characters outside A-Z0-9 becomes one space; trimmed; empty is NULL.
    """
    s = F.upper(F.coalesce(clean_text(c), F.lit("")))
    s = F.regexp_replace(s, r"^BANCO\b", " ")
    s = F.regexp_replace(s, r"\bLTDA\b", " ")
    s = F.regexp_replace(s, r"[-\s]*\bPRUDENCIAL\b", " ")
    s = F.regexp_replace(s, r"\bS[.\s/]*A\b[.\s/]*", " ")
    s = F.trim(F.regexp_replace(s, r"[^A-Z0-9]+", " "))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


@reusable
def name_key_employer(c: Column | str) -> Column:
    """Employer-side matching key: like :func:`name_key_registry`, but BANCO is
    deleted anywhere and PRUDENCIAL is kept."""
    s = F.upper(F.coalesce(clean_text(c), F.lit("")))
    s = F.regexp_replace(s, r"\bBANCO\b", "")
    s = F.regexp_replace(s, r"\bLTDA\b", "")
    s = F.regexp_replace(s, r"\bS[.\s/]*A\b", "")
    s = F.regexp_replace(s, r"[^A-Z0-9 ]", " ")
    s = F.trim(F.regexp_replace(s, r"\s+", " "))
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


@reusable
def surrogate_key(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the values joined by ``sep``, each NULL written as ''."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))
