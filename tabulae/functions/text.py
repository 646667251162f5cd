"""Column functions that clean free text and personal identifiers.

Accent and case folding follows one rule everywhere in the library: Unicode
NFKD decomposition, removal of every character whose canonical combining class
is not zero, then lower-casing.  NULL stays NULL and nothing is trimmed.

Spark has no Unicode normalisation function, so the rule runs in two JVM-side
steps and never calls Python per row:

* Almost every character folds to at most one character (``Á`` -> ``A``,
  U+00A0 -> space, ``º`` -> ``o``, a combining acute -> nothing).  One
  ``translate`` over a table derived from :mod:`unicodedata` handles those
  inside whole-stage code generation.  The same pass marks characters that
  expand to several characters (ligatures such as ``ﬁ``, fractions, Hangul
  syllables) with a sentinel.
* Only values that hold such a character are decomposed by ICU's NFKD, which
  Spark ships for its collations, through ``try_reflect``; combining marks are
  then removed with one regular expression.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that is not a Unicode decimal digit (general category Nd).
NON_DIGIT_PATTERN = r"\P{Nd}"


def _fold_char(ch: str) -> str:
    decomposed = unicodedata.normalize("NFKD", ch)
    return "".join(c for c in decomposed if unicodedata.combining(c) == 0)


def _ranges(code_points: list[int]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for cp in code_points:
        if out and out[-1][1] == cp - 1:
            out[-1] = (out[-1][0], cp)
        else:
            out.append((cp, cp))
    return out


def _char_class(code_points: list[int]) -> str:
    parts = []
    for lo, hi in _ranges(code_points):
        parts.append(f"\\x{{{lo:X}}}" if lo == hi else f"\\x{{{lo:X}}}-\\x{{{hi:X}}}")
    return "[" + "".join(parts) + "]"


# Marks a character that expands to several characters under NFKD.
EXPANDS_SENTINEL = "\uffff"


@lru_cache(maxsize=1)
def fold_tables() -> tuple[str, str, str]:
    """Derive the folding tables from the running Python's Unicode database.

    Returns ``(translate_from, translate_to, combining_class)``: the
    ``translate`` arguments, which map characters folding to one character to
    it, characters folding to several to :data:`EXPANDS_SENTINEL` and delete
    characters folding to nothing, and a regex class of every character with a
    non-zero canonical combining class.
    """
    one_from, one_to, dropped, expanding, combining = [], [], [], [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        if unicodedata.combining(ch):
            combining.append(cp)
        folded = _fold_char(ch)
        if folded == ch:
            continue
        if folded == "":
            dropped.append(ch)
        elif len(folded) == 1:
            one_from.append(ch)
            one_to.append(folded)
        else:
            expanding.append(ch)
    # translate() deletes characters of `from` that have no partner in `to`.
    return (
        "".join(one_from) + "".join(expanding) + "".join(dropped),
        "".join(one_to) + EXPANDS_SENTINEL * len(expanding),
        _char_class(combining),
    )


def _nfkd(c: Column) -> Column:
    """ICU's NFKD decomposition of a string column, evaluated in the JVM."""
    return F.call_function(
        "try_reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit("decompose"), c, F.lit(True)
    )


def strip_accents(col: Column | str) -> Column:
    """NFKD-decompose and drop combining characters, keeping letter case."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst, combining = fold_tables()
    single = F.translate(c, src, dst)
    exact = F.regexp_replace(_nfkd(c), combining, "")
    # A sentinel already in the input survives translate() and takes the exact path too.
    return F.when(single.contains(EXPANDS_SENTINEL), exact).otherwise(single)


def fold_text(col: Column | str) -> Column:
    """Accent- and case-insensitive form of a text column (NFKD, strip, lower)."""
    return F.lower(strip_accents(col))


def digits_only(col: Column | str) -> Column:
    """Keep only Unicode decimal digits; a value without digits becomes ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, NON_DIGIT_PATTERN, "")


def has_no_digit(col: Column | str) -> Column:
    """True when the value holds no decimal digit; NULL for NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return ~c.rlike(r"\p{Nd}")


def fold_term(term: str) -> str:
    """Fold a Python search term by the same rule as :func:`fold_text`."""
    return _fold_char_string(term).lower()


def _fold_char_string(text: str) -> str:
    return "".join(_fold_char(c) for c in text)


def id_format(col: Column | str) -> Column:
    """Classify how a personal id is written; the first matching rule wins.

    ``nulo`` NULL, ``sem_digitos`` no digit, ``mascarado`` holds ``*``,
    ``pontuado`` ``000.000.000-00``, ``onze_digitos`` eleven digits,
    ``preenchido`` eleven digits right-padded with spaces, else ``outro``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return (
        F.when(c.isNull(), "nulo")
        .when(has_no_digit(c), "sem_digitos")
        .when(c.contains("*"), "mascarado")
        .when(c.rlike(r"^[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}\z"), "pontuado")
        .when(c.rlike(r"^[0-9]{11}\z"), "onze_digitos")
        .when(c.rlike(r"^[0-9]{11} +\z"), "preenchido")
        .otherwise("outro")
    )
