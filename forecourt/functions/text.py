"""Unicode-aware text cleaning, evaluated in the JVM."""

import unicodedata
from collections.abc import Iterable
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in trim only strips ASCII spaces. U+3000 is the highest whitespace code point.
WHITE_SPACE = "".join(char for char in map(chr, range(0x3001)) if char.isspace())

_IN_TITLE_CASE = r"\A(?:[A-ZÀ-ÖØ-Þ][a-zà-öø-þ]*+(?![A-ZÀ-ÖØ-Þ])|[ 0-9.'-]++)*+\z"


def trim(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def lower_trim(text: Column | str) -> Column:
    """Trim and lowercase free-form labels for comparison."""
    return F.lower(trim(text))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of letters: ``vx6abc-gt`` gives ``Vx6Abc-Gt``.

    ``initcap`` only splits words on spaces, so a temporary space is inserted before each run.
    This is slow, so it is skipped for Latin-1 names that are already in title case.
    """
    spaced = F.regexp_replace(text, r"\p{L}+", " $0")
    title_cased = F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(_IN_TITLE_CASE), text).otherwise(title_cased)


@cache
def _ascii_folds() -> str:
    """Map non-ASCII characters to the ASCII part of their NFKD form, as tab-separated lines."""
    characters = filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    folds = (
        (c, unicodedata.normalize("NFKD", c).encode("ascii", "ignore"))
        for c in characters
    )
    return "\n".join(f"{char}\t{fold.decode()}" for char, fold in folds if fold)


def fold_to_ascii(text: Column) -> Column:
    """Apply NFKD and keep only ASCII: ``ë`` gives ``e``, ``½`` gives ``12``, ``ß`` is dropped."""
    fold_map = F.str_to_map(F.lit(_ascii_folds()), F.lit("\n"), F.lit("\t"))
    segments = F.regexp_extract_all(text, F.lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    folded = F.transform(
        segments,
        lambda s: F.when(F.ascii(s) < 128, s).otherwise(F.try_element_at(fold_map, s)),
    )
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(
        F.array_join(folded, "")
    )


def normalize_text(text: Column | str, null_text: str | None = "nan") -> Column:
    """Normalise text to lowercase ASCII alphanumeric words separated by single spaces."""
    normalized = F.trim(
        F.regexp_replace(fold_to_ascii(F.lower(text)), "[^a-z0-9]+", " ")
    )
    return F.coalesce(normalized, F.lit(null_text))


def split_words(text: Column | str) -> Column:
    """Split on whitespace into non-empty tokens."""
    return F.regexp_extract_all(text, F.lit(r"(?U)\S+"), 0)


def has_word(text: Column | str, word: str) -> Column:
    """Check for ``word`` as a whitespace-delimited token, e.g. a CSS class; false for null."""
    return F.coalesce(F.array_contains(split_words(text), word), F.lit(False))


def split_nonblank(text: Column | str, separator: str) -> Column:
    """Split on a literal separator, trim each token and drop empty ones."""
    return F.array_remove(F.transform(F.split(text, rf"\Q{separator}\E"), trim), "")


def contains_any(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal phrases; false for null."""
    return F.coalesce(
        reduce(or_, (text.contains(phrase) for phrase in phrases)), F.lit(False)
    )


def url_tail(url: Column | str) -> Column:
    """Return the text after the last slash, or the whole string if there is no slash."""
    return F.substring_index(url, "/", -1)


def preview(text: Column | str, width: int = 80) -> Column:
    """Truncate text to ``width`` characters for display in reports."""
    return F.substring(text, 1, width)


def percent_label(fraction: Column, decimals: int = 1) -> Column:
    """Format a fraction as a percentage: 0.1234 gives ``12.3%``."""
    return F.concat(F.format_number(fraction * 100, decimals), F.lit("%"))
