"""Normalise the brand, model and year keys used to join ads to the catalog.

A brand's normalisation rules are passed as an array of ``(rule_no, kind, patron, destino)``
structs in priority order, or null if it has none.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import normalize_text, split_words

# Corporate terms that appear in catalog brand names but not in ads.
COMPANY_STOPWORDS = (
    "motors",
    "motor",
    "corporation",
    "corp",
    "co",
    "chile",
    "ltda",
    "s a",
    "automotive",
    "group",
    "inc",
    "limited",
)


def bare_brand(brand: Column | str) -> Column:
    """Normalise the brand and remove company stopwords: ``KYVO MOTORS`` gives ``kyvo``."""
    stripped = F.regexp_replace(
        normalize_text(brand), rf"\b(?:{'|'.join(COMPANY_STOPWORDS)})\b", ""
    )
    return F.array_join(split_words(stripped), " ")


def glue_numbers(model: Column | str) -> Column:
    """Remove the space between a letter and a following digit: ``nk 400`` gives ``nk400``."""
    return F.regexp_replace(model, "(?<=[a-z]) (?=[0-9])", "")


def normalize_model(model: Column, rules: Column) -> Column:
    """Apply the first matching ``exact`` or ``prefix`` rule, otherwise strip the trim level.

    Trim levels only apply to brands with ``version`` rules: a model of three or more words is
    reduced to its first word if the second starts with a digit or equals such a rule's pattern.
    """
    replacement = _first_replacement(
        rules,
        lambda rule: ((rule.kind == "exact") & (model == rule.patron))
        | ((rule.kind == "prefix") & model.startswith(rule.patron)),
    )
    words = F.split(model, " ")
    second = F.get(words, 1)
    has_trim_level = (F.size(words) >= 3) & F.exists(
        rules,
        lambda rule: (rule.kind == "version")
        & (second.rlike("^[0-9]") | (second == rule.patron)),
    )
    return F.coalesce(replacement, F.when(has_trim_level, F.get(words, 0)), model)


def alias_model(model: Column, rules: Column) -> Column:
    """Replace the model using the first ``alias`` rule whose pattern matches its leading words."""
    padded = F.concat(model, F.lit(" "))
    alias = _first_replacement(
        rules,
        lambda rule: (rule.kind == "alias")
        & padded.startswith(F.concat(rule.patron, F.lit(" "))),
    )
    return F.coalesce(alias, model)


def vehicle_key(brand: Column | str, model: Column | str, year: Column) -> Column:
    """Build a space-separated join key from brand, model and year; a null year becomes ``nan``."""
    return F.concat_ws(" ", brand, model, F.coalesce(year.cast("string"), F.lit("nan")))


def split_vehicle_key(key: Column | str) -> dict[str, Column]:
    """Split a key by position into its first word, middle words and last word."""
    words = split_words(key)
    middle = F.slice(words, 2, F.greatest(F.size(words) - 2, F.lit(0)))
    return {
        "first_word": F.get(words, 0),
        "middle_words": F.array_join(middle, " "),
        "last_word": F.try_element_at(words, F.lit(-1)),
    }


def _first_replacement(rules: Column, predicate: Callable[[Column], Column]) -> Column:
    return F.get(F.filter(rules, predicate), 0).destino
