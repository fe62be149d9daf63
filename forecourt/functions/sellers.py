"""Seller classification and keyword signals from ad descriptions."""

from enum import StrEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.text import contains_any, fold_to_ascii, lower_trim

PRIVATE = "particular"
PROFESSIONAL = "profesional"

# Phrases that trigger each signal, matched as substrings of the lowercased description.
SIGNAL_PHRASES = {
    "tiene_garantia": ("garant", "certificad"),
    "unico_dueno": ("unico dueno", "unico dueño", "primer dueno", "primer dueño"),
    "al_dia": ("al dia", "al día"),
    "flag_impecable": ("impecable", "como nuevo", "sin rayones", "sin choque"),
}


class DealerRule(StrEnum):
    """Dealer classification rules. They differ only for missing or unrecognised seller types."""

    NOT_PRIVATE = "not_private"
    KNOWN_NOT_PRIVATE = "known_not_private"
    PROFESSIONAL = "professional"


def dealer_flag(
    rule: DealerRule, seller_type: Column | str = "tipo_vendedor"
) -> Column:
    """Return 1 if ``rule`` classifies the seller as a dealer and 0 otherwise, never null."""
    seller = lower_trim(seller_type)
    match DealerRule(rule):
        case DealerRule.NOT_PRIVATE:
            is_dealer = ~seller.eqNullSafe(PRIVATE)
        case DealerRule.KNOWN_NOT_PRIVATE:
            is_dealer = F.coalesce(seller != PRIVATE, F.lit(False))
        case DealerRule.PROFESSIONAL:
            is_dealer = seller.eqNullSafe(PROFESSIONAL)
    return is_dealer.cast("int")


def description_signals(
    description: Column | str = "descripcion", fold_accents: bool = False
) -> dict[str, Column]:
    """Return 0/1 signal columns by name. With ``fold_accents``, ``único dueño`` also matches."""
    text = F.lower(description)
    if fold_accents:
        text = fold_to_ascii(text)
    return {
        name: contains_any(text, phrases).cast("int")
        for name, phrases in SIGNAL_PHRASES.items()
    }
