"""Parse free-form text into typed values. Invalid input returns null instead of raising."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from forecourt.functions.text import trim

# Placeholders that spreadsheet and CSV tools write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Pattern stripped by each version of the price parser; the remaining digits are the price.
PRICE_PARSERS = {
    "digits": r"[^0-9]",
    "first_dash": r"(?s)-.*|[^0-9]",
    "whole_percent": r"(?U)-[0-9]+%\s*\z|[^0-9]",
    "current": r"(?s)-[0-9,.]+%.*|[^0-9]",
}

_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def null_if_missing(
    text: Column, markers: Sequence[Column | str] = MISSING_MARKERS
) -> Column:
    """Replace missing-value markers with null. Matching is exact, including case and whitespace."""
    return F.when(~text.isin(*markers), text)


def null_if_nan(number: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return F.when(~F.isnan(number), number)


def to_number(text: Column | str) -> Column:
    """Parse a decimal number. Unlike a plain cast, reject ``2018d``, ``inf`` and ``nan``."""
    return _cast_if_matched(F.regexp_extract(trim(text), _DECIMAL_NUMBER, 0), "double")


def to_finite_number(text: Column | str) -> Column:
    """Like :func:`to_number`, but return null if the value overflows a double."""
    number = to_number(text)
    return F.when(F.abs(number) < float("inf"), number)


def to_exact_integer(text: Column | str, data_type: DataType) -> Column:
    """Parse an integral value that fits in ``data_type``, such as ``2018.0`` or ``16E2``."""
    number = to_finite_number(text)
    # Cast the text to decimal because a double would lose precision on long numbers.
    exact = F.when(number == 0, 0).when(
        F.abs(number) >= 1, trim(text).try_cast("decimal(38, 18)")
    )
    return F.when(exact % 1 == 0, exact.try_cast(data_type))


def parse_price(text: Column | str, parser: str = "current") -> Column:
    """Parse a price, ignoring separators and a discount suffix: ``$7.450.000-9%`` gives 7450000."""
    return _cast_if_matched(F.regexp_replace(text, PRICE_PARSERS[parser], ""), "double")


def parse_mileage(text: Column | str) -> Column:
    """Parse a mileage, ignoring separators and the unit: ``81'000 KM`` gives 81000."""
    return to_number(F.regexp_replace(text, r"(?U)['.,\skmKM]", ""))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a valid date in strict yyyy-MM-dd format."""
    return _cast_if_matched(
        F.regexp_extract(text, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0), "date"
    )


def parse_day_first_date(text: Column | str) -> Column:
    """Parse a valid date in day/month/year format with a four-digit year."""
    pattern = r"\A([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})\z"
    matched = F.regexp_extract(text, pattern, 0)
    return _cast_if_matched(F.regexp_replace(matched, pattern, "$3-$2-$1"), "date")


def to_whole_number(number: Column | str) -> Column:
    """Round to the nearest bigint using half-even rounding."""
    return F.rint(number).try_cast("bigint")


def _cast_if_matched(matched: Column, data_type: str) -> Column:
    """Cast only non-empty regex results, avoiding the exception overhead of a failed cast."""
    return F.nullif(matched, F.lit("")).try_cast(data_type)
