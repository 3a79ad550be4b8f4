"""Standardisation rules for customer contacts, order money and product labels.

Every rule is a pure Column expression built from Spark's native functions: no Python runs
per row, Catalyst can fold and push them, and they compile into the generated code.
Text comparisons are exact and in binary order; ``trim`` removes outer spaces only (tabs stay).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label for a customer without a usable email.
INVALID_CUSTOMER = "Invalid Customer"
# Label for a phone that cannot be used.
UNKNOWN_PHONE = "Unknown"
# Status shown for a product whose active flag is exactly 'N'.
DISCONTINUED = "Discontinued Product"
# Labels for orders whose product category or customer country is unknown after the joins.
UNKNOWN_CATEGORY = "unknown category"
UNKNOWN_COUNTRY = "unknown country"
# Shown instead of a missing update time.
MISSING_UPDATE_TIME = "1900-01-01 00:00:00"

# Country spellings (after trim and upper case) and the code each one means.
COUNTRY_ALIASES = {
    "US": ("US", "USA", "UNITEDSTATES"),
    "IN": ("IN", "IND", "INDIA"),
    "SG": ("SG", "SINGAPORE"),
}
# International dialling prefix of each supported country code.
DIALLING_PREFIX = {"IN": "+91", "US": "+1", "SG": "+65"}
# Fixed conversion rates to US dollars; any other or missing currency counts as 1.
USD_RATES = {"USD": "1", "EUR": "1.1", "INR": "0.0111", "SGD": "0.78"}
# Minimum number of digits for a usable phone.
MIN_PHONE_DIGITS = 10

AMOUNT_TYPE = "decimal(10,2)"
USD_TYPE = "decimal(18,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_email(email: Column | str) -> Column:
    """Trimmed, lower-cased email; ``Invalid Customer`` when null or blank. No syntax check."""
    email = _col(email)
    trimmed = F.trim(email)
    return (F.when(email.isNull() | (trimmed == ""), F.lit(INVALID_CUSTOMER))
            .otherwise(F.lower(trimmed)))


def normalize_country(code: Column | str) -> Column:
    """Trimmed, upper-cased country with known aliases mapped to their code; null stays null."""
    upper = F.upper(F.trim(_col(code)))
    expr = None
    for iso, spellings in COUNTRY_ALIASES.items():
        cond = upper.isin(*spellings)
        expr = F.when(cond, F.lit(iso)) if expr is None else expr.when(cond, F.lit(iso))
    return expr.otherwise(upper)


def phone_digits(phone: Column | str) -> Column:
    """The phone with every character but ASCII 0-9 removed."""
    return F.regexp_replace(_col(phone), "[^0-9]", "")


def clean_phone(phone: Column | str, country: Column | str) -> Column:
    """Digits of the phone with the dialling prefix of the (already normalised) country.

    ``Unknown`` when the phone is null or has fewer than ten digits; countries without a
    prefix keep the bare digits.
    """
    phone = _col(phone)
    country = _col(country)
    digits = phone_digits(phone)
    expr = F.when(phone.isNull() | (F.length(digits) < MIN_PHONE_DIGITS), F.lit(UNKNOWN_PHONE))
    for iso, prefix in DIALLING_PREFIX.items():
        expr = expr.when(country == iso, F.concat(F.lit(prefix), digits))
    return expr.otherwise(digits)


def default_timestamp(ts: Column | str) -> Column:
    """The time, or 1900-01-01 00:00:00 when it is missing."""
    return F.coalesce(_col(ts), F.lit(MISSING_UPDATE_TIME).cast("timestamp_ntz"))


def clean_amount(amount: Column | str) -> Column:
    """The amount when it is zero or more, else 0.00 (null and negative amounts)."""
    amount = _col(amount)
    return (F.when(amount >= 0, amount)
            .otherwise(F.lit(Decimal("0.00")))
            .cast(AMOUNT_TYPE))


def normalize_currency(code: Column | str) -> Column:
    """Upper-cased currency code, not trimmed; null stays null."""
    return F.upper(_col(code))


def usd_rate(currency: Column | str) -> Column:
    """The dollar rate of a normalised currency code: 1 for any code without a rate."""
    currency = _col(currency)
    expr = None
    for code, rate in USD_RATES.items():
        lit = F.lit(Decimal(rate)).cast("decimal(5,4)")
        expr = F.when(currency == code, lit) if expr is None else expr.when(currency == code, lit)
    return expr.otherwise(F.lit(Decimal("1")).cast("decimal(5,4)"))


def convert_to_usd(amount: Column | str, currency: Column | str) -> Column:
    """Exact dollar value: amount times the currency's rate, six decimals, no rounding."""
    return (_col(amount) * usd_rate(currency)).cast(USD_TYPE)


def clean_label(text: Column | str) -> Column:
    """Outer spaces removed, then each space-separated word capitalised and the rest lower."""
    return F.initcap(F.trim(_col(text)))


def product_status(flag: Column | str) -> Column:
    """``Discontinued Product`` for the flag exactly 'N'; every other flag passes through."""
    flag = _col(flag)
    return F.when(flag == "N", F.lit(DISCONTINUED)).otherwise(flag)


def fill_unknown(value: Column | str, label: str) -> Column:
    """The value, or ``label`` when it is null (no match, or a null attribute)."""
    return F.coalesce(_col(value), F.lit(label))
