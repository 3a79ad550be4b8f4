"""Column rules against a plain-Python statement of the same rules, on generated values."""

import re
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cartwright.functions import cleaning as R
from cartwright.functions.text import derive_username

# Generated text mixes the characters the rules care about with arbitrary Unicode.
TEXT = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list(" \t@.-()+xX0123456789１usaUSAinINdgsSG")), max_size=16),
    st.text(max_size=12),
)
ALIASES = {"US": "US", "USA": "US", "UNITEDSTATES": "US", "IN": "IN", "IND": "IN", "INDIA": "IN",
           "SG": "SG", "SINGAPORE": "SG"}
PREFIX = {"IN": "+91", "US": "+1", "SG": "+65"}


def py_country(code):
    if code is None:
        return None
    c = code.strip(" ").upper()
    return ALIASES.get(c, c)


def py_email(email):
    if email is None or email.strip(" ") == "":
        return "Invalid Customer"
    return email.strip(" ").lower()


def py_phone(phone, country):
    if phone is None:
        return "Unknown"
    digits = re.sub(r"[^0-9]", "", phone, flags=re.ASCII)
    if len(digits) < 10:
        return "Unknown"
    return PREFIX.get(country, "") + digits


def py_username(email):
    if email is None or "@" not in email:
        return None
    return email.split("@", 1)[0]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(TEXT, TEXT, TEXT), min_size=1, max_size=60))
def test_contact_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "email string, phone string, country string")
    country = R.normalize_country("country")
    got = df.select("email", "phone", "country",
                    R.clean_email("email").alias("e"), country.alias("c"),
                    R.clean_phone("phone", country).alias("p"),
                    derive_username("email").alias("u")).collect()
    for r in got:
        c = py_country(r.country)
        # ASCII-only text keeps Python's and Java's case mapping identical.
        if all(ord(ch) < 128 for ch in (r.email or "") + (r.country or "")):
            assert r.e == py_email(r.email)
            assert r.c == c
        assert r.p == py_phone(r.phone, r.c)
        assert r.u == py_username(r.email)


AMOUNTS = st.one_of(st.none(), st.decimals(min_value=Decimal("-99999999.99"),
                                           max_value=Decimal("99999999.99"), places=2,
                                           allow_nan=False, allow_infinity=False))
CURRENCIES = st.one_of(st.none(), st.sampled_from(["USD", "usd", "Usd", "EUR", "eur", "INR", "inr",
                                                   "SGD", "sgd", "GBP", "JPY", "US", "", " usd"]))
RATES = {"USD": Decimal("1"), "EUR": Decimal("1.1"), "INR": Decimal("0.0111"), "SGD": Decimal("0.78")}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(AMOUNTS, CURRENCIES), min_size=1, max_size=60))
def test_money_rules_match_python(spark, rows):
    df = spark.createDataFrame(rows, "amount decimal(10,2), currency string")
    out = df.select("amount", "currency",
                    R.convert_to_usd(R.clean_amount("amount"), R.normalize_currency("currency"))
                     .alias("usd")).collect()
    for r in out:
        amount = r.amount if r.amount is not None and r.amount >= 0 else Decimal("0")
        code = r.currency.upper() if r.currency is not None else None
        expected = (amount * RATES.get(code, Decimal("1"))).quantize(Decimal("0.000001"))
        assert r.usd == expected
