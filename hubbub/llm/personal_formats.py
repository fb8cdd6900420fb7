"""Candidate patterns, validators and context keywords for each kind of personal data.

The patterns use possessive quantifiers and only match from the start of a character run, to avoid quadratic
backtracking and stack overflows on any input.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    concat,
    conv,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    substr,
    transform,
    when,
)


def extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def luhn_remainder(value: Column) -> Column:
    """Compute the Luhn checksum of the digits in `value`, which is 0 for a valid number."""
    reversed_digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast(
        "array<int>"
    )
    weighted = transform(reversed_digits, lambda digit, idx: digit * (idx % 2 + 1))
    return aggregate(
        weighted, lit(0), lambda acc, term: (acc + term + (term > 9).cast("int")) % 10
    )


def iban_remainder(value: Column) -> Column:
    """Compute the mod-97 checksum of `value`, which is 1 for a valid IBAN."""
    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    numbers = transform(
        regexp_extract_all(rotated, lit("[A-Z0-9]"), 0),
        lambda c: conv(c, 36, 10).cast("int"),
    )
    return aggregate(
        numbers, lit(0), lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _has_digit_count(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: length(extract_digits(value)).between(min_digits, max_digits)


def _is_card_number(value: Column) -> Column:
    return _has_digit_count(14, 19)(value) & (luhn_remainder(value) == 0)


class CandidateGenerator(NamedTuple):
    """A rule that generates candidate spans from `pattern`. If `strict`, `well_formed` matches are always accepted.

    `hint` is a cheaper prefilter regex that occurs in every match. Matches shorter than `min_length` are discarded.
    """

    kind: str
    pattern: str
    well_formed: Callable[[Column], Column]
    hint: str = "[0-9]"
    min_length: int = 1
    strict: bool = False


_OCTET = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{0,2})"
_AT = r"(?: ?[\[({]at[\])}] ?| at | AT | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot | DOT |\.)"

CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        hint="@",
        strict=True,
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _matches(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"),
        strict=True,
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", _is_card_number, min_length=12, strict=True
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_digit_count(10, 15), strict=True
    ),
    CandidateGenerator(
        "email",
        rf"(?<![\w.+-])[\w.+-]++{_AT}[A-Za-z0-9-]++(?:{_DOT}[A-Za-z0-9-]++)++",
        _matches(r"(?i)[\[({]at| @ | dot "),
        hint=r"[\[({]at[\])}]| (?:at|AT|@) [A-Za-z0-9-]++" + _DOT + "[A-Za-z0-9-]",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}+:){2,7}[0-9A-Fa-f]{1,4}+(?![\w:])",
        _matches(r"::|^(?:\w+:){7}"),
        hint=":[0-9A-Fa-f]{0,4}:",
        min_length=6,
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])[0-9]{4}(?:(?:[ .-]?[0-9]{4}){3}|[ .-]?[0-9]{6}[ .-]?[0-9]{5})(?![0-9])",
        _is_card_number,
    ),
    CandidateGenerator(
        "phone",
        r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
        _has_digit_count(10, 15),
        min_length=7,
    ),
    CandidateGenerator(
        "ssn",
        r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _matches(r"^(?!000|666|9|.*0000$)"),
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9]{1,3})?(?![0-9])",
        lambda value: iban_remainder(value) == 1,
    ),
    CandidateGenerator(
        "birthdate",
        r"(?<![0-9])(?:[0-9]{1,2}([./-])[0-9]{1,2}\1[0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![0-9])",
        _matches("(?:19|20)[0-9]{2}"),
    ),
)

KINDS = tuple(dict.fromkeys(generator.kind for generator in CANDIDATE_GENERATORS))

# Keywords that typically precede each kind of personal data, in English, German, French and Spanish.
CONTEXT_KEYWORDS = {
    "email": (
        "email",
        "e-mail",
        "mail",
        "contact",
        "write to",
        "kontakt",
        "courriel",
        "correo",
    ),
    "ip": (
        "ip",
        "ip address",
        "host",
        "client",
        "login from",
        "adresse ip",
        "dirección ip",
    ),
    "card": (
        "card",
        "card number",
        "credit card",
        "visa",
        "mastercard",
        "amex",
        "kreditkarte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        "phone",
        "tel",
        "telephone",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social security", "social security number", "taxpayer"),
    "iban": (
        "iban",
        "account",
        "bank account",
        "transfer to",
        "konto",
        "compte",
        "cuenta",
    ),
    "birthdate": (
        "born",
        "born on",
        "dob",
        "date of birth",
        "birthday",
        "geboren",
        "né le",
        "née le",
        "nacido el",
    ),
}

# Keywords that precede a non-personal number or name, and units that follow a quantity.
NEGATIVE_CONTEXT_KEYWORDS = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "part",
    "sku",
    "isbn",
    "ticket",
    "reference",
    "version",
    "build",
    "release",
    "firmware",
    "section",
    "timestamp",
    "total",
    "price",
    "published",
    "updated",
    "checksum",
    "bestellung",
    "rechnung",
    "commande",
    "facture",
    "pedido",
    "factura",
)
UNITS = (
    "%",
    "€",
    "usd",
    "eur",
    "dollars",
    "bytes",
    "ms",
    "ns",
    "km",
    "kg",
    "units",
    "people",
    "views",
)
