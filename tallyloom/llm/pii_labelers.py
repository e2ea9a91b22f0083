"""PII entity types, the patterns that extract candidate spans, and the labelers that vote on them.

Patterns are Java regular expressions. They use possessive quantifiers and avoid starting inside a run of matching
characters, so matching takes linear time and constant stack depth regardless of text length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


def _any_of(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Gazetteers: common given names, capitalised non-person words, street suffixes, and top-level domains.
_GIVEN_NAMES = _any_of(
    "Ahmed Alice Ana Andrea Andreas Anna Anne Antonio Barbara Carlos Carmen Catherine Charles Claire Daniel David "
    "Elena Elizabeth Emily Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer Jessica John "
    "José Joseph Juan Julia Karen Klaus Laura Linda Lucas Luis Manuel Maria María Marie Mark Mary Michael Miguel "
    "Mohammed Monika Nicolas Olivia Pablo Patricia Paul Peter Philippe Pierre Priya Richard Robert Sabine Sarah "
    "Sophie Stefan Susan Thomas Ursula Wei William Wolfgang"
)
_NON_PERSON_WORDS = _any_of(
    "Airport Avenue Bank College Company Corporation Foundation Hospital Inc Institute Licence License Ltd Museum "
    "Park Policy Public Road School Street The University Version"
)
_STREET_SUFFIXES = _any_of(
    "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street Way"
)
_TOP_LEVEL_DOMAINS = _any_of("com de edu es eu fr gov info io net org uk")

# Context words before a span that indicate a phone number, or that it is not PII of any type.
_PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon teléfono telephone téléphone"
)
_NEGATIVE_CUES = (
    "build checksum hash invoice isbn order release serial sku token tracking version"
)

_CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[4-7]|6011|62|65)"
_CALLING_CODES = r"^\+(?:1|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|7|8[1246]|9[0-58])"
_CAPITALISED_WORD = r"\p{Lu}\p{Ll}{1,30}+"


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _passes_luhn(span: Column) -> Column:
    reversed_digits = F.split(F.reverse(_extract_digits(span)), "").cast("array<int>")
    values = F.transform(reversed_digits, lambda digit, i: digit * (1 + i % 2))
    checksum = F.aggregate(
        values,
        F.lit(0),
        lambda acc, value: acc + F.when(value > 9, value - 9).otherwise(value),
    )
    return F.when(
        F.length(_extract_digits(span)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(span: Column) -> Column:
    rotated = F.regexp_replace(F.replace(span, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    return (
        F.aggregate(
            values,
            F.lit(0),
            lambda acc, value: F.concat_ws("", acc, value).cast("int") % 97,
        )
        == 1
    )


def _has_valid_octets(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


@dataclass(frozen=True)
class EntityType:
    name: str
    pattern: str
    # Validates a candidate's format; returns null if the format is inconclusive.
    is_well_formed: Callable[[Column], Column]
    # Context words that count as positive evidence when they appear shortly before a span.
    cues: str
    # Gazetteer patterns that count as positive and negative evidence when found in a span.
    listed: str = "(?!)"
    excluded: str = "(?!)"
    # If true, well-formed spans are always reported as PII, regardless of the classifier's score.
    is_certain: bool = False


ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda span: F.lit(True),
        cues="contact correo courriel email mail write",
        listed=rf"(?i)\.{_TOP_LEVEL_DOMAINS}$",
        is_certain=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
        cues="address client host ip login server",
        excluded=r"^(?:0|127|255)\.",
        is_certain=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        _passes_luhn,
        cues="amex card carte karte kreditkarte mastercard tarjeta visa",
        listed=_CARD_ISSUERS,
        excluded="^[017-9]",
        is_certain=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: F.length(_extract_digits(span)).between(9, 15),
        cues=_PHONE_CUES,
        listed=_CALLING_CODES,
        is_certain=True,
    ),
    EntityType(
        "national_phone",
        r"(?<![0-9])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])[0-9]{3,4}[\x20.-][0-9]{3,4}(?![0-9])",
        lambda span: F.when(
            span.rlike(r"^(?:\([2-9]\d\d\) ?\d{3}-|[2-9]\d\d([.-])\d{3}\1)\d{4}$"), True
        ),
        cues=_PHONE_CUES,
    ),
    EntityType(
        "social_security",
        r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])",
        lambda span: ~span.rlike("^(?:000|666|9)|-00-|-0000$"),
        cues="security social ssn",
    ),
    EntityType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _passes_mod_97,
        cues="account bank compte cuenta iban konto",
    ),
    EntityType(
        "street_address",
        rf"(?<![0-9])[0-9]{{1,5}}(?:\x20{_CAPITALISED_WORD}){{2,4}}",
        lambda span: F.lit(None).cast("boolean"),
        cues="address deliver lives resides ship",
        listed=rf" {_STREET_SUFFIXES}\b",
    ),
    EntityType(
        "person",
        rf"{_CAPITALISED_WORD}(?:\x20{_CAPITALISED_WORD}){{1,3}}+",
        lambda span: F.lit(None).cast("boolean"),
        cues="author dear dr frau herr madame monsieur mr mrs ms name regards señor señora signed",
        listed=rf"(?:^| ){_GIVEN_NAMES} ",
        excluded=rf"\b{_NON_PERSON_WORDS}\b",
    ),
)


def _follows_cue(cues: str) -> Column:
    """Check whether any cue appears within the three words before the span."""
    return F.col("before").rlike(rf"(?iU)\b{_any_of(cues)}\W++(?:\w++\W++){{0,2}}$")


def _vote(is_positive: Column, is_negative: Column) -> Column:
    return F.when(is_negative, -1).when(is_positive, 1).otherwise(0)


def _form_vote(kind: EntityType) -> Column:
    return F.coalesce(2 * kind.is_well_formed(F.col("span")).cast("int") - 1, F.lit(0))


def _border_vote(kind: EntityType) -> Column:
    return _vote(
        F.lit(False),
        F.col("before").rlike(r"[\p{L}\p{N}_]\z")
        | F.col("after").rlike(r"^[\p{L}\p{N}_]"),
    )


def _gazetteer_vote(kind: EntityType) -> Column:
    return _vote(F.col("span").rlike(kind.listed), F.col("span").rlike(kind.excluded))


def _context_vote(kind: EntityType) -> Column:
    return _vote(_follows_cue(kind.cues), _follows_cue(_NEGATIVE_CUES))


@dataclass(frozen=True)
class Labeler:
    name: str
    # Votes using the ``span``, ``before`` and ``after`` columns: 1 for PII, -1 for non-PII, or 0 to abstain.
    vote: Callable[[EntityType], Column]
    # Prior accuracy, before any votes are observed.
    assumed_accuracy: float


LABELERS = (
    Labeler("form", _form_vote, 0.95),
    Labeler("border", _border_vote, 0.9),
    Labeler("gazetteer", _gazetteer_vote, 0.8),
    Labeler("context", _context_vote, 0.9),
)
