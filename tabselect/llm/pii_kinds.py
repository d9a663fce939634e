"""Definitions of the rule-based and vote-based PII entity types.

The patterns target Java's regex engine. Possessive quantifiers avoid recursing once per character, and
lookbehinds on the match start avoid retrying at every character of a long run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    conv,
    forall,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    reverse,
    split,
    substr,
    transform,
    when,
)


def any_word_pattern(words: str) -> str:
    """Build a case-insensitive regex that matches any of the whitespace-separated ``words`` as a whole word."""
    return rf"(?<!\p{{L}})(?iu:{'|'.join(words.split())})(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def passes_luhn(value: Column) -> Column:
    """Check whether the digits of a value pass the Luhn checksum used by payment cards."""
    doubled = lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    digits = regexp_extract_all(reverse(value), lit("[0-9]"), 0).cast("array<int>")
    terms = transform(
        digits, lambda digit, i: when(i % 2 == 1, doubled[digit]).otherwise(digit)
    )
    return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0


def passes_mod_97(value: Column) -> Column:
    """Check whether a value passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, number: Column) -> Column:
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    chars = regexp_extract_all(
        concat(substr(value, lit(5)), left(value, lit(4))), lit(r"\w"), 0
    )
    return (
        aggregate(
            transform(chars, lambda c: conv(c, 36, 10).cast("int")),
            lit(0),
            update_remainder,
        )
        == 1
    )


def _has_valid_octets(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


@dataclass(frozen=True)
class RuleBasedEntityType:
    """An entity type whose matches are PII if they pass ``is_valid``. Texts are prefiltered by the ``clue`` regex."""

    name: str
    pattern: str
    clue: str
    is_valid: Callable[[Column], Column]


RULE_BASED_ENTITY_TYPES = (
    RuleBasedEntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: lit(True),
    ),
    RuleBasedEntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _has_valid_octets,
    ),
    RuleBasedEntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        lambda value: length(_extract_digits(value)).between(16, 19)
        & passes_luhn(value),
    ),
    RuleBasedEntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        lambda value: length(_extract_digits(value)).between(8, 15),
    ),
)


@dataclass(frozen=True)
class VoteBasedEntityType:
    """An entity type whose ``pattern`` matches are only candidates. The remaining fields configure the labelers.

    ``is_well_formed`` is a strict format check that returns null to abstain. ``gazetteer`` is a regex for known parts
    of real values, and ``cues`` are context words that often appear shortly before one.
    """

    name: str
    pattern: str
    is_well_formed: Callable[[Column], Column]
    gazetteer: str
    cues: str


# Common given names and family names in English, German, French and Spanish.
_GIVEN_NAMES = """
    Alice Ana Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    Hans Isabel James Jane Jean Jennifer John José Juan Julia Jürgen Klaus Laura Linda Louis Lucía Luis Lukas
    Manuel Maria María Marie Mark Mary Michael Monika Nathalie Nicolas Olivia Patricia Paul Peter Pierre
    Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"""
_FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Doe Dubois Durand Fernández Fischer García Gómez González Hoffmann
    Jackson Johnson Jones Lee Lefebvre Leroy López Martin Martínez Meyer Miller Moore Moreau Müller Pérez Petit
    Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor Thompson Wagner Weber White Williams Wilson"""
_NAME_CUES = "contact dear dr frau hello herr hi madame mme monsieur mr mrs ms name prof regards señor señora signed"
_STREET_WORDS = (
    "avenue ave boulevard blvd court drive lane place road rd square street way"
)
_SECRET_CUES = (
    "apikey auth bearer credential key passwd password passwort pwd secret token"
)
# API key and token prefixes of widely used services.
_KEY_PREFIX = "(?:AKIA|ASIA|AIza|eyJ|gh[opsu]_|glpat-|sk[-_]|xox[abp]-)"

_CAPITALISED = r"\p{Lu}\p{Ll}{1,20}+"
_NAME_PART = rf"(?=\p{{Lu}})(?!{any_word_pattern(_NAME_CUES)}){_CAPITALISED}"
_COUNTRY_CODE = r"(?:\+[0-9]{1,3}[ .-])?"
_NORTH_AMERICAN = r"\(?[2-9][0-9]{2}\)?[ .-]?[0-9]{3}[ .-][0-9]{4}"
_AT = r"(?: ?[\[(]at[\])] ?| at )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot )"

VOTE_BASED_ENTITY_TYPES = (
    VoteBasedEntityType(
        "mailbox",
        rf"[A-Za-z0-9._-]{{1,64}}+{_AT}[A-Za-z0-9-]{{1,63}}+(?:{_DOT}[A-Za-z]{{2,63}}+){{1,3}}",
        lambda value: when(
            value.rlike(r"[\[(]at|dot[\])]? ?(?:com|org|net|edu|de|fr|es|uk)$"), True
        ),
        any_word_pattern(
            "gmail gmx hotmail icloud mail orange outlook proton web yahoo"
        ),
        "contact correo courriel email mail reach write",
    ),
    VoteBasedEntityType(
        "iban",
        "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        passes_mod_97,
        "^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
        "account bank compte cuenta iban konto transfer",
    ),
    VoteBasedEntityType(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
        "^(?:00[1-9]|0[1-9]|[1-6]|7[0-6]|77[0-2])",
        "security social ssn taxpayer",
    ),
    VoteBasedEntityType(
        "account",
        "[0-9]{13,19}|[0-9](?:[ -]?[0-9]){12,18}",
        passes_luhn,
        "^(?:3[04678]|4|5[1-5]|6011|65)",
        "account amex card carte karte mastercard tarjeta visa",
    ),
    VoteBasedEntityType(
        "telephone",
        _COUNTRY_CODE + r"\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}",
        lambda value: value.rlike(
            rf"^(?:{_COUNTRY_CODE}{_NORTH_AMERICAN}|\(?0(?:\D*[0-9]){{8,11}})$"
        ),
        r"^\+(?:1|33|34|44|49)|^\(?(?:0[1-9]|20[26]|21[23]|30[35]|31[02]|404|415|512|617|646|702|718|917)",
        "call cell fax mobile móvil phone tel telefon telephone teléfono téléphone",
    ),
    VoteBasedEntityType(
        "address",
        rf"[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        lambda value: value.rlike(any_word_pattern(_STREET_WORDS) + "$"),
        any_word_pattern(_STREET_WORDS),
        "address adresse deliver dirección live lives resides ship",
    ),
    VoteBasedEntityType(
        "name",
        rf"{_NAME_PART}(?: \p{{Lu}}\.)?(?: {_NAME_PART}){{1,2}}",
        lambda value: when(
            value.rlike(rf" \p{{Lu}}\. | {any_word_pattern(_FAMILY_NAMES)}$"), True
        ),
        any_word_pattern(_GIVEN_NAMES) + " ",
        _NAME_CUES,
    ),
    # Must be last: a value after "password=" can have any format, so this is the fallback when no other type matches.
    VoteBasedEntityType(
        "secret",
        rf"""(?<=[=:"'] ?)(?<=(?i:{"|".join(_SECRET_CUES.split())})["']? ?[=:] ?["']?)[^\s"']{{6,}}+"""
        rf"|(?=[\w-]{{20}})(?={_KEY_PREFIX}|[A-Za-z_-]{{0,19}}[0-9])[\w-]++",
        lambda value: value.rlike(
            rf"^{_KEY_PREFIX}|^[0-9a-f]{{16,}}$|^(?=\P{{L}}*+\p{{L}})\D*+[0-9]"
        ),
        "^" + _KEY_PREFIX,
        _SECRET_CUES,
    ),
)

# Words that mark a value as public or a placeholder, and preceding context words that mark it as non-personal.
PUBLIC_WORDS = "changeme company dummy example inc licence license ltd placeholder public redacted university version"
IMPERSONAL_CUES = "build checksum commit figure hash invoice isbn licensed order page serial sha table version"
POSSESSIVES = "his her mein meine mon my our votre your"
