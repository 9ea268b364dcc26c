"""Detection patterns and format-preserving surrogate generators for each kind of PII.

Patterns are Java regular expressions. Generators build column expressions from a value and a seed.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from smeltery.llm.expressions import let

# Letters of the Latin, Greek and Cyrillic scripts, and digits.
WORD_CHARACTERS = "0-9A-Za-zÀ-ÖØ-öø-ӿ"
NAME_PATTERN = r"\p{Lu}(?:'\p{Lu})?\p{Ll}{1,30}(?:\p{Lu}\p{Ll}{1,30})?"
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra Srta".split()

# Common given names by gender and script. A name is always replaced by one from the same list.
GIVEN_NAMES = {
    (
        "female",
        "Latin",
    ): """
        Alice Amelia Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Gabriele Hannah
        Isabel Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria María Marie Mary Monika
        Nathalie Olivia Patricia Priya Sabine Sarah Sofía Sophie Susan Ursula
    """.split(),
    (
        "male",
        "Latin",
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Manuel Matthew Michael Miguel
        Mohammed Nicolas Pablo Peter Philippe Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "female",
        "Cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("female", "Greek"): "Αικατερίνη Βασιλική Ελένη Μαρία Σοφία".split(),
    ("male", "Greek"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος".split(),
}

# Characters are replaced within their own alphabet to preserve script, case and pronounceability.
_LOWER_CASE = (
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "çñ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
)
_ALPHABETS = (digits, *_LOWER_CASE, *(letters.upper() for letters in _LOWER_CASE))
_HEXADECIMAL = (digits, "abcdef", "ABCDEF")

_LABEL = f"[{WORD_CHARACTERS}-]{{1,63}}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_HEXTET = r"\p{XDigit}{1,4}"
_BYTE = r"\p{XDigit}{2}"
_STREET_TYPE = "(?:Street|Avenue|Road|Lane|Drive|Boulevard)"
_COUNTRY_CODE = r"^(?:\+1|1(?=[ .(-])|\+[0-9]{1,3}(?=[ .(-])|\+[0-9]{2})"
_KEY_PREFIX = "(?:AKIA|gh[pos]_|sk-|xox[bp]-)"
_SECRET_ASSIGNMENT = (
    """(?<=[:="']|[:=] )(?<=(?i:token|secret|password|passwd|key)["']? ?[:=] ?["']?)"""
)
_GENDERED_ENDING = "(?<=..)(?:[оеё]ва?|ина?|ск(?:ий|ая)|[οη]ς|ου)$"


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one kind of PII.

    Attributes:
        pattern: regex for a mention, applied where ``context`` matches at its start.
        draw: generates a candidate surrogate from a value and a seed.
        value_of: normalizes a mention to its entity's canonical value.
        spell: formats a surrogate to match the original mention.
        family_of: maps a value to its seed key. Values with the same key share a seed, so their
            surrogates stay related.
    """

    name: str
    pattern: str
    draw: Callable[[Column, Column], Column]
    value_of: Callable[[Column], Column] = lambda mention: mention
    spell: Callable[[Column, Column], Column] = lambda surrogate, mention: surrogate
    family_of: Callable[[Column], Column] = lambda value: value
    context: str = ""


def _seeded_index(seed: Column, position: Column, num_choices: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, position), F.lit(num_choices)).cast("int")


def _scramble(
    text: Column, seed: Column, alphabets: Sequence[str] = _ALPHABETS
) -> Column:
    def replace_char(char: Column, position: Column) -> Column:
        alphabet = F.get(
            F.filter(F.lit(list(alphabets)), lambda letters: letters.contains(char)), 0
        )
        sampled = let(
            alphabet,
            lambda chars: F.substring(
                chars, _seeded_index(seed, position, F.length(chars)) + 1, 1
            ),
        )
        return F.coalesce(sampled, char)

    return F.array_join(F.transform(F.split(text, ""), replace_char), "")


def _generate_email(address: Column, seed: Column) -> Column:
    """Generate an email address under a reserved example domain, so it is never a real address."""
    mailbox_and_host = F.regexp_extract(address, "^[^@]*@[^.]*", 0)
    return F.concat(_scramble(mailbox_and_host, seed), F.lit(".example.com"))


def _generate_ip_address(address: Column, seed: Column) -> Column:
    def generate_octet(original: Column, position: Column) -> Column:
        min_value = F.pow(10, F.length(original) - 1).cast("int")
        num_choices = F.when(F.length(original) == 3, 155).otherwise(9 * min_value)
        return (min_value + _seeded_index(seed, position, num_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), generate_octet), ".")


def _generate_ipv6_address(address: Column, seed: Column) -> Column:
    """Generate an IPv6 address with the same first hextet, preserving global or local scope."""
    suffix = _scramble(F.substr(address, F.lit(5)), seed, _HEXADECIMAL)
    return F.concat(F.substring(address, 1, 4), suffix)


def _generate_mac_address(address: Column, seed: Column) -> Column:
    return _scramble(address, seed, _HEXADECIMAL)


def _generate_street_address(address: Column, seed: Column) -> Column:
    """Generate an address with the same street type and no leading zero in the house number."""
    first_digit = (1 + _seeded_index(seed, F.lit(-1), 9)).cast("string")
    rest, street_type = (
        F.regexp_extract(address, r"^.(.*)( \w+)$", group) for group in (1, 2)
    )
    return F.concat(first_digit, _scramble(rest, seed), street_type)


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same industry identifier and a valid Luhn check digit."""

    def apply_luhn_weight(digit: Column, position: Column) -> Column:
        product = digit.cast("int") * (2 - position % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    def append_check_digit(payload: Column) -> Column:
        terms = F.transform(F.split(F.reverse(payload), ""), apply_luhn_weight)
        total = F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
        return F.concat(payload, F.pmod(-total, F.lit(10)).cast("string"))

    middle = F.substring(number, 2, F.length(number) - 2)
    return let(
        F.concat(F.substring(number, 1, 1), _scramble(middle, seed)), append_check_digit
    )


def _generate_iban(number: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = F.substring(number, 1, 2)

    def update_mod97(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    def build_iban(account: Column) -> Column:
        remainder = F.aggregate(
            F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
        )
        return F.concat(
            country, F.lpad((98 - remainder).cast("string"), 2, "0"), account
        )

    return let(_scramble(F.substr(number, F.lit(5)), seed), build_iban)


def _generate_secret(secret: Column, seed: Column) -> Column:
    prefix = F.regexp_extract(secret, f"^{_KEY_PREFIX}", 0)
    non_hex_surrogate = F.concat(
        prefix, _scramble(F.substr(secret, F.length(prefix) + 1), seed)
    )
    is_hexadecimal = secret.rlike(r"^\p{XDigit}+$")
    return F.when(is_hexadecimal, _scramble(secret, seed, _HEXADECIMAL)).otherwise(
        non_hex_surrogate
    )


def _stem(name: Column) -> Column:
    return F.regexp_replace(name, _GENDERED_ENDING, "")


def _generate_surname(name: Column, seed: Column) -> Column:
    return F.concat(
        _scramble(_stem(name), seed), F.regexp_extract(name, _GENDERED_ENDING, 0)
    )


def _strip_punctuation(mention: Column) -> Column:
    return F.regexp_replace(mention, "[^0-9A-Z]", "")


def _restore_punctuation(surrogate: Column, mention: Column) -> Column:
    """Copy the spaces, dashes and brackets of ``mention`` to the same positions in ``surrogate``."""
    separators = F.split(mention, "[0-9A-Z]")
    chars = F.split(surrogate, "")
    return F.array_join(
        F.zip_with(separators, chars, lambda sep, char: F.concat_ws("", sep, char)), ""
    )


def _national_number(mention: Column) -> Column:
    return _strip_punctuation(F.regexp_replace(mention, _COUNTRY_CODE, ""))


def _restore_phone_format(surrogate: Column, mention: Column) -> Column:
    national = _restore_punctuation(
        surrogate, F.regexp_replace(mention, _COUNTRY_CODE, "")
    )
    return F.concat(F.regexp_extract(mention, _COUNTRY_CODE, 0), national)


def _restore_case(surrogate: Column, mention: Column) -> Column:
    return F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(surrogate)


def _normalize_mac(mention: Column) -> Column:
    return _strip_punctuation(F.upper(mention))


def _restore_mac_format(surrogate: Column, mention: Column) -> Column:
    return _restore_case(
        F.lower(_restore_punctuation(surrogate, F.upper(mention))), mention
    )


# Order matters: a mention is classified as the first kind that matches. Check digits are not
# validated during detection, because a mistyped number leaks nearly as much as a correct one.
KINDS = (
    PiiKind(
        "email",
        rf"[{WORD_CHARACTERS}_][{WORD_CHARACTERS}._%+-]{{0,63}}+"
        rf"@{_LABEL}(?:\.{_LABEL}){{0,8}}\.[A-Za-z]{{2,24}}",
        _generate_email,
        F.lower,
        _restore_case,
    ),
    PiiKind(
        "ip_address",
        rf"(?=[0-9])(?<![0-9]\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.[0-9])",
        _generate_ip_address,
    ),
    PiiKind(
        "ipv6_address",
        r"(?:[23]\p{XDigit}{3}|(?i:f[cd]\p{XDigit}{2}|fe80))"
        rf"(?:(?::{_HEXTET}){{7}}|(?::{_HEXTET}){{0,5}}:(?::{_HEXTET}){{1,6}})",
        _generate_ipv6_address,
        F.lower,
        _restore_case,
    ),
    # Six dash-separated numbers are more likely a timestamp, so that form requires a hex letter.
    PiiKind(
        "mac_address",
        rf"{_BYTE}(?::{_BYTE}){{5}}|(?=..-)(?![0-9-]{{17}}){_BYTE}(?:-{_BYTE}){{5}}",
        _generate_mac_address,
        _normalize_mac,
        _restore_mac_format,
    ),
    PiiKind(
        "street_address",
        rf"[1-9][0-9]{{0,4}}[A-Za-z]? (?:{NAME_PATTERN} ){{1,3}}{_STREET_TYPE}",
        _generate_street_address,
    ),
    PiiKind(
        "card_number",
        "[0-9]{4}(?:[ -]?[0-9]{4}){3}|3[47][0-9]{2}[ -]?[0-9]{6}[ -]?[0-9]{5}",
        _generate_card_number,
        _strip_punctuation,
        _restore_punctuation,
    ),
    PiiKind("social_security_number", "[0-9]{3}-[0-9]{2}-[0-9]{4}", _scramble),
    PiiKind(
        "phone_number",
        r"(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}",
        _scramble,
        _national_number,
        _restore_phone_format,
    ),
    PiiKind(
        "iban",
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?",
        _generate_iban,
        _strip_punctuation,
        _restore_punctuation,
    ),
    PiiKind(
        "secret",
        rf"(?={_KEY_PREFIX}|[A-Za-z_+/-]*+[0-9])[\w+/-]{{8,}}+",
        _generate_secret,
        context=rf"""(?={_KEY_PREFIX}[\w-]{{16}})|(?<=["'])(?=\p{{XDigit}}{{32}})|{_SECRET_ASSIGNMENT}""",
    ),
)
SURNAME = PiiKind("surname", NAME_PATTERN, _generate_surname, family_of=_stem)
