"""Candidate span extraction and weak labeling functions for personal data (PII).

Patterns find candidates with high recall in linear time. Each labeler then checks one aspect of a
candidate and votes `YES`, `NO` or `ABSTAIN`. No single labeler is treated as reliable.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

YES, ABSTAIN, NO = 1, 0, -1
CONTEXT_CHARS = 32

# Gazetteers: common given names, email providers and top-level domains, street types, card issuer
# and access key prefixes, calling codes, and countries that issue IBANs.
GIVEN_NAMES = frozenset(
    """ahmed alice ana andré andrew anna antonio barbara carlos carmen charles daniel david elena
    elizabeth emily emma fatima françois françoise günter hans hélène james jane jean jennifer
    jessica jesús john jose josé joseph juan julia jürgen karen laura linda lucía luis maria maría
    marie mary matthew michael mohammed olivia patricia paul peter pierre richard robert sarah
    sophie stefan susan thomas william""".split()
)
MAIL_DOMAIN = (
    r".*\b(?:gmail|hotmail|outlook|yahoo|com|org|net|edu|gov|io|de|es|fr|uk)\b"
)
STREET_KIND = (
    r".* (?:Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Road|Rd|Square|Street|St|Way)$"
)
FRENCH_STREET = r"allée|avenue|boulevard|chemin|impasse|quai|rue"
GERMAN_STREET = r"allee|gasse|platz|straße|strasse|str\.|weg"
SPANISH_STREET = r"Avenida|Calle|Paseo|Plaza"
CARD_ISSUER = r"4|5[1-5]|2[2-7]|3[04-8]|6[0245]"
KEY_PREFIX = r"AKIA|ASIA|AIza|gh[opsu]_|glpat-|[rs]k[-_]|xox[abp]-"
CALLING_CODE = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
IBAN_COUNTRY = r"AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|NL|NO|PL|PT|SE"
# Addresses that do not identify a person's device: localhost, private networks and netmasks.
RESERVED_IP = r"(?:0|10|127|169\.254|192\.168|255)\."
RESERVED_IPV6 = r"(?i)::|f[c-f][0-9a-f]{2}:"
# Context keywords indicating that the following number or name is not PII.
IMPERSONAL_CUES = frozenset(
    "build checksum commit digest doi example hash invoice isbn md5 order sha sha1 sha256 sku "
    "release section version".split()
)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NON_DIGITS = re.compile(r"[^0-9]+")
_DIGIT = re.compile(r"[0-9]")
_CONTEXT_WORD = re.compile(r"[^\W_]+")
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]+"
_CAPITALISED_PAIR = re.compile(
    rf"{_CAPITALISED}(?=( {_CAPITALISED}(?:-{_CAPITALISED})?))"
)
_PLACE_NAME = rf"(?: (?:de|del|des|du|la|las|los)){{0,2}}(?: {_CAPITALISED}){{1,3}}"

Finder = Callable[[str], Iterator[tuple[int, int]]]
Labeler = Callable[[str], int]


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield leftmost non-overlapping email spans, anchoring on `@` to avoid backtracking."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(text[min_start : domain.start()].rstrip(_LOCAL_PART))
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else domain.start()


def _make_regex_finder(pattern: str, containing: str = "") -> Finder:
    """Build a span finder for `pattern`, using the cheaper `containing` regex as a prefilter."""
    find_matches = re.compile(pattern).finditer
    prefilter = re.compile(containing).search
    return lambda text: (
        match.span() for match in (find_matches(text) if prefilter(text) else ())
    )


def _make_regex_labeler(
    pattern: str, if_found: int = YES, otherwise: int = ABSTAIN
) -> Labeler:
    """Build a labeler that checks whether a candidate starts with `pattern`."""
    match_prefix = re.compile(pattern).match
    return lambda value: if_found if match_prefix(value) else otherwise


def _abstain(_: str) -> int:
    return ABSTAIN


def _to_vote(passed: bool) -> int:
    return YES if passed else NO


def _octets_in_range(value: str) -> int:
    octets = [octet.lstrip("0") for octet in value.split(".")]
    return _to_vote(all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets))


def _parses_as_ipv6(value: str) -> int:
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return NO
    return YES


def _make_digit_count_labeler(min_digits: int, max_digits: int) -> Labeler:
    return lambda value: _to_vote(
        min_digits <= len(_NON_DIGITS.sub("", value)) <= max_digits
    )


def _make_luhn_labeler(min_digits: int, max_digits: int) -> Labeler:
    def check_luhn(value: str) -> int:
        digits = _NON_DIGITS.sub("", value)
        if not min_digits <= len(digits) <= max_digits:
            return NO
        doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
        return _to_vote((sum(map(int, digits[::-2])) + doubled_sum) % 10 == 0)

    return check_luhn


def _check_iban_checksum(value: str) -> int:
    compact = value.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return _to_vote(int(number) % 97 == 1)


def _looks_random(value: str) -> int:
    return _to_vote(len(set(value)) >= 10 and len(_NON_DIGITS.findall(value)) >= 2)


def _check_given_name(value: str) -> int:
    return YES if value.partition(" ")[0].lower() in GIVEN_NAMES else ABSTAIN


def _find_capitalised_pairs(text: str) -> Iterator[tuple[int, int]]:
    """Yield the span of each pair of consecutive capitalised words, including overlapping pairs."""
    for match in _CAPITALISED_PAIR.finditer(text):
        yield match.start(), match.end(1)


@dataclass(frozen=True)
class PersonalDataKind:
    """A PII entity type with its candidate finder, context keywords and labelers.

    Candidates of a `base` type are reported if and only if they pass `checksum`. Candidates of an
    `ambiguous` type often resemble ordinary text, so the absence of cues is negative evidence.
    """

    name: str
    find: Finder
    cues: str
    layout: Labeler = _abstain
    checksum: Labeler = _abstain
    gazetteer: Labeler = _abstain
    has_digits: bool = True
    base: bool = False
    ambiguous: bool = False


_MAIL_CUES = "contact correo courriel email mail mailto reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"
_HOST_CUES = "address client host ip ipv6 login server"
_STREET_CUES = (
    "address adresse anschrift deliver dirección habite lives resides ship vive wohnt"
)
_CARD_CUES = "amex card carte credit debit karte mastercard tarjeta visa"

KINDS = (
    PersonalDataKind(
        "email",
        _find_emails,
        _MAIL_CUES,
        layout=_make_regex_labeler(r"[A-Za-z0-9].*\.[A-Za-z]{2,}$", otherwise=NO),
        checksum=_make_regex_labeler(r"[^@]+@"),
        gazetteer=_make_regex_labeler(MAIL_DOMAIN),
        has_digits=False,
        base=True,
    ),
    PersonalDataKind(
        "ip",
        _make_regex_finder(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}"),
        _HOST_CUES,
        layout=_make_regex_labeler(r"[1-9][0-9]{1,2}(?:\.(?:0|[1-9][0-9]{0,2})){3}$"),
        checksum=_octets_in_range,
        gazetteer=_make_regex_labeler(RESERVED_IP, if_found=NO),
        base=True,
    ),
    PersonalDataKind(
        "card",
        _make_regex_finder(r"[0-9](?:[ -]?[0-9]){15,}"),
        _CARD_CUES,
        layout=_make_regex_labeler(r"[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}$"),
        checksum=_make_luhn_labeler(16, 19),
        gazetteer=_make_regex_labeler(CARD_ISSUER, otherwise=NO),
        base=True,
    ),
    PersonalDataKind(
        "phone",
        _make_regex_finder(r"\+[0-9][ ().0-9-]+[0-9]"),
        _PHONE_CUES,
        layout=_make_regex_labeler(
            r"\+[1-9][0-9]{0,2}[ .-]\(?[0-9]{1,4}\)?(?:[ .-][0-9]{2,8}){1,4}$"
        ),
        checksum=_make_digit_count_labeler(8, 15),
        gazetteer=_make_regex_labeler(CALLING_CODE),
        base=True,
    ),
    PersonalDataKind(
        "short_card",
        _make_regex_finder(
            r"[0-9](?<![0-9]{2})(?<![0-9][ -][0-9])(?:[ -]?[0-9]){12,14}(?![ -]?[0-9])"
        ),
        _CARD_CUES,
        layout=_make_regex_labeler(r"[0-9]{4}([ -])[0-9]{6}\1[0-9]{4,5}$"),
        checksum=_make_luhn_labeler(13, 15),
        gazetteer=_make_regex_labeler(CARD_ISSUER, otherwise=NO),
        ambiguous=True,
    ),
    PersonalDataKind(
        "local_phone",
        _make_regex_finder(r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"),
        _PHONE_CUES,
        layout=_make_regex_labeler(r"\(|[0-9]{3}([.-])[0-9]{3}\1", otherwise=NO),
        checksum=_make_regex_labeler(r"\(?[2-9][0-9]{2}[^0-9]+[2-9]", otherwise=NO),
    ),
    PersonalDataKind(
        "ipv6",
        _make_regex_finder(
            r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}",
            containing=r":\w{0,4}:",
        ),
        _HOST_CUES,
        layout=_make_regex_labeler(r"[23][0-9A-Fa-f]{3}:", otherwise=NO),
        checksum=_parses_as_ipv6,
        gazetteer=_make_regex_labeler(RESERVED_IPV6, if_found=NO),
    ),
    PersonalDataKind(
        "social_security",
        _make_regex_finder(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        "security social ssn",
        checksum=_make_regex_labeler(
            r"000|666|9|...-00|.*-0000", if_found=NO, otherwise=YES
        ),
    ),
    PersonalDataKind(
        "iban",
        _make_regex_finder(
            r"[A-Z][A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?"
        ),
        "account bank compte cuenta iban konto transfer",
        checksum=_check_iban_checksum,
        gazetteer=_make_regex_labeler(IBAN_COUNTRY),
    ),
    PersonalDataKind(
        "secret",
        _make_regex_finder(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{20,}"),
        "apikey bearer credential key passwd password secret token",
        checksum=_looks_random,
        gazetteer=_make_regex_labeler(KEY_PREFIX),
        ambiguous=True,
    ),
    PersonalDataKind(
        "street_address",
        _make_regex_finder(
            rf"[0-9][0-9]{{0,4}}(?:(?: {_CAPITALISED}){{2,4}}|,? (?:{FRENCH_STREET}){_PLACE_NAME})"
            rf"|(?:{_CAPITALISED}(?:{GERMAN_STREET})|(?:{SPANISH_STREET}){_PLACE_NAME},?) [0-9]+"
        ),
        _STREET_CUES,
        gazetteer=_make_regex_labeler(
            rf"{STREET_KIND}|.*(?: (?:{FRENCH_STREET})|{GERMAN_STREET}|{SPANISH_STREET}) ",
            otherwise=NO,
        ),
    ),
    PersonalDataKind(
        "spelled_email",
        _make_regex_finder(
            r"(?<![\w.+-])[\w.+-]+ ?[(\[]at[)\]] ?[\w-]+(?:(?: ?[(\[]dot[)\]] ?|\.)[\w-]+)+",
            containing=r"at[)\]]",
        ),
        _MAIL_CUES,
        layout=_make_regex_labeler(
            r"[A-Za-z0-9].*[^A-Za-z][A-Za-z]{2,}$", otherwise=NO
        ),
        gazetteer=_make_regex_labeler(MAIL_DOMAIN),
        has_digits=False,
    ),
    PersonalDataKind(
        "person",
        _find_capitalised_pairs,
        "dear dr frau herr madame monsieur mr mrs ms name prof signed señor señora",
        layout=_make_regex_labeler(r"(\w+) \1$", if_found=NO),
        gazetteer=_check_given_name,
        has_digits=False,
        ambiguous=True,
    ),
)
BASE_KINDS = tuple(kind.name for kind in KINDS if kind.base)


class Votes(NamedTuple):
    """The votes of two regex labelers, the gazetteer and two context labelers."""

    layout: int
    checksum: int
    gazetteer: int
    cue: int
    boundary: int


class Traits(NamedTuple):
    """The classifier's input features for a candidate span. Each feature has low cardinality."""

    kind: int
    votes: Votes
    size_class: int
    is_assigned: bool


SIZE_CLASSES = 8


def _extract_traits(kind_index: int, text: str, start: int, end: int) -> Traits:
    kind, value = KINDS[kind_index], text[start:end]
    left_context = text[max(0, start - CONTEXT_CHARS) : start]
    context_words = set(_CONTEXT_WORD.findall(left_context.lower()))
    gazetteer_vote = kind.gazetteer(value)
    if not context_words.isdisjoint(kind.cues.split()):
        cue_vote = YES
    elif not context_words.isdisjoint(IMPERSONAL_CUES) or (
        kind.ambiguous and gazetteer_vote != YES
    ):
        cue_vote = NO
    else:
        cue_vote = ABSTAIN
    boundary_vote = (
        NO if left_context[-1:].isalnum() or text[end : end + 1].isalnum() else ABSTAIN
    )
    return Traits(
        kind_index,
        Votes(
            kind.layout(value),
            kind.checksum(value),
            gazetteer_vote,
            cue_vote,
            boundary_vote,
        ),
        min(len(value).bit_length(), SIZE_CLASSES - 1),
        left_context.rstrip(" \"'").endswith((":", "=")),
    )


def find_candidates(text: str) -> Iterator[tuple[int, int, Traits]]:
    """Yield `(start, end, traits)` for each candidate span, ordered by kind and start offset."""
    has_digits = _DIGIT.search(text) is not None
    for kind_index, kind in enumerate(KINDS):
        if has_digits or not kind.has_digits:
            for start, end in kind.find(text):
                yield start, end, _extract_traits(kind_index, text, start, end)
