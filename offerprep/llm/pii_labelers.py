"""Extract candidate PII spans from a text and define the weak labelers that vote on them.

A vote is 1 for PII, -1 for not PII, and 0 to abstain.
"""

import ipaddress
import re
import string
import zlib
from collections.abc import Iterator
from typing import NamedTuple

from offerprep.llm.gazetteers import (
    CALLING_CODES,
    CARD_PREFIXES,
    NEGATIVE_CUES,
    CUES,
    FAMILY_NAMES,
    GIVEN_NAMES,
    IBAN_COUNTRIES,
    EMAIL_TLDS,
    NAME_STOPWORDS,
    WORDS_AFTER_PERSON,
    ROLE_MAILBOXES,
    STREET_SUFFIXES,
    STREET_WORDS,
    WORDS_BEFORE_NON_PERSON,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "name", "address")
FEATURE_COUNT = 1 << 18

_CONTEXT_CHARS = 40
_CONTEXT_WORDS = 3
_MAILBOX_CHARS = string.ascii_letters + string.digits + "._%+-"
_CAPITALISED = r"[A-ZÀ-ÖØ-Þ](?<!\w.)[a-zß-öø-ÿ]++"
_DOT = r" ?[\[(]dot[\])] ?"

# The patterns never start inside a character run or backtrack, so matching is linear in the text length.
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BASE_NUMBERS = {
    "ip": re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_CARD = (
    r"[0-9]{15,16}|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
)
_OTHER_NUMBERS = {
    "card": re.compile(rf"\b(?:{_CARD})\b"),
    "phone": re.compile(
        r"(?<![\w+])(?:\([0-9]{2,5}\) ?|[0-9]{3,5}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,4}\b"
    ),
    "ip": re.compile(
        r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
    ),
    "national_id": re.compile(r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
    "iban": re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
}
_HOUSE_NUMBER = re.compile(r"[0-9](?<![\w.-].)[0-9]{0,4}+[a-z]?\b")
_PLACE_WORD = rf"{_CAPITALISED}(?:-{_CAPITALISED}){{0,2}}"
_PARTICLES = r"(?:(?:de|del|des|du|la|las|los) |[dl]'){0,2}"
_STREET_AFTER_NUMBER = re.compile(
    rf",? [^\W\d_]{{2,20}}+(?: {_PARTICLES}{_PLACE_WORD}){{1,3}}"
)
_STREET_BEFORE_NUMBER = re.compile(
    rf"(?:{_PLACE_WORD}|\b(?:avenida|calle|paseo|plaza))(?: {_PARTICLES}{_PLACE_WORD}){{0,2}}(?:(?<=tr)\.|,)? $"
)
_POSTCODE_AND_TOWN = re.compile(rf",? [0-9]{{4,5}} {_PLACE_WORD}")
_SPELLED_EMAIL = re.compile(
    rf"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:{_DOT}|\.)[\w-]++)++"
)
_FAMILY_NAME = rf"(?:(?:da|de|van|von) )?(?:O'|Ma?c(?=[A-Z]))?[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ]++(?:-{_CAPITALISED})?"
_NAME = re.compile(
    rf"{_CAPITALISED}(?:-{_CAPITALISED})?(?= ((?:[A-Z]\. )?{_FAMILY_NAME}))"
)
_CAPITALISED_BEFORE = re.compile(rf"({_CAPITALISED}) $")
_CAPITALISED_AFTER = re.compile(rf" {_CAPITALISED}")
_SENTENCE_END = re.compile(
    r"(?<!\b[DMS]r)(?<!\bMs)(?<!\bMrs)(?<!\bSra)(?<!\bProf)\.|[!?|]|(?<!,)\n"
)
_STANDARD_FORMATS = {
    "card": re.compile(_CARD),
    "phone": re.compile(
        r"\+.*|\([0-9]{3}\) ?[0-9]{3}-[0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9]{2,4}[ /].*"
    ),
    "national_id": re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)...."),
}


class Candidate(NamedTuple):
    """A candidate span with its surrounding context. ``base`` marks a strict format match, which needs no votes."""

    kind: str
    start: int
    end: int
    base: bool
    value: str
    before: str
    after: str


def find_candidates(text: str) -> Iterator[Candidate]:
    def make_candidate(
        kind: str, start: int, end: int, base: bool = False
    ) -> Candidate:
        before = text[max(0, start - _CONTEXT_CHARS) : start]
        after = text[end : end + _CONTEXT_CHARS]
        return Candidate(kind, start, end, base, text[start:end], before, after)

    yield from (
        make_candidate("email", *span, base=True) for span in _email_spans(text)
    )
    yield from (
        make_candidate("name", match.start(), match.end(1))
        for match in _NAME.finditer(text)
    )
    if "[at]" in text or "(at)" in text:
        yield from (
            make_candidate("email", *match.span())
            for match in _SPELLED_EMAIL.finditer(text)
        )
    if not _DIGIT.search(text):
        return
    for kind, pattern in _BASE_NUMBERS.items():
        for match in pattern.finditer(text):
            if kind != "card" or 13 <= len(_digits(match[0])) <= 19:
                yield make_candidate(
                    kind, *match.span(), base=_is_strict_match(kind, match[0])
                )
    for kind, pattern in _OTHER_NUMBERS.items():
        yield from (
            make_candidate(kind, *match.span()) for match in pattern.finditer(text)
        )
    yield from (make_candidate("address", *span) for span in _address_spans(text))


def vote_on_form(span: Candidate) -> int:
    """Regex labeler: vote on whether the span matches the standard format for its kind."""
    if span.kind == "name":
        # A middle initial suggests a name. An adjacent capitalised word suggests a heading, unless it is
        # a title or the first word of a sentence.
        prefix_match = _CAPITALISED_BEFORE.search(span.before)
        has_prefix = (
            prefix_match
            and prefix_match[1].lower() not in CUES["name"]
            and len(_sentence_before(span)) > 1
        )
        in_heading = has_prefix or _CAPITALISED_AFTER.match(span.after)
        return -1 if in_heading else int(". " in span.value)
    if span.kind == "address":
        return int(bool(_POSTCODE_AND_TOWN.search(span.value)))
    if span.kind == "card":
        # Nearly every candidate matches the format, so a positive vote would double-count the prefix evidence.
        return 0 if _STANDARD_FORMATS["card"].fullmatch(span.value) else -1
    if span.kind in _STANDARD_FORMATS:
        return 1 if _STANDARD_FORMATS[span.kind].fullmatch(span.value) else -1
    return int(span.kind == "email")


def vote_on_validity(span: Candidate) -> int:
    """Regex labeler: validate the span's check digits, ranges and length."""
    match span.kind:
        case "card":
            valid = _is_strict_match("card", span.value)
        case "phone":
            # Unlike a check digit, a valid length is not positive evidence.
            return -(not 9 <= len(_digits(span.value)) <= 15)
        case "ip":
            valid = span.base or _parse_ip_address(span.value) is not None
        case "iban":
            iban = span.value.replace(" ", "")
            valid = (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            )
        case _:
            return 0
    return 1 if valid else -1


def vote_on_edges(span: Candidate) -> int:
    """Regex labeler: vote against a fragment of a longer identifier, or a single repeated word or digit."""
    is_fragment = re.fullmatch(r".?\w|\w[./-]", span.before[-2:]) or re.match(
        r"\w|[./-]\w", span.after
    )
    if span.kind == "phone":
        is_fragment = (
            is_fragment
            or re.fullmatch("[0-9] ", span.before[-2:])
            or re.match(" [0-9]", span.after)
        )
    parts = span.value.split() if span.kind == "name" else re.findall(r"\w", span.value)
    return -1 if is_fragment or len(set(parts)) == 1 else 0


def vote_on_start(span: Candidate) -> int:
    """Gazetteer labeler: check the start of the span against known prefixes for its kind."""
    value = span.value.lower()
    match span.kind:
        case "email":
            return -(re.split(r"[@ \[(]", value, maxsplit=1)[0] in ROLE_MAILBOXES)
        case "ip":
            address = _parse_ip_address(value)
            return 0 if address is None else 1 if address.is_global else -1
        case "card":
            return 1 if value.startswith(CARD_PREFIXES) else -1
        case "phone":
            return int(value.startswith(CALLING_CODES))
        case "iban":
            return 1 if value[:2] in IBAN_COUNTRIES else -1
        case "name":
            return (value.split()[0] in GIVEN_NAMES) - (
                value.split()[0] in NAME_STOPWORDS
            )
    return 0


def vote_on_end(span: Candidate) -> int:
    """Gazetteer labeler: check the span for a known ending, such as a TLD, family name or street suffix."""
    last_word = "".join(_words(span.value)[-1:])
    match span.kind:
        case "email":
            return int(last_word in EMAIL_TLDS)
        case "name":
            return (last_word in FAMILY_NAMES) - (last_word in NAME_STOPWORDS)
        case "address":
            return (
                1
                if any(
                    word in STREET_WORDS or word.endswith(STREET_SUFFIXES)
                    for word in _words(span.value)
                )
                else -1
            )
    return 0


def vote_on_cues(span: Candidate) -> int:
    """Context labeler: vote for spans preceded by a cue word, and names followed by a word implying a person."""
    if span.kind == "name":
        next_words = _sentence_after(span)[:2]
        return int(
            not (
                CUES["name"].isdisjoint(_sentence_before(span)[-2:])
                and WORDS_AFTER_PERSON.isdisjoint(next_words)
            )
        )
    return int(not CUES[span.kind].isdisjoint(_words(span.before)[-_CONTEXT_WORDS:]))


def vote_on_counter_cues(span: Candidate) -> int:
    """Context labeler: vote against spans preceded by a negative cue word."""
    if span.kind == "name" and not WORDS_BEFORE_NON_PERSON.isdisjoint(
        _sentence_before(span)[-1:]
    ):
        return -1
    return -(not NEGATIVE_CUES.isdisjoint(_words(span.before)[-2:]))


# Maps each labeler to its prior accuracy.
LABELERS = {
    vote_on_form: 0.8,
    vote_on_validity: 0.99,
    vote_on_edges: 0.95,
    vote_on_start: 0.85,
    vote_on_end: 0.9,
    vote_on_cues: 0.9,
    vote_on_counter_cues: 0.9,
}


def features(span: Candidate, votes: list[int]) -> list[int]:
    """Return hashed classifier features for the votes, the span's shape and words, and its context words."""
    shape = re.sub("[0-9]", "9", _WORD.sub("a", span.value))
    feature_names = [
        "bias",
        f"shape {shape}",
        *[f"word {word}" for word in set(_words(span.value))],
        *[f"before {word}" for word in set(_words(span.before)[-_CONTEXT_WORDS:])],
        *[f"after {word}" for word in _words(span.after)[:1]],
    ]
    vote_features = [
        vote_feature(span.kind, labeler_index, vote)
        for labeler_index, vote in enumerate(votes)
        if vote
    ]
    return sorted(
        vote_features + [_hash_feature(span.kind, name) for name in feature_names]
    )


def vote_feature(kind: str, labeler_index: int, vote: int) -> int:
    return _hash_feature(kind, f"vote {labeler_index} {vote}")


def name_words(span: Candidate) -> list[str | None]:
    """Return a name's first and last word and the two words on each side in its sentence, or nulls for other kinds."""
    if span.kind != "name":
        return [None] * 4
    contexts = [
        " ".join(words) or None
        for words in (_sentence_before(span)[-2:], _sentence_after(span)[:2])
    ]
    return [span.value.partition(" ")[0], span.value.rpartition(" ")[2], *contexts]


def _hash_feature(kind: str, name: str) -> int:
    return zlib.crc32(f"{kind} {name}".encode()) % FEATURE_COUNT


def _email_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of each email address. Searching from the ``@`` avoids rescanning long runs of letters."""
    scan_start = 0
    for domain in _DOMAIN.finditer(text):
        start = scan_start + len(
            text[scan_start : domain.start()].rstrip(_MAILBOX_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        scan_start = domain.end() if start < domain.start() else domain.start() + 1


def _address_spans(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of each house number and adjacent street, including the postcode and town if they follow."""
    for number in _HOUSE_NUMBER.finditer(text):
        street_after = _STREET_AFTER_NUMBER.match(text, number.end())
        street_before = _STREET_BEFORE_NUMBER.search(
            text, max(0, number.start() - _CONTEXT_CHARS), number.start()
        )
        for street in filter(None, (street_after, street_before)):
            start = min(street.start(), number.start())
            end = max(street.end(), number.end())
            town = _POSTCODE_AND_TOWN.match(text, end)
            yield start, town.end() if town else end


def _is_strict_match(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    digits = _digits(value)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _parse_ip_address(
    value: str,
) -> ipaddress.IPv4Address | ipaddress.IPv6Address | None:
    try:
        return ipaddress.ip_address(value)
    except ValueError:
        return None


def _digits(text: str) -> list[str]:
    return _DIGIT.findall(text)


def _sentence_before(span: Candidate) -> list[str]:
    return _words(_SENTENCE_END.split(span.before)[-1])


def _sentence_after(span: Candidate) -> list[str]:
    return _words(_SENTENCE_END.split(span.after)[0])


def _words(text: str) -> list[str]:
    return _WORD.findall(text.lower())
