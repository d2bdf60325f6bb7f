"""Detect rule-based identifiers in a text, plus candidates that must be classified from their context."""

import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from string import ascii_letters, digits
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"

SeedIndex = dict[str, dict[int, set[str]]]

_EMAIL_LOCAL_CHARS = ascii_letters + digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
# The lookbehind stops a match from starting inside a run of digits, which avoids quadratic time on long runs.
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")

# Matches formatted digit groups, or alphanumeric tokens joined by single separators.
_CANDIDATE = re.compile(
    r"[+(]{0,2}\d++(?:(?:\)?[ .-]\(?|\))\d++(?![\w@]))++|\w++(?:[-.@/+]\w++)*+"
)
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]+")
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}")
_SEED_START = re.compile(r"\w+|\W")
_INSIDE_WORD = re.compile(r"(?<=\w)\w")
_CONTEXT_LENGTH = 48
_MIN_SECRET_LENGTH, _MIN_SECRET_SWITCHES = 16, 7


class Mention(NamedTuple):
    """A text span in code point offsets, with its rule-based kind (if any) and context patterns."""

    start: int
    end: int
    kind: str | None
    value: str
    patterns: list[str]


def find_base_spans(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the leftmost non-overlapping matches of each base kind, dropping those that fail validation."""
    cursor = 0
    for match in _EMAIL_DOMAIN.finditer(text):
        start = cursor + len(text[cursor : match.start()].rstrip(_EMAIL_LOCAL_CHARS))
        cursor = match.end() if start < match.start() else match.start()
        if start < match.start():
            yield start, match.end(), "email"
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        yield from (
            (*match.span(), kind)
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def index_seeds(values: Iterable[str | None]) -> SeedIndex:
    """Index known values by first token and length, so that a search doesn't scan all of them."""
    index = {}
    for value in filter(None, values):
        index.setdefault(_SEED_START.match(value)[0], {}).setdefault(
            len(value), set()
        ).add(value)
    return index


def mentions(text: str, seeds: SeedIndex | None = None) -> list[Mention]:
    """Return the base spans, plus any remaining secrets, seeds, and tokens containing a digit or an ``@``."""
    if not seeds and not any(marker in text for marker in (*digits, "@", "AKIA")):
        return []
    spans = list(find_base_spans(text))
    base_mask = _build_coverage_mask(text, spans)
    extra_spans = (
        {
            span: None
            for span in _find_seed_spans(text, seeds)
            if base_mask.find(0, *span) >= 0
        }
        if seeds
        else {}
    )
    seed_mask = _build_coverage_mask(text, extra_spans)
    for match in _CANDIDATE.finditer(text):
        value = match[0]
        if (
            not (value.isalpha() and not value.isupper())
            and base_mask.find(1, *match.span()) < 0
        ):
            if _is_secret(value):
                extra_spans[match.span()] = SECRET
            elif ("@" in value or _DIGIT.search(value)) and seed_mask.find(
                0, *match.span()
            ) >= 0:
                extra_spans[match.span()] = None
    spans += [(*span, kind) for span, kind in extra_spans.items()]
    return [
        Mention(
            start,
            end,
            kind,
            text[start:end],
            _extract_context_patterns(text, start, end),
        )
        for start, end, kind in spans
    ]


def _find_seed_spans(text: str, seeds: SeedIndex) -> Iterator[tuple[int, int]]:
    """Yield the span of every seed occurrence that neither starts nor ends inside a word."""
    for token in _SEED_START.finditer(text):
        for length, values in seeds.get(token[0], {}).items():
            start, end = token.start(), token.start() + length
            if text[start:end] in values and not _INSIDE_WORD.match(text, end):
                yield start, end


def _build_coverage_mask(text: str, spans: Iterable[tuple]) -> bytearray:
    mask = bytearray(len(text))
    for start, end, *_ in spans:
        mask[start:end] = b"\1" * (end - start)
    return mask


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Build patterns from the one or two words before a span, the word after it, and both sides, keeping punctuation."""
    left_tokens = _CONTEXT_TOKEN.findall(
        text[max(start - _CONTEXT_LENGTH, 0) : start].rpartition("\n")[2].lower()
    )
    right_tokens = _CONTEXT_TOKEN.findall(
        text[end : end + _CONTEXT_LENGTH].partition("\n")[0].lower()
    )
    left_contexts = [
        " ".join(left_tokens[-n:]) for n in _count_context_tokens(left_tokens[::-1], 2)
    ]
    right_contexts = [
        " ".join(right_tokens[:n]) for n in _count_context_tokens(right_tokens, 1)
    ]
    two_sided = [
        f"{left} _ {right}" for left, right in zip(left_contexts, right_contexts)
    ]
    return [
        *(f"{left} _" for left in left_contexts),
        *(f"_ {right}" for right in right_contexts),
        *two_sided,
    ]


def _count_context_tokens(tokens: list[str], n_words: int) -> list[int]:
    """Return the token count through each of the first ``n_words`` words, stopping at another identifier."""
    token_counts = []
    for n, token in enumerate(tokens, 1):
        if token.isalpha():
            token_counts.append(n)
        elif token[0].isalnum():
            break
    return token_counts[:n_words]


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    reversed_digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        2 * digit - 9 * (digit > 4) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(match: str) -> bool:
    return 9 <= len(_DIGIT.findall(match)) <= 15


def _is_secret(value: str) -> bool:
    """Check for an AWS access key, or a long token with enough letter/digit transitions to look random."""
    if len(value) < _MIN_SECRET_LENGTH or not (value.isascii() and value.isalnum()):
        return False
    n_switches = sum(prev != curr for prev, curr in pairwise(map(str.isdigit, value)))
    return (
        n_switches >= _MIN_SECRET_SWITCHES or _ACCESS_KEY.fullmatch(value) is not None
    )
