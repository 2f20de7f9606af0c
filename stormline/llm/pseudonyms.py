"""Personal values replaced by pseudonyms of the same format.

Card, account, phone and social security numbers, IP addresses, dates, mail addresses and
access keys are found by pattern and validated (check digit, real calendar day, octets).
Each is numbered within its format and moved by a keyed permutation of that
format, a Feistel network: a card becomes another valid card, a date another
date. Under one key equal values get equal pseudonyms in every document, so
records stay linked, and different values stay different.
"""

from __future__ import annotations

import datetime
import hashlib
import ipaddress
import math
import re
import secrets
import string
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stormline.llm.frames import corpus_table, id_and_text, slices

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0 .. size - 1: Feistel rounds over two halves, repeated until the result is in range."""
    half = max(1, math.ceil((size - 1).bit_length() / 2))
    mask = (1 << half) - 1
    n_bytes = half // 8 + 1
    while True:
        left, right = value >> half, value & mask
        for step in range(ROUNDS):
            mixed = hashlib.blake2b(f"{tweak}:{size}:{step}:{right}".encode(), key=key, digest_size=min(64, n_bytes)).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def permute_text(text: str, key: bytes, tweak: str) -> str:
    """Move a text within its format: digits, lower-case and upper-case letters keep their kind, other signs stay."""
    kinds = [next((k for k in (string.digits, string.ascii_lowercase, string.ascii_uppercase) if c in k), c) for c in text]
    value, size = 0, 1
    for char, kind in zip(text, kinds):
        value, size = value * len(kind) + kind.index(char), size * len(kind)
    value, signs = permute(value, size, key, tweak), []
    for kind in reversed(kinds):
        value, at = divmod(value, len(kind))
        signs.append(kind[at])
    return "".join(reversed(signs))


def luhn_digit(digits: str) -> str:
    """Check digit that belongs behind ``digits``."""
    total = sum(sum(divmod(int(d) * (2 - k % 2), 10)) for k, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _refill(shape: str, digits: str) -> str:
    """``digits`` in the places of the digits of ``shape``."""
    fresh = iter(digits)
    return "".join(next(fresh) if c.isdigit() else c for c in shape)


def card(found: re.Match[str], key: bytes) -> str:
    moved = permute_text(re.sub(r"\D", "", found[0])[:-1], key, "card")
    return _refill(found[0], moved + luhn_digit(moved))


def cards(pattern: re.Pattern[str], text: str, taken: list[tuple[int, int]]) -> Iterator[re.Match[str]]:
    """Valid cards among the digit groups of each run, which may hold other numbers next to them.

    Of parts that overlap, one with an issuer's number and length goes first, then the longest.
    """
    for run in pattern.finditer(text):
        groups = [g.span() for g in _GROUP.finditer(text, *run.span())]
        valid = []
        for k, (first, _) in enumerate(groups):
            digits = ""
            for start, until in groups[k : k + 19]:
                digits += text[start:until]
                if len(digits) > 19:
                    break
                if len(digits) >= 13 and luhn_digit(digits[:-1]) == digits[-1] and not _meets(taken, first, until):
                    valid.append((not _ISSUED.fullmatch(digits), -len(digits), first, until))
        chosen: list[tuple[int, int]] = []
        for _, _, first, until in sorted(valid):
            if all(until <= a or b <= first for a, b in chosen):
                chosen.append((first, until))
                yield pattern.fullmatch(text, first, until)


def social_security(found: re.Match[str], key: bytes) -> str | None:
    """Numbers that can be issued: no part is all zeros, and none begins with 666."""
    area, group, serial = map(int, found[0].split("-"))
    if not (area and group and serial) or area == 666:
        return None
    place = ((area - 1 - (area > 666)) * 99 + group - 1) * 9999 + serial - 1
    place, serial = divmod(permute(place, 998 * 99 * 9999, key, "social security"), 9999)
    area, group = divmod(place, 99)
    return f"{area + 1 + (area >= 665):03d}-{group + 1:02d}-{serial + 1:04d}"


def number(found: re.Match[str], key: bytes) -> str:
    """Long digit runs that are no valid card, such as account numbers."""
    return permute_text(found[0], key, "number")


def phone(found: re.Match[str], key: bytes) -> str:
    """All digits but the country code move."""
    return found["country"] + permute_text(found["local"], key, "phone")


def address(found: re.Match[str], key: bytes) -> str | None:
    octets = [int(o) for o in found[0].split(".")]
    if max(octets) > 255:
        return None
    moved = permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, "address")
    return ".".join(map(str, moved.to_bytes(4, "big")))


@lru_cache(maxsize=1)
def days_by_width() -> dict[tuple[int, int], list[int]]:
    """All days from 1900 to 2099, grouped so that those of a group are written alike in every notation.

    Months and days keep their number of digits, and days beyond 12 stay there, since they tell day and month apart.
    """
    groups: dict[tuple[int, int], list[int]] = defaultdict(list)
    for number in range(FIRST_DAY, LAST_DAY + 1):
        day = datetime.date.fromordinal(number)
        groups[_width(day)].append(number)
    return groups


def _width(day: datetime.date) -> tuple[int, int]:
    return day.month >= 10, (day.day >= 10) + (day.day > 12)


def date(found: re.Match[str], key: bytes) -> str | None:
    """Days from 1900 to 2099, in the order and with the signs in which they were written.

    With slashes the month comes first, unless only the other order gives a day. The
    same day gets the same pseudonym in every notation.
    """
    parts = re.split(r"([-./])", found[0])
    orders = [(0, 2, 4)] if len(parts[0]) == 4 else [(4, 0, 2), (4, 2, 0)] if parts[1] == "/" else [(4, 2, 0)]
    for order in orders:
        try:
            day = datetime.date(*(int(parts[k]) for k in order))
        except ValueError:
            continue
        if not FIRST_DAY <= day.toordinal() <= LAST_DAY:
            return None
        alike = days_by_width()[_width(day)]
        moved = datetime.date.fromordinal(alike[permute(bisect_left(alike, day.toordinal()), len(alike), key, f"date {_width(day)}")])
        for k, value in zip(order, (moved.year, moved.month, moved.day)):
            parts[k] = str(value).zfill(len(parts[k]))
        return "".join(parts)
    return None


def account(found: re.Match[str], key: bytes) -> str | None:
    """International bank account numbers with valid check digits; the country stays."""
    plain = found[0].replace(" ", "")

    def remainder(checked: str) -> int:
        return int("".join(str(int(c, 36)) for c in checked[4:] + checked[:4])) % 97

    if remainder(plain) != 1:
        return None
    moved = permute_text(plain[4:], key, "account " + plain[:2])
    fresh = iter(f"{plain[:2]}{98 - remainder(plain[:2] + '00' + moved):02d}{moved}")
    return "".join(c if c == " " else next(fresh) for c in found[0])


def long_address(found: re.Match[str], key: bytes) -> str | None:
    """Version 6 addresses, written in their short form, so that all notations of one stay linked."""
    try:
        value = ipaddress.IPv6Address(found[0])
    except ValueError:
        return None
    if value.is_loopback or value.is_unspecified:
        return None
    return str(ipaddress.IPv6Address(permute(int(value), 1 << 128, key, "address")))


def mail(found: re.Match[str], key: bytes) -> str:
    """The part before the @ moves; the domain stays, as it names a provider."""
    name, domain = found[0].rsplit("@", 1)
    return f"{permute_text(name, key, 'mail:' + domain.lower())}@{domain}"


def access_key(found: re.Match[str], key: bytes) -> str:
    return found["name"] + permute_text(found["secret"], key, "key")


#: Country codes of one and two digits; all others have three.
_COUNTRY = r"(?:7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"
_GROUP = re.compile(r"\d+")
#: First digits and lengths of the large card issuers.
_ISSUED = re.compile(r"4\d{15}|5[1-5]\d{14}|2[2-7]\d{14}|3[47]\d{13}|3[068]\d{12}|35\d{14}|6\d{15}")

#: Kind, pattern and replacement; of patterns that match at one place, the first decides.
KINDS: list[tuple[str, str, Callable[[re.Match[str], bytes], str | None]]] = [
    ("mail", r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}", mail),
    ("key", r"(?P<name>AKIA)(?P<secret>[0-9A-Z]{16})\b", access_key),
    ("secret", r"(?P<name>(?:password|passwd|token|secret|api_key)\s{0,3}[=:]\s{0,3}[\"']?)(?P<secret>[^\s\"']{4,128})", access_key),
    ("secret", r"(?<![0-9A-Za-z])(?P<name>)(?P<secret>(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{32,64})(?![0-9A-Za-z])", access_key),
    ("date", r"(?<![\d.])(?:\d{4}-\d{1,2}-\d{1,2}|\d{1,2}/\d{1,2}/\d{4}|\d{1,2}\.\d{1,2}\.\d{4})(?![\d])", date),
    ("account", r"(?<![0-9A-Za-z])[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])", account),
    ("address", r"(?<![\w:.])(?=[0-9A-Fa-f:]*\d)(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])", long_address),
    ("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", address),
    ("social security", r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", social_security),
    ("phone", r"(?<![\w+])(?P<country>\+1)(?P<local>(?:[ .()-]{0,2}\d){10})(?!\d)", phone),
    ("phone", rf"(?<![\w+])(?P<country>\+{_COUNTRY})(?P<local>(?:[ .()/-]{{0,2}}\d){{6,12}})(?!\d)", phone),
    ("phone", r"(?P<country>(?:\+?1[ .-]?)?)(?<!\d)(?P<local>\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4})(?!\d)", phone),
    ("card", r"(?<!\d)\d(?:[ -]?\d){12,}(?!\d)", card),
    ("number", r"(?<![\w.])\d{9,24}(?![\w])", number),
]
_PATTERNS = [(kind, re.compile(pattern), replace) for kind, pattern, replace in KINDS]
#: A text without any of these signs holds no value of any kind.
_HINT = re.compile(r"\d|@|[=:]")


def pseudonymise(text: str, key: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The text with its personal values replaced, and (kind, pseudonym) of each."""
    if not _HINT.search(text):
        return text, []
    found: list[tuple[int, int, str, str]] = []
    taken: list[tuple[int, int]] = []
    for kind, pattern, replace in _PATTERNS:
        if kind == "mail" and "@" not in text:
            continue
        for match in cards(pattern, text, taken) if kind == "card" else pattern.finditer(text):
            first, until = match.span()
            if met := _meets(taken, first, until):
                # a value behind this one may have been taken for its end
                match = pattern.match(text, first, met[0][0]) if first < met[0][0] else None
                if not match:
                    continue
                until = match.end()
            fresh = replace(match, key)
            if fresh is not None:
                found.append((first, until, kind, fresh))
        taken = sorted((a, b) for a, b, _, _ in found)
    pieces, at = [], 0
    for first, until, _, fresh in sorted(found):
        pieces += [text[at:first], fresh]
        at = until
    return "".join(pieces) + text[at:], [(kind, fresh) for _, _, kind, fresh in sorted(found)]


def _meets(taken: list[tuple[int, int]], first: int, until: int) -> list[tuple[int, int]]:
    """The spans of a sorted list without overlaps that share a place with first .. until."""
    start = max(0, bisect_left(taken, (first, first)) - 1)
    return [(a, b) for a, b in taken[start : bisect_left(taken, (until, until))] if first < b and a < until]


def pseudonymise_documents(docs: DataFrame, key: bytes | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: doc_id, n_values, values (kind and pseudonym of each) and text with pseudonyms.

    Without ``key`` a random one is drawn and forgotten, so that the values of
    this run stay linked and nobody can reverse them. NULL and empty texts hold no values.
    """
    plain = id_and_text(docs, id_col, text_col)
    key = key or secrets.token_bytes(32)
    id_type = plain.schema["doc_id"].dataType.simpleString()
    value = pa.struct([("kind", pa.string()), ("pseudonym", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            done = [pseudonymise(t, key) for t in part.column("text").to_pylist()]
            values = pa.array([[{"kind": k, "pseudonym": p} for k, p in v] for _, v in done], pa.list_(value))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), values, pa.array([t for t, _ in done], pa.string())], ["doc_id", "values", "text"])

    found = plain.mapInArrow(run, f"doc_id {id_type}, values array<struct<kind:string,pseudonym:string>>, text string")
    return found.select("doc_id", F.size("values").alias("n_values"), "values", "text")


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal values replaced."""
    return pseudonymise_documents(corpus_table(spark, tables_dir))
