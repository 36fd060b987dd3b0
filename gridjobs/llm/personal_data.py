"""Finds personal data by expanding anchors.

An Aho-Corasick automaton reports every at-sign, plus sign before a digit, digit
next to a digit or dot, url scheme and identifier cue of a text in one pass. Local
parsers then expand each anchor to the span it belongs to and verify it. Texts
without anchors cost no more than that pass.

Emails, IP addresses, card numbers and phone numbers are the leftmost,
non-overlapping matches of their patterns that pass a check; a match that fails it is dropped without another try inside it. `login` (user and password
in a url) and `account` (an IBAN, or a value that a cue such as "token =" announces)
are found besides.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
SECRET = re.compile(r"[\"']?\s*[:=]\s*[\"']?([A-Za-z0-9_\-]{16,})")
IBAN = re.compile(r"[\s:=]*([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b")

KINDS = ("email", "ip", "card", "phone", "account", "login")
SCHEMES = ("http://", "https://", "ftp://", "ssh://")
CUES = ("token", "secret", "password", "api_key", "apikey", "account")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = "0123456789"


@cache
def anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    automaton.add_word("@", ("email", 1))
    for a in _DIGITS:
        automaton.add_word(f"+{a}", ("phone", 2))
        for b in _DIGITS:
            automaton.add_word(f"{a}.{b}", ("ip", 3))
            # a card number of 13 digits or more holds two in a row or around a separator
            for between in ("", " ", "-"):
                automaton.add_word(f"{a}{between}{b}", ("card", 2 + len(between)))
    for scheme in SCHEMES:
        automaton.add_word(scheme, ("login", len(scheme)))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(form, ("account", len(form)))
    automaton.add_word("IBAN", ("iban", 4))
    automaton.make_automaton()
    return automaton


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def _run(pattern: re.Pattern, allowed: frozenset, check: Callable[[str], bool]) -> Callable:
    """Expands an anchor back over allowed characters and finds the first match from
    there on. Later anchors go on behind it, so no character is read for every anchor."""

    def parse(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
        start = at
        while start > free and text[start - 1] in allowed:
            start -= 1
        found = pattern.search(text, start)
        return (*found.span(), check(found[0])) if found else (len(text), len(text), False)

    return parse


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = text.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    found = PHONE.match(text, at)
    return (*found.span(), 9 <= sum(c in _DIGITS for c in found[0]) <= 15) if found else None


def _after(pattern: re.Pattern, group: int) -> Callable:
    """Matches what follows the cue."""

    def parse(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
        found = pattern.match(text, at)
        return (*found.span(group), True) if found else None

    return parse


PARSERS = {
    "email": _email,
    "ip": _run(IP, frozenset(_DIGITS + "."), _is_ip),
    "card": _run(CARD, frozenset(_DIGITS + " -"), _is_card),
    "phone": _phone,
    "login": _after(LOGIN, 0),
    "account": _after(SECRET, 1),
    "iban": _after(IBAN, 1),
}


def find_personal_data(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by kind in the order of KINDS, then by position."""
    spans, free = [], dict.fromkeys(PARSERS, 0)
    for last, (kind, length) in anchors().iter(text):
        at = last + 1 if kind in ("login", "account", "iban") else last - length + 1
        if at < free[kind]:
            continue
        found = PARSERS[kind](text, at, free[kind])
        if found:
            free[kind] = found[1]
            if found[2]:
                spans.append(("account" if kind == "iban" else kind, found[0], found[1]))
    return sorted(set(spans), key=lambda s: (KINDS.index(s[0]), s[1:]))


def locate_personal_data(documents: DataFrame) -> DataFrame:
    """One row per row of `documents`: doc_id and spans, a list of (kind, start, end).

    Positions count code points and `end` is exclusive. Null texts have no spans.
    Other columns are ignored."""
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_locate, f"doc_id {id_type}, spans array<struct<kind:string,start:int,end:int>>")


def _locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(t.as_py() or "")] for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])
