"""Finds personal data in texts: patterns propose spans, checksums confirm them, context weighs them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: In the order in which results list them; the first four are always reported when valid.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Words near a span that make its kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "payment", "karte"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto"),
    "ssn": ("ssn", "social security", "tax id"),
}
#: Certainty of a valid span without context, and what a context word adds.
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "ssn": 0.3}
CONTEXT_SCORE = 0.3
#: Code points on each side of a span in which context words count.
WINDOW = 40

LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = (int(d) * 2 for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether the check digits of an account number are right."""
    moved = iban[4:] + iban[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @ so that long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def candidates(text: str) -> Iterator[tuple[str, int, int]]:
    """Valid spans of each kind, by kind and start; a match that fails its check is passed over whole."""
    yield from (("email", *span) for span in emails(text))
    for m in IP.finditer(text):
        parts = [p.lstrip("0") or "0" for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p) <= 255 for p in parts):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if 13 <= len(d := _digits(m[0])) <= 19 and luhn(d):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 9 <= len(_digits(m[0])) <= 15:
            yield "phone", *m.span()
    for m in IBAN.finditer(text):
        number = m[0]
        while len(number) >= 15 and not mod97(number.replace(" ", "")):
            number = number.rpartition(" ")[0]  # a word in capitals may follow the number
        if len(number) >= 15:
            yield "iban", m.start(), m.start() + len(number)
    for m in SSN.finditer(text):
        yield "ssn", *m.span()


def find(text: str, threshold: float = 0.5) -> list[dict]:
    """Spans in code points, end exclusive. E-mail, IP, card and phone need no context to be reported."""
    found = []
    for kind, start, end in candidates(text):
        near = f"{text[max(0, start - WINDOW) : start]}\n{text[end : end + WINDOW]}".lower()
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_SCORE * any(w in near for w in CONTEXT[kind]))
        if score >= threshold:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    return found


def personal_data(text: Column | str, threshold: float = 0.5) -> Column:
    """The personal data in a text column as an array of (kind, start, end, score).

    Null and empty texts give an empty array. Spans are ordered by kind, then start.
    """
    span = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "score": pa.float64()})

    @F.arrow_udf(SPANS)
    def spans(texts: pa.Array) -> pa.Array:
        return pa.array([find(t.as_py() or "", threshold) for t in texts], pa.list_(span))

    return spans(text)
