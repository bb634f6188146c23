"""Finding personal data in documents: e-mail, IP, card, phone and account numbers.

Regular expressions propose spans.  Checksums and digit counts confirm them,
and words nearby raise or lower their score.  Spans of five plain patterns are
always kept.  Looser patterns add what those miss, such as a card number that
follows another number, if the score is high enough.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "iban")

MIN_SCORE = 0.5
CONTEXT_CHARS = 40

# Words near a span that speak for its kind, and words that speak against it.
SUPPORTING = {
    "email": ("mail", "contact", "correo", "courriel"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "mastercard", "amex", "credit", "debit", "karte", "tarjeta", "carte"),
    "phone": ("phone", "tel", "call", "fax", "mobile", "cell", "telefon", "anruf", "llamar", "appeler"),
    "iban": ("iban", "account", "bank", "konto", "cuenta", "compte"),
}
OPPOSING = {
    "email": (),
    "ip": ("version", "release", "section"),
    "card": ("isbn", "serial", "tracking", "invoice", "order"),
    "phone": ("isbn", "serial", "tracking", "invoice", "order"),
    "iban": ("serial", "tracking"),
}

# The plain patterns.  Possessive quantifiers keep long runs linear and match
# the same as greedy ones, since what follows a run never occurs in it.  The
# part of an address before its @ is found from there to the left.  What may
# not stand before a number is tested after its first character, because the
# search for a first character is fast.
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_DIGITS = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# The looser patterns: numbers in the groupings in which people write them.
_WRITTEN = (
    ("card", re.compile(r"[0-9](?<![0-9]{2})(?:[0-9]{12,18}|[0-9]{3}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"
                        r"|[0-9]{3}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])")),
    ("phone", re.compile(r"\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,5}\)?){2,5}(?![0-9])")),
    ("phone", re.compile(r"[(0-9](?<![0-9+][(0-9])(?:(?<=\()[0-9]{3}\)|(?<=[0-9])[0-9]{2})"
                         r"[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")),
    ("iban", re.compile(r"[A-Z]{2}[0-9]{2}(?<![A-Za-z0-9][A-Z0-9]{4})(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                        r"(?![A-Za-z0-9])")),
)

SCHEMA = "doc_id bigint, spans array<struct<kind string, start int, end int, score double, plain boolean>>"


class Span(NamedTuple):
    """Where personal data stands, in characters; ``end`` is exclusive."""

    kind: str
    start: int
    end: int
    score: float
    plain: bool


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return doubled % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether the two check digits of an international account number are right."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _only_digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans of the plain patterns that pass their checks, by kind and start."""
    done = at = 0
    for match in _AT_DOMAIN.finditer(text):
        before = text[max(done, at):match.start()]
        start = match.start() - len(before) + len(before.rstrip(_LOCAL_PART))
        at = match.start() + 1
        if start < match.start():
            done = match.end()
            yield "email", start, done
    for match in _IP.finditer(text):
        if all(len(part) < 4 and int(part) < 256 for part in (p.lstrip("0") or "0" for p in match.group().split("."))):
            yield "ip", *match.span()
    for match in _DIGITS.finditer(text):
        if match.end() - match.start() >= 16:
            digits = _only_digits(match.group())
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 8 <= len(_only_digits(match.group())) <= 15:
            yield "phone", *match.span()


def _context(text: str, kind: str, start: int, end: int) -> float:
    """What the words around a span add to its score, or take from it."""
    near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}".lower()
    words = re.findall(r"[^\W\d_]+", near)
    return (0.3 * any(w.startswith(SUPPORTING[kind]) for w in words)
            - 0.3 * any(w.startswith(OPPOSING[kind]) for w in words if OPPOSING[kind]))


def _confirmed(kind: str, written: str) -> float:
    """The score of a loosely matched span before its context counts; 0 if a check fails."""
    if kind == "iban":
        account = written.replace(" ", "")
        return 0.8 if 15 <= len(account) <= 34 and passes_mod_97(account) else 0.0
    digits = _only_digits(written)
    if kind == "card":
        # A tenth of all numbers pass; cards of under 16 digits also need their first digits or context.
        return (0.6 if len(digits) >= 16 else 0.3) if passes_luhn(digits) and digits[0] in "23456" else 0.0
    return 0.0 if not 8 <= len(digits) <= 15 else 0.6 if written[0] == "+" else 0.3


def _free_of(added: list[Span], found: list[Span]) -> list[Span]:
    """Those of ``added`` that overlap neither ``found`` nor an earlier one kept."""
    kept, end = [], 0
    for span in sorted(added + found, key=lambda s: (s.start, -s.plain, -s.end)):
        if not span.plain and span.start >= end:
            kept.append(span)
        if span.plain and kept and kept[-1].end > span.start:
            kept.pop()
        end = max(end, span.end)
    return kept


def find_spans(text: str) -> list[Span]:
    """All personal data in a text, in the order of ``KINDS`` and then of position.

    Added spans never overlap plain ones, or each other.
    """
    found = [Span(kind, start, end, min(1.0, 0.7 + _context(text, kind, start, end)), True)
             for kind, start, end in plain_matches(text)]
    added = []
    for kind, pattern in _WRITTEN:
        for match in pattern.finditer(text):
            score = _confirmed(kind, match.group())
            if score:
                score += _context(text, kind, *match.span())
            if score >= MIN_SCORE:
                added.append(Span(kind, *match.span(), min(1.0, score), False))
    return sorted(found + _free_of(added, found), key=lambda s: (KINDS.index(s.kind), s.start))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The personal data of each document: ``doc_id`` and ``spans``.

    There is one row for each input row, whatever its ``doc_id``.  ``spans``
    is empty for a NULL or empty text.  ``plain`` marks what the plain
    patterns found.  Texts are read whole, one at a time, in linear time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = Span._fields
        kind = pa.list_(pa.struct(zip(names, (pa.string(), pa.int32(), pa.int32(), pa.float64(), pa.bool_()))))
        for batch in batches:
            spans = [[dict(zip(names, s)) for s in find_spans(text.as_py() or "")] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, SCHEMA)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: counts and a digest of the plain spans, and all spans as text."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return found.select("doc_id", *(count(k) for k in KINDS[:4]), F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))
