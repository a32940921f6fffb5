"""Personal data in texts: patterns propose spans, checksums confirm them, context weighs them.

E-mail addresses, IP addresses, payment cards and international phone numbers are always
reported where their patterns and checks hold. Account numbers need the mod-97 check. Phone
numbers without a country code look like many other numbers, so they count only if a word
near them speaks of a telephone. A span's score says how sure the finding is.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .texts import documents

BASE = ("email", "ip", "card", "phone")
KINDS = (*BASE, "iban", "local_phone")

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Numbers are matched whole, from their first digit on, so a long run of digits is read once.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){11,}")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The look behind comes after the first capital: a search for a set of characters is several times faster.
IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9][A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
LOCAL_PHONE = re.compile(r"(?<![0-9+(.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[ ./-]{1,2}[0-9]{2,5}){1,4}(?![0-9])")
# From the first to the last digit of what the four kinds of numbers above consist of; 1.2.3.4 is the shortest.
NUMBERS = re.compile(r"[0-9][0-9 ().+/-]{5,}[0-9]")
# Every text with personal data has one of these: the sign of an address, the start of an account number or a number.
SIGNS = "@|[A-Z]{2}[0-9]{2}|" + NUMBERS.pattern

#: Words that speak of a kind of data, in the languages of the corpus.
CONTEXT = {
    "email": ("email", "e-mail", "mail", "contact", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "adresse"),
    "card": ("card", "visa", "credit", "karte", "carte", "tarjeta"),
    "phone": ("phone", "tel", "call", "mobile", "telefon", "téléphone", "teléfono"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
CONTEXT["local_phone"] = CONTEXT["phone"]
NEAR = 40  # characters before a span
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3}
CONTEXT_SCORE = 0.3
ENOUGH = 0.5  # for the kinds outside BASE


class Span(NamedTuple):
    start: int
    kind: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """The checksum of payment card numbers."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """The checksum of international account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right, each as long as it can be; looks only around the @ signs."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (domain := DOMAIN.match(text, at)):
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """International account numbers from left to right.

    Capitals and digits after a space may belong to a number or follow it, so each end at a
    space is tried, the furthest first, until the checksum holds.
    """
    found = IBAN.search(text)
    while found:
        start, end = found.span()
        while end > start and not is_account(text[start:end]):
            end = text.rfind(" ", start, end)
        if end > start:
            yield start, end
        found = IBAN.search(text, max(start + 1, end))


def is_account(text: str) -> bool:
    return 15 <= len(account := text.replace(" ", "")) <= 34 and mod97(account)


def is_ip(text: str) -> bool:
    return all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in text.split(".")))


PATTERNS = {
    "ip": (IP, is_ip),
    "card": (CARD, lambda t: len(d := digits(t)) <= 19 and luhn(d)),
    "phone": (PHONE, lambda t: 9 <= len(digits(t)) <= 15),
    "local_phone": (LOCAL_PHONE, lambda t: 7 <= len(digits(t)) <= 12),
}


def numbers(text: str) -> Iterator[tuple[int, str, int]]:
    """What ``PATTERNS`` find; they are tried only on the text's numbers, each with the sign or bracket before it."""
    for area in NUMBERS.finditer(text):
        for kind, (pattern, holds) in PATTERNS.items():
            for m in pattern.finditer(text, max(0, area.start() - 1), area.end()):
                if holds(m[0]):
                    yield m.start(), kind, m.end()


def find_spans(text: str) -> list[Span]:
    """All personal data in a text, by start and then in the order of ``KINDS``; offsets count characters."""
    found = [(a, "email", b) for a, b in emails(text)] + [(a, "iban", b) for a, b in accounts(text)] + [*numbers(text)]
    spans = []
    for start, kind, end in found:
        before = re.findall(r"[^\W\d_][\w-]*", text[max(0, start - NEAR):start].lower())
        score = min(1.0, START_SCORE[kind] + CONTEXT_SCORE * any(w in CONTEXT[kind] for w in before))
        if kind in BASE or score >= ENOUGH:
            spans.append(Span(start, KINDS.index(kind), end, score))
    return sorted(spans)


def spans_of_all(texts: pa.Array) -> Iterator[list[Span]]:
    """``find_spans`` of each text; texts without any of ``SIGNS`` never leave Arrow. A null text has no spans."""
    signs = pc.match_substring_regex(texts, SIGNS)
    signed = iter(texts.filter(signs).to_pylist())
    for sign in signs.to_pylist():
        yield find_spans(next(signed)) if sign else []


def redact(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for span in spans:
        if span.start >= done:
            parts += [text[done:span.start], f"<{KINDS[span.kind]}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def personal_data(text: str) -> Column:
    """A struct of ``spans``, an array of (kind, start, end, score), and ``redacted``, the text without them.

    A null text has no spans and stays null.
    """

    @F.pandas_udf("spans array<struct<kind:string,start:long,end:long,score:double>>, redacted string")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [find_spans(t or "") for t in batch]
            yield pd.DataFrame({
                "spans": [[{"kind": KINDS[s.kind], "start": s.start, "end": s.end, "score": s.score} for s in spans]
                          for spans in found],
                "redacted": [t and redact(t, spans) for t, spans in zip(batch, found, strict=True)]})

    return find(text)


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Adds ``spans`` and ``redacted`` (see ``personal_data``) to ``docs``, in place of columns of these names."""
    kept = [c for c in docs.columns if c not in ("spans", "redacted")]
    return docs.withColumn("_found", personal_data(text)).select(*kept, "_found.spans", "_found.redacted")


def remove_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind, and ``n_chars`` kept in step.

    All other columns keep their values. Null texts stay null, rows are independent, and an
    empty table stays empty.
    """
    found = docs.select(F.struct("*").alias("row"), personal_data("text")["redacted"].alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the personal data in every document.

    ``spans`` lists ``kind:start:end``; ``base_sha256`` is the digest of that list for the
    four kinds that need no context.
    """
    counts = [f"n_{kind}" for kind in BASE]
    row = pa.struct([("doc_id", pa.int64()), *((c, pa.int64()) for c in counts),
                     ("base_sha256", pa.string()), ("spans", pa.string())])

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, spans in zip(batch["doc_id"].to_pylist(), spans_of_all(batch["text"]), strict=True):
                texts = [f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in spans]
                base = ",".join(t for t, s in zip(texts, spans, strict=True) if s.kind < len(BASE))
                kinds = [s.kind for s in spans]
                rows.append((name, *map(kinds.count, range(len(BASE))), sha256(base.encode()).hexdigest(), ",".join(texts)))
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row))

    schema = f"doc_id long, {', '.join(f'{c} long' for c in counts)}, base_sha256 string, spans string"
    return documents(spark, folder, "doc_id", "text").mapInArrow(report, schema)
