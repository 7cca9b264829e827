"""Finding personal data: patterns propose, checksums confirm, context adjusts the score.

Kinds in order: email, ip, card (16 to 19 digits passing Luhn), phone (international form),
iban (as long as its country's are, passing mod-97) and national_id (three, two and four digits,
only beside a word that announces one).  Words announcing a kind shortly before a span raise its
score.  The first four kinds are certain enough to be reported without context.

Offsets count code points, ends are exclusive.  Matches of a kind are leftmost and don't
overlap; a match that fails its check is dropped and not tried again in part, but an iban may
begin inside a failed one.  The whole text is searched in time proportional to its length.  A
null text counts as empty and gives no spans; every input row gives one output row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.session import ship_package

KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9]++(?:[ -][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN_START = re.compile(r"\b[A-Z]{2}[0-9]{2}")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile("[0-9]")

# Countries by the length of their IBANs, those that use them without being registered included.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = {country: re.compile(rf"[A-Z0-9]{{4}}(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}"
                            + rf"(?: ?[A-Z0-9]{{{length % 4}}})" * (length % 4 > 0) + r"\b")
        for length, countries in IBAN_COUNTRIES.items() for country in countries.split()}

BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "national_id": 0.3}
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|login)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|credit|debit|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|whatsapp)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id)\b", re.I),
}
CONTEXT_CHARS = 40
CONTEXT_BONUS = 0.3
LEAST_SCORE = 0.5


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def passes_mod97(code: str) -> bool:
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        domain, start = DOMAIN.match(text, at + 1), at
        while domain and start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def ibans(text: str) -> Iterator[tuple[int, int]]:
    done = 0
    for start in IBAN_START.finditer(text):
        form = IBAN.get(start[0][:2])
        m = form.match(text, start.start()) if form and start.start() >= done else None
        if m and passes_mod97(m[0].replace(" ", "")):
            done = m.end()
            yield m.span()


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans of every kind, by kind and then start."""
    for start, end in emails(text):
        yield "email", start, end
    if not DIGIT.search(text):
        return
    for m in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 16 and 16 <= len(digits := digits_of(m[0])) <= 19 and passes_luhn(digits):
            yield "card", *m.span()
    for m in PHONE.finditer(text):
        if 8 <= len(digits_of(m[0])) <= 15:
            yield "phone", *m.span()
    for start, end in ibans(text):
        yield "iban", start, end
    for m in NATIONAL_ID.finditer(text):
        yield "national_id", *m.span()


def personal_spans(text: str) -> list[dict]:
    found = []
    for kind, start, end in proposals(text):
        near = CONTEXT[kind].search(text[max(0, start - CONTEXT_CHARS):start])
        score = min(1.0, BASE_SCORE[kind] + CONTEXT_BONUS * bool(near))
        if score >= LEAST_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": round(score, 2)})
    return found


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, spans) for every row; spans hold kind, start, end and score."""
    ship_package(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def search(texts: pd.Series) -> pd.Series:
        return texts.map(personal_spans)

    return docs.select(F.col(doc_id).alias("doc_id"), search(F.coalesce(F.col(text), F.lit(""))).alias("spans"))
