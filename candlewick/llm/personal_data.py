"""Personal data in whole texts, found from anchors.

One Aho-Corasick pass over a text stops at at-signs, plus signs, digits, URL schemes and cues
such as "IBAN". From each anchor a small parser walks to the boundaries of the address or
number around it and checks it. Every parser reads on from where its last match ended, so the
cost grows with the text and not with the number of anchors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from candlewick.llm.common import by_batches, documents
from candlewick.llm.spans import SPANS, summarised

KINDS = ("email", "ip", "card", "phone")
CUES = ("iban", "account", "passport", "ssn", "social security")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+(?::[^\s/@]*)?@[A-Za-z0-9.-]+")
_NUMBER = re.compile(r"(?: ?(?:no|number|nr)\b\.?)?[ :#=]{1,4}([A-Z]{0,2}[0-9](?:[ -]?[A-Z0-9]){5,32})")


def luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    total = 0
    for k, d in enumerate(reversed(digits)):
        n = int(d) * (1 + k % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    moved = text[4:] + text[:4]
    return text[:2].isalpha() and 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _anchors() -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for sign in "@+0123456789":
        a.add_word(sign, (sign if sign in "@+" else "0", 1))
    a.add_word("://", ("url", 3))
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            a.add_word(form, ("cue", len(form)))
    a.make_automaton()
    return a


def find_spans(text: str, anchors: ahocorasick.Automaton) -> tuple[list[tuple], list[tuple]]:
    """(spans of ``KINDS``, further spans) as (kind, start, end) in code points."""
    found: list[tuple] = []
    more: list[tuple] = []
    email = ip = card = phone = 0
    for last, (kind, length) in anchors.iter(text):
        at = last - length + 1
        if kind == "0":
            if at >= ip and (at == ip or not text[at - 1:at].isdecimal() or text[at - 1] > "9"):
                if m := _IP.match(text, at):
                    ip = m.end()
                    if all(len(p) < 20 and int(p) <= 255 for p in m[0].split(".")):
                        found.append(("ip", at, ip))
            if at >= card and (m := _CARD.match(text, at)):
                card = m.end()
                if card - at < 64:
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and luhn(digits):
                        found.append(("card", at, card))
        elif kind == "+":
            if at >= phone and (m := _PHONE.match(text, at)):
                phone = m.end()
                if 8 <= sum("0" <= c <= "9" for c in m[0]) <= 15:
                    found.append(("phone", at, phone))
        elif kind == "@":
            start = at
            while start > email and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                email = m.end()
                found.append(("email", start, email))
        elif kind == "url":
            # A URL is personal when it carries a login.
            if m := _LOGIN.match(text, last + 1):
                more.append(("login", m.start(), m.end()))
        elif m := _NUMBER.match(text, last + 1):
            number = m[1].replace(" ", "").replace("-", "")
            if valid_iban(number) or number.isdecimal() and 8 <= len(number) <= 20:
                more.append(("account", m.start(1), m.end(1)))
    return found, more


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    anchors = _anchors()
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        base, spans = [], []
        for text in batch.column(1):
            found, more = find_spans(text.as_py() or "", anchors)
            base.append(found)
            spans.append(found + more)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(spans, kind)],
                                         ["doc_id", "base", "spans"])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id and text; other columns are ignored): doc_id, base
    (email, ip, card and phone spans) and spans (those, logins in URLs and account numbers).

    Spans are in code points, end exclusive. Null and empty texts have none; repeated rows are
    each reported.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return by_batches(docs.select("doc_id", "text"), _scan, f"doc_id {kind}, base {SPANS}, spans {SPANS}")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document."""
    return summarised(find_personal_data(documents(spark, data_dir)), KINDS, by_kind=True)
