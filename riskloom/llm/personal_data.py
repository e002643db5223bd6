"""Personal data in whole texts, by anchor expansion.

An Aho-Corasick automaton walks each text once and stops at anchors: at-signs,
digits, plus signs before digits, URL schemes and words that announce an
identifier. From an anchor a small parser expands to the left and right and
checks the boundaries and, where there is one, the check digit.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ["email", "ip", "card", "phone"]
#: Further kinds: logins inside URLs, emails spelled to hide the at-sign, bank accounts with a valid
#: checksum, social security numbers, and numbers that a cue word announces.
KINDS = [*BASE_KINDS, "login", "hidden_email", "iban", "ssn", "account"]
CUES = [
    "account", "acct", "passport", "konto", "compte", "cuenta", "ssn", "license no", "tax id", "phone", "tel", "mobile",
]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]+")
LOGIN = re.compile(r"://[^\s/?#@:]+(?::[^\s/?#@]*)?@[A-Za-z0-9.-]+")
HIDDEN = re.compile(r"\s?[\[(](?:at|AT)[\])]\s?([A-Za-z0-9-]+(?:(?:\.|\s?[\[(](?:dot|DOT)[\])]\s?)[A-Za-z0-9-]+)+)")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
SSN = re.compile(r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
ANNOUNCED = re.compile(r"(?:\x20?(?:no|nr|number|id)\b)?\.?\x20?[:#=]\x20?([A-Z]{0,3}[0-9][0-9\x20().-]{4,20}[0-9])(?![A-Za-z0-9])")


@functools.cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word in ["@", "://", "[at]", "(at)", "[AT]", "(AT)", *"0123456789", *[f"+{d}" for d in range(10)]]:
        automaton.add_word(word, (word[0] if word[0] not in "0123456789" else "0", len(word)))
    for cue in CUES:
        for word in {cue, cue.upper(), cue.capitalize()}:
            automaton.add_word(word, ("cue", len(word)))
    automaton.make_automaton()
    return automaton


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))]
    return sum(doubled) % 10 == 0


def _valid_iban(text: str) -> bool:
    plain = text.replace(" ", "")
    return 15 <= len(plain) <= 34 and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def _before(text: str, at: int, least: int) -> int:
    """Begin of the run of local-part characters that ends at ``at``, not before ``least``."""
    while at > least and text[at - 1] in LOCAL:
        at -= 1
    return at


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of all personal data, sorted.

    Within the base kinds, a match that fails its check is passed over whole,
    so nothing inside it is tried again.
    """
    found: list[tuple[int, int, int]] = []
    past = dict.fromkeys(KINDS, 0)  # where the search for each kind goes on

    def take(kind: str, begin: int, end: int, valid: bool = True) -> None:
        past[kind] = end
        if valid:
            found.append((begin, KINDS.index(kind), end))

    digits_past = 0
    for last, (anchor, length) in _anchors().iter(text):
        at = last - length + 1
        if anchor == "0":
            if at < digits_past:
                continue
            digits_past = DIGITS.match(text, at).end()
            if at >= past["ip"] and (m := IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in m.groups()))
            if at >= past["card"] and (m := CARD.match(text, at)):
                number = _digits(m[0])
                take("card", at, m.end(), 14 <= len(number) <= 19 and luhn(number))
            edge = at == 0 or not (text[at - 1].isalnum() or text[at - 1] == "-")
            if edge and at >= past["ssn"] and (m := SSN.match(text, at)):
                take("ssn", at, m.end())
            begin = at - 2
            if begin >= past["iban"] and (begin == 0 or not text[begin - 1].isalnum()) and (m := IBAN.match(text, begin)):
                if _valid_iban(m[0]):
                    take("iban", begin, m.end())
        elif anchor == "@":
            begin = _before(text, at, past["email"])
            if begin < at and (m := DOMAIN.match(text, at + 1)):
                take("email", begin, m.end())
        elif anchor == "+":
            if at >= past["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 10 <= len(_digits(m[0])) <= 15)
        elif anchor == ":":
            if m := LOGIN.match(text, at):
                begin = at
                while begin > past["login"] and text[begin - 1].isascii() and text[begin - 1].isalpha():
                    begin -= 1
                take("login", begin, m.end())
        elif anchor == "cue":
            edge = at == 0 or not text[at - 1].isalnum()
            if edge and at >= past["account"] and (m := ANNOUNCED.match(text, last + 1)) and len(_digits(m[1])) >= 6:
                take("account", m.start(1), m.end(1))
        else:
            at -= at > 0 and text[at - 1] == " "
            begin = _before(text, at, past["hidden_email"])
            if begin < at and (m := HIDDEN.match(text, at)):
                take("hidden_email", begin, m.end())
    return sorted(found)


def personal_spans(text: Column | str) -> Column:
    """All personal data in a text: structs of ``start``, ``order``, ``end`` and ``kind``, by place and then kind.

    Positions are code points, ends exclusive. Null and empty texts have none.
    """

    @F.arrow_udf("array<struct<start:long,order:long,end:long>>")
    def find(texts: pa.Array) -> pa.Array:
        rows = [
            [{"start": s, "order": k, "end": e} for s, k, e in find_spans(t)] if (t := x.as_py()) else [] for x in texts
        ]
        return pa.array(rows, pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "order", "end")])))

    names = F.array(*[F.lit(k) for k in KINDS])
    return F.transform(
        find(text),
        lambda s: F.struct(
            s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), F.get(names, s["order"].cast("int")).alias("kind")
        ),
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of emails, addresses, cards, phones and other personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", personal_spans("text").alias("found"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    of_kind = lambda kind: lambda s: s["kind"] == kind
    base = F.filter("found", lambda s: s["order"] < len(BASE_KINDS))
    return docs.select(
        "doc_id",
        *[F.size(F.filter("found", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.array_join(F.transform(base, place), ","), 256).alias("base_sha256"),
        F.array_join(F.transform("found", place), ",").alias("spans"),
    )
