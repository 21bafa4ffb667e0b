"""Personal data in texts: anchors found by one automaton, expanded by local parsers.

An Aho-Corasick automaton walks each text once and stops only at anchors: at
signs, plus signs, digits, address schemes and words that introduce account
identifiers.  A small parser for each kind then expands from the anchor to the
span's borders and validates it.  Text without anchors costs nothing more.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds in output order; the first four have fixed grammars, the others are found by cues.
KINDS = ("email", "ip", "card", "phone", "url", "account")
BASE_KINDS = KINDS[:4]
#: Words after which an identifier is taken as an account, key or document number.
CUES = ("account", "api_key", "iban", "passport", "password", "secret", "ssn", "token")

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGITS = re.compile(r"[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"[^\s<>\"'\x00-\x1f]+")
_AFTER_CUE = re.compile(r"[\s:=#\"']{1,8}")
_IDENTIFIER = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]{7,}")
_IBAN = re.compile(r"[A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}")
#: Characters of an IBAN by country, without spaces.
_IBAN_SIZES = {country: int(size) for size, countries in (entry.split(":") for entry in (
    "15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI 20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV "
    "22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG "
    "25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV "
    "29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC 33:RU").split()) for country in countries.split(",")}
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """Code points ``start`` to ``end``, end exclusive."""

    kind: str
    start: int
    end: int


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum((0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for d in digits[-2::-2])) % 10 == 0


def iban_end(text: str, start: int) -> int:
    """End of the IBAN that begins at ``start``, with or without single spaces; ``start`` if there is none."""
    match = _IBAN.match(text, start)
    size = _IBAN_SIZES.get(text[start:start + 2].upper())
    if not match or not size:
        return start
    places = [i for i in range(start, match.end()) if text[i] != " "][:size]
    end = places[-1] + 1
    if len(places) < size or text[end:end + 1].isalnum():
        return start
    own = "".join(text[i] for i in places)
    return end if int("".join(str(int(c, 36)) for c in own[4:] + own[:4])) % 97 == 1 else start


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for anchor in "@+0123456789":
        found.add_word(anchor, anchor if anchor in "@+" else "0")
    for scheme in ("http://", "https://", "ftp://"):
        found.add_word(scheme, scheme)
    for cue in CUES:
        for form in (cue, cue.upper(), cue.capitalize()):
            found.add_word(form, "cue")
    found.make_automaton()
    return found


_ANCHORS = _automaton()


def find_spans(text: str) -> list[Span]:
    """All spans of a text, by kind and then start; spans of one kind never overlap.

    For the base kinds the result is that of searching their patterns from
    left to right and dropping matches that fail validation.
    """
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)  # text before this place is dealt with
    for at, anchor in _ANCHORS.iter(text):
        if anchor == "0":
            if at >= done["ip"]:
                if match := _IP.match(text, at):
                    done["ip"] = match.end()
                    if all(len(p := part.lstrip("0")) <= 3 and int(p or 0) <= 255 for part in match[0].split(".")):
                        spans["ip"].append(match.span())
                else:  # the pattern can't begin at another digit of this run
                    done["ip"] = _DIGITS.match(text, at).end()
            if at >= done["card"] and (match := _CARD.match(text, at)):
                done["card"] = match.end()
                digits = _NOT_DIGIT.sub("", match[0])
                if 13 <= len(digits) <= 19 and luhn(digits):
                    spans["card"].append(match.span())
        elif anchor == "@":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at and (match := _DOMAIN.match(text, at + 1)):
                done["email"] = match.end()
                spans["email"].append((start, match.end()))
        elif anchor == "+":
            if at >= done["phone"] and (match := _PHONE.match(text, at)):
                done["phone"] = match.end()
                if 9 <= len(_NOT_DIGIT.sub("", match[0])) <= 15:
                    spans["phone"].append(match.span())
        elif anchor == "cue":
            if at >= done["account"] and (match := _AFTER_CUE.match(text, at + 1)):
                start = match.end()
                end = iban_end(text, start)
                if (match := _IDENTIFIER.match(text, start)) and _DIGITS.search(match[0]):
                    end = max(end, match.end())
                if end > start:
                    done["account"] = end
                    spans["account"].append((start, end))
        elif (start := at + 1 - len(anchor)) >= done["url"] and (match := _URL.match(text, at + 1)):
            done["url"] = match.end()
            spans["url"].append((start, match.end()))
    return [Span(kind, *span) for kind in KINDS for span in spans[kind]]


def join_spans(spans: list[Span]) -> str:
    return ",".join(f"{s.kind}:{s.start}:{s.end}" for s in spans)


def find_personal_data(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every whole text.

    Returns one row per input row: the id, counts ``n_email``, ``n_ip``,
    ``n_card`` and ``n_phone``, ``base_sha256`` (hash of the joined spans of
    those four kinds) and ``spans`` (all spans as ``kind:start:end``, joined by
    commas).  Null counts as an empty text, which has no spans.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "") for text in batch.column(1)]
            base = [[s for s in spans if s.kind in BASE_KINDS] for spans in found]
            counts = [pa.array([sum(s.kind == kind for s in spans) for spans in base], pa.int64())
                      for kind in BASE_KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts,
                 pa.array([hashlib.sha256(join_spans(spans).encode()).hexdigest() for spans in base], pa.string()),
                 pa.array([join_spans(spans) for spans in found], pa.string())],
                ["id", *(f"n_{kind}" for kind in BASE_KINDS), "base_sha256", "spans"])

    return rows.mapInArrow(find, f"id {id_type}, n_email long, n_ip long, n_card long, n_phone long, "
                                 "base_sha256 string, spans string").withColumnRenamed("id", id_column)
