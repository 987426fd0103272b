"""Personal data in text: plain and disguised identifiers, with source offsets.

Plain e-mail addresses, IP addresses, card and phone numbers are found by pattern.
Disguised ones are found in a second reading: a chain of small transducers turns
look-alike letters into Latin ones, spelled digits into figures and "name (at)
host (dot) org" into an address.  Every output character remembers where it came
from, so what is found there maps back to offsets of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from .arrow_text import add_columns

KINDS = ("email", "ip", "card", "phone")
# An address is a run of these characters before an @ and a host behind it.
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A match never begins inside a run of digits, where it would only be tried again and again.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Greek and Cyrillic letters drawn like Latin ones.
LOOKALIKES = dict(zip("аеорсухіјѕԁһɡАВЕКМНОРСТХІЈЅοαινρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                      "aeopcyxijsdhgABEKMHOPCTXIJSoaivpuABEZHIKMNOPTYX"))
DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
               "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = "|".join(DIGIT_WORDS)
# Four or more figures in a row, spelled or not; "double" and "triple" aren't read.
SPELLED = re.compile(rf"\b(?:{_WORD}|[0-9]+)(?:[\s,.-]+(?:{_WORD}|[0-9]+)){{3,}}\b", re.I)
SPELLED_PARTS = re.compile(rf"(?:{_WORD})|[\s,.-]+", re.I)
_AT = r"(?:\s*[\[({<]\s*(?:at|@)\s*[\])}>]\s*|\s+at\s+|\s*@\s*)"
_DOT = r"(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+|\.)"
_HOST = rf"{_AT}[A-Za-z0-9-]+(?:{_DOT}[A-Za-z0-9-]+)+"
_SPACES = r"\x09-\x0D\x1C-\x20\x{85}\x{A0}"
LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]", re.I)
# From the end of the local part on: a long word would be read again from each of its characters.
DISGUISED_HOST = re.compile(rf"(?<={LOCAL_PART.pattern}){_HOST}", re.I)
# True for every text in which the second reading can find something: one with characters
# beyond the Latin blocks, or one that either pattern matches.  Arrow's expressions know
# fewer kinds of white space, so those up to the Latin blocks are listed.
HINT = "(?i)[^\\x00-\\x{2FF}]|" + "|".join(
    x.replace(r"[\s", rf"[{_SPACES}").replace(r"\s", f"[{_SPACES}]") for x in (_HOST, SPELLED.pattern))
SEPARATORS = re.compile(rf"(?P<at>{_AT})|(?P<dot>{_DOT})", re.I)


def luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _byte(digits: str) -> bool:
    """Whether a number of any length is at most 255."""
    short = digits.lstrip("0")
    return len(short) < 4 and int(short or 0) <= 255


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost non-overlapping matches of each kind that pass its check."""
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in KINDS}
    at, last = text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (host := HOST.match(text, at)):
            found["email"].append((start, host.end()))
            last = host.end()
        at = text.find("@", max(at + 1, last))
    found["ip"] = [m.span() for m in IP.finditer(text) if all(map(_byte, m[0].split(".")))]
    for m in CARD.finditer(text):
        number = _digits(m[0])
        if 13 <= len(number) <= 19 and luhn(number):
            found["card"].append(m.span())
    if "+" in text:
        found["phone"] = [m.span() for m in PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


def to_latin(text: str) -> str:
    """Look-alike letters, full-width forms and foreign digits, one for one."""
    def one(c: str) -> str:
        if c in LOOKALIKES:
            return LOOKALIKES[c]
        if c.isdecimal():
            return str(unicodedata.decimal(c))
        wide = unicodedata.normalize("NFKC", c) if "！" <= c <= "～" else c
        return wide if len(wide) == 1 else c

    return text.translate({ord(c): one(c) for c in set(text) if ord(c) > 0x2FF or c.isdecimal() and c > "9"})


def disguised_addresses(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping stretches that read like an address with its @ and dots disguised."""
    end = 0
    while m := DISGUISED_HOST.search(text, end + 1):
        start = m.start() - 1
        while start > end and LOCAL_PART.match(text, start - 1):
            start -= 1
        end = m.end()
        yield start, end


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that only show once the text is normalised, with offsets in ``text``."""
    latin = text if text.isascii() else to_latin(text)
    found = []
    if latin != text:
        found += [(k, a, b) for k, spans in plain_spans(latin).items() for a, b in spans]
    readings = []  # (normalised stretch, source offset of each of its characters and its end)
    for start, end in disguised_addresses(latin):
        readings.append(_rewrite(latin, start, end, SEPARATORS, lambda x: "@" if x["at"] else "."))
    for m in SPELLED.finditer(latin):
        readings.append(_rewrite(latin, *m.span(), SPELLED_PARTS, lambda x: DIGIT_WORDS.get(x[0].lower(), "")))
    for normal, source in readings:
        plus = source[0] > 0 and latin[source[0] - 1] == "+"
        if plus:
            normal, source = "+" + normal, [source[0] - 1, *source]
        found += [(k, source[a], source[b - 1] + 1 if source[b] == source[b - 1] + 1 else source[b])
                  for k, spans in plain_spans(normal).items() for a, b in spans]
    return found


def _rewrite(text: str, start: int, end: int, parts: re.Pattern, to: callable) -> tuple[str, list[int]]:
    """Replace ``parts`` of a stretch of ``text``; returns the new text and where each character began."""
    out, source, at = "", [], start
    for m in parts.finditer(text, start, end):
        out += text[at:m.start()]
        source += range(at, m.start())
        new = to(m)
        out, at = out + new, m.end()
        source += [m.start()] * len(new)
    out += text[at:end]
    return out, [*source, *range(at, end), end]


def find_pii(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``pii_plain`` and ``pii_extra``: arrays of (kind, start, end).

    ``pii_plain`` holds the plain matches in order of kind and start, ``pii_extra``
    the disguised ones that overlap no plain match of their kind.  Offsets count
    code points, ends are exclusive; null and empty texts hold nothing.
    """
    def compute(texts: pa.Array) -> list:
        plain, extra = [], []
        hints = pc.match_substring_regex(texts, HINT).to_pylist()
        for text_, hint in zip(texts.to_pylist(), hints):
            own = plain_spans(text_)
            plain.append([(k, a, b) for k in KINDS for a, b in own[k]])
            extra.append(sorted({(k, a, b) for k, a, b in (disguised_spans(text_) if hint else ())
                                 if not any(a < d and c < b for c, d in own[k])}))
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in x] for x in spans], kind) for spans in (plain, extra)]

    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                     T.StructField("end", T.LongType())]))
    return add_columns(docs, text, compute, [T.StructField("pii_plain", span), T.StructField("pii_extra", span)], keep)
