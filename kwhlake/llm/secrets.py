"""Secrets in text: credential patterns, and strings too random to be words.

Built-in regular expression functions return the matches but not their places.
Each pattern is therefore matched together with the gap before it, so the lengths
of gaps and matches add up to offsets.  Strings of figures and letters that no
pattern names are judged by Shannon entropy in a sliding window, with counts
updated by the character that enters and the one that leaves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
# In SQL strings: kind, pattern, test of the match m (whole) and v (group 4, the value).
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["\']?\\x20*[:=]\\x20*["\']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
}
# Figures and letters without a break, not starting inside a longer run.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
# Placeholders, alphabets written out, and identifiers that are public by design.
ALLOWED = (r"(?i)example|xxxx|0123456|123456789|abcdefgh|^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
           r"|^(sha1|sha256|sha384|sha512|md5)[=-]")
WINDOW = 20
LEAST_BITS = {"hex": 2.8, "other": 3.7}


def matches(pattern: str, value_from: int = 0) -> str:
    """SQL: array of (start, end, m) for the non-overlapping matches of ``pattern`` in ``__text``.

    With ``value_from``, only those whose first group has as many characters or more.
    Texts without a match are told by a plain search first.
    """
    each = f"(?s)(.*?)(?:({pattern})|\\\\z)"
    parts = [f"regexp_extract_all(__text, '{each}', {g})" for g in ((0, 2, 3) if value_from else (0, 2))]
    at = """aggregate(z, named_struct('at', 0, 'out', cast(array() as array<struct<start:int,end:int,m:string,v:string>>)),
        (s, x) -> named_struct('at', s.at + length(x.`0`), 'out', if(length(x.`1`) = 0, s.out, array_append(s.out,
            named_struct('start', s.at + length(x.`0`) - length(x.`1`), 'end', s.at + length(x.`0`), 'm', x.`1`, 'v', {v})))), s -> s.out)"""
    at = at.format(v="x.`2`" if value_from else "''")
    found = f"transform(array(arrays_zip({', '.join(parts)})), z -> {at})[0]"
    if value_from:
        found = f"filter({found}, x -> length(x.v) >= {value_from})"
    return f"if(__text rlike '{pattern}', {found}, cast(array() as array<struct<start:int,end:int,m:string,v:string>>))"


def highest_entropy(value: str, window: int = WINDOW) -> str:
    """SQL: the highest Shannon entropy, in bits, of any ``window`` characters in a row of ``value``."""
    def f(n: str) -> str:
        return f"if({n} > 1, ({n}) * log2({n}), 0D)"

    inn, out = "get(s.n, c - 1)", "get(s.n, gone - 1)"
    step = f"""transform(array(if(i >= {window}, get(codes, i - {window}), 0)), gone -> transform(array(get(codes, i)), c ->
        transform(array(if(gone = c, s.sum, s.sum + {f(inn + ' + 1')} - {f(inn)}
                                            + if(gone > 0, {f(out + ' - 1')} - {f(out)}, 0D))), sum -> named_struct(
            'n', if(gone = c, s.n, transform(s.n, (x, k) -> x + if(k = c - 1, 1, 0) - if(k = gone - 1, 1, 0))),
            'sum', sum,
            'best', if(i >= {window} - 1, greatest(s.best, log2({window}) - sum / {window}), s.best)))[0])[0])[0]"""
    return f"""transform(array(split({value}, '')), cs -> transform(array(array_distinct(cs)), letters ->
        transform(array(transform(cs, x -> cast(array_position(letters, x) as int))), codes ->
            aggregate(sequence(0, size(codes) - 1), named_struct('n', transform(letters, x -> 0), 'sum', 0D, 'best', 0D),
                      (s, i) -> {step}, s -> s.best))[0])[0])[0]"""


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``secrets`` and ``random_strings``: arrays of (start, rank, end, kind), by start.

    ``secrets`` holds the pattern matches, ``random_strings`` the strings of high
    entropy that overlap none of them and aren't on the allow list.  Offsets count
    code points, ends are exclusive; null and empty texts hold nothing.
    """
    kept = [c for c in docs.columns if c.lower() not in ("secrets", "random_strings")]
    rows = docs.select(*[docs[c] for c in kept], F.coalesce(docs[text], F.lit("")).alias("__text"))

    def spans(found: str, rank: int, kind: str) -> str:
        return f"transform({found}, x -> named_struct('start', x.start, 'rank', {rank}, 'end', x.end, 'kind', '{kind}'))"

    known = "sort_array(concat(%s))" % ", ".join(spans(matches(*PATTERNS[k]), i, k) for i, k in enumerate(KINDS))
    rows = rows.select(*kept, F.expr(known).alias("secrets"), F.expr(matches(CANDIDATE)).alias("__candidates"))
    bits = f"if(x.m rlike '^[0-9a-fA-F]+$', {LEAST_BITS['hex']}D, {LEAST_BITS['other']}D)"
    random = f"""filter(__candidates, x -> not exists(secrets, y -> y.start < x.end and x.start < y.end)
        and not x.m rlike '{ALLOWED}' and {highest_entropy('x.m')} >= {bits})"""
    return rows.select(*kept, "secrets", F.expr(spans(random, len(KINDS), "random")).alias("random_strings"))


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every found secret in the text by ``mask``; other columns and rows stay."""
    found = find_secrets(docs, text)
    spans = F.expr("sort_array(concat(secrets, random_strings))")
    # Spans of different kinds may overlap: a piece starts where the furthest span so far ended.
    rebuilt = F.expr(f"""aggregate(__spans, named_struct('at', 0, 'out', ''), (s, x) -> if(x.end <= s.at, s, named_struct(
        'at', x.end, 'out', concat(s.out, if(x.start >= s.at, concat(substring(`{text}`, s.at + 1, x.start - s.at), '{mask}'), '')))),
        s -> concat(s.out, substring(`{text}`, s.at + 1)))""")
    return (found.withColumn("__spans", spans)
            .withColumn(text, F.when(F.size("__spans") > 0, rebuilt).otherwise(F.col(text)))
            .select(*docs.columns))
