"""Quality by weak supervision: rules vote, and their agreement tells how far to trust them.

Each rule looks at a few counts of a text and votes good, bad or abstains.  An
expectation-maximisation over the counts of vote patterns estimates how often
each rule is right, without any label, and gives every pattern its probability of
being a good text.  All of it runs on built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir
from .word_windows import with_windows

# (condition for a good vote, condition for a bad vote); neither: the rule abstains.
RULES = {
    "symbols": ("100 * n_symbols <= n_words", "10 * n_symbols > n_words"),
    "letters": ("100 * n_letters >= 94 * word_chars", "100 * n_letters < 90 * word_chars"),
    "repeated_words": ("5 * n_repeat_words <= n_words", "2 * n_repeat_words > n_words"),
    "repeated_lines": ("false", "4 * n_dup_lines > n_lines"),
    "capitals": ("false", "4 * n_capitals > word_chars"),
    "word_length": ("word_chars between 3 * n_words and 9 * n_words", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals"]


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at (all long, 0 for a null text).

    ``n_repeat_words`` counts the words that lie in a three-word window found twice
    or more in the text, its first occurrence included.
    """
    kept = [c for c in docs.columns if c.lower() not in MEASURES]
    rows = docs.select(*[docs[c] for c in kept], F.coalesce(docs[text], F.lit("")).alias("__text"))
    split = rows.withColumns({
        "__words": F.expr(r"regexp_extract_all(__text, '([^\\x20\\x09-\\x0D]+)')"),
        "__lines": F.expr(r"filter(split(__text, '\n'), x -> x rlike '[^\\x20\\x09-\\x0D]')"),
    })
    hashed = with_windows(split, "__words", 3, whole_if_short=False)
    counts = {
        "n_words": "size(__words)",
        "word_chars": "length(array_join(__words, ''))",
        "n_symbols": "length(__text) - length(regexp_replace(__text, '[#*$%&|<>]+', ''))",
        "n_dup_lines": "size(__lines) - size(array_distinct(__lines))",
        "n_repeat_words": """size(array_distinct(flatten(transform(
            filter(__r, (x, i) -> x.h = get(__r, i - 1).h or x.h = get(__r, i + 1).h),
            x -> array(x.i, x.i + 1, x.i + 2)))))""",
        "n_lines": "size(__lines)",
        "n_letters": r"length(__text) - length(regexp_replace(__text, '[\\p{L}\\p{N}]+', ''))",
        "n_capitals": r"length(__text) - length(regexp_replace(__text, '\\p{Lu}+', ''))",
    }
    return hashed.select(*kept, *[F.expr(e).cast("long").alias(c) for c, e in counts.items()])


def votes(rules: dict[str, tuple[str, str]] = RULES) -> Column:
    """One vote per rule: 1 good, -1 bad, 0 abstained."""
    return F.array(*[F.expr(f"case when {bad} then -1 when {good} then 1 else 0 end") for good, bad in rules.values()])


def pattern_posteriors(voted: DataFrame, pattern: str = "votes", rounds: int = 40) -> DataFrame:
    """Probability of a good text for every pattern of votes that occurs.

    There are at most 3 to the power of the number of rules patterns, whatever the
    number of texts, so their counts fit one row and the rounds run inside it.  A
    rule has two rates: how often it votes good on good texts and bad on bad ones.
    """
    counted = voted.groupBy(F.col(pattern).alias("v")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    row = counted.agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("p"))
    judged = """transform(p, x -> named_struct('v', x.v, 'n', x.n, 'g', 1 / (1 + exp(aggregate(
        sequence(0, size(x.v) - 1), ln(1 - s.prior) - ln(s.prior), (t, j) -> t + case get(x.v, j)
            when 1 then ln(1 - get(s.bad, j)) - ln(get(s.good, j))
            when -1 then ln(get(s.bad, j)) - ln(1 - get(s.good, j)) else 0D end)))))"""

    def total(value: str) -> str:
        return f"aggregate(e, 0D, (t, x) -> t + {value})"

    # Ten made-up votes, nine of them right, keep a rate off 0 and 1 when few texts speak for it.
    step = f"""transform(array({judged}), e -> named_struct(
        'prior', ({total("x.n * x.g")} + 1) / ({total("x.n")} + 2),
        'good', transform(s.good, (z, j) -> ({total("if(get(x.v, j) = 1, x.n * x.g, 0D)")} + 9) / ({total("if(get(x.v, j) <> 0, x.n * x.g, 0D)")} + 10)),
        'bad', transform(s.bad, (z, j) -> ({total("if(get(x.v, j) = -1, x.n * (1 - x.g), 0D)")} + 9) / ({total("if(get(x.v, j) <> 0, x.n * (1 - x.g), 0D)")} + 10))))[0]"""
    start = "named_struct('prior', 0.8D, 'good', transform(get(p, 0).v, x -> 0.9D), 'bad', transform(get(p, 0).v, x -> 0.6D))"
    fitted = row.select("p", F.expr(f"aggregate(sequence(1, {rounds}), {start}, (s, k) -> {step})").alias("s"))
    return (fitted.select(F.explode(F.expr(judged)).alias("x"))
            .select(F.col("x.v").alias(pattern), F.col("x.g").alias("quality_probability")))


def judge_quality(docs: DataFrame, text: str = "text", cut: float = 0.5) -> DataFrame:
    """Add the measures, ``quality_probability``, ``base_failed`` and ``kept``; the text is left out.

    Texts under 50 words, or with over half of their words in repeated windows, fail
    outright; the others are kept when their probability is ``cut`` or more.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    kept = [c for c in docs.columns if c != text]
    # The counts are read twice, for the patterns and for the result: keep them, not the texts.
    voted = with_measures(docs, text).select(*[c for c in kept if c.lower() not in MEASURES], *MEASURES, votes().alias("votes")).checkpoint()
    posterior = pattern_posteriors(voted)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (voted.join(F.broadcast(posterior), "votes", "left")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("quality_probability") >= cut)))
