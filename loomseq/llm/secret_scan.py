"""Finding secrets: known formats, and strings too random to be words.

Three formats are matched as they stand: assignments to a password-like name,
access keys, and long hexadecimal strings.  Besides, every long token is a
candidate whose Shannon entropy is measured in a sliding window.  Moving the
window by one character only updates the counts of the character that leaves
and the one that enters.  A candidate counts as a secret when a window reaches
the threshold of the token's character class, unless an allow-list pattern
fits the whole token.

Positions are code points, end exclusive.  Defined results: a null or empty
text has no spans; rows are independent, so repeated rows repeat their result;
an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: These match maximal runs, so the least length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+"
WINDOW = 20
#: Bits per character that a window must reach, by the token's character class.
HEX_CLASS, HEX_BITS, MIXED_BITS = r"^[0-9A-Fa-f]+$", 3.0, 3.8
#: Tokens that are words or paths, numbers or dates, or lower-case names with parts.
ALLOWED = (r"^[A-Za-z/_-]+$", r"^[0-9/_+-]+$", r"^[a-z]+([_/-][a-z0-9]{1,12})+$")

SPANS = "array<struct<start:int,kind:int,end:int>>"


def _match_spans(text: Column, pattern: str, kind: int, ok=None) -> Column:
    """Spans of the matches that pass ``ok(match)``; the text between matches gives their places."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(F.slice(F.split(text, pattern, -1), 1, F.size(found)).alias("gap"), found.alias("match"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        spans = F.concat(acc["spans"], span)
        return F.struct(end.alias("at"), (spans if ok is None else F.when(ok(x["match"]), spans).otherwise(acc["spans"])).alias("spans"))

    none = F.array().cast(SPANS)
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, first, step, lambda acc: acc["spans"])).otherwise(none)


def window_entropy_reaches(token: Column, bits: Column, window: int = WINDOW) -> Column:
    """Whether ``window`` neighbouring characters of ``token`` have ``bits`` bits of entropy each.

    With counts c the entropy is log2(window) - sum(c * log2(c)) / window, so
    only that sum is carried from window to window.
    """
    part = lambda c: F.when(c > 1, c * F.log2(c)).otherwise(0.0)
    count = lambda chars, c: F.size(F.filter(chars, lambda x: x == c))
    least = (F.log2(F.lit(window)) - bits) * window
    chars = F.split(token, "")
    head = F.slice(chars, 1, window)
    first = F.aggregate(F.array_distinct(head), F.lit(0.0), lambda s, c: s + part(count(head, c)))

    def move(s: Column, i: Column) -> Column:
        kept = F.slice(chars, i + 1, window - 1)
        out, into = count(kept, F.get(chars, i - 1)), count(kept, F.get(chars, i + window - 1))
        return F.when(s <= least, s).otherwise(s - part(out + 1) + part(out) + part(into + 1) - part(into))

    moves = F.filter(F.sequence(F.lit(1), F.greatest(F.length(token) - window, F.lit(1))), lambda i: i <= F.length(token) - window)
    return F.aggregate(moves, first, move) <= least


def find_secrets(docs: DataFrame, text_column: str = "text", allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add ``base_spans`` (known formats) and ``spans`` (with random strings) to ``docs``.

    Both are arrays of (start, kind, end), sorted; kind is an index of ``KINDS``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    long_enough = lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 6

    def random(token: Column) -> Column:
        word = F.lit(False)
        for pattern in allowed:
            word = word | token.rlike(pattern)
        return ~word & window_entropy_reaches(token, F.when(token.rlike(HEX_CLASS), HEX_BITS).otherwise(MIXED_BITS))

    clear = lambda x: ~F.exists("base_spans", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    return (docs.drop("base_spans", "spans")
            .withColumn("base_spans", F.sort_array(F.concat(
                _match_spans(text, ASSIGN, 0, long_enough), _match_spans(text, ACCESS, 1), _match_spans(text, HEX, 2))))
            .withColumn("spans", _match_spans(text, CANDIDATE, 3, random))
            .withColumn("spans", F.sort_array(F.concat("base_spans", F.filter("spans", clear)))))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """``text`` with every span, or run of overlapping spans, replaced by ``mark``."""
    def step(acc: Column, s: Column) -> Column:
        out = F.when(s["start"] >= acc["at"], F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark))).otherwise(acc["out"])
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), out.alias("out"))

    first = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    tail = lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, first, step, tail)).otherwise(text)
