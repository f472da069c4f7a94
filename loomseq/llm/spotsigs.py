"""Document fingerprints from chains of content words (SpotSigs).

A spot is a common word, a run of them, or the start of a sentence, line or
table cell, so that texts without common words have spots too.  Its signature
is the chain of the next content words.  A fingerprint is the set of a text's
signatures, as 32-bit hashes.

The likeness of two given sets is their Jaccard similarity, whatever their
lengths.

Defined results: an empty or null text has an empty fingerprint; a text too
short for a chain has one signature, of the whole text; equal fingerprints have likeness 1,
empty ones included.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
COMMON = (
    "a an and are as at be but by for from had has have he her his i in is it not of on or she that the their there they this to was we were which with you "
    "aber als am auch auf aus bei das dem den der des die ein eine einem einen einer er es für im ist mit nicht sich sie sind und von war wie wird zu zum zur "
    "au aux ce cette dans de du elle en est et il la le les leur mais ne nous ou par pas pour que qui sa se ses son sont sur un une vous "
    "al como con del el esta fue ha las lo los más no para pero por su sus todo una y").split()
CHAIN = 3


def common_word_pattern(words: tuple[str, ...] | list[str]) -> str:
    """An alternation of ``words``, grouped by first letter so that most words fail at once."""
    by_first: dict[str, list[str]] = {}
    for w in sorted(set(words)):
        by_first.setdefault(w[0], []).append(w[1:])
    return "|".join(f"{first}(?:{'|'.join(rest)})" for first, rest in by_first.items())


def signatures(text: Column, common: tuple[str, ...] | list[str] = tuple(COMMON), chain: int = CHAIN) -> Column:
    """The ascending distinct signatures of ``text``, an array of integers."""
    stops = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.!?|:;\n]*[.!?|:;\n][^\p{L}\p{N}]*", " . ")
    words = F.concat(F.lit(" . "), F.regexp_replace(stops, r"[^\p{L}\p{N}.]+", " "), F.lit(" "))
    # Runs of stops and common words become a bar, so a chain starts at every bar.
    marked = F.regexp_replace(F.regexp_replace(words, " +", " "), rf"(?: (?:\.|{common_word_pattern(common)})(?= ))++ ", "|")
    chains = F.regexp_extract_all(marked, F.lit(r"\|(?=([^ |]++" + r"[ |][^ |]++" * (chain - 1) + r")[ |])"), F.lit(1))
    found = F.sort_array(F.array_distinct(F.transform(chains, lambda c: F.hash(F.translate(c, "|", " ")))))
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<int>")).otherwise(
        F.aggregate(F.array(found), F.array().cast("array<int>"), lambda _, s: F.when(F.size(s) > 0, s).otherwise(F.array(F.hash(text)))))


def fingerprint(spots: Column) -> Column:
    """The signatures as text, eight hexadecimal digits each."""
    return F.array_join(F.transform(spots, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of signatures."""
    both = F.size(F.array_intersect(a, b))
    return F.when(a == b, 1.0).otherwise(both / (F.size(a) + F.size(b) - both))
