"""Finding license notices with ordered signature rules.

Hundreds of patterns (``license_rules``) run over a text's words.  A pattern is
only tried where all its key words occur, which one look at the text's set of
words tells, so most texts meet none.  Detections overlap, as a grant names a
license and a version follows its name: a detection that lies within another
one of equal or higher priority is dropped.  Detections that only touch or
partly overlap stay.

Besides, plain phrases are reported at every place where they stand.

Defined results: a null or empty text has no words and no detections; rows are
independent, so repeated rows repeat their result; an empty table gives an
empty one; columns of the input that share a name with an added one are
replaced.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomseq.llm import license_rules
from loomseq.llm.plain_words import plain_words

#: Phrases that name a license whatever surrounds them.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

FOUND = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("label", pa.string()), ("kind", pa.string())])
RESULT = pa.struct([("n_words", pa.int64()), ("places", pa.list_(FOUND)), ("detections", pa.list_(FOUND))])
RESULT_TYPE = ("struct<n_words:bigint,places:array<struct<start:bigint,end:bigint,label:string,kind:string>>,"
               "detections:array<struct<start:bigint,end:bigint,label:string,kind:string>>>")


@lru_cache(1)
def all_rules() -> list[license_rules.Rule]:
    return license_rules.rules()


@lru_cache(4)
def phrase_patterns(phrases: tuple[tuple[str, str], ...]) -> list[tuple[str, frozenset[bytes], re.Pattern[bytes]]]:
    return [(label, frozenset(p.encode().split()), license_rules.whole_words(re.escape(p))) for p, label in phrases]


def outermost(found: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """Spans (start, end, kind, label) without those inside another one of the same or a surer kind.

    Of equal spans of one kind the first label stays.
    """
    reach, kept = [-1] * len(license_rules.KINDS), []
    for start, end, kind, label in sorted(set(found), key=lambda s: (s[0], -s[1], *s[2:])):
        if max(reach[:kind + 1]) < end:
            kept.append((start, end, kind, label))
            reach[kind] = end
    return kept


def scan(text: bytes | None, phrases: tuple[tuple[str, str], ...]) -> dict:
    """Number of words, places of ``phrases`` and license detections of one text; places count words from 0."""
    words = plain_words(text)
    held, kinds = set(words), list(license_rules.KINDS)
    named = [(label, pattern) for label, needs, pattern in phrase_patterns(phrases) if needs <= held]
    tried = [rule for rule in all_rules() if rule.words <= held]
    if not named and not tried:
        return {"n_words": len(words), "places": [], "detections": []}
    line = b" " + b" ".join(words) + b" "
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)

    def spans(pattern: re.Pattern[bytes]) -> list[tuple[int, int]]:
        ends = [(m.start() - 1, m.end()) for m in pattern.finditer(line)]
        return [(int(a), int(b)) for a, b in np.searchsorted(gaps, np.array(ends, np.int64).reshape(-1, 2))]

    rows = lambda found: [{"start": a, "end": b, "label": label, "kind": kind} for a, b, kind, label in found]
    return {"n_words": len(words),
            "places": rows(sorted((a, b, "phrase", label) for label, pattern in named for a, b in spans(pattern))),
            "detections": rows((a, b, kinds[kind], label) for a, b, kind, label in
                               outermost([(a, b, r.kind, r.label) for r in tried for a, b in spans(r.pattern)]))}


def find_licenses(docs: DataFrame, text_column: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Add n_words, places (of ``phrases``) and detections to ``docs``.

    Both are arrays of (start, end, label, kind) in the order of the text,
    with places counted in words from 0 and the end excluded.
    """
    asked = tuple(phrases.items())

    def scanned(texts: pa.Array) -> pa.Array:
        return pa.array([scan(t.as_buffer().to_pybytes() if t.is_valid else None, asked) for t in texts], RESULT)

    found = docs.drop("n_words", "places", "detections").withColumn("_found", F.arrow_udf(scanned, RESULT_TYPE)(text_column))
    return found.select(*[c for c in found.columns if c != "_found"], "_found.*")


def license_score(places: Column, detections: Column) -> Column:
    """How sure it is that a text carries a license notice: that of its surest detection, 0 without any."""
    scores = F.create_map(*[F.lit(x) for pair in license_rules.KINDS.items() for x in pair])
    surest = F.array_max(F.transform(detections, lambda d: F.element_at(scores, d["kind"])))
    return F.coalesce(surest, F.when(F.size(places) > 0, license_rules.KINDS["name"]), F.lit(0.0))
