"""Read-level helpers: Phred decoding, reverse complement and read ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def phred(qual) -> Column:
    """Phred+33 quality string -> ``array<int>``; empty string -> empty array."""
    q = _col(qual)
    return F.when(q == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(q, ""), lambda c: (F.ascii(c) - 33).cast("int"))
    )


def reverse_complement(seq) -> Column:
    """Reverse complement; case is kept and characters other than ACGT/acgt
    (such as N) are left as they are."""
    return F.reverse(F.translate(_col(seq), "ACGTacgt", "TGCAtgca"))


def read_id(header) -> Column:
    """First token of a FASTQ header (split on space or tab) without its ``@``."""
    token = F.regexp_extract(_col(header), r"^([^ \t]*)", 1)
    return F.regexp_replace(token, r"^@", "")


def base_id(header) -> Column:
    """Read id without a final mate suffix ``/1`` or ``/2``."""
    return F.regexp_replace(read_id(header), r"/[12]$", "")


def quality_below(q: int) -> str:
    """Regex character class of Phred+33 characters whose score is below q."""
    top = q + 33 - 1
    if top < 0:
        return "[^\\s\\S]"
    return "[\\x{0}-\\x{%x}]" % top
