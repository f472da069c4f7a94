"""Names derived from paths and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sample_name(path) -> Column:
    """Sample of a chunk or report path.

    The base name (after the last ``/``) is cut before its first ``.``; when
    the rest still holds ``_part`` it is cut before the last ``_part``.
    ``d/X_1_part0.fastq.gz`` -> ``X_1``; ``a_part1_part2.fq.gz`` -> ``a_part1``.
    """
    base = F.substring_index(_col(path), "/", -1)
    stem = F.substring_index(base, ".", 1)
    return F.regexp_replace(stem, r"(?s)^(.*)_part.*$", "$1")


def run_of_file(path) -> Column:
    """Run id of a FASTQ file name: the stem before its first ``.`` without a
    trailing mate suffix ``_1``/``_2``."""
    base = F.substring_index(_col(path), "/", -1)
    stem = F.substring_index(base, ".", 1)
    return F.regexp_replace(stem, r"_[12]$", "")


def mate_of_file(path) -> Column:
    """1 or 2 for ``<run>_1.<ext>`` / ``<run>_2.<ext>`` files, else null."""
    base = F.substring_index(_col(path), "/", -1)
    stem = F.substring_index(base, ".", 1)
    digit = F.regexp_extract(stem, r"_([12])$", 1)
    return F.when(digit != "", digit.cast("int"))


def chunk_name(file_name, n) -> Column:
    """Name of the n-th chunk of an input file.

    A final ``.gz`` is dropped, the rest split at its last ``.`` into prefix and
    extension, and the name rebuilt as ``prefix_part<n>.ext.gz``.
    """
    rest = F.regexp_replace(_col(file_name), r"\.gz$", "")
    has_ext = rest.contains(".")
    prefix = F.when(has_ext, F.regexp_extract(rest, r"(?s)^(.*)\.[^.]*$", 1)).otherwise(rest)
    ext = F.when(has_ext, F.regexp_extract(rest, r"\.([^.]*)$", 1))
    n_str = _col(n).cast("string")
    return F.when(
        has_ext, F.concat(prefix, F.lit("_part"), n_str, F.lit("."), ext, F.lit(".gz"))
    ).otherwise(F.concat(prefix, F.lit("_part"), n_str, F.lit(".gz")))


def clean_label(label) -> Column:
    """A report label with spaces and ``|`` stripped from both ends."""
    return F.regexp_replace(_col(label), r"^[ |]+|[ |]+$", "")


# Metric-name prefixes, one per tool whose reports become QC rows.
METRIC_PREFIX = {
    "STAR": "QC_STAR_",
    "HISAT": "QC_HISAT_",
    "featureCount": "QC_featureCount_",
    "HTSeq": "QC_HTSeq_",
    "picard": "QC_picard_",
}


def metric_name(tool, label) -> Column:
    """QC metric name for a tool and its raw report label.

    STAR and HISAT keep the label's case with spaces as ``_``; featureCounts and
    picard lower-case it; HTSeq drops the leading ``__``.
    """
    t = _col(tool)
    lab = clean_label(label)
    return (
        F.when(t == "STAR", F.concat(F.lit("QC_STAR_"), F.replace(lab, F.lit(" "), F.lit("_"))))
        .when(t == "HISAT", F.concat(F.lit("QC_HISAT_"), F.replace(lab, F.lit(" "), F.lit("_"))))
        .when(t == "featureCount", F.concat(F.lit("QC_featureCount_"), F.lower(lab)))
        .when(t == "HTSeq", F.concat(F.lit("QC_HTSeq_"), F.regexp_replace(lab, r"^__", "")))
        .when(t == "picard", F.concat(F.lit("QC_picard_"), F.lower(lab)))
    )
