"""Scalar column helpers; each returns a ``Column`` built from Spark functions."""

from loomseq.functions.names import chunk_name, metric_name, sample_name
from loomseq.functions.reads import base_id, phred, read_id, reverse_complement
from loomseq.functions.sam import (
    FLAG_BITS,
    aligned_blocks,
    cigar_introns,
    cigar_length,
    flag_set,
    nh_tag,
    tag_int,
)

__all__ = [
    "FLAG_BITS",
    "aligned_blocks",
    "base_id",
    "chunk_name",
    "cigar_introns",
    "cigar_length",
    "flag_set",
    "nh_tag",
    "phred",
    "read_id",
    "reverse_complement",
    "sample_name",
    "tag_int",
]
