"""Assigning fragments to genes and counting them.

Two rule sets are provided:

* ``assign_fragments`` - a fragment counts for a gene when its aligned blocks
  share at least one base with exactly one gene, or when exactly one gene is
  hit by both mates and the others by one.  Multi-mapping fragments are
  skipped (or, in fractional mode, each locus adds 1/NH).
* ``assign_by_overlap_mode`` - per aligned base, the set of genes covering it;
  union, intersection-strict and intersection-nonempty folds of those sets;
  a fragment counts when exactly one gene results.

Both work on alignments partitioned by ``(sample, qname)`` (see
``sources.sam.with_sample``), so the per-fragment folds need no further
shuffle; the only other exchange is the final ``(sample, gene)`` count, which
is pre-aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomseq.functions.sam import aligned_blocks, cigar_length, flag_set, nh_tag, tag_int
from loomseq.operators.intervals import merge_intervals, overlap_join
from loomseq.sources.sam import with_sample

PRIMARY_EXCLUDE = 256 | 2048


def gene_regions(exons: DataFrame, stranded: bool = False) -> DataFrame:
    """Each gene's exons merged into disjoint intervals per contig (and strand).

    Overlapping exons of one gene count once, so summing overlaps against
    these regions gives the bases a gene covers.
    """
    keys = ["gene", "contig"] + (["strand"] if stranded else [])
    merged = merge_intervals(
        exons.select(*keys, F.col("start_pos").alias("start"), F.col("end_pos").alias("end")),
        keys,
    )
    return merged.withColumnRenamed("start", "g_start").withColumnRenamed("end", "g_end")


def _mate(flag_col):
    return F.when(flag_set(flag_col, 128), 2).otherwise(1)


def fragment_rows(alignments: DataFrame, keep_secondary: bool = False, by_chunk: bool = False) -> DataFrame:
    """Distinct rows with sample, mate, mapping state and NH, partitioned by
    fragment.  Secondary and supplementary rows are dropped unless asked for."""
    d = with_sample(alignments, by_chunk)
    if not keep_secondary:
        d = d.filter(F.col("flag").bitwiseAND(PRIMARY_EXCLUDE) == 0)
    return d.select(
        "sample", "qname", "flag", "rname", "pos", "mapq", "cigar", "tags", "chunk", "rnext", "pnext", "tlen",
        _mate(F.col("flag")).alias("mate"),
        ((~flag_set(F.col("flag"), 4)) & (F.col("cigar") != "*") & (F.col("rname") != "*")).alias("mapped"),
        nh_tag(F.col("tags")).alias("nh"),
    )


def _fragment_genes(rows: DataFrame, exons: DataFrame, locus_col=None, strand: str = "none", every_gene: bool = False) -> DataFrame:
    """Per fragment (and locus): mapping state and the genes hit, with the
    number of mates hitting each.

    Every row goes through one pipeline - its blocks (none for rows that do
    not count) left-outer-joined with the genes' merged exons - and is folded
    with duplicate-insensitive aggregates, so both folds run on the single
    ``(sample, qname)`` partitioning of the rows.
    """
    keys = ["sample", "qname"] + ([locus_col] if locus_col else [])
    stranded = strand != "none"
    regions = gene_regions(exons, stranded=stranded)
    use = F.col("mapped")
    rstrand = _read_strand(F.col("flag"))
    if strand == "reverse":
        rstrand = F.when(rstrand == "+", "-").otherwise("+")
    join_keys = ["contig", "strand"] if stranded else ["contig"]
    blocks = rows.select(
        *keys, "mate", "nh", "mapq", "mapped", F.col("rname").alias("contig"), rstrand.alias("strand"),
        F.explode_outer(F.when(use, aligned_blocks(F.col("pos"), F.col("cigar"), True))).alias("b"),
    ).select(*keys, "mate", "nh", "mapq", "mapped", *join_keys,
             F.col("b.start").alias("b_start"), F.col("b.end").alias("b_end"))
    hits = overlap_join(blocks, regions, join_keys, ("b_start", "b_end"), ("g_start", "g_end"), how="left")
    per_gene = hits.groupBy(*keys, "gene").agg(
        F.max(F.col("mapped").cast("int")).alias("m"),
        F.max(F.when(F.col("mapped"), F.col("nh"))).alias("nh"),
        F.max(F.when(F.col("mapped"), F.col("mapq"))).alias("mapq"),
        (F.min("mate") != F.max("mate")).alias("both"),
    )
    known = F.col("gene").isNotNull()
    return per_gene.groupBy(*keys).agg(
        F.max("m").cast("boolean").alias("any_mapped"),
        F.coalesce(F.max("nh"), F.lit(1)).alias("frag_nh"),
        F.max("mapq").alias("best_mapq"),
        *([F.collect_list("gene").alias("genes")] if every_gene else []),
        F.count("gene").alias("n_genes"),
        F.count_if(known & F.col("both")).alias("n_both"),
        F.max("gene").alias("any_gene"),
        F.max(F.when(known & F.col("both"), F.col("gene"))).alias("both_gene"),
    )


def _one_gene(n_genes, n_both):
    return F.when(n_genes == 1, F.col("any_gene")).when((n_genes > 1) & (n_both == 1), F.col("both_gene"))


def assign_fragments(alignments: DataFrame, exons: DataFrame, by_chunk: bool = False,
                     strand: str = "none", min_mapq: int = 0, multi_overlap: bool = False) -> DataFrame:
    """Fragment status and gene under the one-gene rule.

    Returns ``sample, qname, status, gene`` with status one of ``assigned``,
    ``unassigned_unmapped``, ``unassigned_multimapping``,
    ``unassigned_nofeatures`` or ``unassigned_ambiguity`` (first that applies).
    Every distinct ``(sample, qname)`` of the alignments is one fragment; with
    ``by_chunk`` the chunk takes the place of the sample.  Only primary rows
    count as mapped.  ``strand`` is ``none``, ``forward`` (a mate hits genes on
    the fragment's strand: mate 1's, mate 2 reversed) or ``reverse``.

    With ``min_mapq``, fragments without a mapped mate of at least that quality
    are ``unassigned_mappingquality``, which comes before multi-mapping.  With
    ``multi_overlap`` no fragment is ambiguous: ``genes`` takes the place of
    ``gene`` and lists every gene that either mate hits.
    """
    if strand not in ("none", "forward", "reverse"):
        raise ValueError(f"unknown strandedness {strand!r}")
    rows = fragment_rows(alignments, keep_secondary=True, by_chunk=by_chunk).withColumn(
        "mapped", F.col("mapped") & (F.col("flag").bitwiseAND(PRIMARY_EXCLUDE) == 0))
    frag = _fragment_genes(rows, exons, strand=strand, every_gene=multi_overlap)
    n_genes, n_both = F.col("n_genes"), F.col("n_both")
    gene = _one_gene(n_genes, n_both)
    status = (
        F.when(~F.col("any_mapped"), "unassigned_unmapped")
        .when(F.lit(min_mapq > 0) & (F.col("best_mapq") < min_mapq), "unassigned_mappingquality")
        .when(F.col("frag_nh") > 1, "unassigned_multimapping")
        .when(n_genes == 0, "unassigned_nofeatures")
        .when(F.lit(not multi_overlap) & gene.isNull(), "unassigned_ambiguity")
        .otherwise("assigned")
    )
    if multi_overlap:
        return frag.select("sample", "qname", status.alias("status"), F.when(status == "assigned", F.col("genes")).alias("genes"))
    return frag.select("sample", "qname", status.alias("status"),
                       F.when(status == "assigned", gene).alias("gene"))


def count_assigned(assigned: DataFrame) -> DataFrame:
    """``(sample, gene, count)`` for assigned fragments, count > 0; a fragment
    with several ``genes`` adds 1 to each."""
    if "genes" in assigned.columns:
        assigned = assigned.withColumn("gene", F.explode("genes"))
    return (
        assigned.filter(F.col("status") == "assigned")
        .groupBy("sample", "gene")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def count_reads_per_gene(alignments: DataFrame, exons: DataFrame, by_chunk: bool = False) -> DataFrame:
    """Fragments per ``(sample, gene)`` under the one-gene rule."""
    return count_assigned(assign_fragments(alignments, exons, by_chunk))


def sum_partials(partials: DataFrame) -> DataFrame:
    """Per-chunk partial counts ``(sample=chunk, gene, count)`` summed per
    sample, with the number of chunks that contributed."""
    from loomseq.functions.names import sample_name

    return partials.groupBy(sample_name("sample").alias("sample"), "gene").agg(
        F.sum("count").alias("count"), F.count(F.lit(1)).cast("int").alias("chunks"))


def count_fractional(alignments: DataFrame, exons: DataFrame) -> DataFrame:
    """Counts with multi-mapping fragments included, each locus adding 1/NH.

    A locus is a fragment's rows (primary and secondary) with one ``HI:i:``
    value, or each row when the tag is absent.  Each locus is assigned by the
    one-gene rule; unique fragments add 1.
    """
    rows = fragment_rows(alignments, keep_secondary=True).filter(F.col("flag").bitwiseAND(2048) == 0)
    primary_mapped = F.col("mapped") & (F.col("flag").bitwiseAND(256) == 0)
    nh = rows.groupBy("sample", "qname").agg(
        F.coalesce(F.max(F.when(primary_mapped, F.col("nh"))),
                   F.max(F.when(F.col("mapped"), F.col("nh"))), F.lit(1)).alias("frag_nh")
    )
    rows = rows.join(nh, ["sample", "qname"])
    hi = tag_int(F.col("tags"), "HI")
    row_key = F.concat_ws("|", F.col("flag").cast("string"), F.col("rname"), F.col("pos").cast("string"),
                          F.col("cigar"), F.col("tags"))
    # A unique fragment is one locus: its primary rows.
    rows = rows.filter((F.col("frag_nh") > 1) | (F.col("flag").bitwiseAND(256) == 0)).withColumn(
        "locus",
        F.when(F.col("frag_nh") <= 1, F.lit("U"))
        .when(hi.isNotNull(), F.concat(F.lit("HI"), hi.cast("string")))
        .otherwise(F.concat(F.lit("R"), row_key)),
    )
    hits = _fragment_genes(rows, exons, locus_col="locus")
    gene = _one_gene(F.col("n_genes"), F.col("n_both"))
    per_locus = hits.select("sample", "qname", "locus", gene.alias("gene")).filter(F.col("gene").isNotNull())
    weighted = per_locus.join(nh, ["sample", "qname"]).withColumn(
        "w", F.lit(1.0) / F.greatest(F.col("frag_nh"), F.lit(1)).cast("double")
    )
    return weighted.groupBy("sample", "gene").agg(F.sum("w").alias("count")).filter(F.col("count") > 0)


# ---------------------------------------------------------------- overlap modes

MODES = ("union", "intersection-strict", "intersection-nonempty")

# Name of the all-genes region set; a control character no gene name has.
ANY_GENE = "\u0001any"


def _read_strand(flag_col):
    rev = flag_set(flag_col, 16)
    flipped = rev != flag_set(flag_col, 128)
    return F.when(flipped, "-").otherwise("+")


def overlap_mode_fragments(alignments: DataFrame, exons: DataFrame, strand: str = "forward",
                           min_mapq: int = 10, by_chunk: bool = False) -> DataFrame:
    """Per fragment: skip status and the gene of each overlap mode.

    Returns ``sample, qname, status, union_gene, strict_gene, nonempty_gene``.
    ``status`` is ``not_aligned``, ``alignment_not_unique``, ``too_low_aQual``
    or null for fragments that reach the gene-set stage; the mode genes are
    set only when exactly one gene results.  ``union_size`` tells no feature
    (0) from ambiguous (> 1) in union mode.

    Per gene the covered aligned bases are summed against the gene's merged
    exons; a gene is in the union when it covers any base, in the strict
    intersection when it covers every aligned base, and in the non-empty
    intersection when it covers every base that some gene covers.
    """
    rows = fragment_rows(alignments, keep_secondary=False, by_chunk=by_chunk)
    stranded = strand != "none"
    rstrand = _read_strand(F.col("flag"))
    if strand == "reverse":
        rstrand = F.when(rstrand == "+", "-").otherwise("+")
    row_key = F.xxhash64("flag", "rname", "pos", "cigar", "mapq", "tags", "chunk", "rnext", "pnext", "tlen")
    aligned = F.when(F.col("mapped"), cigar_length(F.col("cigar"), "M=X")).otherwise(0)
    keys = ["contig", "strand"] if stranded else ["contig"]
    blocks = rows.select(
        "sample", "qname", "mapped", "nh", "mapq", F.col("rname").alias("contig"), rstrand.alias("strand"),
        F.struct(row_key.alias("k"), aligned.alias("n")).alias("row"),
        F.explode_outer(F.when(F.col("mapped"), aligned_blocks(F.col("pos"), F.col("cigar"), with_deletions=False)))
        .alias("b"),
    ).select("sample", "qname", "mapped", "nh", "mapq", *keys, "row",
             F.col("b.start").alias("b_start"), F.col("b.end").alias("b_end"))
    per_gene_regions = gene_regions(exons, stranded=stranded)
    # The union of all genes' exons, under a name no gene has, gives the bases
    # covered by some gene.
    any_gene = merge_intervals(
        exons.select(*keys, F.col("start_pos").alias("start"), F.col("end_pos").alias("end")), keys
    ).select(F.lit(ANY_GENE).alias("gene"), *keys, F.col("start").alias("g_start"), F.col("end").alias("g_end"))
    regions = per_gene_regions.select("gene", *keys, "g_start", "g_end").unionByName(any_gene)
    hits = overlap_join(blocks, regions, keys, ("b_start", "b_end"), ("g_start", "g_end"), how="left")
    per_gene = hits.groupBy("sample", "qname", "gene").agg(
        F.max(F.col("mapped").cast("int")).alias("m"),
        F.max(F.when(F.col("mapped"), F.col("nh"))).alias("nh"),
        F.min(F.when(F.col("mapped"), F.col("mapq"))).alias("mq"),
        F.collect_set(F.when(F.col("mapped"), F.col("row"))).alias("rows"),
        F.sum("overlap").alias("cov"),
    )
    real = F.col("gene").isNotNull() & (F.col("gene") != ANY_GENE)
    j = per_gene.groupBy("sample", "qname").agg(
        F.max("m").cast("boolean").alias("any_mapped"),
        F.coalesce(F.max("nh"), F.lit(1)).alias("frag_nh"),
        F.coalesce(F.min("mq"), F.lit(255)).alias("min_mapq"),
        F.aggregate(F.array_distinct(F.flatten(F.collect_list("rows"))), F.lit(0).cast("bigint"),
                    lambda acc, r: acc + r["n"]).alias("aligned_bases"),
        F.coalesce(F.sum(F.when(F.col("gene") == ANY_GENE, F.col("cov"))), F.lit(0)).alias("nonempty_bases"),
        F.collect_list(F.when(real, F.struct("gene", F.col("cov").cast("bigint").alias("cov")))).alias("genes"),
    )
    genes = F.col("genes")
    ne = F.col("nonempty_bases")
    union_set = F.filter(genes, lambda g: g["cov"] > 0)
    strict_set = F.filter(genes, lambda g: g["cov"] == F.col("aligned_bases"))
    nonempty_set = F.filter(genes, lambda g: (g["cov"] == ne) & (ne > 0))

    def only(arr):
        return F.when(F.size(arr) == 1, arr.getItem(0)["gene"])

    status = (
        F.when(~F.col("any_mapped"), "not_aligned")
        .when(F.col("frag_nh") > 1, "alignment_not_unique")
        .when(F.col("min_mapq") < min_mapq, "too_low_aQual")
    )
    return j.select(
        "sample", "qname", status.alias("status"),
        F.size(union_set).alias("union_size"),
        only(union_set).alias("union_gene"),
        only(strict_set).alias("strict_gene"),
        only(nonempty_set).alias("nonempty_gene"),
    )


def count_by_overlap_mode(fragments: DataFrame) -> DataFrame:
    """``(mode, sample, gene, count)`` of counted fragments for all three modes."""
    ok = fragments.filter(F.col("status").isNull())
    stacked = ok.select(
        "sample",
        F.explode(F.array(
            F.struct(F.lit("union").alias("mode"), F.col("union_gene").alias("gene")),
            F.struct(F.lit("intersection-strict").alias("mode"), F.col("strict_gene").alias("gene")),
            F.struct(F.lit("intersection-nonempty").alias("mode"), F.col("nonempty_gene").alias("gene")),
        )).alias("m"),
    ).select("sample", "m.mode", "m.gene").filter(F.col("gene").isNotNull())
    return stacked.groupBy("mode", "sample", "gene").agg(F.count(F.lit(1)).alias("count"))
