"""Quality-control metrics as long ``(sample, metric, value)`` tables.

Every metric is an integer that adds across chunks, so metrics of chunks can
be summed per sample.  Metric names follow the reports of the tools they
stand in for (aligner log, counter summaries, base-region metrics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomseq.functions.sam import aligned_blocks, cigar_introns, cigar_length, flag_set, nh_tag
from loomseq.operators.intervals import merge_intervals, overlap_join
from loomseq.sources.annotation import transcript_exons
from loomseq.sources.sam import with_sample

PRIMARY_EXCLUDE = 256 | 2048


def long_metrics(wide: DataFrame, metrics: dict[str, str], key: list[str] | None = None) -> DataFrame:
    """Unpivot metric columns into ``(*key, metric, value)`` rows, 0 for null."""
    key = key or ["sample"]
    cols = [F.struct(F.lit(name).alias("metric"), F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias("value"))
            for name, c in metrics.items()]
    return wide.select(*key, F.explode(F.array(*cols)).alias("m")).select(*key, "m.metric", "m.value")


def samples_of(alignments: DataFrame, by_chunk: bool = False) -> DataFrame:
    """Distinct samples (or chunks) of an alignments table."""
    from loomseq.functions.names import sample_name

    unit = F.col("chunk") if by_chunk else sample_name("chunk")
    return alignments.select(unit.alias("sample")).distinct()


# ----------------------------------------------------------------- aligner QC

MAPPING_METRICS = {
    "QC_STAR_Number_of_input_reads": "reads",
    "QC_STAR_Uniquely_mapped_reads_number": "unique",
    "QC_STAR_Number_of_reads_mapped_to_multiple_loci": "multi",
    "QC_STAR_Number_of_reads_mapped_to_too_many_loci": "too_many",
}


def mapping_qc(alignments: DataFrame) -> DataFrame:
    """Reads per sample that are uniquely mapped, mapped to multiple loci or
    to too many loci (unmapped with ``uT:A:3``), and all input reads."""
    d = with_sample(alignments)
    primary = (F.col("flag").bitwiseAND(PRIMARY_EXCLUDE) == 0)
    mapped = primary & ~flag_set(F.col("flag"), 4)
    per_read = d.groupBy("sample", "qname").agg(
        F.max(mapped.cast("int")).alias("mapped"),
        F.max(F.when(mapped, nh_tag(F.col("tags")))).alias("nh"),
        F.max((primary & F.coalesce(F.col("tags").rlike(r"(^|\t)uT:A:3(\t|$)"), F.lit(False))).cast("int"))
        .alias("too_many_tag"),
    )
    per_sample = per_read.groupBy("sample").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if((F.col("mapped") == 1) & (F.coalesce(F.col("nh"), F.lit(1)) == 1)).alias("unique"),
        F.count_if((F.col("mapped") == 1) & (F.col("nh") > 1)).alias("multi"),
        F.count_if((F.col("mapped") == 0) & (F.col("too_many_tag") == 1)).alias("too_many"),
    )
    return long_metrics(per_sample, MAPPING_METRICS)


PAIRING_METRICS = {
    "QC_HISAT_reads;_of_these:": "reads",
    "QC_HISAT_were_paired;_of_these:": "paired",
    "QC_HISAT_aligned_concordantly_0_times": "conc0",
    "QC_HISAT_aligned_concordantly_exactly_1_time": "conc1",
    "QC_HISAT_aligned_concordantly_>1_times": "conc_many",
    "QC_HISAT_pairs_aligned_concordantly_0_times;_of_these:": "conc0",
    "QC_HISAT_aligned_discordantly_1_time": "disc1",
    "QC_HISAT_pairs_aligned_0_times_concordantly_or_discordantly;_of_these:": "pairs_none",
    "QC_HISAT_mates_make_up_the_pairs;_of_these:": "mates",
    "QC_HISAT_aligned_0_times": "mates0",
    "QC_HISAT_aligned_exactly_1_time": "mates1",
    "QC_HISAT_aligned_>1_times": "mates_many",
    "QC_HISAT_were_unpaired;_of_these:": "unpaired",
}


def pairing_qc(alignments: DataFrame) -> DataFrame:
    """Pairing summary per sample, in the aligner summary's terms.

    A paired read (flag 1) aligned concordantly when its primary rows are a
    proper pair (flag 2) with both mates mapped: once when NH is 1, more than
    once otherwise.  A non-concordant pair with both mates mapped once is
    discordant.  The mates of the remaining pairs, and unpaired reads, are
    counted as aligned 0, 1 or more times.  Unpaired reads add to the three
    "aligned" rows as the aligner's single-end summary does.
    """
    d = with_sample(alignments)
    primary = d.filter(F.col("flag").bitwiseAND(PRIMARY_EXCLUDE) == 0)
    mapped = ~flag_set(F.col("flag"), 4)
    nh = nh_tag(F.col("tags"))
    per_mate = primary.groupBy("sample", "qname", F.when(flag_set(F.col("flag"), 128), 2).otherwise(1).alias("mate")).agg(
        F.max(flag_set(F.col("flag"), 1).cast("int")).alias("paired"),
        F.max((mapped & flag_set(F.col("flag"), 2)).cast("int")).alias("proper"),
        F.max(mapped.cast("int")).alias("mapped"),
        F.max(F.when(mapped, nh)).alias("nh"),
    )
    per_read = per_mate.groupBy("sample", "qname").agg(
        F.max("paired").alias("paired"),
        F.min("proper").alias("proper"),
        F.count(F.lit(1)).alias("mates_seen"),
        F.sum("mapped").alias("mapped_mates"),
        F.max("nh").alias("nh"),
        F.count_if((F.col("mapped") == 1) & (F.coalesce(F.col("nh"), F.lit(1)) == 1)).alias("once"),
        F.count_if((F.col("mapped") == 1) & (F.col("nh") > 1)).alias("many"),
    )
    is_paired = F.col("paired") == 1
    conc = is_paired & (F.col("proper") == 1) & (F.col("mapped_mates") == 2)
    conc1 = conc & (F.coalesce(F.col("nh"), F.lit(1)) == 1)
    disc = is_paired & ~conc & (F.col("mapped_mates") == 2) & (F.col("once") == 2)
    rest = is_paired & ~conc & ~disc
    # Mates of the remaining pairs: both mates are counted, seen or not.
    mates_once = F.when(rest, F.col("once")).otherwise(0)
    mates_many = F.when(rest, F.col("many")).otherwise(0)
    single = ~is_paired
    per_sample = per_read.groupBy("sample").agg(
        F.count(F.lit(1)).alias("reads"),
        F.count_if(is_paired).alias("paired"),
        F.count_if(is_paired & ~conc).alias("conc0"),
        F.count_if(conc1).alias("conc1"),
        F.count_if(conc & ~conc1).alias("conc_many"),
        F.count_if(disc).alias("disc1"),
        F.count_if(rest).alias("pairs_none"),
        (F.count_if(rest) * 2).alias("mates"),
        (F.count_if(rest) * 2 - F.sum(mates_once) - F.sum(mates_many)
         + F.count_if(single & (F.col("mapped_mates") == 0))).alias("mates0"),
        (F.sum(mates_once) + F.count_if(single & (F.col("once") > 0))).alias("mates1"),
        (F.sum(mates_many) + F.count_if(single & (F.col("once") == 0) & (F.col("many") > 0))).alias("mates_many"),
        F.count_if(single).alias("unpaired"),
    )
    return long_metrics(per_sample, PAIRING_METRICS)


# ----------------------------------------------------------------- counter QC

ASSIGNMENT_STATUSES = ["assigned", "unassigned_unmapped", "unassigned_multimapping",
                       "unassigned_nofeatures", "unassigned_ambiguity"]


def assignment_qc(assigned: DataFrame, statuses: list[str] = ASSIGNMENT_STATUSES) -> DataFrame:
    """Fragments per sample and status, ``QC_featureCount_<status>``, 0 included."""
    wide = assigned.groupBy("sample").agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in statuses]
    )
    return long_metrics(wide, {f"QC_featureCount_{s}": s for s in statuses})


OVERLAP_MODE_METRICS = ["no_feature", "ambiguous", "too_low_aQual", "not_aligned", "alignment_not_unique"]


def overlap_mode_qc(fragments: DataFrame) -> DataFrame:
    """Special counters of the union mode per sample, 0 included."""
    st = F.col("status")
    wide = fragments.groupBy("sample").agg(
        F.count_if(st.isNull() & (F.col("union_size") == 0)).alias("no_feature"),
        F.count_if(st.isNull() & (F.col("union_size") > 1)).alias("ambiguous"),
        F.count_if(st == "too_low_aQual").alias("too_low_aQual"),
        F.count_if(st == "not_aligned").alias("not_aligned"),
        F.count_if(st == "alignment_not_unique").alias("alignment_not_unique"),
    )
    return long_metrics(wide, {f"QC_HTSeq_{m}": m for m in OVERLAP_MODE_METRICS})


# ----------------------------------------------------------------- splices

SPLICE_MOTIF = {
    # (first two, last two) bases of an intron on the forward strand -> motif.
    ("GT", "AG"): "GT/AG", ("CT", "AC"): "GT/AG",
    ("GC", "AG"): "GC/AG", ("CT", "GC"): "GC/AG",
    ("AT", "AC"): "AT/AC", ("GT", "AT"): "AT/AC",
}


def introns(alignments: DataFrame, unique_primary: bool = True) -> DataFrame:
    """One row per N operation of the distinct mapped rows:
    ``sample, qname, flag, nh, contig, intron_start, intron_end``."""
    d = with_sample(alignments)
    mapped = ~flag_set(F.col("flag"), 4) & (F.col("cigar") != "*")
    if unique_primary:
        d = d.filter(mapped & (F.col("flag").bitwiseAND(PRIMARY_EXCLUDE) == 0)).filter(nh_tag(F.col("tags")) == 1)
    else:
        d = d.filter(mapped & (F.col("flag").bitwiseAND(2048) == 0))
    return d.select(
        "sample", "qname", "flag", nh_tag(F.col("tags")).alias("nh"), F.col("rname").alias("contig"),
        F.explode(cigar_introns(F.col("pos"), F.col("cigar"))).alias("i"),
    ).select("sample", "qname", "flag", "nh", "contig",
             F.col("i.start").alias("intron_start"), F.col("i.end").alias("intron_end"))


def genome_bases(points: DataFrame, tiles: DataFrame, pos_col: str, width: int = 2,
                 out: str = "bases") -> DataFrame:
    """Add ``out``: ``width`` genome bases from ``pos_col`` on ``contig``, upper-cased.

    Tiles are joined as intervals, so any tiling works; a window crossing a
    tile boundary is stitched from the two tiles.  Lookups are made once per
    distinct position.
    """
    t = tiles.select(F.col("contig").alias("t_contig"), F.col("start_pos").alias("t_start"),
                     (F.col("start_pos") + F.length("seq") - 1).alias("t_end"), F.upper("seq").alias("t_seq"))
    p = points.select(F.col("contig").alias("t_contig"), F.col(pos_col).alias("__p")).distinct()
    p = p.withColumn("__p_end", F.col("__p") + width - 1)
    j = overlap_join(p, t, ["t_contig"], ("__p", "__p_end"), ("t_start", "t_end"))
    piece = j.select(
        "t_contig", "__p", "t_start",
        F.substring(F.col("t_seq"), (F.greatest(F.col("__p"), F.col("t_start")) - F.col("t_start") + 1).cast("int"),
                    F.col("overlap").cast("int")).alias("piece"),
    )
    stitched = piece.groupBy("t_contig", "__p").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("t_start", "piece"))), lambda x: x["piece"]), "")
        .alias(out)
    ).select(F.col("t_contig").alias("contig"), F.col("__p").alias(pos_col), out)
    return points.join(stitched, ["contig", pos_col], "left")


def known_junctions(transcripts: DataFrame) -> DataFrame:
    """Gaps between consecutive exons of each transcript, 1-based closed."""
    ex = transcript_exons(transcripts)
    from pyspark.sql import Window

    w = Window.partitionBy("tx", "contig", "strand", "gene").orderBy("exon_no")
    gaps = ex.select("tx", "contig", "strand", "gene", "exon_no", "start", "end").withColumn(
        "next_start", F.lead("start").over(w)
    ).filter(F.col("next_start").isNotNull())
    return gaps.select("contig", (F.col("end") + 1).alias("intron_start"),
                       (F.col("next_start") - 1).alias("intron_end")).distinct()


def annotate_introns(distinct_introns: DataFrame, tiles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Motif and annotation status of distinct ``(contig, intron_start, intron_end)``."""
    donor = genome_bases(distinct_introns, tiles, "intron_start", out="donor")
    both = genome_bases(donor.withColumn("__acc", F.col("intron_end") - 1), tiles, "__acc",
                        out="acceptor").drop("__acc")
    motif = F.lit("Non-canonical")
    for (a, b), name in reversed(list(SPLICE_MOTIF.items())):
        motif = F.when((F.col("donor") == a) & (F.col("acceptor") == b), name).otherwise(motif)
    known = known_junctions(transcripts).withColumn("annotated", F.lit(True))
    return both.select("contig", "intron_start", "intron_end", motif.alias("motif")).join(
        known, ["contig", "intron_start", "intron_end"], "left"
    ).withColumn("annotated", F.coalesce("annotated", F.lit(False)))


SPLICE_METRICS = {
    "QC_STAR_Number_of_splices:_Total": "total",
    "QC_STAR_Number_of_splices:_Annotated_(sjdb)": "annotated",
    "QC_STAR_Number_of_splices:_GT/AG": "gt_ag",
    "QC_STAR_Number_of_splices:_GC/AG": "gc_ag",
    "QC_STAR_Number_of_splices:_AT/AC": "at_ac",
    "QC_STAR_Number_of_splices:_Non-canonical": "non_canonical",
}


def splice_junction_table(alignments: DataFrame, tiles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Per sample, each observed intron with motif, annotation and the unique
    and multi-mapped rows crossing it (secondary rows included)."""
    ints = introns(alignments, unique_primary=False)
    per = ints.groupBy("sample", "contig", "intron_start", "intron_end").agg(
        F.count_if(F.col("nh") == 1).alias("unique_reads"),
        F.count_if(F.col("nh") > 1).alias("multi_reads"),
    )
    keys = per.select("contig", "intron_start", "intron_end").distinct()
    ann = annotate_introns(keys, tiles, transcripts)
    return per.join(ann, ["contig", "intron_start", "intron_end"]).select(
        "sample", "contig", "intron_start", "intron_end", "motif", "annotated", "unique_reads", "multi_reads"
    )


def _beside(blocks: F.Column, intron: F.Column) -> F.Column:
    """Length of the shorter of the two blocks beside an intron, 0 where one is missing."""
    def length(ok) -> F.Column:
        return F.coalesce(F.array_max(F.transform(F.filter(blocks, ok), lambda b: b["end"] - b["start"] + 1)), F.lit(0))

    return F.least(length(lambda b: b["end"] + 1 == intron["start"]), length(lambda b: b["start"] - 1 == intron["end"]))


def novel_junctions(alignments: DataFrame, tiles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Per sample, the observed introns that no transcript has.

    ``motif, start_known, end_known`` (a known intron of the contig begins or ends
    there), the unique and multi-mapped rows crossing the intron, ``max_overhang``
    (the best row's shorter block beside it, in reference bases) and the number of
    ``samples`` with the intron.
    """
    mapped = ~flag_set(F.col("flag"), 4) & (F.col("cigar") != "*") & (F.col("flag").bitwiseAND(2048) == 0)
    rows = with_sample(alignments).filter(mapped).withColumn("blocks", aligned_blocks("pos", "cigar")).select(
        "sample", F.col("rname").alias("contig"), nh_tag("tags").alias("nh"),
        F.explode(F.transform(cigar_introns("pos", "cigar"), lambda i: F.struct(i["start"].alias("start"), i["end"].alias("end"),
                                                                                _beside(F.col("blocks"), i).alias("beside")))).alias("i"))
    place = ["contig", "intron_start", "intron_end"]
    per = rows.groupBy("sample", "contig", F.col("i.start").alias("intron_start"), F.col("i.end").alias("intron_end")).agg(
        F.count_if(F.col("nh") == 1).alias("unique_reads"), F.count_if(F.col("nh") > 1).alias("multi_reads"), F.max("i.beside").alias("max_overhang"))
    seen = per.groupBy(*place).agg(F.count(F.lit(1)).alias("samples"))
    novel = annotate_introns(seen.select(*place), tiles, transcripts).filter(~F.col("annotated")).drop("annotated")
    known = known_junctions(transcripts)
    for side in ("start", "end"):
        ends = known.select("contig", f"intron_{side}").distinct().withColumn(f"{side}_known", F.lit(True))
        novel = novel.join(ends, ["contig", f"intron_{side}"], "left").withColumn(f"{side}_known", F.coalesce(f"{side}_known", F.lit(False)))
    return per.join(novel.join(seen, place), place).select(
        "sample", *place, "motif", "start_known", "end_known", "unique_reads", "multi_reads", "max_overhang", "samples")


def splice_qc(alignments: DataFrame, tiles: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Splice counts per sample of unique primary alignments, 0 included."""
    ints = introns(alignments, unique_primary=True)
    per = ints.groupBy("sample", "contig", "intron_start", "intron_end").agg(F.count(F.lit(1)).alias("n"))
    keys = per.select("contig", "intron_start", "intron_end").distinct()
    ann = annotate_introns(keys, tiles, transcripts)
    j = per.join(ann, ["contig", "intron_start", "intron_end"])
    wide = j.groupBy("sample").agg(
        F.sum("n").alias("total"),
        F.sum(F.when(F.col("annotated"), F.col("n"))).alias("annotated"),
        F.sum(F.when(F.col("motif") == "GT/AG", F.col("n"))).alias("gt_ag"),
        F.sum(F.when(F.col("motif") == "GC/AG", F.col("n"))).alias("gc_ag"),
        F.sum(F.when(F.col("motif") == "AT/AC", F.col("n"))).alias("at_ac"),
        F.sum(F.when(F.col("motif") == "Non-canonical", F.col("n"))).alias("non_canonical"),
    )
    all_samples = samples_of(alignments)
    return long_metrics(all_samples.join(wide, "sample", "left"), SPLICE_METRICS)


# ----------------------------------------------------------------- base regions

def region_intervals(transcripts: DataFrame, ribosomal: DataFrame | None = None) -> DataFrame:
    """Disjoint ``(contig, region, start, end)`` for coding, exonic and
    transcribed bases of all transcripts (strand ignored).

    Coding intervals are exon parts inside the CDS; they lie within the exon
    intervals, which lie within the transcript spans.  ``ribosomal`` intervals
    (``contig, start, end``) come first, so they are part of all the others: what
    a region has beyond the one before it is its own.
    """
    ex = transcript_exons(transcripts)
    coding = ex.filter("coding").select(
        "contig", F.greatest("start", "cds_start").alias("start"), F.least("end", "cds_end").alias("end")
    ).filter(F.col("start") <= F.col("end"))
    exons = ex.select("contig", "start", "end")
    spans = transcripts.select("contig", F.col("tx_start").alias("start"), F.col("tx_end").alias("end"))
    named = [("coding", coding), ("exon", exons), ("span", spans)]
    if ribosomal is not None:
        named = [("ribosomal", ribosomal), *[(name, df.select("contig", "start", "end").unionByName(ribosomal)) for name, df in named]]
    parts = []
    for name, df in named:
        parts.append(merge_intervals(df, ["contig"]).withColumn("region", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


BASE_METRICS = {
    "QC_picard_pf_bases": "pf_bases",
    "QC_picard_pf_aligned_bases": "pf_aligned_bases",
    "QC_picard_coding_bases": "coding_bases",
    "QC_picard_utr_bases": "utr_bases",
    "QC_picard_intronic_bases": "intronic_bases",
    "QC_picard_intergenic_bases": "intergenic_bases",
}


def base_region_qc(alignments: DataFrame, transcripts: DataFrame, by_chunk: bool = False,
                   ribosomal: DataFrame | None = None) -> DataFrame:
    """Aligned bases per sample split into coding, UTR, intronic and
    intergenic, with total and aligned bases; 0 included.

    With ``ribosomal`` intervals (``contig, start, end``, 1-based closed) the bases
    inside them are counted apart and in no other region.
    """
    d = with_sample(alignments, by_chunk)
    rows = d.filter((F.col("flag").bitwiseAND(4 | PRIMARY_EXCLUDE) == 0) & (F.col("cigar") != "*"))
    totals = rows.groupBy("sample").agg(
        F.sum(cigar_length(F.col("cigar"), "MIS=X")).alias("pf_bases"),
        F.sum(cigar_length(F.col("cigar"), "M=X")).alias("pf_aligned_bases"),
    )
    blocks = rows.select(
        "sample", F.col("rname").alias("contig"),
        F.explode(aligned_blocks(F.col("pos"), F.col("cigar"), with_deletions=False)).alias("b"),
    ).select("sample", "contig", F.col("b.start").alias("b_start"), F.col("b.end").alias("b_end"))
    regions = region_intervals(transcripts, ribosomal).select(
        "contig", "region", F.col("start").alias("r_start"), F.col("end").alias("r_end")
    )
    ov = overlap_join(blocks, regions, ["contig"], ("b_start", "b_end"), ("r_start", "r_end"))
    by_region = ov.groupBy("sample").agg(
        F.sum(F.when(F.col("region") == "ribosomal", F.col("overlap"))).alias("ribosomal_ov"),
        F.sum(F.when(F.col("region") == "coding", F.col("overlap"))).alias("coding_ov"),
        F.sum(F.when(F.col("region") == "exon", F.col("overlap"))).alias("exon_ov"),
        F.sum(F.when(F.col("region") == "span", F.col("overlap"))).alias("span_ov"),
    )
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    wide = samples_of(alignments, by_chunk).join(totals, "sample", "left").join(by_region, "sample", "left").select(
        "sample",
        z("pf_bases").alias("pf_bases"),
        z("pf_aligned_bases").alias("pf_aligned_bases"),
        z("ribosomal_ov").alias("ribosomal_bases"),
        (z("coding_ov") - z("ribosomal_ov")).alias("coding_bases"),
        (z("exon_ov") - z("coding_ov")).alias("utr_bases"),
        (z("span_ov") - z("exon_ov")).alias("intronic_bases"),
        (z("pf_aligned_bases") - z("span_ov")).alias("intergenic_bases"),
    )
    apart = {} if ribosomal is None else {"QC_picard_ribosomal_bases": "ribosomal_bases"}
    return long_metrics(wide, BASE_METRICS | apart)


SPECIFICITIES = ("NONE", "FIRST_READ_TRANSCRIPTION_STRAND", "SECOND_READ_TRANSCRIPTION_STRAND")

STRAND_METRICS = {
    "QC_picard_correct_strand_reads": "correct",
    "QC_picard_incorrect_strand_reads": "incorrect",
    "QC_picard_ignored_reads": "ignored",
}


def strand_qc(alignments: DataFrame, transcripts: DataFrame, specificity: str = "NONE",
              by_chunk: bool = False) -> DataFrame:
    """Correct and incorrect strand reads per sample for one strand
    specificity; reads overlapping transcripts of both strands count in
    neither; ``NONE`` gives zeros."""
    d = with_sample(alignments, by_chunk)
    rows = d.filter((F.col("flag").bitwiseAND(4 | PRIMARY_EXCLUDE) == 0) & (F.col("cigar") != "*")).withColumn(
        "rid", F.struct(*[c for c in d.columns if c != "sample"])
    )
    rev = flag_set(F.col("flag"), 16) != flag_set(F.col("flag"), 128)
    blocks = rows.select(
        "sample", "rid", F.when(rev, "-").otherwise("+").alias("rstrand"), F.col("rname").alias("contig"),
        F.explode(aligned_blocks(F.col("pos"), F.col("cigar"), with_deletions=False)).alias("b"),
    ).select("sample", "rid", "rstrand", "contig", F.col("b.start").alias("b_start"), F.col("b.end").alias("b_end"))
    spans = merge_intervals(
        transcripts.select("contig", F.col("strand").alias("t_strand"), F.col("tx_start").alias("start"),
                           F.col("tx_end").alias("end")),
        ["contig", "t_strand"],
    ).select("contig", "t_strand", F.col("start").alias("t_start"), F.col("end").alias("t_end"))
    ov = overlap_join(blocks, spans, ["contig"], ("b_start", "b_end"), ("t_start", "t_end"))
    per_read = ov.groupBy("sample", "rid").agg(
        F.first("rstrand").alias("rstrand"),
        F.min("t_strand").alias("s_min"),
        F.max("t_strand").alias("s_max"),
    ).filter(F.col("s_min") == F.col("s_max"))
    if specificity == "FIRST_READ_TRANSCRIPTION_STRAND":
        correct = F.col("rstrand") == F.col("s_min")
    elif specificity == "SECOND_READ_TRANSCRIPTION_STRAND":
        correct = F.col("rstrand") != F.col("s_min")
    elif specificity == "NONE":
        correct = None
    else:
        raise ValueError(f"unknown strand specificity {specificity!r}")
    if correct is None:
        wide = samples_of(alignments, by_chunk).select("sample", F.lit(0).alias("correct"),
                                                       F.lit(0).alias("incorrect"))
    else:
        counts = per_read.groupBy("sample").agg(
            F.count_if(correct).alias("correct"), F.count_if(~correct).alias("incorrect")
        )
        wide = samples_of(alignments, by_chunk).join(counts, "sample", "left")
    return long_metrics(wide.withColumn("ignored", F.lit(0)), STRAND_METRICS)
