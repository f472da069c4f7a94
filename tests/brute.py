"""Brute-force Python versions of the counting rules, written row by row
for comparison with the Spark jobs on small inputs."""

from __future__ import annotations

import re
from collections import defaultdict

import pandas as pd

CIGAR = re.compile(r"(\d+)([MIDNSHP=X])")


def sample_of(path: str) -> str:
    base = path.rsplit("/", 1)[-1].split(".", 1)[0]
    i = base.rfind("_part")
    return base[:i] if i >= 0 else base


def nh_of(tags) -> int:
    if tags is None:
        return 1
    m = re.search(r"(?:^|\t)NH:i:(\d+)", tags)
    return int(m.group(1)) if m else 1


def blocks(pos: int, cigar: str, inside: str = "M=XD") -> list[tuple[int, int]]:
    out, ref = [], pos
    for n, op in CIGAR.findall(cigar):
        n = int(n)
        if op in inside and n > 0:
            if out and out[-1][1] + 1 == ref:
                out[-1] = (out[-1][0], ref + n - 1)
            else:
                out.append((ref, ref + n - 1))
        if op in "M=XDN":
            ref += n
    return out


def gene_name(attrs: str):
    m = re.search(r'(?:^|;)\s*gene_name\s+(?:"([^"]*)"|([^;\s]+))', attrs)
    if not m:
        return None
    return m.group(1) if m.group(1) is not None else m.group(2)


def exons(annotations: pd.DataFrame) -> pd.DataFrame:
    ex = annotations[annotations["feature"] == "exon"].copy()
    ex["gene"] = ex["attributes"].map(gene_name)
    ex = ex[ex["gene"].notna() & (ex["gene"] != "")]
    return ex[["gene", "contig", "start_pos", "end_pos", "strand"]].drop_duplicates()


def _by_contig(ex: pd.DataFrame):
    d = defaultdict(list)
    for r in ex.itertuples(index=False):
        d[r.contig].append((r.start_pos, r.end_pos, r.gene, r.strand))
    return d


def assign(alignments: pd.DataFrame, ex: pd.DataFrame, strand: str = "none") -> dict:
    """``(sample, qname) -> (status, gene)`` under the one-gene rule."""
    idx = _by_contig(ex)
    al = alignments.drop_duplicates().copy()
    al["sample"] = al["chunk"].map(sample_of)
    out = {}
    for key, grp in al.groupby(["sample", "qname"]):
        prim = grp[(grp["flag"] & 2304) == 0]
        mapped = prim[((prim["flag"] & 4) == 0) & (prim["cigar"] != "*") & (prim["rname"] != "*")]
        if mapped.empty:
            out[key] = ("unassigned_unmapped", None)
            continue
        if max(nh_of(t) for t in mapped["tags"]) > 1:
            out[key] = ("unassigned_multimapping", None)
            continue
        mates = defaultdict(set)
        for r in mapped.itertuples(index=False):
            mate = 2 if r.flag & 128 else 1
            read_strand = "-" if bool(r.flag & 16) != bool(r.flag & 128) else "+"
            if strand == "reverse":
                read_strand = "+" if read_strand == "-" else "-"
            for bs, be in blocks(r.pos, r.cigar):
                for es, ee, g, gs in idx.get(r.rname, []):
                    if bs <= ee and es <= be and (strand == "none" or gs == read_strand):
                        mates[g].add(mate)
        if not mates:
            out[key] = ("unassigned_nofeatures", None)
        elif len(mates) == 1:
            out[key] = ("assigned", next(iter(mates)))
        else:
            both = [g for g, m in mates.items() if len(m) == 2]
            out[key] = ("assigned", both[0]) if len(both) == 1 else ("unassigned_ambiguity", None)
    return out


def counts(assigned: dict) -> dict:
    c = defaultdict(int)
    for (sample, _q), (status, gene) in assigned.items():
        if status == "assigned":
            c[(sample, gene)] += 1
    return dict(c)


def overlap_modes(alignments: pd.DataFrame, ex: pd.DataFrame, min_mapq: int = 10) -> dict:
    """``(mode, sample, gene) -> count`` by per-base gene sets, forward strand."""
    by = defaultdict(list)
    for r in ex.itertuples(index=False):
        by[(r.contig, r.strand)].append((r.start_pos, r.end_pos, r.gene))
    al = alignments.drop_duplicates().copy()
    al["sample"] = al["chunk"].map(sample_of)
    res = defaultdict(int)
    for (sample, _q), grp in al.groupby(["sample", "qname"]):
        prim = grp[(grp["flag"] & 2304) == 0]
        mapped = prim[((prim["flag"] & 4) == 0) & (prim["cigar"] != "*") & (prim["rname"] != "*")]
        if mapped.empty or max(nh_of(t) for t in mapped["tags"]) > 1 or (mapped["mapq"] < min_mapq).any():
            continue
        sets = []
        for r in mapped.itertuples(index=False):
            rev = bool(r.flag & 16) != bool(r.flag & 128)
            strand = "-" if rev else "+"
            feats = by.get((r.rname, strand), [])
            for bs, be in blocks(r.pos, r.cigar, "M=X"):
                for p in range(bs, be + 1):
                    sets.append({g for s, e, g in feats if s <= p <= e})
        union = set().union(*sets) if sets else set()
        strict = set.intersection(*sets) if sets else set()
        nonempty_sets = [s for s in sets if s]
        nonempty = set.intersection(*nonempty_sets) if nonempty_sets else set()
        for mode, gs in (("union", union), ("intersection-strict", strict), ("intersection-nonempty", nonempty)):
            if len(gs) == 1:
                res[(mode, sample, next(iter(gs)))] += 1
    return dict(res)


def fractional(alignments: pd.DataFrame, ex: pd.DataFrame) -> dict:
    """``(sample, gene) -> count`` with each locus of a multi-mapper adding 1/NH."""
    idx = _by_contig(ex)
    al = alignments.drop_duplicates().copy()
    al = al[(al["flag"] & 2048) == 0]
    al["sample"] = al["chunk"].map(sample_of)
    res = defaultdict(float)
    for (sample, _q), grp in al.groupby(["sample", "qname"]):
        mapped = grp[((grp["flag"] & 4) == 0) & (grp["cigar"] != "*") & (grp["rname"] != "*")]
        prim = mapped[(mapped["flag"] & 256) == 0]
        if not prim.empty:
            nh = max(nh_of(t) for t in prim["tags"])
        elif not mapped.empty:
            nh = max(nh_of(t) for t in mapped["tags"])
        else:
            nh = 1
        loci = defaultdict(list)
        for r in mapped.itertuples(index=False):
            if nh <= 1:
                if r.flag & 256:
                    continue
                key = "U"
            else:
                m = re.search(r"(?:^|\t)HI:i:(-?\d+)", r.tags or "")
                key = "HI" + m.group(1) if m else ("R", r.flag, r.rname, r.pos, r.cigar, r.tags)
            loci[key].append(r)
        for rows in loci.values():
            mates = defaultdict(set)
            for r in rows:
                mate = 2 if r.flag & 128 else 1
                for bs, be in blocks(r.pos, r.cigar):
                    for es, ee, g, _s in idx.get(r.rname, []):
                        if bs <= ee and es <= be:
                            mates[g].add(mate)
            gene = None
            if len(mates) == 1:
                gene = next(iter(mates))
            else:
                both = [g for g, m in mates.items() if len(m) == 2]
                if len(both) == 1:
                    gene = both[0]
            if gene is not None:
                res[(sample, gene)] += 1.0 / max(nh, 1)
    return {k: v for k, v in res.items() if v > 0}


def mapping(alignments: pd.DataFrame) -> dict:
    """``(sample, metric) -> value`` of the aligner mapping metrics."""
    al = alignments.drop_duplicates().copy()
    al["sample"] = al["chunk"].map(sample_of)
    out = defaultdict(int)
    for (sample, _q), grp in al.groupby(["sample", "qname"]):
        prim = grp[(grp["flag"] & 2304) == 0]
        mapped = prim[(prim["flag"] & 4) == 0]
        out[(sample, "QC_STAR_Number_of_input_reads")] += 1
        out[(sample, "QC_STAR_Uniquely_mapped_reads_number")] += 0
        out[(sample, "QC_STAR_Number_of_reads_mapped_to_multiple_loci")] += 0
        out[(sample, "QC_STAR_Number_of_reads_mapped_to_too_many_loci")] += 0
        if not mapped.empty:
            nh = max(nh_of(t) for t in mapped["tags"])
            if nh == 1:
                out[(sample, "QC_STAR_Uniquely_mapped_reads_number")] += 1
            else:
                out[(sample, "QC_STAR_Number_of_reads_mapped_to_multiple_loci")] += 1
        elif any(re.search(r"(?:^|\t)uT:A:3(?:\t|$)", t or "") for t in prim["tags"]):
            out[(sample, "QC_STAR_Number_of_reads_mapped_to_too_many_loci")] += 1
    return dict(out)


def transcripts_py(refflat: pd.DataFrame) -> list[dict]:
    out = []
    for r in refflat.drop_duplicates().itertuples(index=False):
        starts = [int(x) + 1 for x in r.exon_starts.split(",") if x]
        ends = [int(x) for x in r.exon_ends.split(",") if x]
        out.append({"contig": r.chrom, "tx_start": r.tx_start + 1, "tx_end": r.tx_end,
                    "cds_start": r.cds_start + 1, "cds_end": r.cds_end, "coding": r.cds_start < r.cds_end,
                    "exons": list(zip(starts, ends))})
    return out


def base_regions(alignments: pd.DataFrame, refflat: pd.DataFrame) -> dict:
    """``(sample, metric) -> value`` classifying every aligned base."""
    coding, exonic, span = defaultdict(set), defaultdict(set), defaultdict(set)
    for t in transcripts_py(refflat):
        c = t["contig"]
        span[c].update(range(t["tx_start"], t["tx_end"] + 1))
        for s, e in t["exons"]:
            exonic[c].update(range(s, e + 1))
            if t["coding"]:
                coding[c].update(range(max(s, t["cds_start"]), min(e, t["cds_end"]) + 1))
    al = alignments.drop_duplicates().copy()
    al["sample"] = al["chunk"].map(sample_of)
    al = al[((al["flag"] & (4 | 256 | 2048)) == 0) & (al["cigar"] != "*")]
    out = defaultdict(int)
    for s in alignments["chunk"].map(sample_of).unique():
        for m in ("pf_bases", "pf_aligned_bases", "coding_bases", "utr_bases", "intronic_bases",
                  "intergenic_bases"):
            out[(s, "QC_picard_" + m)] += 0
    for r in al.itertuples(index=False):
        ops = CIGAR.findall(r.cigar)
        out[(r.sample, "QC_picard_pf_bases")] += sum(int(n) for n, o in ops if o in "MIS=X")
        for bs, be in blocks(r.pos, r.cigar, "M=X"):
            for p in range(bs, be + 1):
                out[(r.sample, "QC_picard_pf_aligned_bases")] += 1
                if p in coding[r.rname]:
                    out[(r.sample, "QC_picard_coding_bases")] += 1
                elif p in exonic[r.rname]:
                    out[(r.sample, "QC_picard_utr_bases")] += 1
                elif p in span[r.rname]:
                    out[(r.sample, "QC_picard_intronic_bases")] += 1
                else:
                    out[(r.sample, "QC_picard_intergenic_bases")] += 1
    return dict(out)


MOTIFS = {("GT", "AG"): "GT/AG", ("CT", "AC"): "GT/AG", ("GC", "AG"): "GC/AG", ("CT", "GC"): "GC/AG",
          ("AT", "AC"): "AT/AC", ("GT", "AT"): "AT/AC"}


def splices(alignments: pd.DataFrame, genome: dict, refflat: pd.DataFrame) -> dict:
    known = set()
    for t in transcripts_py(refflat):
        ex = t["exons"]
        for (s1, e1), (s2, _e2) in zip(ex, ex[1:]):
            known.add((t["contig"], e1 + 1, s2 - 1))
    al = alignments.drop_duplicates().copy()
    al["sample"] = al["chunk"].map(sample_of)
    names = ["Total", "Annotated_(sjdb)", "GT/AG", "GC/AG", "AT/AC", "Non-canonical"]
    out = defaultdict(int)
    for s in al["sample"].unique():
        for n in names:
            out[(s, "QC_STAR_Number_of_splices:_" + n)] += 0
    al = al[((al["flag"] & (4 | 256 | 2048)) == 0) & (al["cigar"] != "*")]
    for r in al.itertuples(index=False):
        if nh_of(r.tags) != 1:
            continue
        ref = r.pos
        for n, op in CIGAR.findall(r.cigar):
            n = int(n)
            if op == "N":
                st, en = ref, ref + n - 1
                seq = genome.get(r.rname, "")
                motif = MOTIFS.get((seq[st - 1:st + 1], seq[en - 2:en]), "Non-canonical")
                out[(r.sample, "QC_STAR_Number_of_splices:_Total")] += 1
                out[(r.sample, "QC_STAR_Number_of_splices:_" + motif)] += 1
                if (r.rname, st, en) in known:
                    out[(r.sample, "QC_STAR_Number_of_splices:_Annotated_(sjdb)")] += 1
            if op in "M=XDN":
                ref += n
    return dict(out)


def strand_metrics(alignments: pd.DataFrame, refflat: pd.DataFrame, specificity: str) -> dict:
    spans = defaultdict(list)
    for t in transcripts_py(refflat):
        spans[t["contig"]].append((t["tx_start"], t["tx_end"], None))
    strands = defaultdict(list)
    for r in refflat.drop_duplicates().itertuples(index=False):
        strands[r.chrom].append((r.tx_start + 1, r.tx_end, r.strand))
    al = alignments.drop_duplicates().copy()
    al["sample"] = al["chunk"].map(sample_of)
    out = defaultdict(int)
    for s in al["sample"].unique():
        for m in ("correct_strand_reads", "incorrect_strand_reads", "ignored_reads"):
            out[(s, "QC_picard_" + m)] += 0
    if specificity == "NONE":
        return dict(out)
    al = al[((al["flag"] & (4 | 256 | 2048)) == 0) & (al["cigar"] != "*")]
    for r in al.itertuples(index=False):
        rs = "-" if bool(r.flag & 16) != bool(r.flag & 128) else "+"
        seen = set()
        for bs, be in blocks(r.pos, r.cigar, "M=X"):
            for s, e, st in strands.get(r.rname, []):
                if bs <= e and s <= be:
                    seen.add(st)
        if len(seen) != 1:
            continue
        ts = next(iter(seen))
        ok = (ts == rs) if specificity == "FIRST_READ_TRANSCRIPTION_STRAND" else (ts != rs)
        out[(r.sample, "QC_picard_correct_strand_reads" if ok else "QC_picard_incorrect_strand_reads")] += 1
    return dict(out)


def junction_table(alignments: pd.DataFrame, genome: dict, refflat: pd.DataFrame) -> dict:
    known = set()
    for t in transcripts_py(refflat):
        ex = t["exons"]
        for (_s1, e1), (s2, _e2) in zip(ex, ex[1:]):
            known.add((t["contig"], e1 + 1, s2 - 1))
    al = alignments.drop_duplicates().copy()
    al["sample"] = al["chunk"].map(sample_of)
    al = al[((al["flag"] & (4 | 2048)) == 0) & (al["cigar"] != "*")]
    out = {}
    for r in al.itertuples(index=False):
        ref = r.pos
        for n, op in CIGAR.findall(r.cigar):
            n = int(n)
            if op == "N":
                st, en = ref, ref + n - 1
                seq = genome.get(r.rname, "")
                motif = MOTIFS.get((seq[st - 1:st + 1], seq[en - 2:en]), "Non-canonical")
                key = (r.sample, r.rname, st, en)
                u, m = out.get(key, (motif, (r.rname, st, en) in known, 0, 0))[2:]
                if nh_of(r.tags) == 1:
                    u += 1
                else:
                    m += 1
                out[key] = (motif, (r.rname, st, en) in known, u, m)
            if op in "M=XDN":
                ref += n
    return out
