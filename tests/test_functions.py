"""Hand-worked cases of the column helpers."""

from pyspark.sql import functions as F

from loomseq.functions import (aligned_blocks, base_id, chunk_name, cigar_introns, metric_name, nh_tag, phred,
                               read_id, reverse_complement, sample_name)


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("out")).first()["out"]


def test_sample_name(spark):
    cases = {"d/ZRR0000042_1_part0.fastq.gz": "ZRR0000042_1", "a_part1_part2.fq.gz": "a_part1",
             "a.b_part0.fq.gz": "a", "x.Log.final.out": "x"}
    for path, want in cases.items():
        assert one(spark, sample_name(F.col("v")), path) == want


def test_chunk_name(spark):
    df = spark.createDataFrame([("ZRR0000001_1.fastq.gz", 0), ("a.fq.gz", 2)], "f string, n int")
    got = [r[0] for r in df.select(chunk_name(F.col("f"), F.col("n"))).collect()]
    assert got == ["ZRR0000001_1_part0.fastq.gz", "a_part2.fq.gz"]


def test_phred(spark):
    assert one(spark, phred(F.col("v")), "I#5") == [40, 2, 20]
    assert one(spark, phred(F.col("v")), "") == []


def test_reverse_complement_twice(spark):
    assert one(spark, reverse_complement(F.col("v")), "ACGTNacgt") == "acgtNACGT"
    assert one(spark, reverse_complement(reverse_complement(F.col("v"))), "GATTACAn") == "GATTACAn"


def test_cigar_blocks_and_introns(spark):
    df = spark.createDataFrame([(100, "5S20M100N25M")], "pos long, cigar string")
    r = df.select(aligned_blocks(F.col("pos"), F.col("cigar")).alias("b"),
                  cigar_introns(F.col("pos"), F.col("cigar")).alias("i")).first()
    assert [(x.start, x.end) for x in r.b] == [(100, 119), (220, 244)]
    assert [(x.start, x.end) for x in r.i] == [(120, 219)]


def test_deletion_joins_blocks(spark):
    df = spark.createDataFrame([(10, "5M2D5M3I4M")], "pos long, cigar string")
    with_d = df.select(aligned_blocks(F.col("pos"), F.col("cigar"), True)).first()[0]
    without_d = df.select(aligned_blocks(F.col("pos"), F.col("cigar"), False)).first()[0]
    assert [(x.start, x.end) for x in with_d] == [(10, 25)]
    assert [(x.start, x.end) for x in without_d] == [(10, 14), (17, 25)]


def test_nh_tag(spark):
    assert one(spark, nh_tag(F.col("v")), "AS:i:1\tNH:i:3") == 3
    assert one(spark, nh_tag(F.col("v")), "AS:i:1") == 1


def test_read_ids(spark):
    assert one(spark, read_id(F.col("v")), "@ZRR1.5/1 extra") == "ZRR1.5/1"
    assert one(spark, base_id(F.col("v")), "@ZRR1.5/2\tx") == "ZRR1.5"
    assert one(spark, base_id(F.col("v")), "@INST:1:FC:1:2:3:4 1:N:0:A") == "INST:1:FC:1:2:3:4"


def test_metric_names(spark):
    df = spark.createDataFrame([("STAR", " Number of input reads |"), ("featureCount", "Unassigned_NoFeatures"),
                                ("HTSeq", "__no_feature"), ("picard", "PF_BASES")], "t string, l string")
    got = [r[0] for r in df.select(metric_name(F.col("t"), F.col("l"))).collect()]
    assert got == ["QC_STAR_Number_of_input_reads", "QC_featureCount_unassigned_nofeatures", "QC_HTSeq_no_feature",
                   "QC_picard_pf_bases"]
