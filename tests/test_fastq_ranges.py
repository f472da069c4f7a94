"""FASTQ files give the same records however Spark cuts them into byte ranges."""

import gzip

from loomseq.sources.fastq import read_fastq


def made_up_records(n):
    """Made up for the test: quality and plus lines that look like headers, and empty reads."""
    return [(f"@r{i} x", "ACGT" * (i % 23), "+" if i % 3 else f"+r{i}", ("@+!I" * (i % 23))) for i in range(n)]


def test_records_do_not_depend_on_byte_ranges(spark, tmp_path, small_ranges):
    records = made_up_records(500)
    text = "".join("\n".join(r) + "\n" for r in records)
    (tmp_path / "plain.fastq").write_text(text)
    (tmp_path / "no_end.fastq").write_text(text[:-1])
    (tmp_path / "blank_end.fastq").write_text(text + "\n\n")
    with gzip.open(tmp_path / "packed.fastq.gz", "wt") as fh:
        fh.write(text)
    names = ["plain.fastq", "no_end.fastq", "blank_end.fastq", "packed.fastq.gz"]
    paths = [f"file://{tmp_path}/{name}" for name in names]
    assert spark.read.text(paths[:1]).rdd.getNumPartitions() > 10
    rows = sorted(tuple(r) for r in read_fastq(spark, paths).collect())
    assert rows == sorted((name, i, *r) for name in names for i, r in enumerate(records))


def test_cut_and_empty_files(spark, tmp_path):
    (tmp_path / "cut.fastq").write_text("@a\nAC\n+\nII\n@b")
    (tmp_path / "empty.fastq").write_text("")
    rows = read_fastq(spark, [str(tmp_path / "cut.fastq"), str(tmp_path / "empty.fastq")]).collect()
    assert sorted(tuple(r) for r in rows) == [("cut.fastq", 0, "@a", "AC", "+", "II"), ("cut.fastq", 1, "@b", "", None, None)]
    assert read_fastq(spark, []).count() == 0
