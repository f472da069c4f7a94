"""Physical plan checks: interval joins stay equi-joins, the fragment folds
reuse one shuffle, trims add no exchange and no row-at-a-time Python UDF."""

from loomseq.operators import counting
from loomseq.plans import quantify, reads
from loomseq.sources.annotation import gtf_exons
from loomseq.tables import table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_overlap_join_is_not_nested_loop(spark, sf001):
    p = plan(quantify.overlap_blocks_with_exons(spark, sf001))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p
    assert "BroadcastHashJoin" in p or "SortMergeJoin" in p


def test_counting_shuffles_alignments_once(spark, sf001):
    al = table(spark, sf001, "alignments")
    ex = gtf_exons(table(spark, sf001, "annotations"))
    p = plan(counting.assign_fragments(al, ex))
    big = [ln for ln in p.split("\n") if "Exchange hashpartitioning(sample" in ln]
    assert len(big) == 1, p


def test_trims_add_no_exchange(spark, sf001):
    p = plan(reads.trim_sliding_window(spark, sf001))
    assert p.count("Exchange") == 1
    assert "BatchEvalPython" not in p


def test_scan_prunes_columns(spark, sf001):
    p = plan(quantify.decode_sam_flags(spark, sf001))
    assert "ReadSchema: struct<flag:int>" in p
