"""A user's program runs on a chunk without the whole chunk as Python objects."""

import sys

from pyspark.sql import functions as F

from loomseq.operators import hooks


def test_large_chunk_is_not_held_as_objects(spark):
    def count_objects(*paths):
        # Swaps the first two reads, and leaves the number of objects in memory in the second mate's first record.
        blocks = sys.getallocatedblocks()
        for path in paths:
            with open(path) as fh:
                start = [fh.readline() for _ in range(8)]
                rest = fh.read()
            start = start[4:] + start[:4]
            start[2] = f"+{blocks}\n"
            with open(path, "w") as fh:
                fh.write("".join(start) + rest)

    # Made-up reads.
    record = lambda mate: f"named_struct('header', concat('@r', id, '/{mate}'), 'seq', repeat('ACGT', 25), 'plus', '+', 'qual', repeat('I', 100)) r{mate}"
    fragments = spark.range(60_000).selectExpr("'s' sample", "'c' chunk", "id ordinal", "true paired", record(1), record(2))
    objects = {}
    for n in (10, 60_000):
        rows = sorted(hooks.transform_chunks(fragments.filter(F.col("ordinal") < n), count_objects).select("ordinal", "r1.header", "r2.header", "r2.plus").collect())
        assert [r[1:3] for r in rows] == [(f"@r{i}/1", f"@r{i}/2") for i in (1, 0, *range(2, n))]
        objects[n] = int(rows[0].plus)
    assert objects[60_000] - objects[10] < 200_000
