"""Jobs compared with their reference SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from loomseq.plans import quantify, reads

CASES = [
    (reads.read_length_histogram, reads.READ_LENGTH_HISTOGRAM_SQL),
    (reads.duplicate_read_rate, reads.DUPLICATE_READ_RATE_SQL),
    (reads.gc_content_per_file, reads.GC_CONTENT_SQL),
    (reads.resolve_accession_paths, reads.RESOLVE_ACCESSION_PATHS_SQL),
    (quantify.decode_sam_flags, quantify.DECODE_SAM_FLAGS_SQL),
    (quantify.insert_size_histogram, quantify.INSERT_SIZE_HISTOGRAM_SQL),
    (quantify.chunk_manifest, quantify.CHUNK_MANIFEST_SQL),
    (reads.chunk_file_name, reads.CHUNK_FILE_NAME_SQL),
    (quantify.sample_name_from_path, quantify.SAMPLE_NAME_FROM_PATH_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_job_equals_reference_sql(spark, job, sql, name):
    from conftest import data_dir

    d = data_dir(name)
    con = duckdb.connect()
    for t in ("fastq_records", "alignments", "accession_lines", "tool_reports"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{d}/{t}.parquet')")
    res = con.execute(sql)
    cols = [c[0] for c in res.description]
    want = sorted(tuple(_norm(v) for v in row) for row in res.fetchall())
    df = job(spark, d)
    assert df.columns == cols
    got = sorted(tuple(_norm(v) for v in r) for r in df.collect())
    assert got == want
