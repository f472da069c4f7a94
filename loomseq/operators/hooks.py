"""Hooks for users' own per-chunk programs.

* ``transform_chunks`` - a user program rewrites each chunk's one or two FASTQ
  files in place (with optional support files); a non-zero exit fails the
  task, so Spark retries it or fails the job; the rewritten mates are then
  re-paired by read id (orphans vanish, the last duplicate in mate 1 wins,
  order follows mate 2).  A missing mate stands in the second file as a record
  without bases, so the n-th records of both files always belong together.
* ``map_chunks`` - a table function from a chunk to rows (alignments, counts,
  metrics) by a user's own aligner or counter, with pass-through arguments.

Each chunk is one group, bounded by the chunk size.  ``transform_chunks`` holds it
in Arrow's compact form only until its files are written, and reads the rewritten
files record by record.  The program runs in a working folder private to the task attempt, inside the
executor's own Spark work directory, created and removed by the task itself,
so a retried attempt starts clean.
"""

from __future__ import annotations

import os
import shutil
import subprocess
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import islice

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FRAGMENT_SCHEMA = ("sample string, chunk string, ordinal bigint, paired boolean, "
                   "r1 struct<header:string,seq:string,plus:string,qual:string>, "
                   "r2 struct<header:string,seq:string,plus:string,qual:string>")
_FIELDS = ("header", "seq", "plus", "qual")
_RECORD = pa.struct([(f, pa.string()) for f in _FIELDS])
_FRAGMENT = pa.schema([("sample", pa.string()), ("chunk", pa.string()), ("ordinal", pa.int64()), ("paired", pa.bool_()),
                       ("r1", _RECORD), ("r2", _RECORD)])
#: Fragments that are Python objects at a time.
SLICE = 5_000


def _write_fastq(records: Iterable[dict], path: str) -> None:
    with open(path, "a", encoding="ascii", newline="\n") as fh:
        for rec in records:
            fh.write("\n".join("" if rec.get(f) is None else rec[f] for f in _FIELDS))
            fh.write("\n")


def _second_mates(pdf: Mapping[str, Iterable]) -> list[dict]:
    """The mate-2 records in the order of mate 1.  A missing one is a record
    without bases under its mate's id, so that both files keep the same order."""
    return [r2 if r2 is not None else {"header": r1["header"], "plus": "+"} for r1, r2 in zip(pdf["r1"], pdf["r2"])]


def _read_fastq(fh) -> Iterator[tuple[int, dict]]:
    """The records from where the binary file ``fh`` stands, each with its place."""
    while True:
        place = fh.tell()
        lines = [fh.readline() for _ in _FIELDS]
        if not lines[-1]:
            return
        yield place, {f: line.decode("ascii").removesuffix("\n") for f, line in zip(_FIELDS, lines)}


def _read_id(header: str) -> str:
    token = header.split(" ", 1)[0].split("\t", 1)[0]
    token = token[1:] if token.startswith("@") else token
    return token[:-2] if token.endswith(("/1", "/2")) else token


def _support_paths(files: Sequence[str]) -> list[str]:
    from pyspark import SparkFiles

    return [SparkFiles.get(os.path.basename(f)) for f in files]


def _task_folder() -> str:
    """A new folder for this task attempt in the executor's work directory."""
    from pyspark import SparkFiles, TaskContext

    ctx = TaskContext.get()
    tag = f"{ctx.stageId()}-{ctx.partitionId()}-{ctx.attemptNumber()}" if ctx else "driver"
    return tempfile.mkdtemp(prefix=f"chunk-{tag}-", dir=SparkFiles.getRootDirectory())


def _run(command, args: list[str], workdir: str) -> None:
    if callable(command):
        command(*args)
        return
    proc = subprocess.run([*command, *args], cwd=workdir, capture_output=True, text=True)
    if proc.returncode != 0:
        raise RuntimeError(f"user program exited with {proc.returncode}: {proc.stderr[-2000:]}")


def transform_chunks(fragments: DataFrame, command: Sequence[str] | Callable, files: Sequence[str] = ()) -> DataFrame:
    """Run ``command`` on each chunk's FASTQ files and re-pair the result.

    ``command`` is an argument list (the mate files, then the support files,
    are appended) or a Python callable taking the same paths.  Support files
    must have been added with ``SparkContext.addFile``.
    """
    names = list(files)

    def written(batches: Iterator[pa.RecordBatch], work: str) -> tuple[str, str, list[str], set[str]]:
        """Sample, chunk and mate files, and the ids of reads without a second mate."""
        table = pa.Table.from_batches(batches).combine_chunks()
        order = pc.sort_indices(table["ordinal"])
        sample, chunk, paired = (table[c][order[0].as_py()].as_py() for c in ("sample", "chunk", "paired"))
        paths = [os.path.join(work, name) for name in (("r1.fastq", "r2.fastq") if paired else ("r1.fastq",))]
        absent = set()
        for start in range(0, table.num_rows, SLICE):
            some = table.select(["r1", "r2"]).take(order.slice(start, SLICE)).to_pydict()
            _write_fastq(some["r1"], paths[0])
            if paired:
                _write_fastq(_second_mates(some), paths[1])
                absent |= {_read_id(r1["header"]) for r1, r2 in zip(some["r1"], some["r2"]) if r2 is None}
        return sample, chunk, paths, absent

    def paired_again(paths: list[str], absent: set[str]) -> Iterator[tuple[dict, dict]]:
        with open(paths[0], "rb") as first, open(paths[1], "rb") as second:
            last = {_read_id(r["header"]): place for place, r in _read_fastq(first)}
            for _, r in _read_fastq(second):
                read = _read_id(r["header"])
                if read in last and (r["seq"] or read not in absent):
                    first.seek(last[read])
                    yield next(_read_fastq(first))[1], r

    def single(path: str) -> Iterator[tuple[dict, None]]:
        with open(path, "rb") as fh:
            for _, r in _read_fastq(fh):
                yield r, None

    def per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = _task_folder()
        try:
            sample, chunk, paths, absent = written(batches, work)
            _run(command, paths + _support_paths(names), work)
            paired = len(paths) == 2
            rows = enumerate(paired_again(paths, absent) if paired else single(paths[0]))
            while some := list(islice(rows, SLICE)):
                yield pa.RecordBatch.from_pylist([dict(zip(_FRAGMENT.names, (sample, chunk, n, paired, *mates))) for n, mates in some], _FRAGMENT)
        finally:
            shutil.rmtree(work, ignore_errors=True)

    return fragments.select("sample", F.col("chunk").cast("string").alias("chunk"), "ordinal", "paired", "r1",
                            "r2").groupBy("sample", "chunk").applyInArrow(per_chunk, FRAGMENT_SCHEMA)


def map_chunks(fragments: DataFrame, tool: Callable, schema: str, extra_args: Sequence[str] = ()) -> DataFrame:
    """Apply a user's tool to each chunk and return its rows.

    ``tool(fastq_paths, workdir, extra_args)`` receives the chunk's mate files
    and returns a pandas DataFrame with the columns of ``schema``; the result
    gains the chunk's ``sample`` and ``chunk`` in front.
    """
    args = list(extra_args)

    def per_chunk(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ordinal")
        sample, chunk = pdf["sample"].iloc[0], pdf["chunk"].iloc[0]
        paired = bool(pdf["paired"].iloc[0])
        work = _task_folder()
        try:
            paths = [os.path.join(work, "r1.fastq")]
            _write_fastq([r for r in pdf["r1"]], paths[0])
            if paired:
                paths.append(os.path.join(work, "r2.fastq"))
                _write_fastq(_second_mates(pdf), paths[1])
            out = tool(paths, work, args)
        finally:
            shutil.rmtree(work, ignore_errors=True)
        out.insert(0, "chunk", chunk)
        out.insert(0, "sample", sample)
        return out

    return fragments.select("sample", F.col("chunk").cast("string").alias("chunk"), "ordinal", "paired", "r1",
                            "r2").groupBy("sample", "chunk").applyInPandas(
        per_chunk, "sample string, chunk string, " + schema)
