"""Exact duplicates by a distributed content sort.

Documents are range-partitioned by their bytes with sampled splitters, sorted on
disk within each partition, and compared in full with their neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinerec.session import materialize

# Characters of the text that the sampled splitters hold; ties go by digest and id.
SPLITTER_CHARS = 32

_RUN_ROWS = "doc_id long, text_sha256 string, part int, leads boolean, at_edge boolean, run_keep long, run_size long"


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted rows into runs of equal texts; each row learns its run's first id and size."""
    part = TaskContext.get().partitionId()
    held: list[pa.RecordBatch] = []  # ids and digests of the run that is still open
    last_text = None
    at_edge = True  # the first run of a partition may continue the previous partition's last

    def runs(rows: pa.Table, starts: np.ndarray, edges: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, rows.num_rows))
        leads = np.zeros(rows.num_rows, bool)
        leads[starts] = True
        return pa.record_batch(
            [
                rows["doc_id"].combine_chunks(),
                rows["text_sha256"].combine_chunks(),
                pa.array(np.full(rows.num_rows, part, np.int32)),
                pa.array(leads),
                pa.array(np.repeat(edges, sizes)),
                rows["doc_id"].take(pa.array(np.repeat(starts, sizes))).combine_chunks(),
                pa.array(np.repeat(sizes, sizes)),
            ],
            ["doc_id", "text_sha256", "part", "leads", "at_edge", "run_keep", "run_size"],
        )

    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        differs = np.ones(batch.num_rows, bool)
        differs[0] = texts[0].as_py() != last_text
        if batch.num_rows > 1:
            differs[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        last_text = texts[-1].as_py()
        rows = batch.select(["doc_id", "text_sha256"])
        starts = np.flatnonzero(differs)
        if not starts.size:
            held.append(rows)
            continue
        closed = pa.Table.from_batches([*held, rows.slice(0, starts[-1])])
        if closed.num_rows:
            before = closed.num_rows - starts[-1]
            cuts = np.unique(np.append(0, starts[:-1] + before)) if before else starts[:-1]
            edges = np.zeros(len(cuts), bool)
            edges[0] = at_edge
            at_edge = False
            yield runs(closed, cuts, edges)
        held = [rows.slice(starts[-1])]
    if held:
        yield runs(pa.Table.from_batches(held), np.array([0]), np.array([True]))


def exact_duplicates(docs: DataFrame, normalised: Column | None = None) -> DataFrame:
    """Find rows with equal texts and keep the largest ``doc_id`` of each group.

    Reads ``doc_id`` and ``text``; texts are equal when ``normalised`` (the
    unchanged text by default) is identical.  Returns one row per input row:
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    A group of copies may hold any share of the rows: the splitters include the
    id, so its run spreads over many partitions.  Only the first and last run of
    a partition can continue elsewhere; these, two per partition, are summed and
    joined back.

    * Null text counts as empty; empty texts are equal to each other.
    * Of rows that repeat the kept id, exactly one is kept.
    * A null ``doc_id`` is smaller than any other; an empty table gives an empty result.
    * Further columns are ignored.
    """
    text = F.coalesce(F.col("text") if normalised is None else normalised, F.lit(""))
    keyed = docs.select(F.col("doc_id").cast("long"), text.alias("text")).withColumn("text_sha256", F.sha2("text", 256))
    order = [F.left("text", F.lit(SPLITTER_CHARS)), F.col("text_sha256"), F.desc("doc_id")]
    rows = materialize(
        keyed.repartitionByRange(*order)
        .sortWithinPartitions(*order[:2], "text", order[2])
        .mapInArrow(_compare_neighbours, _RUN_ROWS)
    )
    spanning = (
        rows.where("leads AND at_edge")
        .groupBy("text_sha256")
        .agg(F.max(F.struct("run_keep", "part")).alias("top"), F.sum("run_size").alias("total"))
    )
    return rows.join(F.broadcast(spanning), "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("at_edge"), F.col("top.run_keep")).otherwise(F.col("run_keep")).alias("keep_id"),
        F.when(F.col("at_edge"), F.col("total")).otherwise(F.col("run_size")).alias("group_size"),
        (F.col("leads") & (~F.col("at_edge") | (F.col("top.part") == F.col("part")))).alias("kept"),
        "text_sha256",
    )
