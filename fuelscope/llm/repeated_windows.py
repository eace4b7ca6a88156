"""Removing byte passages that an earlier document already has.

A window is ``WINDOW`` bytes of a text's UTF-8 form. Every byte covered by a
window that also starts in a document with a smaller id is removed.

Suffixes are only ever ordered through their first ``WINDOW`` bytes, by a
most-significant-digit radix sort whose passes run where the data is:

* the first digit of a window is its anchor, the 16 bytes in it with the least
  hash. Windows next to each other mostly share an anchor and travel as one
  segment; Spark brings the segments of an anchor together;
* equal segments hold equal windows, so all but the earliest document's are
  settled by one comparison;
* where an anchor has different segments, the earliest document of each sends the
  bytes, and further passes of eight bytes each divide the windows into groups.
  Windows alone in their group leave the sort; the groups left after the last pass
  are exactly the repeated windows.

Defined results: matches never cross documents; null and empty texts, and texts
under ``WINDOW`` bytes, lose nothing; rows with equal ids never remove each
other's bytes; a null id counts as the greatest, as do ids from ``NO_ID`` on; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fuelscope.llm.common import documents_table, saved, text_slices
from fuelscope.llm.shingles import mixed
from fuelscope.session import ship_package

WINDOW = 50
ANCHOR = 16
LAST_ID = 2 ** 63 - 1
# Texts without an id are told apart by 40 bits of their hash, added to this.
NO_ID = 2 ** 63 - 2 ** 40

_BYTE_CODE = np.random.default_rng(50).integers(1, 2 ** 63, 256, np.uint64)
_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 2 ** 64)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, np.uint64(base))
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


def anchored_segments(encoded: list[bytes]) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: ``text, start, windows, anchor hash, segment hash``.

    ``start`` is the first window's place in its text.
    """
    bounds = np.cumsum([0, *map(len, encoded)])
    data = np.frombuffer(b"".join(encoded), np.uint8)
    if len(data) < WINDOW:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    codes = _BYTE_CODE[data] * _powers(_STEP, len(data))
    ahead = np.concatenate([[np.uint64(0)], np.cumsum(codes, dtype=np.uint64)])
    back = _powers(_BACK, len(data))

    def hashed(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((ahead[end] - ahead[start]) * back[start] + (end - start).astype(np.uint64))

    anchors = mixed((ahead[ANCHOR:] - ahead[:-ANCHOR]) * back[:len(data) - ANCHOR + 1])
    # The least hash in reach, its place in the low bits: the leftmost of equals.
    bits = np.uint64(int(len(data)).bit_length())
    least = anchors >> bits << bits | np.arange(len(anchors), dtype=np.uint64)
    reach, size = WINDOW - ANCHOR + 1, 1
    count = len(anchors) - reach + 1
    while 2 * size <= reach:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[:count], least[reach - size:reach - size + count])
    at = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(len(encoded)), np.diff(bounds))[:count]
    inside = np.arange(count) + WINDOW <= bounds[text + 1]
    begins = np.ones(count, bool)
    begins[1:] = (at[1:] != at[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(begins)
    end = np.append(start[1:], count)
    start, end = start[inside[start]], end[inside[start]]
    return (text[start], start - bounds[text[start]], end - start, anchors[at[start]].view(np.int64),
            hashed(start, end + WINDOW - 1).view(np.int64))


def _segments(docs: DataFrame) -> DataFrame:
    """``anchor, segment, id, place``: one row per segment.

    ``place`` packs the start (39 bits), whether the slice already holds an earlier
    equal segment, the number of windows (8 bits) and the text's tag (16 bits).
    """
    names = ["anchor", "segment", "id", "place"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, tags), texts in text_slices(batches):
            text, start, windows, anchor, segment = anchored_segments([t.encode("utf-8", "surrogatepass") for t in texts])
            owner, tag = np.array(ids, np.int64)[text], np.array(tags, np.int64)[text]
            order = np.lexsort((owner, segment, anchor))
            text, start, windows, anchor, segment, owner, tag = (
                c[order] for c in (text, start, windows, anchor, segment, owner, tag))
            new = np.ones(len(order), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (segment[1:] != segment[:-1])
            rank = np.minimum(owner, NO_ID)
            settled = rank > rank[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
            place = start << 25 | settled.astype(np.int64) << 24 | windows << 16 | tag
            # Settled segments need no company: they go anywhere.
            anchor = np.where(settled, mixed((place ^ owner).view(np.uint64)).view(np.int64), anchor)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (anchor, segment, owner, place)], names)

    return docs.select("id", "tag", "text").mapInArrow(run, "anchor long, segment long, id long, place long")


def _repeated(data: np.ndarray, start: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Radix sort windows of ``data`` within their groups; return those not alone, and their groups."""
    active = np.arange(len(start))
    for depth in range(0, WINDOW, 8):
        width = min(8, WINDOW - depth)
        digit = np.zeros(len(active), np.uint64)
        for i in range(width):
            digit = digit << np.uint64(8) | data[start[active] + depth + i]
        order = np.lexsort((digit, group))
        active, group, digit = active[order], group[order], digit[order]
        new = np.ones(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
        group = np.cumsum(new)
        together = np.bincount(group)[group] > 1
        active, group = active[together], group[together]
    return active, group


def _sorted_windows(rows: pa.Table) -> pa.RecordBatch:
    """Windows of complete anchors that an earlier document has, as runs ``id, tag, start, end``."""
    anchor, ids, place = (rows.column(i).to_numpy() for i in range(3))
    contents = rows.column(3).to_pylist()
    begin = np.cumsum([0, *map(len, contents)])[:-1]
    windows = place >> 16 & 255
    row = np.repeat(np.arange(len(ids)), windows)
    number = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    active, group = _repeated(np.frombuffer(b"".join(contents), np.uint8), begin[row] + number,
                              np.unique(anchor, return_inverse=True)[1][row])
    earliest = np.full(int(group.max(initial=0)) + 1, LAST_ID)
    rank = np.minimum(ids, NO_ID)[row[active]]
    np.minimum.at(earliest, group, rank)
    found = active[rank > earliest[group]]
    found.sort()
    first = np.ones(len(found), bool)
    first[1:] = (np.diff(found) > 1) | (row[found[1:]] != row[found[:-1]])
    last = np.append(first[1:], True)[:len(found)]
    owner, start = row[found[first]], (place[row] >> 25) + number
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (
        ids[owner], place[owner] & 65535, start[found[first]], start[found[last]] + WINDOW)], ["id", "tag", "start", "end"])


def _compare_open(docs: DataFrame, open_segments: DataFrame) -> DataFrame:
    """Runs of repeated windows among segments that share an anchor but differ."""
    def contents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, wanted), texts in text_slices(batches):
            rows = []
            for key, segments, text in zip(ids, wanted, texts):
                data = text.encode("utf-8", "surrogatepass")
                for segment in segments:
                    place = segment["place"]
                    start = place >> 25
                    rows.append((segment["anchor"], key, place, data[start:start + (place >> 16 & 255) + WINDOW - 1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64()] * 3 + [pa.binary()])],
                ["anchor", "id", "place", "content"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables(
                [held, pa.Table.from_batches([batch])])
            anchor = rows.column(0).to_numpy()
            complete = int(np.searchsorted(anchor, anchor[-1])) if len(anchor) else 0
            if complete:
                yield _sorted_windows(rows.slice(0, complete))
            held = rows.slice(complete)
        if held is not None and held.num_rows:
            yield _sorted_windows(held)

    wanted = open_segments.groupBy("id", "tag").agg(F.collect_list(F.struct("anchor", "place")).alias("segments"))
    return (docs.join(wanted, ["id", "tag"]).select("id", "segments", "text")
            .mapInArrow(contents, "anchor long, id long, place long, content binary")
            .repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "id long, tag long, start long, end long"))


def without_repeated_windows(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans`` and ``kept`` (the remaining bytes) of every document."""
    ship_package(docs.sparkSession)
    # The tag tells apart different texts under one id.
    digest = F.xxhash64("text")
    without_id = F.lit(NO_ID) + F.shiftrightunsigned(digest, 24)
    keyed = docs.select("doc_id", F.coalesce("doc_id", without_id).alias("id"),
                        F.pmod(digest, F.lit(65536)).alias("tag"), F.coalesce("text", F.lit("")).alias("text"))
    same, anchor = Window.partitionBy("anchor", "segment"), Window.partitionBy("anchor")
    judged = (_segments(keyed)
              .withColumn("earliest", F.min("id").over(same))
              .withColumn("open", F.min("segment").over(anchor) != F.max("segment").over(anchor)))
    repeated = F.expr(f"least(id, {NO_ID}) > earliest OR (place & 16777216) <> 0")
    marks = saved(judged.select(
        F.when(~repeated, F.col("anchor")).alias("anchor"),  # only compared segments need it
        "id", "place", repeated.alias("repeated"), F.expr("place & 65535").alias("tag"), "open")
        .where("repeated OR open").drop("open"), "repeated-segments")
    settled = marks.where("repeated").selectExpr(
        "id", "tag", "shiftright(place, 25) AS start",
        f"shiftright(place, 25) + (shiftright(place, 16) & 255) + {WINDOW - 1} AS end")
    runs = settled.unionByName(_compare_open(keyed, marks.where("NOT repeated")))
    by_text = runs.groupBy("id", "tag").agg(F.collect_list(F.struct("start", "end")).alias("runs"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (ids, found), texts in text_slices(batches):
            rows = []
            for key, runs, text in zip(ids, found, texts):
                data = text.encode("utf-8", "surrogatepass")
                kept, at, spans = [], 0, 0
                for start, end in sorted((r["start"], r["end"]) for r in runs or ()):
                    if start > at or not spans:
                        kept.append(data[at:start])
                        spans += 1
                    at = max(at, end)
                kept.append(data[at:])
                left = b"".join(kept)
                rows.append((key, len(data), len(data) - len(left), spans, left))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (keyed.join(by_text, ["id", "tag"], "left").select("doc_id", "runs", "text")
            .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_windows_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return without_repeated_windows(documents_table(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
