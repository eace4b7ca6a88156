"""Packing documents into training sequences of a fixed number of tokens.

Every document becomes its token ids and an end mark; longer ones are cut so
that only the first piece may be short. Which pieces share a sequence follows
a linear grouping scheme on the numbers of pieces by length (a table that never
has more rows than a sequence has tokens, whatever the corpus):

1. large lengths are divided into groups of equal cardinality and rounded up to
   the greatest of their group;
2. combinations of few rounded sizes are chosen for the greatest size left, and
   repeated as often as the numbers allow;
3. the actual lengths take the places of the rounded ones;
4. small pieces go where they fit best, or into new sequences.

Spark then gives each piece its place: pieces are ranked within their length,
and the plan says which ranks go where.

Defined results: null and empty texts become the end mark alone; repeated rows
are packed each; other columns are ignored; no documents give no sequences.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from fuelscope.llm.chunks import PRETOKEN_PATTERN, default_tokenizer_dir
from fuelscope.llm.common import documents_table, saved, text_slices
from fuelscope.session import ship_package

CAPACITY = 1024
END_ID = 2
GROUPS = 1024
ROWS_PER_BUCKET = 500_000

# A run is a number of sequences filled alike: [count, lengths in order].
Run = list


def _greatest_first(sizes: dict[int, int], room: int) -> list[int]:
    """Sizes for ``room``, each the greatest that still fits."""
    chosen, left = [], dict(sizes)
    for size in sorted(sizes, reverse=True):
        while size <= room and left[size]:
            chosen.append(size)
            left[size] -= 1
            room -= size
    return chosen


def _fullest(sizes: dict[int, int], room: int) -> list[int]:
    """Sizes (at most as many of each as given) with the greatest sum up to ``room``."""
    reach, steps = 1, []
    inside = (1 << (room + 1)) - 1
    for size in sorted(s for s in sizes if s <= room):
        for _ in range(min(sizes[size], room // size)):
            steps.append((size, reach))
            reach |= (reach << size) & inside
    total, chosen = reach.bit_length() - 1, []
    for size, before in reversed(steps):
        if total >= size and before >> (total - size) & 1:
            chosen.append(size)
            total -= size
    return chosen


def _rounded_groups(large: list[tuple[int, int]], groups: int) -> dict[int, list[list[int]]]:
    """Rounded size -> actual ``[length, count]`` of its group, greatest first."""
    share = max(1, -(-sum(n for _, n in large) // groups))
    made: dict[int, list[list[int]]] = {}
    size, room = 0, 0
    for length, count in sorted(large, reverse=True):
        while count:
            if not room:
                size, room = length, share
            taken = min(count, room)
            made.setdefault(size, []).append([length, taken])
            count, room = count - taken, room - taken
    return made


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> list[Run]:
    """Runs of sequences that hold ``counts[length]`` pieces of every length.

    Of the two ways to choose combinations, the one that needs fewer sequences.
    """
    plans = [_planned(counts, capacity, groups, choose) for choose in (_greatest_first, _fullest)]
    return min(plans, key=lambda runs: sum(count for count, _ in runs))


def _planned(counts: dict[int, int], capacity: int, groups: int,
             choose: Callable[[dict[int, int], int], list[int]]) -> list[Run]:
    small_up_to = capacity // 8
    runs: list[Run] = [[counts[capacity], [capacity]]] if counts.get(capacity) else []
    actual = _rounded_groups([(s, n) for s, n in counts.items() if small_up_to < s < capacity], groups)
    left = {size: sum(n for _, n in members) for size, members in actual.items()}
    while left:
        greatest = max(left)
        others = {**left, greatest: left[greatest] - 1}
        combination = [greatest, *choose(others, capacity - greatest)]
        times = min(left[s] // combination.count(s) for s in set(combination))
        for size in combination:
            left[size] -= times
        left = {s: n for s, n in left.items() if n}
        runs += _substituted(combination, times, actual)
    return _with_small(runs, {s: n for s, n in counts.items() if s <= small_up_to and n}, capacity)


def _substituted(combination: list[int], times: int, actual: dict[int, list[list[int]]]) -> list[Run]:
    """Fill ``times`` sequences of rounded sizes with actual lengths, taken from ``actual``."""
    slots = []
    for size in combination:
        taken, wanted = [], times
        while wanted:
            length, count = actual[size][-1]
            n = min(count, wanted)
            taken.append([length, n])
            wanted -= n
            if n == count:
                actual[size].pop()
            else:
                actual[size][-1][1] -= n
        slots.append(taken[::-1])
    runs = []
    while slots[0]:
        n = min(slot[-1][1] for slot in slots)
        runs.append([n, [slot[-1][0] for slot in slots]])
        for slot in slots:
            slot[-1][1] -= n
            if not slot[-1][1]:
                slot.pop()
    return runs


def _with_small(runs: list[Run], small: dict[int, int], capacity: int) -> list[Run]:
    """Put small pieces, greatest first, where least room stays; open sequences when none has room."""
    by_gap: dict[int, list[Run]] = {}
    gaps: list[int] = []

    def offer(run: Run) -> None:
        gap = capacity - sum(run[1])
        if gap not in by_gap:
            by_gap[gap] = []
            insort(gaps, gap)
        by_gap[gap].append(run)

    for run in runs:
        offer(run)
    for length in sorted(small, reverse=True):
        count = small[length]
        while count:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                each = min(capacity // length, count)
                offer([count // each, [length] * each])
                count %= each
                continue
            gap = gaps[at]
            run = by_gap[gap].pop()
            if not by_gap[gap]:
                del by_gap[gap], gaps[at]
            filled = min(run[0], count)
            if filled < run[0]:
                offer([run[0] - filled, run[1]])
            offer([filled, [*run[1], length]])
            count -= filled
    return [run for gap in gaps for run in by_gap[gap]]


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, with_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` of every piece, and its ``ids`` if asked for."""
    ship_package(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as vocabulary:
        shared = docs.sparkSession.sparkContext.broadcast(vocabulary.read())
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file, shared.value)
        end = np.array([END_ID], "<u4").tobytes()
        for (keys,), texts in text_slices(batches):
            rows = []
            for key, text in zip(keys, texts):
                ids = encoder.encode(text) + end
                total = len(ids) // 4
                cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                    part = ids[4 * start:4 * stop]
                    rows.append((key, piece, start, stop - start, zlib.crc32(part),
                                 np.frombuffer(part, "<i4") if with_ids else None))
            columns = list(zip(*rows))[:5 + with_ids]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                             schema=pa.schema(list(zip(_NAMES, types))[:5 + with_ids]))

    return docs.select("doc_id", "text").mapInArrow(run, schema)


_NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
_ENCODERS: dict[str, TextEncoder] = {}

# The faster library gives up on white space that goes on for longer than some hundred thousand characters.
_LONG_SPACE = re.compile(r"\s{10000}")


def token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """A byte-level vocabulary with its tokens as bytes.

    Vocabulary files write each byte as a character: visible ones as themselves, the
    others, in order, as the characters from 256 on.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}


class TextEncoder:
    """Encodes whole texts to little-endian 32-bit ids with a vocabulary in the ``tokenizers`` format.

    Where ids follow the order of the merges, ``tiktoken`` gives the same ids in less than half the time.
    """

    def __init__(self, vocabulary: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        file = json.loads(vocabulary)
        special = {t["content"] for t in file.get("added_tokens", [])}
        ids = {t: i for t, i in file["model"]["vocab"].items() if t not in special}
        merges = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in file["model"]["merges"]]
        self.ranked = None
        if merges == sorted(merges):
            self.ranked = tiktoken.Encoding("ranked", pat_str=PRETOKEN_PATTERN, mergeable_ranks=token_bytes(ids), special_tokens={})

    def encode(self, text: str) -> bytes:
        if self.ranked is None or _LONG_SPACE.search(text):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.ranked.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def _encoder(path: str, vocabulary: str) -> TextEncoder:
    """This process's encoder, kept between tasks."""
    if path not in _ENCODERS:
        _ENCODERS[path] = TextEncoder(vocabulary)
    return _ENCODERS[path]


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one goes.

    ``pieces`` should be a written table, as it is read twice.
    """
    spark = pieces.sparkSession
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for count, lengths in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            places.append((length, taken[length], taken[length] + count, sequence, offset))
            taken[length] += count
            offset += length
        sequence += count
    # Its size depends on the capacity alone: there are at most that many lengths.
    plan = spark.createDataFrame(places, "length long, first long, end long, sequence long, offset long")
    buckets = max(8, sum(counts.values()) // ROWS_PER_BUCKET)
    keyed = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (keyed.groupBy("length", "bucket").agg(F.count("*").alias("n"))
             .select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    inside = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    ranked = (keyed.withColumn("rank", F.row_number().over(inside) - 1).join(ahead, ["length", "bucket"])
              .withColumn("rank", F.col("rank") + F.col("ahead")))
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first AND rank < end")
    return placed.select(*pieces.columns, (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"),
                         "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and place every document; one row per piece."""
    return pack_pieces(saved(token_pieces(docs, tokenizer_file, capacity), "token-pieces"), capacity)


def build_sequences(docs: DataFrame, placed: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """``sequence_id, ids``: the token ids of every sequence that ``placed`` describes.

    ``placed`` comes from ``pack_documents`` over the same documents, whose ids
    must be distinct.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity, with_ids=True).select("doc_id", "piece", "ids")
    return (pieces.join(placed.select("doc_id", "piece", "sequence_id", "offset"), ["doc_id", "piece"])
            .groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
            .select("sequence_id", F.flatten(F.transform("parts", lambda p: p["ids"])).alias("ids")))


def packed_documents_from_tables(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    tokenizer_file = os.path.join(tokenizer_dir or default_tokenizer_dir(), "byte_bpe_50k.json")
    return pack_documents(documents_table(spark, base_dir), tokenizer_file)
