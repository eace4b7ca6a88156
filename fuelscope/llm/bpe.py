"""Byte-level BPE in SQL: encoding and decoding whole texts.

Each task runs DuckDB beside its rows. A recursive query holds one row per
token position of every new word, joins neighbouring positions with the merge
table and contracts, in each word, the leftmost pair of least rank, until no
pair can merge. Decoding joins ids with the vocabulary and concatenates the
bytes in order.

Defined results: null and empty texts have no tokens and decode to no bytes;
repeated rows are encoded each; other columns are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from fuelscope.llm.chunks import PRETOKEN_PATTERN, PieceEncoder, blank_pieces, default_tokenizer_dir
from fuelscope.llm.common import documents_table, text_slices
from fuelscope.session import ship_package

# Each row is a token and knows its right neighbour. A step contracts one pair in
# every word that still has one.
MERGE_WORDS_SQL = """
WITH RECURSIVE state(step, word, pos, id, next_pos, next_id) AS (
  SELECT 0::utinyint, word, pos, id, next_pos, next_id FROM tokens
  UNION ALL
  (WITH best AS (
     SELECT word, min((merged::bigint << 32) | pos) AS least, arg_min(next_pos, (merged::bigint << 32) | pos) AS gone
     FROM state JOIN merges ON first = id AND second = next_id GROUP BY word),
   contracted AS (
     SELECT b.word, (least & 4294967295)::int AS spot, (least >> 32)::int AS merged, gone,
            s.next_pos AS after_pos, s.next_id AS after_id
     FROM best b JOIN state s ON s.word = b.word AND s.pos = gone)
   SELECT s.step + 1, s.word, s.pos, if(s.pos = spot, merged, s.id), if(s.pos = spot, after_pos, s.next_pos),
          CASE WHEN s.pos = spot THEN after_id WHEN s.next_pos = spot THEN merged ELSE s.next_id END
   FROM state s JOIN contracted c ON s.word = c.word WHERE s.pos <> gone))
SELECT word, string_agg(id, ' ' ORDER BY pos) AS ids
FROM state SEMI JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word
"""

# Words of more bytes than this would take too many of those steps. For them a step
# contracts the leftmost pair of least rank together with its later repeats.
LONG_WORD = 100
# Steps of one query over long words; they go on in another, so the rows of earlier
# steps are dropped in between.
STEPS = 24

MERGE_LONG_WORDS_SQL = f"""
WITH RECURSIVE state(step, word, pos, id) AS (
  SELECT 0::utinyint, word, pos, id FROM tokens
  UNION ALL
  (WITH pairs AS (
     SELECT word, pos, next_pos, merged
     FROM (SELECT word, pos, id, lead(id) OVER w AS next_id, lead(pos) OVER w AS next_pos
           FROM state WINDOW w AS (PARTITION BY word ORDER BY pos))
     JOIN merges ON first = id AND second = next_id),
   best AS (SELECT word, min(merged) AS merged FROM pairs GROUP BY word),
   hits AS (
     SELECT word, pos, next_pos, merged,
            coalesce(lag(next_pos) OVER (PARTITION BY word ORDER BY pos) = pos, false) AS follows
     FROM pairs SEMI JOIN best USING (word, merged)),
   chains AS (
     SELECT *, sum((NOT follows)::int) OVER (PARTITION BY word ORDER BY pos) AS chain FROM hits),
   chosen AS (
     SELECT word, pos, next_pos, merged FROM chains
     QUALIFY row_number() OVER (PARTITION BY word, chain ORDER BY pos) % 2 = 1)
   SELECT s.step + 1, s.word, s.pos, coalesce(c.merged, s.id)
   FROM state s SEMI JOIN best b ON s.word = b.word
   LEFT JOIN chosen c ON c.word = s.word AND c.pos = s.pos
   WHERE s.step < {STEPS} AND NOT EXISTS (FROM chosen d WHERE d.word = s.word AND d.next_pos = s.pos)))
SELECT word, step, list(id ORDER BY pos) AS ids
FROM state SEMI JOIN (SELECT word, max(step) AS step FROM state GROUP BY word) USING (word, step)
GROUP BY word, step
"""

DECODE_SQL = """
SELECT part, unhex(string_agg(piece, '' ORDER BY pos)) FROM encoded JOIN vocabulary USING (id) GROUP BY part
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a ``.tiktoken`` file: bytes of each token -> its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _places(lengths: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several runs laid end to end."""
    return (np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.int32)


class SqlBpe:
    """Encoder and decoder of one worker, holding its tables in DuckDB."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "500MB", "temp_directory": ""})
        merges = [(ranks[t[:i]], ranks[t[i:]], rank) for t, rank in ranks.items()
                  for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks]
        first, second, merged = (pa.array(c, pa.int32()) for c in zip(*merges))
        self._load("merges", {"first": first, "second": second, "merged": merged})
        self._load("vocabulary", {"id": pa.array(list(ranks.values()), pa.int32()),
                                  "piece": pa.array([t.hex() for t in ranks])})
        self.pattern = regex.compile(PRETOKEN_PATTERN)
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.words = PieceEncoder(self._encode_words)
        self.pieces = PieceEncoder(self._encode_pieces)
        self.parts = PieceEncoder(self._decode_parts)

    def _load(self, name: str, columns: dict[str, pa.Array]) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def merge_words(self, words: list[bytes]) -> list[str]:
        """Token ids of each word (decimal, joined by blanks), by merging from single bytes."""
        done = [""] * len(words)
        short = [i for i, w in enumerate(words) if len(w) <= LONG_WORD]
        word, pos, ids = self._single_bytes(words, short)
        ends = np.append(word[1:] != word[:-1], True)[:len(word)]
        self._load("tokens", {"word": pa.array(word), "pos": pa.array(pos), "id": pa.array(ids),
                              "next_pos": pa.array(pos + 1, mask=ends), "next_id": pa.array(np.roll(ids, -1), mask=ends)})
        for w, found in self.db.execute(MERGE_WORDS_SQL).fetchall():
            done[w] = found
        word, pos, ids = self._single_bytes(words, [i for i, w in enumerate(words) if len(w) > LONG_WORD])
        while len(word):
            self._load("tokens", {"word": pa.array(word), "pos": pa.array(pos), "id": pa.array(ids)})
            unfinished = []
            for w, step, found in self.db.execute(MERGE_LONG_WORDS_SQL).fetchall():
                if step == STEPS:
                    unfinished.append((w, found))
                else:
                    done[w] = " ".join(map(str, found))
            word = np.array([w for w, found in unfinished for _ in found], np.int32)
            pos = np.array([p for _, found in unfinished for p in range(len(found))], np.int32)
            ids = np.array([i for _, found in unfinished for i in found], np.int32)
        return done

    def _single_bytes(self, words: list[bytes], chosen: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Word, position and token id of every byte of the chosen words."""
        lengths = np.array([len(words[i]) for i in chosen], np.int64)
        word = np.repeat(np.array(chosen, np.int32), lengths)
        return word, _places(lengths), self.single[np.frombuffer(b"".join(words[i] for i in chosen), np.uint8)]

    def _encode_words(self, words: list[bytes]) -> list[str]:
        ids = {w: str(self.ranks[w]) for w in words if w in self.ranks}
        other = [w for w in words if w not in ids]
        ids.update(zip(other, self.merge_words(other)))
        return [ids[w] for w in words]

    def _encode_pieces(self, pieces: list[str]) -> list[str]:
        """Decimal ids, joined by blanks, of each piece."""
        # A blank and letters, the usual piece, are one match of the pattern.
        words = [[p.encode()] if p[1:].isalpha() and (p[0] == " " or p[0].isalpha())
                 else [m.encode() for m in self.pattern.findall(p)] for p in pieces]
        return list(map(" ".join, self.words.encode(words)))

    def _decode_parts(self, parts: list[str]) -> list[bytes]:
        lengths = np.array([p.count(" ") + bool(p) for p in parts], np.int64)
        self._load("encoded", {"part": pa.array(np.repeat(np.arange(len(parts)), lengths)), "pos": pa.array(_places(lengths)),
                               "id": pa.array(np.array(" ".join(parts).split(), np.int32))})
        out = [b""] * len(parts)
        for part, found in self.db.execute(DECODE_SQL).fetchall():
            out[part] = found
        return out

    def encode(self, texts: list[str]) -> list[list[str]]:
        """For each text, the ids of its pieces in order: decimal, joined by blanks."""
        return self.pieces.encode([blank_pieces(t) for t in texts])

    def decode(self, ids: list[list[str]]) -> list[bytes]:
        """The bytes that each text's ids stand for, however they are divided into parts."""
        return [b"".join(parts) for parts in self.parts.encode(ids)]


_WORKERS: dict[str, SqlBpe] = {}


def _worker(path: str, ranks: dict[bytes, int]) -> SqlBpe:
    """This process's encoder, kept between tasks."""
    if path not in _WORKERS:
        _WORKERS[path] = SqlBpe(ranks)
    return _WORKERS[path]


def encode_texts(docs: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids`` (decimal ids joined by blanks), ``n_tokens``, ``decoded`` (bytes)."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(read_ranks(rank_file))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (keys,), texts in text_slices(batches):
            bpe = _worker(rank_file, shared.value)
            encoded = bpe.encode(texts)
            ids = [" ".join(filter(None, parts)) for parts in encoded]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(ids), pa.array([i.count(" ") + bool(i) for i in ids], pa.int64()),
                 pa.array(bpe.decode(encoded), pa.binary())], ["doc_id", "ids", "n_tokens", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids string, n_tokens long, decoded binary")


def bpe_round_trip_from_tables(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode and decode every document of ``base_dir``; return counts and digests of both."""
    rank_file = os.path.join(tokenizer_dir or default_tokenizer_dir(), "byte_bpe_50k.tiktoken")
    return encode_texts(documents_table(spark, base_dir), rank_file).selectExpr(
        "doc_id", "n_tokens", "sha2(ids, 256) AS ids_sha256", "sha2(decoded, 256) AS decoded_sha256")
