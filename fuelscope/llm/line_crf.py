"""Quality rules over documents, with lines labelled by a conditional random field.

Fixed rules reject texts of under 10 words and texts of which more than a fifth
of the words stand in five-word passages that the text repeats. For the others,
a linear-chain conditional random field with the labels *content* and
*boilerplate* reads each line's shape (length, letter case, digits, symbols,
marks); Viterbi decoding gives the likeliest labels of the whole text, and the
share of words in content lines decides. The field is trained on a bounded
sample of documents labelled good or bad; every document is then judged whole.

Defined results: null and empty texts have no words and are rejected; repeated
rows are judged alike; other columns are kept by ``keep_good_documents`` and
ignored otherwise. Without labelled documents of both kinds only the fixed rules
decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.common import WHITE_SPACE, documents_table, text_slices
from fuelscope.session import ship_package

# Bounds of the training sample: documents, and lines taken from each.
SAMPLE_DOCUMENTS = 1500
SAMPLE_LINES = 32
MIN_CONTENT_SHARE = 0.5

_BYTES = np.arange(256)


def _marked(characters: str) -> np.ndarray:
    return np.isin(_BYTES, [ord(c) for c in characters])


_SPACE = _marked(WHITE_SPACE)
_SYMBOL = _marked("#*$%&|<>")
# What is counted in each line: letters in upper and lower case, digits,
# symbols, calls, marks that end a sentence.
_CLASSES = [(_BYTES >= 65) & (_BYTES <= 90), (_BYTES >= 97) & (_BYTES <= 122), (_BYTES >= 48) & (_BYTES <= 57),
            _SYMBOL, _marked("!"), _marked(".,;:?")]


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line (rows in order), words per line, lines per text."""
    encoded = [t.encode("utf-8", "surrogatepass") + b"\n" for t in texts]
    data = np.frombuffer(b"".join(encoded), np.uint8)
    ends = np.flatnonzero(data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = ~_SPACE[data]
    begins = filled.copy()
    begins[1:] &= ~filled[:-1]

    def per_line(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, starts, dtype=np.int64).astype(np.float64)

    words, size = per_line(begins), per_line(filled)
    upper, lower, digits, symbols, calls, marks = (per_line(c[data]) for c in _CLASSES)
    some = np.maximum(words, 1)
    columns = [np.ones_like(words), np.minimum(words, 10) / 10, size / some / 10, upper / np.maximum(upper + lower, 1),
               digits / np.maximum(size, 1), np.minimum(symbols / some, 3), np.minimum(calls / some, 3),
               np.minimum(marks / some, 3), words == 0]
    return np.stack(columns, 1), words, np.array([e.count(b"\n") for e in encoded])


@dataclass
class LineField:
    """A linear-chain field with two labels: 0 boilerplate, 1 content."""

    weights: np.ndarray      # of the features, for content against boilerplate
    transition: np.ndarray   # [from, to]

    @classmethod
    def neutral(cls) -> LineField:
        """Labels every line as content."""
        weights = np.zeros(9)
        weights[0] = 1.0
        return cls(weights, np.zeros((2, 2)))

    @classmethod
    def fit(cls, sequences: list[np.ndarray], labels: list[int], steps: int = 150, rate: float = 0.1) -> LineField:
        """Maximise the likelihood of each sequence's lines all having its label."""
        if len(set(labels)) < 2:
            return cls.neutral()
        lengths = np.array([len(s) for s in sequences])
        x = np.zeros((len(sequences), lengths.max(), sequences[0].shape[1]))
        for i, s in enumerate(sequences):
            x[i, :len(s)] = s
        mask = np.arange(x.shape[1]) < lengths[:, None]
        y = np.array(labels)
        weight = 1 / lengths[:, None]  # a long document weighs no more than a short one
        params, first, second = np.zeros(x.shape[2] + 4), 0.0, 0.0
        for step in range(1, steps + 1):
            content, pairs = _marginals(x @ params[:-4], mask, params[-4:].reshape(2, 2))
            slope = np.einsum("st,stf->f", (y[:, None] - content) * mask * weight, x)
            moved = np.zeros((len(y), 2, 2))
            moved[np.arange(len(y)), y, y] = lengths - 1
            slope = np.concatenate([slope, ((moved - pairs) * weight[:, :, None]).sum(0).ravel()]) / len(y)
            slope -= 1e-3 * params
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope ** 2
            params = params + rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
        return cls(params[:-4], params[-4:].reshape(2, 2))

    def decode(self, scores: list[float]) -> list[int]:
        """The likeliest labels of a text's lines (Viterbi), given their content scores."""
        (stay0, to1), (to0, stay1) = self.transition.tolist()
        lead, back = scores[0], []
        for score in scores[1:]:
            # ``lead``: how much better the best path to content is than to boilerplate.
            from0, from1 = lead + to0 > stay0, lead + stay1 > to1
            back.append((from0, from1))
            lead = score + (lead + stay1 if from1 else to1) - (lead + to0 if from0 else stay0)
        labels = [int(lead >= 0)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def _marginals(scores: np.ndarray, mask: np.ndarray, transition: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of content per line, expected transitions per sequence."""
    count, steps = scores.shape
    unary = np.stack([np.zeros_like(scores), scores], 2)
    ahead, behind = np.zeros_like(unary), np.zeros_like(unary)
    ahead[:, 0] = unary[:, 0]
    for t in range(1, steps):
        ahead[:, t] = unary[:, t] + np.logaddexp(*(ahead[:, t - 1, k, None] + transition[k] for k in (0, 1)))
    for t in range(steps - 2, -1, -1):
        onward = unary[:, t + 1] + behind[:, t + 1]
        behind[:, t] = np.where(mask[:, t + 1, None], np.logaddexp(
            *(onward[:, k, None] + transition[:, k] for k in (0, 1))), 0.0)
    both = ahead + behind
    total = np.logaddexp(both[:, 0, 0], both[:, 0, 1])
    content = np.exp(both[:, :, 1] - total[:, None])
    pairs = np.zeros((count, 2, 2))
    for t in range(1, steps):
        joint = (ahead[:, t - 1, :, None] + transition + (unary[:, t] + behind[:, t])[:, None, :]) - total[:, None, None]
        pairs += np.exp(np.minimum(joint, 0)) * mask[:, t, None, None]
    return content, pairs


def train_line_field(docs: DataFrame, labels: DataFrame, documents: int = SAMPLE_DOCUMENTS) -> LineField:
    """Fit on up to ``documents`` labelled documents (``doc_id, quality``), picked by hash.

    Of each, up to ``SAMPLE_LINES`` lines are used.
    """
    ship_package(docs.sparkSession)
    sample = (labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(documents))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (quality,), texts in text_slices(batches):
            features, _, lines = line_features(texts)
            taken = [f[:SAMPLE_LINES].ravel() for f in np.split(features, np.cumsum(lines)[:-1])]
            yield pa.RecordBatch.from_arrays([pa.array(quality, pa.int32()), pa.array(taken, pa.list_(pa.float64()))],
                                             ["quality", "features"])

    rows = (docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("quality").cast("int"), "text")
            .mapInArrow(run, "quality int, features array<double>").collect())
    return LineField.fit([np.array(r.features).reshape(-1, 9) for r in rows], [int(r.quality > 0) for r in rows])


def judge_texts(texts: list[str], field: LineField) -> list[tuple]:
    """``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, content_share, kept``."""
    features, words, lines = line_features(texts)
    scores = np.split(features @ field.weights, np.cumsum(lines)[:-1])
    sizes = np.split(words, np.cumsum(lines)[:-1])
    rows = []
    for text, score, size in zip(texts, scores, sizes):
        data = text.encode("utf-8", "surrogatepass")
        split = data.split()
        n = len(split)
        word_chars = len(text) - sum(map(text.count, WHITE_SPACE))
        symbols = sum(map(data.count, (b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">")))
        filled = [line for line in data.split(b"\n") if line.strip()]
        repeats = _repeated_words(split)
        failed = n < 10 or 100 * repeats > 20 * n
        content = np.array(field.decode(score.tolist()))
        share = float(size @ content) / n if n else 0.0
        rows.append((n, word_chars, symbols, len(filled) - len(set(filled)), repeats, failed, share,
                     not failed and share >= MIN_CONTENT_SHARE))
    return rows


def _repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside passages of ``width`` words that occur twice or more."""
    passages = list(zip(*(words[i:] for i in range(width))))
    if len(set(passages)) == len(passages):
        return 0
    counts = Counter(passages)
    total = end = 0
    for start, passage in enumerate(passages):
        if counts[passage] > 1:
            total += start + width - max(start, end)
            end = start + width
    return total


def judge_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """Counts and verdict for every document; see ``judge_texts``."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "content_share", "kept"]
    types = [pa.int64()] * 6 + [pa.bool_(), pa.float64(), pa.bool_()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (keys,), texts in text_slices(batches):
            columns = [keys, *zip(*judge_texts(texts, field))]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "base_failed boolean, content_share double, kept boolean")


def keep_good_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    ship_package(docs.sparkSession)
    at = docs.columns.index("text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [row[-1] for _, texts in text_slices([pa.RecordBatch.from_arrays([batch.column(at)], ["text"])])
                    for row in judge_texts(texts, field)]
            yield batch.filter(pa.array(kept, pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def labels_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")


def quality_verdicts_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document of ``base_dir``, after training on a sample of its labels."""
    docs = documents_table(spark, base_dir)
    return judge_documents(docs, train_line_field(docs, labels_table(spark, base_dir)))
