"""Scoring texts with a hidden Markov language model trained on the corpus itself.

A text is a sequence of words and one end token. A few latent states follow each other
and emit the tokens; each learns the vocabulary of a language, a kind of text or a part
of speech.

1. Every token of the training texts is counted. A token that makes up at least one in
   ``1 / SYMBOL_SHARE`` of them is a symbol of its own. All others, unseen ones included,
   belong to classes by their last letters: a state emits the class, the class its tokens
   by their counts.
2. Baum-Welch training: each task runs the forward and backward recursions over its texts
   and returns expected counts, which are summed across tasks. Every training text is used
   once; each round takes twice as many texts as the one before, so that the last and
   largest starts from states that are settled.
3. The scaled forward recursion gives the exact probability of each whole text.

Counts of common tokens are broadcast: at most ``1 / KNOWN_SHARE`` tokens can have that
share, and longer ones than ``SYMBOL_BYTES`` are left out. The counts of the others are
joined.

Defined results: null and empty texts consist of the end token; rows that repeat are
scored each; a corpus without training texts gives every text the same probability for
each token; other columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.common import documents_table, saved, text_slices
from fuelscope.session import ship_package

STATES = 8
ROUNDS = 6
CLASSES = 256
SYMBOL_SHARE = 2.0 ** -15
KNOWN_SHARE = 2.0 ** -19
SYMBOL_BYTES = 64
# Training runs over pieces of so many tokens, this many side by side.
PIECE_TOKENS, PIECES = 64, 4096
END = b""


def tokens_of(text: str) -> list[bytes]:
    """The words of ``text``, A-Z in lower case, and the end token."""
    return [*text.encode().lower().split(), END]


def token_class(token: bytes) -> int:
    return zlib.crc32(token[-2:]) % CLASSES


class Model:
    """Start, transition and emission probabilities; ``emit`` has a row for each symbol."""

    def __init__(self, start: np.ndarray, move: np.ndarray, emit: np.ndarray) -> None:
        self.start, self.move, self.emit = (np.ascontiguousarray(x, np.float32) for x in (start, move, emit))

    @classmethod
    def fresh(cls, shares: np.ndarray, states: int = STATES) -> Model:
        """States that keep to themselves and differ at random from the overall shares of the symbols."""
        draw = np.random.default_rng(11)
        emit = shares[:, None] * draw.gamma(1.0, size=(len(shares), states))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(0))

    @classmethod
    def fitted(cls, counts: Counts, shares: np.ndarray) -> Model:
        """The probabilities that expected counts stand for, drawn a little towards the overall shares."""
        start, move = counts.start + 1, counts.move + 1
        emit = counts.emit + shares[:, None] * (1 + 0.02 * counts.emit.sum(0))
        return cls(start / start.sum(), move / move.sum(1, keepdims=True), emit / emit.sum(0))


class Counts:
    """Expected uses of starts, transitions and emissions."""

    def __init__(self, symbols: int, states: int = STATES) -> None:
        # One table, so that tasks can return its rows: emissions by symbol, the start, transitions by state.
        self.table = np.zeros((symbols + 1 + states, states))
        self.emit, self.start, self.move = self.table[:symbols], self.table[symbols], self.table[symbols + 1:]


def _side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of sequences by falling length, and how many have a token at each place."""
    order = np.argsort(-lengths, kind="stable")
    return order, np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")


def log_likelihoods(model: Model, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural logarithm of the probability of each sequence; they lie end to end in ``symbols``."""
    order, active = _side_by_side(lengths)
    offsets = (np.cumsum(lengths) - lengths)[order]
    state = np.tile(model.start, (len(lengths), 1))
    total = np.zeros(len(lengths))
    for at, n in enumerate(active):
        state = state[:n] @ model.move if at else state[:n]
        state = state * model.emit[symbols[offsets[:n] + at]]
        scale = state.sum(1)
        total[:n] += np.log(scale)
        state /= scale[:, None]
    result = np.empty(len(lengths))
    result[order] = total
    return result


def add_expected(model: Model, counts: Counts, symbols: np.ndarray, lengths: np.ndarray) -> None:
    """Add to ``counts`` what the model expects of each sequence (one round of Baum-Welch)."""
    whole, rest = np.divmod(lengths, PIECE_TOKENS)
    pieces = whole + (rest > 0)
    sizes = np.full(pieces.sum(), PIECE_TOKENS)
    last = np.cumsum(pieces) - 1
    sizes[last[rest > 0]] = rest[rest > 0]
    begins = np.zeros(len(sizes), bool)
    begins[last - pieces + 1] = True
    offsets = np.cumsum(sizes) - sizes
    for at in range(0, len(sizes), PIECES):
        some = slice(at, at + PIECES)
        first = offsets[at]
        _add_pieces(model, counts, symbols[first:first + sizes[some].sum()], sizes[some], begins[some])


def _add_pieces(model: Model, counts: Counts, symbols: np.ndarray, sizes: np.ndarray, begins: np.ndarray) -> None:
    """The same for pieces; ``begins`` marks those that a text begins with."""
    order, active = _side_by_side(sizes)
    offsets, begins = (np.cumsum(sizes) - sizes)[order], begins[order]
    # A first piece starts as texts do, a later one anywhere.
    state = np.where(begins[:, None], model.start, model.move.mean(0)).astype(np.float32)
    forward, emitted = [], []
    for at, n in enumerate(active):
        state = state[:n] @ model.move if at else state[:n]
        emitted.append(model.emit[symbols[offsets[:n] + at]])
        state = state * emitted[-1]
        state /= state.sum(1, keepdims=True)
        forward.append(state)
    expected = np.empty((len(symbols), len(model.start)), np.float32)
    after = np.ones_like(forward[0])
    for at in range(len(active) - 1, -1, -1):
        n = active[at]
        if at + 1 < len(active):
            m = active[at + 1]
            ahead = emitted[at + 1] * after[:m]
            scale = ((forward[at][:m] @ model.move) * ahead).sum(1, keepdims=True)
            ahead /= scale
            counts.move += (forward[at][:m].T @ ahead) * model.move
            after[:m] = ahead @ model.move.T
        both = forward[at] * after[:n]
        expected[offsets[:n] + at] = both / both.sum(1, keepdims=True)
    counts.start += expected[offsets[begins]].sum(0)
    for s in range(expected.shape[1]):
        counts.emit[:, s] += np.bincount(symbols, expected[:, s], len(counts.emit))


class Vocabulary:
    """Counts of the training tokens: the table of all, and what tasks need of the common ones."""

    def __init__(self, training: DataFrame) -> None:
        self.counts = saved(_token_counts(training), "token-counts")
        self.total, self.distinct = self.counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        common = (F.col("n") >= self.total * KNOWN_SHARE) & (F.octet_length("token") <= SYMBOL_BYTES)
        own = (F.col("n") >= self.total * SYMBOL_SHARE) & (F.octet_length("token") <= SYMBOL_BYTES)
        self.rare = self.counts.where(~common)
        known = self.counts.where(common).toArrow().sort_by("token")  # at most 1 / KNOWN_SHARE rows
        counts = known["n"].to_numpy().astype(float)
        is_symbol = counts >= self.total * SYMBOL_SHARE
        self.symbols = int(is_symbol.sum())
        by_class = np.zeros((CLASSES, 2))
        classes = (F.crc32(F.substring("token", -2, 2)) % CLASSES).cast("int")
        for row in self.counts.where(~own).groupBy(classes.alias("class")).agg(F.sum("n"), F.count("*")).collect():
            by_class[row[0]] = row[1:]
        # What the counts of a class are divided by; one more distinct token stands for unseen ones.
        self.class_total = by_class[:, 0] + 0.5 * (by_class[:, 1] + 1)
        shares = np.append(counts[is_symbol], self.class_total)
        self.shares = shares / shares.sum()
        tokens = known["token"].to_pylist()
        self.index = {t: i for i, t in enumerate(tokens)}
        self.log_count = np.log10(counts + 0.5)
        self.symbol = np.where(is_symbol, np.cumsum(is_symbol) - 1, [self.symbols + token_class(t) for t in tokens]).astype(np.int32)

    @property
    def log_total(self) -> float:
        return float(np.log10(self.total + 0.5 * (self.distinct + 1)))


def _token_counts(docs: DataFrame) -> DataFrame:
    """``token, n``: how often each token occurs in the texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(found), pa.binary()), pa.array(list(found.values()), pa.int64())], ["token", "n"])

        found: Counter[bytes] = Counter()
        for _, texts in text_slices(batches):
            for text in texts:
                found.update(tokens_of(text))
            if len(found) > 500_000:
                yield packed()
                found.clear()
        yield packed()

    return docs.select("text").mapInArrow(run, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n"))


ENCODED = ("row long, doc_id long, training boolean, n_tokens long, n_common long, common double, classes double, "
           "symbols binary, rare array<binary>")


def _encoded(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as symbols, with the sums that its common tokens give and the list of its rare ones."""
    shared = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.index, vocabulary.log_count, vocabulary.symbol, vocabulary.symbols, np.log10(vocabulary.class_total)))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, log_count, symbol_of, own, class_log = shared.value
        log_count, symbol_of = np.append(log_count, 0.0), np.append(symbol_of, 0)
        for (rows, ids, training), texts in text_slices(batches):
            split = list(map(tokens_of, texts))
            lengths = np.array(list(map(len, split)))
            flat = [t for tokens in split for t in tokens]
            at = np.fromiter((index.get(t, -1) for t in flat), np.int64, len(flat))
            symbols = symbol_of[at]
            rare = np.flatnonzero(at < 0)
            unknown = [flat[i] for i in rare]
            symbols[rare] = [own + token_class(t) for t in unknown]
            in_class = symbols >= own
            starts = np.cumsum(lengths) - lengths
            classes = np.where(in_class, log_count[at] - class_log[np.where(in_class, symbols - own, 0)], 0.0)
            cuts = np.searchsorted(rare, np.append(starts, len(flat)))
            packed = symbols.astype("<i4").tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(rows, pa.int64()), pa.array(ids, pa.int64()), pa.array(training, pa.bool_()), pa.array(lengths, pa.int64()),
                pa.array(lengths - np.diff(cuts), pa.int64()), pa.array(np.add.reduceat(log_count[at], starts)),
                pa.array(np.add.reduceat(classes, starts)),
                pa.array([packed[4 * a:4 * (a + n)] for a, n in zip(starts, lengths)], pa.binary()),
                pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(unknown, pa.binary())),
            ], [c.split()[0] for c in ENCODED.split(", ")])

    return docs.select("row", "doc_id", "training", "text").mapInArrow(run, ENCODED)


def _sequences(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of a batch of texts end to end, and the length of each."""
    packed = symbols.to_pylist()
    return np.frombuffer(b"".join(packed), "<i4"), np.array([len(p) // 4 for p in packed], np.int64)


def train(encoded: DataFrame, vocabulary: Vocabulary, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over the encoded training texts, each used in one round."""
    size = len(vocabulary.shares)
    model, counts = Model.fresh(vocabulary.shares), Counts(size)
    parts = 2 ** (rounds - 1)
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    columns = [f"s{i}" for i in range(STATES)]
    for number in range(rounds):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = Counts(size)
            for batch in batches:
                if batch.num_rows:
                    add_expected(shared.value, found, *_sequences(batch.column(0)))
            used = np.flatnonzero(found.table.any(1))
            yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, found.table[used].T)], ["place", *columns])

        part = encoded.where("training").where(drawn == 0 if not number else (drawn >= 2 ** (number - 1)) & (drawn < 2 ** number))
        expected = (part.select("symbols").mapInArrow(run, "place long, " + ", ".join(f"{c} double" for c in columns))
                    .groupBy("place").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())  # one row per symbol at most
        counts.table *= 0.3  # earlier rounds knew less
        counts.table[expected["place"].to_numpy()] += np.column_stack([expected[c].to_numpy() for c in columns])
        model = Model.fitted(counts, vocabulary.shares)
    return model


def _rare_sums(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``rare_row, rare_known, rare_log``: rare tokens that training knows, and the sum of their logarithms."""
    tokens = encoded.select(F.col("row").alias("rare_row"), F.explode("rare").alias("token"))
    return (tokens.join(vocabulary.rare, "token", "left").groupBy("rare_row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(0.5))).alias("rare_log")))


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Train on the rows of ``docs`` for which ``training`` holds and score all of them.

    Returns ``doc_id, training, n_tokens``, ``n_known`` (tokens that training has seen),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed counts alone) and
    ``score`` (log10 probability by the hidden Markov model).
    """
    ship_package(docs.sparkSession)
    marked = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         F.coalesce(training, F.lit(False)).alias("training"), "text")
    vocabulary = Vocabulary(marked.where("training"))
    encoded = saved(_encoded(marked, vocabulary), "encoded-texts")
    shared = docs.sparkSession.sparkContext.broadcast(train(encoded, vocabulary))
    names = ["row", "doc_id", "training", "n_tokens", "n_common", "common", "classes"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = log_likelihoods(shared.value, *_sequences(batch.column(7))) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns[:7], pa.array(scores)], [*names, "states"])

    scored = encoded.select(*names, "symbols").mapInArrow(run, ENCODED.split(", symbols")[0] + ", states double")
    rare = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(_rare_sums(encoded, vocabulary), F.col("row") == F.col("rare_row"), "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_common") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.total).cast("long").alias("train_tokens"),
        (F.col("common") + rare - F.col("n_tokens") * vocabulary.log_total).alias("base_score"),
        (F.col("states") + F.col("classes") + rare).alias("score"))


def document_scores_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document of ``base_dir``; a fifth of them, drawn by a checksum of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return (score_texts(documents_table(spark, base_dir), F.coalesce(~held_out, F.lit(True)))
            .withColumn("held_out", ~F.col("training"))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
