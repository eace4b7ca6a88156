"""Near-duplicate documents through an inverted join of MinHash coordinates.

Texts are compared as sets of five-word shingles. Equal sets form one class, and
only classes are compared:

1. every class is posted under each of its signature's coordinate-value pairs;
   values that no other class has are dropped, and so is a class that shares
   fewer than ``MIN_MATCHES`` coordinates with any others;
2. of what is left, only the rarest values are joined on: two signatures with
   ``MIN_MATCHES`` equal coordinates always share one of them;
3. each member of a posting list is paired with two members that the list elects
   (its most central one and the first in a random order of all classes), never with all; pairs with enough equal coordinates are compared on their full
   shingle sets, best partners first;
4. linked classes form components, and what a posting list still holds of different
   components is paired across them, unless what each shares with the list's central
   member and with any others is too little, so that no link is missed.

Two texts at the similarity threshold of 0.75 agree in fewer than ``MIN_MATCHES``
of the 48 coordinates with a probability of about 1 in 10,000.

Defined results: texts without words link to nothing; rows with a null id are
documents too; repeated ids with different texts are separate documents; other
columns are ignored; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.common import documents_table, saved, text_slices
from fuelscope.llm.shingles import shingle_sets
from fuelscope.session import ship_package

COORDINATES = 48
MIN_MATCHES = 24
MIN_SIMILARITY_PERCENT = 75

_RANDOM = np.random.default_rng(7)
_FACTORS = _RANDOM.integers(1, 2 ** 63, (COORDINATES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _RANDOM.integers(1, 2 ** 63, (COORDINATES, 1), np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """``COORDINATES`` minimum hashes, 32 bits each."""
    least = np.full(COORDINATES, 2 ** 32 - 1, np.uint64)
    for at in range(0, len(shingles), 4096):
        hashed = (shingles[None, at:at + 4096] * _FACTORS + _OFFSETS) >> np.uint64(32)
        least = np.minimum(least, hashed.min(1))
    return least.astype(np.uint32).view(np.int32)


def document_signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, class`` (digest of the shingle set) and ``signature``."""
    ship_package(docs.sparkSession)
    names = ["doc_id", "n_shingles", "class", "signature"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (keys,), texts in text_slices(batches):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(list(map(len, sets)), pa.int64()),
                 pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.array([signature(s) for s in sets], pa.list_(pa.int32()))], names)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, class binary, signature array<int>")


def _rare_coordinates(classes: DataFrame) -> DataFrame:
    """``class, signature, n_shingles, keys, weight`` of classes that share enough coordinates.

    ``keys`` are the coordinate-value pairs to join on. ``weight`` sums how many
    classes have each value: in a group of edited copies it is greatest for the
    text they were made from.
    """
    posted = classes.select("class", F.posexplode("signature").alias("coordinate", "value"))
    key = F.xxhash64("coordinate", "value")
    shared = posted.groupBy(key.alias("key")).agg(F.count("*").alias("n")).where("n > 1")
    found = (posted.select("class", key.alias("key")).join(shared, "key")
             .groupBy("class").agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("keys"))
             .where(F.size("keys") >= MIN_MATCHES))
    rarest = F.slice("keys", F.lit(1), F.size("keys") - MIN_MATCHES + 1)
    weight = F.aggregate("keys", F.lit(0).cast("long"), lambda s, k: s + k["n"])
    return (found.select("class", F.transform(rarest, lambda k: k["key"]).alias("keys"), weight.alias("weight"))
            .join(classes, "class"))


def _matches(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: (a == b).cast("int")), F.lit(0), lambda s, x: s + x)


def _with_matches(pairs: DataFrame, rare: DataFrame) -> DataFrame:
    """``a, b, matches`` of the pairs that agree in enough coordinates."""
    left = rare.select(F.col("class").alias("a"), F.col("signature").alias("left"))
    right = rare.select(F.col("class").alias("b"), F.col("signature").alias("right"))
    return (pairs.distinct().join(left, "a").join(right, "b")
            .select("a", "b", _matches(F.col("left"), F.col("right")).alias("matches"))
            .where(F.col("matches") >= MIN_MATCHES))


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("a"), F.greatest(one, other).alias("b")]


def _elected_pairs(rare: DataFrame) -> DataFrame:
    """Each member of a posting list with the two members that the list elects."""
    posted = rare.select("class", "weight", F.explode("keys").alias("key"))
    elected = posted.groupBy("key").agg(
        F.max(F.struct("weight", "class")).alias("central"),
        F.min(F.struct(F.xxhash64("class"), "class")).alias("drawn"))
    hubs = elected.select("key", F.explode(F.array_distinct(F.array("central.class", "drawn.class"))).alias("hub"))
    return posted.join(hubs, "key").where("class <> hub").select(*_ordered("class", "hub"))


def _shingle_table(docs: DataFrame, signatures: DataFrame, wanted: DataFrame) -> DataFrame:
    """``class, shingles`` (sorted 64-bit hashes) of every class in ``wanted``."""
    # One document stands for each class; repeated ids may bring others along,
    # whose class is then not wanted or already there.
    chosen = signatures.join(wanted, "class", "left_semi").groupBy("class").agg(F.min("doc_id").alias("doc_id"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (classes,), texts in text_slices(batches):
            rows = [(c, s.tobytes()) for c, s in zip(classes, shingle_sets(texts))
                    if hashlib.blake2b(s.tobytes(), digest_size=16).digest() == c]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.binary()) for i in (0, 1)],
                                             ["class", "shingles"])

    texts = docs.select(F.col("doc_id").alias("id"), "text")
    found = (chosen.join(texts, F.col("doc_id").eqNullSafe(F.col("id"))).select("class", "text")
             .mapInArrow(run, "class binary, shingles binary"))
    return saved(found.dropDuplicates(["class"]), "shingle-sets")


def _overlaps(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, shared, total``: shingles that the pair has in common, and those of both together."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared, total = [], []
            for left, right in zip(batch.column(2), batch.column(3)):
                both = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right)])
                both.sort()
                shared.append(int((both[1:] == both[:-1]).sum()))
                total.append(len(both) - shared[-1])
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(shared, pa.int64()), pa.array(total, pa.int64())],
                                             ["a", "b", "shared", "total"])

    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("right"))
    return (pairs.select("a", "b").join(left, "a").join(right, "b").select("a", "b", "left", "right")
            .mapInArrow(run, "a binary, b binary, shared long, total long"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    return _overlaps(pairs, sets).where(f"100 * shared >= {MIN_SIMILARITY_PERCENT} * total").select("a", "b")


def _merged_ends(links: DataFrame, merged: DataFrame) -> DataFrame:
    """The links with each end replaced by what it was merged into; those within one component are gone."""
    def of(end: str) -> DataFrame:
        return merged.select(F.col("class").alias(end), F.col("component").alias(f"in_{end}"))

    return (links.join(of("a"), "a").join(of("b"), "b").where("in_a <> in_b")
            .select(*_ordered("in_a", "in_b")).distinct())


def connected(links: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``class, component`` of every end of ``links`` (``a, b``); a component is named by one of its classes.

    ``known`` holds components found before, which the links may join. In each round
    every component follows its neighbour with the most links, unless it has more itself,
    and the links are contracted: only those between components still apart remain.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("class")).distinct()
    labels = ends.withColumn("component", F.col("class"))
    if known is not None:
        labels = known.select("class", "component").unionByName(labels.join(known, "class", "left_anti"))
    labels = saved(labels, "components")
    open_links = saved(_merged_ends(links.select("a", "b"), labels), "links")
    while not open_links.isEmpty():
        both = saved(open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b"))), "links")

        def place(name: str) -> Column:  # a hash settles ties, so that chains are cut at random
            return F.struct("n", F.xxhash64(name).alias("hash"), F.col(name).alias("class"))

        places = both.groupBy("a").agg(F.count("*").alias("n")).select("a", place("a").alias("own"))
        best = both.join(places.select(F.col("a").alias("b"), F.col("own").alias("other")), "b").groupBy("a").agg(F.max("other").alias("other"))
        near = saved(best.join(places, "a").select(F.col("a").alias("class"), F.greatest("own", "other")["class"].alias("next")), "neighbours")
        after = near.select(F.col("class").alias("next"), F.col("next").alias("component"))
        merged = saved(near.join(after, "next").select("class", "component"), "merged-components")
        moved = merged.select(F.col("class").alias("component"), F.col("component").alias("into"))
        labels = saved(labels.join(moved, "component", "left").select(
            "class", F.coalesce("into", "component").alias("component")), "components")
        open_links = saved(_merged_ends(open_links, merged), "links")
    return labels


def _across(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """The pairs whose ends are not in one component yet."""
    def of(end: str) -> DataFrame:
        return components.select(F.col("class").alias(end), F.col("component").alias(f"in_{end}"))

    return (pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
            .where("in_a IS NULL OR in_b IS NULL OR in_a <> in_b").select(pairs.columns))


def linked_classes(docs: DataFrame, signatures: DataFrame) -> DataFrame:
    """``class, component`` of every class that is similar to another one."""
    classes = (signatures.where("n_shingles > 0").groupBy("class").agg(
        F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")))
    rare = saved(_rare_coordinates(classes), "rare-coordinates")
    pairs = saved(_with_matches(_elected_pairs(rare), rare), "candidate-pairs")
    sets = _shingle_table(docs, signatures, rare)
    # Each class with its best partner first: most others then need no comparison.
    best = (pairs.select(F.explode(F.array("a", "b")).alias("class"), "a", "b", "matches").groupBy("class")
            .agg(F.max(F.struct("matches", "a", "b")).alias("best")).select("best.a", "best.b").distinct())
    links = saved(_confirmed(best, sets), "similar")
    components = connected(links)
    rest = _across(pairs, components).join(best, ["a", "b"], "left_anti")
    components = connected(saved(_confirmed(rest, sets), "similar"), components)
    return _closed(sets, rare, pairs, components)


def _shared_shingles(sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``class, alone``: how many of a class's shingles no other of ``classes`` has."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, packed in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = np.frombuffer(packed.as_buffer(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), key)), pa.array(shingles)],
                                                 ["id", "shingle"])

    keyed = classes.select("class", F.xxhash64("class").alias("id"))
    single = (sets.join(keyed, "class").select("id", "shingles").mapInArrow(run, "id long, shingle long")
              .groupBy("shingle").agg(F.count("*").alias("n"), F.min("id").alias("id")).where("n = 1")
              .groupBy("id").agg(F.count("*").alias("alone")))
    return keyed.join(single, "id").select("class", "alone")


def _of_several_components(posted: DataFrame) -> DataFrame:
    """``key, central`` of the posting lists that hold more than one component."""
    return (posted.groupBy("key").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                      F.max(F.struct("weight", "class")).alias("central"))
            .where("least <> most").select("key", F.col("central.class").alias("central")))


def _closed(sets: DataFrame, rare: DataFrame, compared: DataFrame, components: DataFrame) -> DataFrame:
    """Compare what posting lists still hold of different components.

    Each class is first compared with the central member of its lists. Two classes
    have in common at most what the lesser shares with that member, and of the rest
    at most what others have too. That rules out nearly all of these pairs before
    they are formed, without comparing members of a large group with each other.
    """
    posted = (rare.select("class", "n_shingles", "weight", F.explode("keys").alias("key"))
              .join(components, "class", "left").withColumn("component", F.coalesce("component", "class")))
    open_lists = saved(posted.join(_of_several_components(posted), "key"), "open-lists")
    alone = _shared_shingles(sets, open_lists.select("class").distinct())
    likely = saved(open_lists.drop("central").join(alone, "class", "left").select(
        "key", "class", "component", "weight", F.col("n_shingles").alias("size"),
        (F.col("n_shingles") - F.coalesce("alone", F.lit(0))).alias("common"))
        .where(f"100 * common >= {MIN_SIMILARITY_PERCENT} * size"), "open-lists")
    likely = saved(likely.join(_of_several_components(likely), "key"), "open-lists")
    inside = _overlaps(likely.select(F.col("class").alias("a"), F.col("central").alias("b")).distinct(), sets)
    one = saved(likely.join(inside.select(F.col("a").alias("class"), F.col("b").alias("central"), "shared"),
                            ["class", "central"])
                .select("key", "class", "component", "size", F.col("shared").alias("inside"),
                        F.greatest(F.col("common") - F.col("shared"), F.lit(0)).alias("outside")), "open-lists")
    one = one.join(rare.select("class", "keys", "signature"), "class")
    other = one.select("key", *[F.col(c).alias(f"other_{c}") for c in one.columns if c != "key"])
    most = "(least(inside, other_inside) + least(outside, other_outside))"
    possible = f"100 * {most} >= {MIN_SIMILARITY_PERCENT} * (size + other_size - {most})"
    # A pair is formed in the first list that holds both, not again in the others.
    first = "array_intersect(keys, other_keys)[0] = key"
    pairs = (one.join(other, "key")
             .where(f"class < other_class AND component <> other_component AND {possible} AND {first}")
             .where(_matches(F.col("signature"), F.col("other_signature")) >= MIN_MATCHES)
             .select(F.col("class").alias("a"), F.col("other_class").alias("b")))
    left = saved(pairs.join(compared, ["a", "b"], "left_anti"), "pairs-across")
    if left.isEmpty():
        return components
    return connected(saved(_confirmed(left, sets), "similar"), components)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    ``component_id`` is the smallest id reachable over similar documents; the
    document with that id is kept.
    """
    signatures = saved(document_signatures(docs), "signatures")
    components = linked_classes(docs, signatures)
    members = signatures.drop("signature").join(components, "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    least = members.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    grouped = members.join(least, "component", "left").withColumn(
        "component_id", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")))
    return grouped.select("doc_id", "n_shingles", "component_id",
                          F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without the documents that a kept one stands for.

    An id stays while any of its rows is kept; rows with a null id stay.
    """
    dropped = near_duplicate_groups(docs).groupBy("doc_id").agg(F.max("kept").alias("kept")).where("NOT kept")
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicate_groups(documents_table(spark, base_dir))
