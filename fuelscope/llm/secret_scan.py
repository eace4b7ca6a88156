"""Finding secrets in texts with built-in functions only.

Three kinds follow fixed patterns: ``assign`` (a password, secret, token or
API key given a value of six or more characters), ``access`` (an access key id
of 20 or more characters) and ``hex`` (24 or more hexadecimal digits). A fourth
kind, ``entropy``, comes from candidate strings of 20 or more characters: the
Shannon entropy of a 20-character window slides over the candidate, its sum
updated by the counts of the one character that enters and the one that
leaves, and the highest value is held against the threshold of the candidate's
character class. Letters alone, and letters of one case with digits, also make
up slugs and identifiers whose entropy is as high. Such a run of 20 or more
letters and digits counts only if few of its pairs of neighbours are ones that
words consist of. Candidates that the allow list knows, or that overlap a span
of another kind, add nothing.

A long text is scanned in chunks that end where no pattern can go on: after a line
end, a comma or another sign that none contains, or after a blank between two words.
The time thus grows with the text, however many secrets it holds.

Positions count code points from 0, ends are exclusive. Null and empty texts
have no spans; rows that repeat get the same spans each.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fuelscope.llm.common import documents_table, filled_text

KINDS = ["assign", "access", "hex", "entropy"]
ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]+)""")
# A run of these characters either has enough of them from its start or
# nowhere, so the length can stand in the pattern.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

# Some 2,000 characters up to the next place that no match can reach over.
CHUNK = (r"""(?s).{2000}.*?(?:[^A-Za-z0-9+/_.=:"'\x20-]|(?<=[^\x20:=])\x20(?=[^\x20:=]))|.+""")

WINDOW = 20
# Character class of a candidate -> (pattern of the class, least entropy in bits).
CLASS_ENTROPY = {
    "hex": (r"^(?=.*[0-9])(?=.*[A-Fa-f])[0-9A-Fa-f]+$", 3.0),
    "mixed": (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.6),
}
# The same for runs of letters and digits that could also consist of words.
RUN = r"[A-Za-z0-9]{20,}+"
RUN_ENTROPY = {
    "lower": (r"^(?=(?:[0-9]*+[a-z]){3})(?=.*[0-9])[a-z0-9]+$", 3.3),
    "upper": (r"^(?=(?:[0-9]*+[A-Z]){3})(?=.*[0-9])[A-Z0-9]+$", 3.3),
    "letters": (r"^[A-Za-z]+$", 3.2),
}
# Pairs that words consist of: a vowel beside a consonant, two vowels, common
# clusters. They make up nine tenths of a usual identifier and a third of a
# random string.
WORD_PAIR = (r"(?i)(?=[aeiou][b-df-hk-np-tvw]|[b-df-hk-np-tvw][aeiou]|[aeiou]{2}|[st]h|ch|ph|s[tkcpq]|ck|ng|n[dtcs]|ll|ss|tt|pp"
             r"|ff|r[tsdnm]|[pbtcgfd]r|[pbcfg]l|mp|ct|[trl]y|ts|qu)")
LETTER_PAIR = r"(?=[A-Za-z][A-Za-z0-9]|[0-9][A-Za-z])"
MAX_WORD_PAIRS = 0.6
# Strings that look random but are public identifiers or stand-ins.
ALLOWED = [
    r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|placeholder|changeme|dummy",
    r"(?i)0123456789|abcdefghij",
]


SPANS = "array<struct<start:int,kind:int,end:int,found:string>>"


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _located(text: Column, pattern: str, kind: int) -> Column:
    """Array of ``(start, kind, end, found)``: matches placed by the text between them."""
    empty = F.array().cast(SPANS)

    def placed(matches: Column) -> Column:
        between = F.split(text, F.lit(pattern), -1)
        pairs = F.arrays_zip(F.transform(F.slice(between, 1, F.size(matches)), F.length).alias("gap"), matches.alias("found"))

        def step(state: Column, pair: Column) -> Column:
            start = state["at"] + pair["gap"]
            end = start + F.length(pair["found"])
            span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), pair["found"].alias("found"))
            return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

        found = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda state: state["spans"])
        return F.when(F.size(matches) > 0, found).otherwise(empty)

    return _named(F.regexp_extract_all(text, F.lit(pattern), 0), placed)


def _weight(count: Column) -> Column:
    """``c log2 c``, zero for a character that does not occur."""
    return F.when(count > 0, count * F.log2(F.greatest(count, F.lit(1)))).otherwise(0.0)


def peak_entropy(found: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits, of any ``window`` characters in a row.

    The string must have at least ``window`` characters.
    """
    def count(part: Column, char: Column) -> Column:
        return F.size(F.filter(part, lambda c: c == char))

    def peak(chars: Column) -> Column:
        first = F.slice(chars, 1, window)
        total = F.aggregate(F.array_distinct(first), F.lit(0.0), lambda s, c: s + _weight(count(first, c)))

        def step(state: Column, at: Column) -> Column:
            shared = F.slice(chars, at - window + 1, window - 1)
            enters = count(shared, F.element_at(chars, at))
            leaves = count(shared, F.element_at(chars, at - window))
            now = state["now"] + _weight(enters + 1) - _weight(enters) + _weight(leaves) - _weight(leaves + 1)
            return F.struct(now.alias("now"), F.least(state["least"], now).alias("least"))

        later = F.filter(F.sequence(F.lit(window), F.size(chars)), lambda i: i > window)
        least = F.aggregate(later, F.struct(total.alias("now"), total.alias("least")), step, lambda s: s["least"])
        return F.log2(F.lit(float(window))) - least / window

    # A one-element array gives the characters a name, so they are split once.
    return F.transform(F.array(F.regexp_extract_all(found, F.lit("(?s)."), 0)), peak)[0]


def _reaches(found: Column, classes: dict[str, tuple[str, float]]) -> Column:
    """Whether the peak entropy reaches the threshold of the first class that fits."""
    needed = F.lit(None).cast("double")
    for pattern, least in reversed(classes.values()):
        needed = F.when(found.rlike(pattern), F.lit(least)).otherwise(needed)
    return F.when(needed.isNull(), F.lit(False)).otherwise(peak_entropy(found) >= needed)


def _is_random(found: Column, allowed: list[str]) -> Column:
    suppressed = F.lit(False)
    for pattern in allowed:
        suppressed = suppressed | found.rlike(pattern)

    def wordless(run: Column) -> Column:
        pairs = F.regexp_count(run, F.lit(LETTER_PAIR))
        return F.regexp_count(run, F.lit(WORD_PAIR)) <= pairs * MAX_WORD_PAIRS

    runs = F.filter(F.regexp_extract_all(found, F.lit(RUN), 0), wordless)
    return ~suppressed & (_reaches(found, CLASS_ENTROPY) | F.exists(runs, lambda run: _reaches(run, RUN_ENTROPY)))


def _chunk_spans(text: Column, allowed: list[str]) -> Column:
    """The spans of one chunk, placed from its start."""
    assigned = F.filter(_located(text, ASSIGN, 0), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 6)
    base = F.array_sort(F.concat(assigned, _located(text, ACCESS, 1), _located(text, HEX, 2)))

    def joined(both: Column) -> Column:
        extra = F.filter(both["more"], lambda c: ~F.exists(
            both["base"], lambda b: (b["start"] < c["end"]) & (c["start"] < b["end"])) & _is_random(c["found"], allowed))
        return F.when(F.size(both["more"]) == 0, both["base"]).otherwise(F.array_sort(F.concat(both["base"], extra)))

    return _named(F.struct(base.alias("base"), _located(text, CANDIDATE, 3).alias("more")), joined)


def _may_hold_secrets(text: Column) -> Column:
    return text.rlike(CANDIDATE) | text.rlike(ASSIGN) | text.rlike(ACCESS) | text.rlike(HEX)


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), 0)


def with_secret_spans(docs: DataFrame, allowed: list[str] = ALLOWED) -> DataFrame:
    """``docs`` with ``secret_spans``: array of ``(start, kind, end, found)`` in order.

    ``kind`` is a position in ``KINDS``. A column ``secret_spans`` of the input
    is replaced.
    """
    text, empty = filled_text(), F.array().cast(SPANS)
    scanned = F.transform(_chunks(text), lambda c: F.struct(F.length(c).alias("length"), _chunk_spans(c, allowed).alias("spans")))

    def step(state: Column, chunk: Column) -> Column:
        at = state["at"]
        moved = F.transform(chunk["spans"], lambda s: F.struct(
            (s["start"] + at).alias("start"), s["kind"].alias("kind"), (s["end"] + at).alias("end"), s["found"].alias("found")))
        return F.struct((at + chunk["length"]).alias("at"), F.concat(state["parts"], F.array(moved)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
    spans = F.flatten(F.aggregate(scanned, start, step, lambda s: s["parts"]))
    return docs.select(*[F.col(f"`{c}`") for c in docs.columns if c != "secret_spans"],
                       F.when(_may_hold_secrets(text), spans).otherwise(empty).alias("secret_spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]", allowed: list[str] = ALLOWED) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mask``; ``n_chars`` follows if present.

    Overlapping spans share one mask. Texts without secrets, nulls included,
    stay as they are.
    """
    def masked(chunk: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            before = F.substring(chunk, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                            F.concat(state["out"], F.when(span["start"] >= state["at"], F.concat(before, F.lit(mask)))
                                     .otherwise("")).alias("out"))

        return F.aggregate(_chunk_spans(chunk, allowed), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                           lambda s: F.concat(s["out"], F.substring(chunk, s["at"] + 1, F.length(chunk))))

    text = F.array_join(F.transform(_chunks(F.col("text")), masked), "")
    columns = {"text": F.when(_may_hold_secrets(F.col("text")), text).otherwise(F.col("text"))}
    scanned = docs.select(*[columns.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns],
                          *([F.col("text").alias("text before masking")] if "n_chars" in docs.columns else []))
    if "n_chars" in docs.columns:
        length = F.when(F.col("text") != F.col("`text before masking`"), F.length("text")).otherwise(F.col("n_chars"))
        scanned = scanned.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return scanned.select(*[F.col(f"`{c}`") for c in docs.columns])


def _listed(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_spans_from_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count and place the secrets of every document of ``base_dir``."""
    scanned = with_secret_spans(documents_table(spark, base_dir).select("doc_id", "text"))
    spans = F.col("secret_spans")
    base = F.filter(spans, lambda s: s["kind"] < 3)

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return scanned.select("doc_id", *map(count, range(3)), F.sha2(_listed(base), 256).alias("base_sha256"),
                          _listed(spans).alias("spans"))
