"""Small corpora made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, class string, key string, id string"
WORDS = ("amber brook cedar delta ember flint grove haven inlet jolly knoll larch maple north ocean pearl quartz "
         "river stone tulip umber vivid willow xenon yarrow zephyr").split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "s", ",", "."]) for _ in range(words))


@pytest.fixture(scope="session")
def corpus(spark):
    """Builds documents with columns whose names the operators use themselves."""
    def build(texts, sources=None):
        rows = [(i if i >= 0 else None, t, "en", (sources or {}).get(i, f"s{i % 3}"), len(t or ""), "x", "y", "z")
                for i, t in texts]
        return spark.createDataFrame(rows, SCHEMA)
    return build


@pytest.fixture(scope="session")
def odd_texts():
    """Null, empty, blank, tiny, repeated and long texts; -1 stands for a null id."""
    return [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(1, 80)), (5, prose(1, 80)), (6, prose(1, 80)),
            (7, prose(2, 6000)), (-1, prose(3, 40)), (8, "é中🎉 " * 30), (9, "x" * 3000), (10, prose(1, 79) + " changed")]
