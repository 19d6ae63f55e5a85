"""Small document tables with the odd rows that every operator must take."""

from __future__ import annotations

import random

import pytest

SYLLABLES = "an re ti ou le mo ka shi ver lin do sta pe gru fa".split()


def prose(seed: int, words: int) -> str:
    """Invented prose in lines of a dozen words."""
    r = random.Random(seed)
    found = ["".join(r.choices(SYLLABLES, k=r.randint(1, 4))) for _ in range(words)]
    return ".\n".join(" ".join(found[i : i + 12]) for i in range(0, words, 12))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Texts by id: prose, copies, near copies, and odd ones."""
    out: dict[int, str | None] = {k: prose(k, 40 + 7 * k) for k in range(1, 25)}
    out |= {100 + k: out[5] for k in range(6)}
    out |= {200 + k: out[20].replace("re", "REre" if k % 2 else "re", k + 1) for k in range(8)}
    out |= {300: None, 301: "", 302: " \n\t ", 303: "one", 304: "one", 305: "=" * 5000, 306: "Σίσυφος ÉTÉ   日本語", 307: prose(3, 30_000), 308: "a b", 309: "\0 \x1c x", 310: "\n\n"}
    return out


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose other columns have names operators use."""
    rows = [(i, t, "en" if i % 3 else None, None if i % 7 == 0 else "s", len(t or ""), "x", 1.5, "y", "z") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string, doc double, leaf string, n_lines string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
