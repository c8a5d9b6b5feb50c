"""Repeated passages against a plain count of all windows."""

import random
import re
from collections import Counter

import pytest

from pricetide.llm.repeated_passages import drop_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(rows, window):
    texts = [WORD.findall(text or "") for _, text in rows]
    times = Counter(tuple(t[i:i + window]) for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc_id, _), t in zip(rows, texts):
        gone = {j for i in range(len(t) - window + 1) if times[tuple(t[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(t), len(gone), " ".join(w for j, w in enumerate(t) if j not in gone)))
    return sorted(out, key=repr)


def found(spark, rows, window):
    # Made-up columns that share names with the result.
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, n_words string, starts int")
    return sorted((tuple(r) for r in drop_repeated_passages(df, window).collect()), key=repr)


def prose(rng, n, letters="abcdefgh"):
    return [("".join(rng.choices(letters, k=rng.randint(1, 5)))) for _ in range(n)]


@pytest.mark.parametrize("window", [2, 7, 35])
def test_matches_a_count_of_all_windows(spark, window):
    rng = random.Random(window)
    shared = prose(rng, 60)
    texts = [None, "", " \n\t ", "one", "word " * 3000, "é 漢字 x \x0b y\x0c", "end. "]
    texts += [" ".join(prose(rng, rng.randint(0, 90), "ab")) for _ in range(30)]  # few different words
    for i in range(40):  # a passage cut at both ends, among other words
        a, b = sorted(rng.choices(range(61), k=2))
        texts.append("\n".join(prose(rng, rng.randint(0, 5)) + shared[a:b] + prose(rng, rng.randint(0, 5))))
    texts += texts[-12:] + [" ".join(prose(rng, 20_000))]
    rows = [*enumerate(texts), (3, " ".join(shared)), (None, "no id")]
    assert found(spark, rows, window) == expected(rows, window)


def test_same_words_with_other_marks_differ(spark):
    text = [f"w{i}" for i in range(35)]
    rows = [(1, " ".join(text)), (2, " ".join([*text[:-1], "w34,"])), (3, " ".join([*text[:17], "W17", *text[18:]]))]
    assert [r[2] for r in found(spark, rows, 35)] == [0, 0, 0]
    assert [r[2] for r in found(spark, [*rows, (4, "\t".join(["x", *text]))], 35)] == [35, 0, 0, 35]


def test_empty_table(spark):
    assert found(spark, [], 35) == []


def test_window_of_one_word_is_refused(spark):
    with pytest.raises(ValueError):
        found(spark, [(1, "a")], 1)
