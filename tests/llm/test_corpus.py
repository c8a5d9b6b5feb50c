"""Corpus operators against plain-Python versions on small made-up rows."""

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import drop_toxic
from pricetide.llm import queries
from pricetide.llm.decontaminate import find_contamination
from pricetide.llm.exact_duplicates import exact_duplicates
from pricetide.llm.language import learn_pieces
from pricetide.llm.line_templates import drop_recurring_lines
from pricetide.llm.mixing import mix_sources
from pricetide.llm import near_duplicates
from pricetide.llm.near_duplicates import bag_signatures, near_duplicate_classes
from pricetide.llm.packing import best_fit_decreasing, pack_tokens
from pricetide.llm.tokens import count_tokens
from pricetide.llm.toxicity import fit_toxicity_chain
from pricetide.llm.url_rules import judge_urls

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}
# Made-up texts: missing, empty, blank, without words, with unusual blanks,
# with a special token's string, and very long.
ODD_TEXTS = [None, "", " ", "\n", "!!! ...", "a  b   c \n \n d ", " x", "tail ", "é Ünï 漢字 \t9", "a<|endoftext|> b", "it's o'clock", "word " * 30_000]
DOCS = "doc_id long, text string, lang string, source string, n_words string"


def words(text):
    return WORD.findall((text or "").translate(ASCII_LOWER))


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    texts = [*ODD_TEXTS, *(prose(rng, rng.randint(1, 80)) for _ in range(40))]
    texts += texts[10:20]
    rows = [(i, t, "en", f"s{i % 3}", "clash") for i, t in enumerate(texts)] + [(None, "no id", None, None, None)]
    return spark.createDataFrame(rows, DOCS)


def test_contamination_matches_brute_force(spark, docs):
    rng, rows = random.Random(5), docs.collect()
    source = " ".join(words(rows[30].text) * 2)
    items = [(1, source), (2, "Two words"), (3, None), (4, ""), (None, "x"), (5, prose(rng, 12)), (1, "two words")]
    extra = [(900, "say TWO-words twice: two words", "en", "s", None), (901, f"{prose(rng, 3)} {source} {items[5][1]}", "en", "s", None)]
    both = docs.union(spark.createDataFrame(extra, DOCS))
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).update([str(item)] if item else [])
    want = []
    for r in both.collect():
        w, hit, found = words(r.text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        want.append((r.doc_id, len(w), len(hit), sorted(found), bool(hit)))
    got = find_contamination(both, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()), key=repr) == sorted(want, key=repr)
    assert find_contamination(docs.limit(0), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_token_counts_and_packing_match_the_tokenizer(spark, docs):
    path = queries.tokenizer_file("byte_bpe_50k.json")
    tokenizer, rows = Tokenizer.from_file(path), docs.collect()
    ids = {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in rows}
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, path).collect()}
    assert got == {r.doc_id: (len((r.text or "").encode()), len(ids[r.doc_id]), len(ids[r.doc_id]) > 512) for r in rows}
    back = {}
    for r in pack_tokens(docs, path, length=64, block_tokens=5000).collect():
        row, places = np.frombuffer(r.token_ids, "<u2"), np.frombuffer(r.positions, "<u4")
        assert len(row) == len(places) == 64 and r.segment_bounds[-1] <= 64
        for d, at, a, b in zip(r.doc_ids, r.doc_offsets, r.segment_bounds, r.segment_bounds[1:]):
            back.setdefault(d, {})[at] = row[a:b].tolist()
            assert places[a:b].tolist() == list(range(b - a))
    assert {d: sum((p[k] for k in sorted(p)), []) for d, p in back.items()} == {d: [*x, 50256] for d, x in ids.items()}
    assert pack_tokens(docs.limit(0), path).count() == 0


def test_best_fit_decreasing_takes_the_fullest_row():
    rng = random.Random(2)
    sizes = [rng.randint(1, 50) for _ in range(300)]
    rows, free = [], []
    for i in sorted(range(300), key=lambda i: (-sizes[i], i)):
        fits = [f for f in free if f >= sizes[i]]
        free.remove(min(fits)) if fits else None
        free.append((min(fits) if fits else 50) - sizes[i])
    rows = best_fit_decreasing(sizes, 50)
    assert sorted(i for r in rows for i in r) == list(range(300))
    assert sorted(50 - sum(sizes[i] for i in r) for r in rows) == sorted(free)


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 52, 300).astype(np.uint64))
    errors = []
    for _ in range(20):
        a = rng.integers(1, 9, len(keys))
        b = np.where(rng.random(len(keys)) < 0.5, a, rng.integers(1, 9, len(keys)))
        signs = bag_signatures(np.concatenate([keys, keys | np.uint64(1 << 52)]), np.concatenate([a, b]), 2, 250)
        errors.append((signs[0] == signs[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.03


def test_near_duplicates_match_brute_force(spark, docs):
    rng, rows = random.Random(8), []
    for group in range(6):
        base = prose(rng, 150).split()
        for _ in range(20 if group == 0 else 4):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(150)] = "changed"
            rows.append((1000 + len(rows), " ".join(copy), "en", "s", None))
    both = docs.union(spark.createDataFrame(rows, DOCS)).collect()
    bags = []
    for r in both:
        w = words(r.text)
        bags.append(Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter())
    top = list(range(len(both)))
    find = lambda i: i if top[i] == i else find(top[i])
    for i in range(len(both)):
        for j in range(i):
            same = (both[i].text or "") == (both[j].text or "")
            if same or bags[i] and sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                top[find(i)] = find(j)
    groups = {}
    for i, r in enumerate(both):
        groups.setdefault(find(i), []).append(r.doc_id)
    got = {}
    result = near_duplicate_classes(spark.createDataFrame(both, DOCS)).collect()
    for r in result:
        got.setdefault(r.class_id, []).append(r.doc_id)
    assert {tuple(sorted(g, key=repr)) for g in got.values()} == {tuple(sorted(g, key=repr)) for g in groups.values()}
    assert sum(r.kept for r in result) == len(groups)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_duplicates_among_texts_that_share_boilerplate(spark):
    """All texts share most words, so every bucket holds many classes."""
    rng, rows = random.Random(12), []
    common = prose(rng, 100)
    for pair in range(60):
        own = prose(rng, 22)
        rows += [(2 * pair + i, f"{common} {own} {prose(rng, 14)}") for i in range(2)]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), bands=5, band_size=1).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i in range(120)}


def test_near_duplicates_compare_a_group_with_a_text_like_it(spark):
    """Not with a longer text that contains the group's words and is similar to none."""
    early = spark.createDataFrame([(1, 150, 135, 7), (2, 150, 148, 7), (3, 900, 850, 7), (3, 900, 849, 8), (4, 150, 150, 7)],
                                  "text_id long, size long, left long, element long")
    assert {r.element: r.text_id for r in near_duplicates._heads(early).collect()} == {7: 4, 8: 3}


@pytest.mark.parametrize("digest", [None, lambda text: F.substring(F.sha2(text, 256), 1, 1)])
def test_exact_duplicates(spark, docs, tmp_path, digest):
    """Also with a digest of one hex digit, so that most texts collide."""
    path = str(tmp_path / "documents.parquet")
    docs.union(docs.where("doc_id = 15")).repartition(3).write.parquet(path)
    rows = spark.read.parquet(path).collect()
    largest, size = {}, Counter(r.text or "" for r in rows)
    for r in rows:
        largest[r.text or ""] = max(largest.get(r.text or "", -1), -1 if r.doc_id is None else r.doc_id)
    got = exact_duplicates(spark, path, **({"digest": digest} if digest else {})).collect()
    want = [(r.doc_id, None if r.doc_id is None else largest[r.text or ""], size[r.text or ""], hashlib.sha256((r.text or "").encode()).hexdigest()) for r in rows]
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=repr) == sorted(want, key=repr)
    assert sum(r.kept for r in got) == len(size)


def test_url_rules(spark):
    urls = ["http://a.net/x", "https://M.Example.NET/en/1?q=://b", "http://example.net/fr/", "http://net", "xnet/en/", None, "", "ftp://b.example.com/de/?x",
            "http://org/fr/", "http://notexample.com/de/", "http://a.org/en/", "http://x.net#/en/"]
    pages = spark.createDataFrame([(i, u, "rule") for i, u in enumerate(urls * 2)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(queries.URL_RULES, "host string, path string, verdict string")
    want = {}
    for i, u in enumerate(urls * 2):
        m = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", u or "")
        host, path = (m[1].translate(ASCII_LOWER), m[2]) if m else ("", "")
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        want[i] = (host, path, *(max(fits)[1:] if fits else (None, "allow")))
    assert {r.page_id: tuple(r)[1:] for r in judge_urls(pages, rules).collect()} == want
    assert {r.verdict for r in judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_recurring_lines(spark, docs):
    seen = "Page {} of the printed edition, all rights reserved"
    rows = [(100 + i, f"own line {chr(97 + i)} only here\n{seen.format(i)}\n\nlast {'xyz'[i]}", "en", "s", "kept") for i in range(3)]
    got = {r.doc_id: r for r in drop_recurring_lines(docs.union(spark.createDataFrame(rows, DOCS))).collect()}
    for i in range(3):
        assert got[100 + i].text == rows[i][1].replace(seen.format(i) + "\n", "") and got[100 + i].n_dropped == 1
    assert got[0].text is None and got[1].text == "" and got[0].n_lines == 0 and got[100].n_words == "kept"


def test_recurring_lines_with_several_templates_in_a_leaf(spark):
    # Made-up lines of eleven words that begin alike; names stand where they vary.
    names = ["Ada", "Bo", "Cy", "Di"]
    rows = [(i, f"This page was written for our readers by {n} last week\nThis page was checked against all sources that {n} had listed")
            for i, n in enumerate(names)]
    rows = [(i, f"{t}\nown {n}") for (i, t), n in zip(rows, names)]
    got = drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in got} == {f"own {n}" for n in names}


def test_lines_that_only_begin_alike_or_hold_only_numbers_stay(spark):
    # Made-up lines: the same three first words, and table rows.
    texts = [f"We went home {w}\n{i} {i + 3} {i * 7} {i + 1} 5 5 5\nPage {i} of the index" for i, w in enumerate(["early", "late", "again"])]
    got = drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t.rsplit("\n", 1)[0] for i, t in enumerate(texts)}


def test_mixing_shares_shortages_among_siblings_first(spark):
    # Made-up tree: a/x has too little, so a/y makes up for it and b keeps its half.
    rows = [(i, "w " * 9 + "w", d, s) for i, (d, s) in enumerate([("a", "x")] * 5 + [("a", "y")] * 60 + [("b", "z")] * 100 + [(None, "q")] * 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    used = lambda **k: {(r.lang, r.source): r.n for r in mix_sources(docs, ["lang", "source"], **k).groupBy("lang", "source").agg(F.sum("used_tokens").alias("n")).collect()}
    assert used(budget=805, max_epochs=1) == {("a", "x"): 50, ("a", "y"): 352, ("b", "z"): 402}
    assert used(budget=4000, max_epochs=1) == {("a", "x"): 50, ("a", "y"): 600, ("b", "z"): 1000}
    assert used(budget=2000, max_epochs=2, weights={"lang": {"b": 3}}) == {("a", "x"): 100, ("a", "y"): 400, ("b", "z"): 1500}
    assert mix_sources(docs.limit(0), ["lang", "source"]).count() == 0


def test_mixture_counts_the_tokens_that_are_packed(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    tokenizer = Tokenizer.from_file(queries.tokenizer_file("byte_bpe_50k.json"))
    size = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) for r in docs.collect()}
    got = queries.mixed_sources(spark, str(tmp_path)).collect()
    assert sum(r.used_tokens == size[r.doc_id] for r in got) >= len(got) - len({(r.lang, r.source) for r in got})
    assert abs(sum(r.used_tokens for r in got) - sum(size.values())) <= 10


def test_toxicity_chain_on_held_out_rows(spark):
    rng, rows = random.Random(4), []
    for i in range(600):
        bad, low = rng.random() < 0.2, rng.random() < 0.3  # made-up insults and junk
        rows.append((i, f"{prose(rng, 30)} {'badword slur' if bad else ''} {'junk junk' if low else ''}", int(low), int(bad)))
    rows += [(600, None, 0, 1), (601, "text", None, 1)]
    df = spark.createDataFrame(rows, "doc_id long, text string, low long, toxic long")
    chain = fit_toxicity_chain(df.where("doc_id < 400 or doc_id >= 600"), ["low", "toxic"])
    got = df.where("doc_id >= 400 and doc_id < 600").select("toxic", "low", chain.probabilities(F.col("text")).alias("p")).collect()
    assert all((r.p.toxic > 0.5) == r.toxic and (r.p.low > 0.5) == r.low for r in got)
    assert fit_toxicity_chain(df.limit(0), ["toxic"]).weights


@pytest.mark.parametrize("labels", [[], [(1, None, None)], [(-5, 1, 1)]])
def test_nothing_is_toxic_without_labelled_texts(spark, docs, tmp_path, labels):
    """Also if all labels are missing or belong to no document."""
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    assert drop_toxic(spark, docs, str(tmp_path)).count() == docs.count()
    assert not queries.toxicity(spark, str(tmp_path)).where("toxic").count()


def test_copies_do_not_change_the_language_model(spark):
    rng = random.Random(6)
    rows = [("en", prose(rng, 20)) for _ in range(12)]
    learn = lambda rows: learn_pieces(spark.createDataFrame(rows, "lang string, text string"), [b"ab", b"cde"], texts_per_language=8, rounds=1)[2]
    assert np.allclose(learn(rows), learn([r for i, r in enumerate(rows) for _ in range(i + 1)]))


def test_languages_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    got = queries.languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang"), "doc_id")
    rows = got.where("held_out and lang is not null").collect()
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.97 and all(0 <= r.score <= 1 for r in rows)
