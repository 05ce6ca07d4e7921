"""Toxicity, phrases and periods against brute force on small made-up rows: nulls, empty
and long texts, repeated rows, ties, no rows and columns with names that the operators use."""

import hashlib
import itertools
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kiln.llm import collocations, periods, toxicity
from kiln.llm.term_automaton import TermAutomaton

DOCS = "doc_id long, text string, lang string, a int, runs string, words int, _rank int"


def table(spark, texts, langs=None):
    langs = langs or [None] * len(texts)
    rows = [(i, t, lang, 1, "x", None, 2) for i, (t, lang) in enumerate(zip(texts, langs))]
    return spark.createDataFrame(rows, DOCS).repartition(3)


# ---------------------------------------------------------------- periods

def all_periods(w):
    """Every maximal stretch with its smallest period, by trying all periods."""
    found = {}
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            if j - i + q >= max(6, 4 * q):
                found.setdefault((i, j - i + q), q)
            i = j + 1
    return sorted((start, q, length) for (start, length), q in found.items())


def periodic_texts():
    rng = np.random.default_rng(3)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "a\x0ba\x0ca\ra a\ta", "a a a a a a", "ab ab ab ab abab"]
    texts += [" ".join(rng.choice(list("ab"), int(n))) for n in rng.integers(5, 60, 150)]
    for _ in range(60):
        part = list(rng.choice(list("abc"), int(rng.integers(1, 9))))
        whole = part * int(rng.integers(3, 9)) + part[:int(rng.integers(0, len(part)))]
        texts.append(" ".join(list(rng.choice(list("abc"), 5)) + whole + list(rng.choice(list("abc"), 5)) + whole[:20]))
    texts.append(" ".join(["long", "text", "é"] * 20_000))
    return texts


def test_periods_match_brute_force(spark):
    texts = periodic_texts()
    docs = table(spark, texts)
    found = periods.collapse_periods(docs.union(docs.where("doc_id = 20")))
    rows = found.collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        w = re.findall(r"[^ \t\n\x0b\f\r]+", texts[row.doc_id] or "")
        want = all_periods(w) if len(w) < 1000 else [(0, 3, 60_000)]
        assert [(r.start, r.period, r.length) for r in row.runs] == want
        repeated = {i for start, q, length in want for i in range(start + q, start + length)}
        assert row.text == " ".join(x for i, x in enumerate(w) if i not in repeated)

    summary = {r.doc_id: r for r in periods.summarise_periods(found).collect()}
    for row in rows:
        got, runs = summary[row.doc_id], [(r.start, r.length, r.period) for r in row.runs]
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        assert (got.n_runs, got.start, got.length, got.period) == (len(runs), *best)
        assert got.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert got.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert got.collapsed_sha256 == hashlib.sha256(row.text.encode()).hexdigest()


def test_periods_of_no_rows_and_too_few_repeats(spark):
    assert periods.summarise_periods(periods.collapse_periods(table(spark, ["a"]).limit(0))).collect() == []
    with pytest.raises(ValueError):
        periods.find_periods(np.zeros(9, int), np.zeros(9, int), least_exponent=3)


# ---------------------------------------------------------------- phrases

def all_phrases(texts, langs, least_count, top):
    counts, n = defaultdict(Counter), Counter()
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for text, lang in zip(texts, langs):
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            w = re.findall("[^ \t]+", piece)
            n[lang] += len(w)
            for k in (1, 2, 3):
                counts[lang].update(tuple(w[i:i + k]) for i in range(len(w) - k + 1))
    out = []
    for lang, c in counts.items():
        candidates = {p: a for p, a in c.items() if len(p) > 1 and a >= least_count}
        rows, extended = [], Counter()
        for p, a in candidates.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                extended[part] = max(extended[part], a)
        for p, a in candidates.items():
            if 100 * extended[p] >= 50 * a:
                continue
            score, k = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, i + 1, r[2].decode(), -r[1], r[3], r[4], n[lang], -r[0]) for i, r in enumerate(sorted(rows)[:top])]
    return sorted(out)


def test_phrases_match_brute_force(spark):
    rng = np.random.default_rng(4)
    letters = ["a", "B", "b", "É", "é", "x y", "ab"]
    gaps = [" ", " ", " ", "\t", ", ", ". ", "\n", "\x0b", " ; "]
    texts = ["".join(w + g for w, g in zip(rng.choice(letters, int(k)), rng.choice(gaps, int(k)))) for k in rng.integers(1, 200, 40)]
    texts += [None, "", " .,", "rare phrase", "tie one tie two " * 12, "very long " * 30_000]
    langs = [[None, "und", "de", "en"][i % 4] for i in range(len(texts))]
    counts = collocations.count_phrases(table(spark, texts, langs))
    for top in (7, 2000):
        got = collocations.top_phrases(collocations.score_phrases(counts), top, groups=3)
        assert sorted(map(tuple, got.collect())) == all_phrases(texts, langs, 10, top)


def test_scores_stay_exact_beyond_64_bits(spark):
    n = 10 ** 12 + 39
    rows = [("en", 0, "", 9 * n), ("en", 1, "a", 3 * n), ("en", 1, "b", n + 1), ("en", 2, "a b", n)]
    row = collocations.score_phrases(spark.createDataFrame(rows, "lang string, words int, phrase string, a long")).first()
    assert (row.l, row.r, row.score) == (3 * n, n + 1, 1_000_000 * n * n // (3 * n * (n + 1)))


def test_phrases_of_no_rows(spark):
    counts = collocations.count_phrases(table(spark, ["a"]).limit(0))
    assert collocations.top_phrases(collocations.score_phrases(counts)).collect() == []


# ---------------------------------------------------------------- toxicity

def distance(a, b):
    """Letters to add, drop, replace or swap with the next one."""
    d = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1) if not i or not j}
    for i, j in itertools.product(range(1, len(a) + 1), range(1, len(b) + 1)):
        d[i, j] = min(d[i - 1, j] + 1, d[i, j - 1] + 1, d[i - 1, j - 1] + (a[i - 1] != b[j - 1]))
        if i > 1 and j > 1 and a[i - 1] == b[j - 2] and a[i - 2] == b[j - 1]:
            d[i, j] = min(d[i, j], d[i - 2, j - 2] + 1)
    return d[len(a), len(b)]


def test_automaton_finds_all_close_spellings():
    rng = np.random.default_rng(6)
    terms = ["abcab", "abcabcabca", "cab", "bbbbb", "abc*"]
    automaton = TermAutomaton(terms)
    words = {"".join(rng.choice(list("abc"), int(n))) for n in rng.integers(1, 13, 20_000)} | {"", "é"}
    for word in words:
        spelt = [(distance(t, word), i) for i, t in enumerate(terms[:4]) if distance(t, word) <= len(t) // 5]
        want = min(spelt + ([(0, 4)] if word.startswith("abc") and len(word) > 3 else []), default=None)
        assert automaton.match(word) == want, word


def test_quoted_terms_weigh_less():
    weigh = lambda text: toxicity.AbuseCounter({"blockhead": 1.0}).count([text.encode()])[0]
    assert weigh("what a blockhead he is") == 1
    assert weigh("what a BLOKCHEAD!!! he is") == weigh("(blokhead)") == 0.75
    assert 0 < weigh("she said \"what a blockhead\" and left") < weigh("she said blockhead and left") < weigh("you said blockhead") < 1
    assert weigh("far \"away\" " + "x " * 20 + "blockhead") == 1
    assert weigh("a clean text") == weigh("") == 0


def test_toxicity_is_learned_from_labels(spark):
    """Made-up insults: a word, a stem with many endings, and a harmless word close to the first."""
    rng = np.random.default_rng(8)
    word = lambda: "".join(rng.choice(list("aeiklmnorstu"), 6))
    common = [word() for _ in range(300)]
    texts, labels = [], []
    for i in range(400):
        body = list(rng.choice(common, 60)) + ["numpties" if i % 3 else "the"]
        if i % 4 == 0:
            body[10:10] = ["numptie", "grobian" + word()]
            body[40:40] = ["grobian" + word(), "numptie!"]
        texts.append(" ".join(body))
        labels.append((i, int(i % 4 == 0)))
    copied = " ".join([word() for _ in range(80)])
    texts += [copied + f" {i}" for i in range(50)] + [None, "", "numptie nmuptie " + word(), copied]
    labels += [(400 + i, 1) for i in range(50)] + [(450, 0), (None, 1), (7, None)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs = table(spark, texts)
    model = toxicity.train_toxicity_model(docs, labels)
    assert set(model.terms) == {"numptie", "grobian*"}
    assert model.harmless == {"numpties"}

    rows = {r.doc_id: r for r in toxicity.score_toxicity(docs.union(docs.where("doc_id = 3")), model).collect()}
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    assert [rows[i].predicted for i in range(400)] == [int(i % 4 == 0) for i in range(400)]
    assert rows[450].score == rows[451].score == rows[453].score < 0.3 and rows[452].abuse > 0
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []
    for known in (labels.limit(0), labels.where("toxic = 0"), labels.where("toxic = 1")):
        scores = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, known)).agg(F.min("score"), F.max("score")).first()
        assert 0 <= scores[0] == scores[1] <= 1


def test_documents_scored_on_unseen_rows(spark, sf001):
    found = toxicity.document_toxicity(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = found.where("held_out").join(labels, "doc_id").toPandas()
    toxic = rows["toxic"] > 0
    rank = rows["score"].rank()
    auc = (rank[toxic].sum() - toxic.sum() * (toxic.sum() + 1) / 2) / (toxic.sum() * (~toxic).sum())
    assert auc > 0.8
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()


def test_document_phrases_match_brute_force(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("text", "lang").toPandas()
    got = sorted(map(tuple, collocations.document_phrases(spark, sf001).collect()))
    assert got == all_phrases(docs["text"], docs["lang"], 10, 2000) and len(got) > 1000
