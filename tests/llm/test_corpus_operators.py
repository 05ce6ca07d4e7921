"""Corpus operators against brute force on small made-up rows: nulls, empty texts,
repeated rows, ties, no rows at all and columns with names that the operators use."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kiln.llm import (language, mixing, packing, quality, repeats, similar_documents, token_counts, url_rules,
                      vector_index, warc)
from kiln.llm.run_index import RunIndex

WORD = re.compile(r"[^ \t\n\x0b\f\r]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars int"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choice(list(letters), rng.integers(1, 7))) for _ in range(n))


def made_up_texts():
    """Plain texts, copies, near copies, shared passages and odd ones."""
    rng = np.random.default_rng(5)
    texts = [words(rng, int(n)) for n in rng.integers(20, 150, 30)]
    passage = words(rng, 40)
    texts += [texts[0], texts[0].upper(), texts[1].replace(" a", " zz", 1), texts[2] + " " + passage, passage + " " + texts[3]]
    texts += [None, "", " \n\t ", "one", "two words", "é" * 150, "ab" * 200, "x\x0bxé 日本語\u2003y", (texts[4] + "\n") * 3, words(rng, 9000)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts()
    rows = [(i, t, None if i % 7 == 3 else "ab"[i % 2], None if i % 5 == 4 else f"s{i % 4}", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return dict(enumerate(made_up_texts()))


@pytest.fixture
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_quality_counts_match_plain_python(spark, docs, texts):
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 30)] + [(None, 1), (3, None)], "doc_id long, quality int")
    found = quality.judge_quality(docs, quality.train_quality_model(docs, labels)).collect()
    assert len(found) == docs.count()
    for row in found:
        text = texts[row.doc_id] or ""
        own = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        runs = collections.Counter(zip(own, own[1:], own[2:]))
        covered = {i + k for i, run in enumerate(zip(own, own[1:], own[2:])) if runs[run] > 1 for k in range(3)}
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(own), sum(map(len, own)), len(lines) - len(set(lines)), len(covered))
        assert row.base_failed == (len(own) < 50 or 100 * len(covered) > 50 * len(own))
        assert not (row.base_failed and row.kept)


def test_quality_model_learns_and_passes_all_without_labels(spark):
    rng = np.random.default_rng(1)
    rows = [(i, words(rng, 80) if i % 2 else words(rng, 80).replace(" ", "%% ")) for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")
    judged = quality.judge_quality(docs, quality.train_quality_model(docs, labels))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(1, 120, 2))
    unlabelled = quality.train_quality_model(docs, labels.where("quality = 1"))
    assert quality.keep_good_documents(docs, unlabelled).count() == 120


def test_language_is_found_on_rows_left_out_of_training(spark):
    rng = np.random.default_rng(2)
    letters = {"xa": "abcde", "xb": "defgh", "xc": "hijkl"}
    rows = [(i, words(rng, 30, letters[lang]), lang) for i, lang in enumerate(list(letters) * 40)]
    docs = spark.createDataFrame(rows + [(500, None, "xa"), (501, "12 !", None)], "doc_id long, text string, lang string")
    model = language.train_language_model(docs.where("doc_id < 90"))
    found = {r.doc_id: r for r in language.identify_language(docs, model).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows[90:])
    assert found[500].lang_pred == found[501].lang_pred == "und" and found[500].score == 0
    assert {r.lang_pred for r in language.identify_language(docs, None).collect()} == {"und"}


def test_codewords_differ_and_split_the_classes():
    for n in (1, 2, 3, 5, 9, 40):
        codes = language.make_codes(n)
        assert len({tuple(c) for c in codes}) == n


def test_mix_meets_its_targets(spark):
    rng = np.random.default_rng(3)
    rows = [(i, "w " * int(rng.integers(0, 40)), [None, "a", "b", "tiny"][i % 4] if i % 40 else "tiny") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").where("source is null or source != 'tiny' or doc_id % 40 = 3 or doc_id % 40 = 0")
    mix = mixing.mix_sources(docs).toPandas()
    assert len(mix) == docs.count() and mix["copies"].between(0, 3).all()
    assert abs(mix.drop_duplicates("source")["target"].sum() - mix["size"].sum()) < 1e-6 * mix["size"].sum()
    for _, rows in mix.groupby("source", dropna=False):
        taken, target = (rows["copies"] * rows["size"]).sum(), rows["target"].iloc[0]
        assert target <= 3 * rows["size"].sum() + 1e-6 and abs(taken - target) <= 40
    again = mixing.mix_sources(docs).toPandas()
    assert dict(zip(again["doc_id"], again["copies"])) == dict(zip(mix["doc_id"], mix["copies"]))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_archives_come_back_with_openings_inside_payloads(spark, tmp_path):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:77>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up for the test
    html = ["a" * 120, None, "short", "short", "a" * 120, f"x{fake}{fake}y" + "é" * 60, "WARC/1.0\r\n", fake, "b" * 99, "a" * 120, "\r\n\r\n" * 40, ""]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://x/{i}\r\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{tmp_path}/archive")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{tmp_path}/archive").collect()}
    assert sorted(found) == list(range(len(html)))
    for i, text in enumerate(html):
        data = (text or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (found[i].record_type, found[i].refers_to) == (("revisit", 0) if i in (4, 9) else ("response", None))


def test_token_counts_match_the_library_and_fill_the_cache(spark, docs, texts, tokenizer, tmp_path):
    library = Tokenizer.from_file(tokenizer)
    special = spark.createDataFrame([(900, "a<|endoftext|> b  <|endoftext|>"), (901, "y" * 6000)], "doc_id long, text string")
    texts = texts | {r.doc_id: r.text for r in special.collect()}
    docs = docs.select("doc_id", "text").union(special)
    cache = f"{tmp_path}/cache"
    for _ in range(2):
        found = token_counts.count_tokens(docs, tokenizer, cache).collect()
        assert len(found) == docs.count()
        for row in found:
            text = texts[row.doc_id] or ""
            assert (row.n_bytes, row.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False).ids))
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in texts.values()})


def test_sequences_hold_every_piece_without_gaps(spark, docs, texts, tokenizer):
    library = Tokenizer.from_file(tokenizer)
    pieces = packing.token_pieces(docs.where("doc_id != 5"), tokenizer, 256).cache()
    packed = packing.pack_pieces(pieces, 256).toPandas().sort_values(["doc_id", "piece"])
    for doc_id, rows in packed.groupby("doc_id"):
        ids = np.array(library.encode(texts[doc_id] or "", add_special_tokens=False).ids + [0], "<u4")
        assert rows["length"].sum() == len(ids) and (rows["length"].iloc[1:] == 256).all()
        assert [zlib.crc32(ids[a:a + n]) for a, n in zip(rows["start"], rows["length"])] == rows["ids_crc32"].tolist()
    packed = packed.sort_values(["sequence_id", "offset"])
    rows = packed.groupby("sequence_id")["length"]
    assert rows.sum().max() <= 256
    assert (packed["offset"] == rows.cumsum() - packed["length"]).all()


def test_bins_are_never_fewer_than_the_bound():
    rng = np.random.default_rng(4)
    for _ in range(50):
        sizes = rng.integers(1, 100, rng.integers(1, 200))
        bins, offset = packing.best_fit_decreasing(sizes, 100)
        fill = np.bincount(bins, sizes)
        assert fill.max() <= 100 and packing.fewest_bins(sizes, 100) <= len(fill) <= 1.3 * packing.fewest_bins(sizes, 100) + 1


def test_url_rules(spark):
    urls = {1: "http://www.example.com/en/x", 2: "http://Example.COM/en/", 3: "https://a.example.com/fr?x", 4: "http://b.net/es/1", 5: "http://b.org/",
            6: None, 7: "no scheme", 8: "http://badexample.com", 9: "http://x.com?/en/", 10: "http://x.com/#a://b"}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.LANGUAGE_RULES).collect()}
    assert found == {
        1: ("www.example.com", "/en/x", "www.example.com/en/", "allow"), 2: ("example.com", "/en/", "example.com/en/", "block"),
        3: ("a.example.com", "/fr", "com/", "allow"), 4: ("b.net", "/es/1", "net/es/", "block"), 5: ("b.org", "/", None, "allow"),
        6: ("", "", None, "allow"), 7: ("", "", None, "allow"), 8: ("badexample.com", "", None, "allow"), 9: ("x.com", "", None, "allow"),
        10: ("x.com", "/", "com/", "allow")}
    assert {r.verdict for r in url_rules.judge_urls(pages, [], "block").collect()} == {"block"}


def test_neighbours_are_found_and_scored(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(600, 8))
    vectors[100:140] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [0.0] * 8), (1002, [float("nan")] * 8), (1003, [None] * 8), (1004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = vector_index.search(table, table.where("vec_id % 20 = 0")).toPandas()
    hits = []
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = np.lexsort((np.arange(600), distance))[:10]
        own = own.sort_values("rank")
        assert own["score"].tolist() == distance[own["vec_id"]].tolist() and len(own) == 10
        hits.append(len(set(best) & set(own["vec_id"])) / 10)
    assert found["query_id"].nunique() == 30 and np.mean(hits) >= 0.9
    assert vector_index.search(table.limit(0), table).count() == 0


def shingles(text, n):
    own = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(zip(*(own[k:] for k in range(n)))) if len(own) >= n else frozenset([tuple(own)] if own else [])


@pytest.mark.parametrize("exact", [False, True])
def test_similar_classes_match_all_pairs(spark, docs, texts, exact):
    rng = np.random.default_rng(8)
    base = words(rng, 120).split()
    near = {2000 + i: " ".join(w if rng.random() > 0.012 else "new" + str(rng.integers(1e6)) for w in base) for i in range(60)}
    texts = texts | near
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(near.items()), "doc_id long, text string"))
    found = similar_documents.similar_classes(docs, words=4, percent=85, exact=exact).collect()
    sets = {i: shingles(t, 4) for i, t in texts.items()}
    label = {i: i for i in texts}
    for _ in range(10):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    assert len(found) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), label[i]) for i in texts}
    assert similar_documents.similar_classes(docs.limit(0)).count() == 0


def test_short_texts_are_similar_to_themselves_without_the_last_word(spark):
    rows = [(2 * i + short, " ".join(f"w{i}x{k}" for k in range(9 - short))) for i in range(40) for short in (0, 1)]
    found = similar_documents.similar_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i in range(80)}


def test_groups_of_one_prefix_are_expanded_to_their_members(spark, monkeypatch):
    """With a prefix of one key, texts with a few changed words share it and their size,
    though not all of them are similar; keys without a partner near in size go."""
    monkeypatch.setattr(similar_documents, "KEYS", 1)
    rng = np.random.default_rng(3)
    base = words(rng, 80, "abcdefghijklmnop").split()
    rows = [(0, " ".join(base))]
    rows += [(i, " ".join(w if k not in {i % 60 + 5, i * 7 % 60 + 5} else f"new{i}x{k}" for k, w in enumerate(base))) for i in range(1, 50)]
    sets = {i: similar_documents.shingle_sets([t.encode()], 4)[0] for i, t in rows}
    prefixes = collections.Counter((similar_documents._prefix_runs(s).tobytes(), len(s)) for s in sets.values())
    assert max(prefixes.values()) > 5
    found = {r.doc_id: r.component_id for r in similar_documents.similar_classes(spark.createDataFrame(rows, "doc_id long, text string"), words=4).collect()}
    by_prefix = collections.defaultdict(list)
    for i, s in sets.items():
        by_prefix[similar_documents._prefix_runs(s).tobytes()].append(i)
    for same in by_prefix.values():
        for a in same:
            for b in same:
                both = len(np.intersect1d(sets[a], sets[b]))
                if 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                    assert found[a] == found[b]
    keyed = spark.createDataFrame([(1, 10, 50, 1), (1, 11, 100, 1), (1, 12, 120, 1), (2, 10, 50, 1), (3, 13, 9, 2)], "key long, head long, n_shingles long, sets long")
    left = similar_documents._near_groups(keyed, 80).collect()
    assert {tuple(r) for r in left} == {(1, 11, 3), (1, 12, 3), (3, 13, 2)}


def first_time_bytes(texts):
    seen, kept = set(), {}
    for i in sorted(texts):
        data = (texts[i] or "").encode()
        gone = np.zeros(len(data), bool)
        for a in range(len(data) - 99):
            if data[a:a + 100] in seen:
                gone[a:a + 100] = True
            seen.add(data[a:a + 100])
        kept[i] = np.frombuffer(data, np.uint8)[~gone].tobytes()
    return kept


@pytest.mark.parametrize("most_kinds", [20_000, 1])
def test_repeated_strings_match_plain_python(spark, docs, texts, monkeypatch, most_kinds):
    monkeypatch.setattr(repeats.repeated_strings, "__defaults__", (most_kinds,))
    expected = first_time_bytes(texts)
    found = repeats.measure_repeats(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        size = len((texts[row.doc_id] or "").encode())
        assert (row.n_bytes, row.n_removed) == (size, size - len(expected[row.doc_id]))
        assert row.kept_sha256 == hashlib.sha256(expected[row.doc_id]).hexdigest()
    cut = repeats.remove_repeats(docs)
    assert cut.columns == docs.columns
    assert all((r.text or "") == expected[r.doc_id].decode("utf-8", "ignore") for r in cut.collect())


def test_passage_after_many_different_texts_never_fills_one_index(spark, monkeypatch):
    rng = np.random.default_rng(10)
    passage = words(rng, 60)
    texts = {i: words(rng, 40) + passage + words(rng, 40) for i in range(60)}
    match = repeats._match_strings

    def match_few(batches):
        batches = list(batches)
        rows = collections.Counter(anchor for b in batches for anchor in b["anchor"].to_pylist())
        assert max(rows.values(), default=0) <= 10
        yield from match(iter(batches))

    monkeypatch.setattr(repeats, "_match_strings", match_few)
    monkeypatch.setattr(repeats.repeated_strings, "__defaults__", (10,))
    expected = first_time_bytes(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    assert {r.doc_id: r.text.encode() for r in repeats.remove_repeats(docs).collect()} == expected


def test_matching_statistics_match_search():
    rng = np.random.default_rng(9)
    base = bytes(rng.choice(list(b"abc"), 150).astype(np.uint8))
    strings = [base[:90], base[20:140], b"cab" + base[50:70], base[:90]]
    length, place = (x for x in RunIndex(strings, 168).matching_statistics(strings + [b"zabcz"]))
    for row, text in enumerate(strings + [b"zabcz"]):
        for at in range(len(text)):
            best = max(n for n in range(len(text) - at + 1) if any(text[at:at + n] in s for s in strings))
            assert length[row, len(text) - 1 - at] == best


def test_operators_take_tables_without_rows(spark, docs, tokenizer, tmp_path):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.judge_quality(none, quality.train_quality_model(none, labels)).count() == 0
    assert language.train_language_model(none) is None
    assert repeats.measure_repeats(none).count() == 0
    assert token_counts.count_tokens(none, tokenizer, f"{tmp_path}/cache").count() == 0
    assert packing.pack_pieces(packing.token_pieces(none, tokenizer, 64), 64).count() == 0
    warc.write_archives(none.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html")), f"{tmp_path}/none")
    assert warc.read_archives(spark, f"{tmp_path}/none").count() == 0
