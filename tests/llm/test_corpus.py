"""The corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from emporium.llm import exact_dedup, graph, html_text, language_id, license_scan, ngram_join, packing, passage_dedup, pii, piece_encoding, vector_search

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, hub string, n int, key string, id string"  # columns that the operators use inside as well


def made_texts() -> list[str | None]:
    random = np.random.default_rng(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", "  \n", "one", "ONE", "two words", "😀 é ß", "a" * 30_000]
    for i in range(25):
        words = random.choice(vocabulary, 60 + i)
        texts += [" ".join(words), " ".join(words).upper(), " ".join([*words[:-2], "new", "end"]), " ".join([*random.choice(vocabulary, 30), *words[:20]])]
    return texts + texts[-8:]


@pytest.fixture(scope="module")
def texts():
    return made_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, None, "z") for i, t in enumerate(texts)], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_near_duplicates_equal_all_pairs(docs, texts, none):
    sets = []
    for text in texts:
        words = WORD.findall(folded(text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(sets))}
    assert ngram_join.near_duplicates(none).count() == 0


def test_large_clusters_are_cut_without_losing_links(docs, monkeypatch):
    whole = {tuple(r) for r in ngram_join.near_duplicates(docs).collect()}
    monkeypatch.setattr(ngram_join, "TASK_SHINGLES", 100)
    assert {tuple(r) for r in ngram_join.near_duplicates(docs).collect()} == whole


def test_a_common_passage_does_not_join_texts_to_a_cluster(spark, monkeypatch):
    passage = [f"p{i}" for i in range(40)]
    texts = [" ".join([*passage, *(f"t{i}.{k}" for k in range(80))]) for i in range(12)]
    texts += [f"{text} end" for text in texts]
    clusters = []
    monkeypatch.setattr(ngram_join, "connected_components", lambda edges: clusters.append(graph.connected_components(edges)) or clusters[-1])
    found = ngram_join.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == {i: i % 12 for i in range(24)}
    assert [r["count"] for r in clusters[0].groupBy("component").count().collect()] == [2] * 12


def test_links_join_the_same_sets_as_all_pairs():
    random = np.random.default_rng(5)
    common = random.integers(0, 1 << 62, 60)
    sets = [np.zeros(0, np.int64)]
    for _ in range(30):
        first = np.concatenate([common, random.integers(0, 1 << 62, 30)])
        sets += [np.unique(np.concatenate([random.permutation(first)[: 90 - cut], random.integers(0, 1 << 62, cut)])) for cut in (0, 4, 8, 12)]

    def joined(links):
        group = list(range(len(sets)))
        for i, j in links:
            group = [min(group[i], group[j]) if g in (group[i], group[j]) else g for g in group]
        return group

    alike = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if len(a) and 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))]
    found = ngram_join.linked(sets)
    assert set(map(frozenset, found)) <= set(map(frozenset, alike))
    assert joined(found) == joined(alike)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    found = {r["node"]: r["component"] for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


@pytest.mark.parametrize("share", [0.001, 0.02])
def test_exact_groups(docs, texts, none, share):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[folded(text)].append(i)
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_groups(docs, share=share).collect()}
    assert found == {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}
    assert exact_dedup.exact_groups(none).count() == 0
    assert exact_dedup.without_copies(docs).count() == len(groups)


def test_only_copies_go_where_ids_are_null_or_repeated(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(None, "copy"), (9, "copy"), (None, "unique"), (3, "twice"), (4, "twice"), (3, "other")]
    kept = exact_dedup.without_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(9, "copy"), (None, "unique"), (4, "twice"), (3, "other")}
    rows = [(1, long), (2, long + " end"), (2, "another text")]
    kept = ngram_join.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in kept} == {(1, long), (2, "another text")}


def test_repeated_passages(docs, texts, none):
    first: dict[tuple, int] = {}
    found = {r["doc_id"]: r for r in passage_dedup.without_repeated_passages(docs).collect()}
    words = [WORD.findall(t or "") for t in texts]
    for i, w in enumerate(words):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in enumerate(words):
        gone = {k + d for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for d in range(13)}
        assert (found[i]["n_words"], found[i]["n_removed"]) == (len(w), len(gone))
        assert found[i]["text"] == " ".join(x for k, x in enumerate(w) if k not in gone)
    assert passage_dedup.without_repeated_passages(none).count() == 0


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    words = " ".join(f"w{i}" for i in range(60))
    rows = [(1, words), (2, "x " * 80 + words), (2, "short text"), (None, words)]
    found = passage_dedup.without_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found) == [(0, 60, 0), (1, 60, 0), (2, 2, 0), (2, 140, 60)]


def test_all_stages_on_few_and_on_no_documents(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").limit(60)
    for few in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            before = few.columns
            few = stage(spark, few, tiny_dir)
            assert stage is corpus_pipeline.pack_sequences or few.columns == before
        assert {"sequence_id", "ids"} <= set(few.columns)


def test_packing_round_trip(docs, texts, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in packing.pack(docs, path, length=64).collect():
        pieces[r["doc_id"]].append((r["start"], np.frombuffer(r["ids"], "<u4").tolist()))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        assert sum((ids for _, ids in sorted(pieces[i])), []) == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    for parts in windows.values():
        assert [o for o, _ in sorted(parts)] == np.cumsum([0, *[n for _, n in sorted(parts)]])[:-1].tolist()
    assert sum(sum(n for _, n in w) < 64 for w in windows.values()) <= docs.rdd.getNumPartitions()
    assert packing.pack(none, path).count() == 0


def test_units_give_the_ids_of_whole_texts():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    odd = ["", None, " a  b ", "x<|endoftext|>y", "<|ENDOFTEXT|>", "ΑΣ.Α", "it's 'tis.'s DON'T 1's", "é.É, ×.÷.", "1.5,6a", "日本語\r\n\n x", "🙂🙂 a▁b ▁ c", "   ", "a" * 500, "<s> <0x0A>", "\x00 a"]
    odd += ["".join(np.random.default_rng(i).choice(list("ab.,'s t!é▁ \n1×"), 80)) for i in range(100)]
    whole = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    assert [x.tolist() for x in packing.word_tokenizer(f"{folder}/word_bpe_49k.json")(pa.array(odd))] == [whole.encode(t or "", add_special_tokens=False).ids for t in odd]
    pieces = piece_encoding.piece_encoder(f"{folder}/piece_bpe_32k.model")
    assert [x.tolist() for x in pieces.encode(pa.array(odd))] == pieces.library.encode([t or "" for t in odd])


def test_only_recurring_units_stay_in_memory_after_a_task():
    tokenize = packing.word_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    tokenize.forget()

    class Context:
        partitionId = staticmethod(lambda: 0)

    texts = [[f"again word{i}x{k}" for k in range(50)] for i in range(3)]
    batches = [pa.record_batch([pa.array(range(50)), pa.array(t)], ["doc_id", "text"]) for t in texts]
    with mock.patch.object(packing.TaskContext, "get", Context):
        assert sum(b.num_rows for b in packing.packed(iter(batches), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 2048, 1)) >= 150
    assert "again" in {u.strip() for u in tokenize.known} and len(tokenize.known) < 60
    again = pa.array(["word0x1 again"])
    known = [x.tolist() for x in tokenize(again)]
    tokenize.forget()
    assert known == [x.tolist() for x in tokenize(again)]


def test_piece_ids_decode(docs, texts, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = {r["doc_id"]: r for r in piece_encoding.encode_pieces(docs, path).collect()}
    assert all(found[i]["decoded"] == (t or "") and found[i]["ids"][-1] == 2 for i, t in enumerate(texts))
    assert piece_encoding.encode_pieces(none, path).count() == 0


def test_personal_data(spark, none):
    texts = ["a@b.c_d@e.f 😀 x@y.z", "1.2.3.4.5.6.7.8 256.1.1.1", "+1 (555) 123-4567. +12", None, "", "a.b" * 20_000 + "@", "1 " * 20_000, "4111 1111-1111 1111, 4111111111111112 4111111111111111"]
    texts[7] += ", 4111111111111112"  # a wrong check digit; two numbers with only a space between them are one match
    texts += [f"t{i} zanzibar x{i} mail joe@corp.example thing{i} q{i}" for i in range(5)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = {r["doc_id"]: [(s["kind"], s["start"], s["end"]) for s in r["pii_spans"]] for r in pii.find_personal_data(rows).collect()}
    assert spans[0] == [("email", 0, 5), ("email", 5, 11), ("email", 14, 19)]
    assert spans[1] == [("ip", 0, 7), ("ip", 8, 15)]
    assert spans[2] == [("phone", 0, 17)]
    assert not any(spans[i] for i in (3, 4, 5, 6))
    assert spans[7] == [("card", 0, 19)]  # not the 32 digits in a row, nor the wrong check digit
    assert ("term", 3, 11) in spans[9]  # it stands by one address only
    clean = pii.find_personal_data(rows.where("doc_id in (0, 4)")).select(pii.redacted(F.col("text"), F.col("pii_spans")).alias("text"), "doc_id")
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {0: "[EMAIL][EMAIL] 😀 [EMAIL]", 4: ""}
    assert pii.find_personal_data(none).count() == 0


def test_languages_on_held_out_texts(spark, small_dir, none):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.pmod("doc_id", F.lit(4)) == 2
    odd = spark.createDataFrame([(-1, None, "en"), (-2, "12 !", "en"), (-3, "", None)], "doc_id long, text string, lang string")
    found = language_id.identify(docs.union(odd), held_out).join(docs.union(odd), "doc_id").toPandas()
    assert (found[found.doc_id < 0].lang_pred == "und").all()
    judged = found[found.held_out & (found.doc_id >= 0)]
    assert (judged.lang == judged.lang_pred).mean() > 0.98
    assert language_id.identify(none.withColumn("lang", F.lit("en")), held_out).count() == 0


def test_rare_languages_are_learned_beside_many_copies(spark, monkeypatch):
    monkeypatch.setattr(language_id, "SAMPLE", 100)
    rows = [(f"the cat and the dog number {i}", "en") for i in range(3000)] + [("the same old words", "en")] * 3000
    rows += [(f"žluťoučký kůň úpěl ďábelské ódy {i}", "cs") for i in range(4)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.train(docs)
    assert model.languages == ["cs", "en"]
    found = language_id.predict(docs.distinct(), model)
    assert found.where("lang != lang_pred").count() == 0


def test_unlabelled_corpus_keeps_texts_with_letters(spark, small_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, small_dir).collect()
    assert [tuple(r) for r in kept] == [(1, "some words", "und")]


def test_page_text():
    page = (
        '<head><title>T</title></head><div id="cookie-notice">We use cookies.</div><nav><a href="/">Home</a></nav><script>var a = "<p>no</p>";</script>'
        "<div class=post><h2>A  title</h2><p>A long text &amp; many words in it, and so on, for a whole sentence that is content.<p>Short.<p>Another long "
        "text with many words in it, and so on, for a whole sentence that is content.</div><div class=comments><p>What a fine article this is, I must say.</div><footer>End"
    )
    lines = html_text.main_text(page).split("\n")
    assert lines[0] == "A title" and lines[2] == "Short." and len(lines) == 4 and "text & many" in lines[1]
    assert html_text.main_text(None) == html_text.main_text("<p") == ""


def test_parts_of_an_article_stay():
    long = "A long text with many words in it, and so on, for a whole sentence that is content."
    parts = [
        ('<section id="related-work"><h2>Related work</h2><p>{}</p></section>', "Related work"),
        ('<section id="search-trees"><p>{}</p></section>', long),
        ('<h2 id="comments">On comments</h2><p>{}</p>', "On comments"),
        ('<div class="entry-header"><h1>The title</h1></div><p>{}</p>', "The title"),
    ]
    for html, kept in parts:
        assert kept in html_text.main_text(f"<article><p>{long}</p>{html.format(long)}</article><footer>End</footer>").split("\n")
    gone = html_text.main_text(f'<article><p>{long}</p><div class="comments"><p>{long} Nice!</p></div></article>')
    assert gone == long
    assert html_text.main_text(f"<article>{f'<p>{long}</p>' * 50_000}</article>").count("\n") == 49_999


def test_minimum_cut_equals_trying_all_labels():
    random = np.random.default_rng(5)
    for _ in range(60):
        evidence, joined = random.normal(0, 3, 7).tolist(), random.uniform(0, 3, 6).tolist()

        def cost(labels):
            return sum(max(0, e) if not x else max(0, -e) for e, x in zip(evidence, labels)) + sum(w for w, a, b in zip(joined, labels, labels[1:]) if a != b)

        best = min(cost([bool(k >> i & 1) for i in range(7)]) for k in range(128))
        assert cost(html_text.content_side(evidence, joined)) == pytest.approx(best)


def test_licenses(spark, none):
    texts = ["a b. Released under the\nMIT License. c", "Released today under the MIT License", "the license of the MIT", None, license_scan.TEMPLATES["ISC"][1] + " x" * 50 + " Licensed under CC BY-NC 4.0"]
    found = license_scan.find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license"]) for r in found} == {(0, "MIT"), (1, "MIT"), (4, "ISC"), (4, "CC-BY-NC-4.0")}
    assert license_scan.find_licenses(none).count() == 0


@pytest.mark.parametrize(
    ("notice", "name"),
    [
        ("Released under the BSD License", "BSD"),
        ("Licensed under CC BY-SA 4.0", "CC-BY-SA-4.0"),
        ("Licensed under the Mozilla Public License, Version 2.0", "MPL-2.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
        ("This was released under the new License.", None),
        ("Licensed under the Other License, Version 2.0", None),
    ],
)
def test_each_notice_has_its_own_name(notice, name):
    batch = pa.record_batch([pa.array([1]), pa.array([f"Some text. {notice} More text."])], ["doc_id", "text"])
    (found,) = license_scan._scanned([batch])
    assert found.column("license").to_pylist() == [name] * (name is not None)


def test_nearest_vectors_recall(spark):
    random = np.random.default_rng(9)
    vectors = random.normal(size=(3000, 16)).round(3)
    vectors[100:400] = vectors[0]  # one vector may be very common
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 16), (5100, [float("nan")] * 16), (7, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0")).toPandas()
    assert found.groupby("query_id").size().eq(5).all() and found["query_id"].nunique() == 60
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist() == [100, 101, 102, 103, 104]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, rows_ in found.groupby("query_id"):
        scores = (unit @ unit[query]).round(12)
        scores[query] = -2
        hits += len(set(rows_.vec_id) & set(np.lexsort((np.arange(3000), -scores))[:5].tolist()))
    assert hits >= 0.9 * 300
    assert vector_search.nearest(table.limit(0), table).count() == 0
