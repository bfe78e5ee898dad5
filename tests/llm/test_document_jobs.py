"""Each document operator against a brute-force version, on small rows made up for the test."""

import collections
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from xdrlens.llm import components, language, line_dedup, mixing, packing, passages, quality, secrets, shingle_join, toxicity, vector_join

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, n_words string, score string"


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, and empty, null and very long ones."""
    pick = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(pick.choices(words, k=70))
    out = [None, "", " \n\t", "one", "one", "Two WORDS", "x" * 50_000, "no-break space   é\u0085 end"]
    for i in range(60):
        own = pick.choices(words, k=pick.randint(3, 260))
        out.append(" ".join(own[:20]) + f"\n{passage if i % 4 == 0 else ''}\n" + "  ".join(own[20:]))
        if i % 3 == 0:
            out += [out[-1]] * 2 + [out[-1].replace(own[7], "Z", 1), " ".join(own[:-2])]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_passages_of_earlier_documents_go(docs, texts):
    first, want = {}, {}
    split = [WORD.findall(t or "") for t in texts]
    for i, words in enumerate(split):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k : k + 50]), i)
    for i, words in enumerate(split):
        gone = {k + j for k in range(len(words) - 49) if first[tuple(words[k : k + 50])] < i for j in range(50)}
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    rows = passages.remove_repeats(docs, log_cells=16).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == want and len(rows) == len(texts)
    assert sum(w[1] for w in want.values()) > 1000


@pytest.mark.parametrize("part_tokens", [1 << 17, 300])
def test_shingle_join_finds_every_link(docs, texts, part_tokens):
    sets = []
    for text in texts:
        words = WORD.findall((text or "").translate({i: i + 32 for i in range(65, 91)}))
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    labels = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 85 * len(a | sets[j]):
                components.unite(labels, np.array([i]), np.array([j]))
    rows = shingle_join.join_similar(docs, 4, 85, log_cells=16, part_tokens=part_tokens).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [(i, len(s), labels[i]) for i, s in enumerate(sets)]


def test_sketch_of_shingles_grows_with_the_texts(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "LEAST_LOG_CELLS", 10)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.hex(F.xxhash64("id", i)))).alias("text"))
    listed = shingle_join.candidate_sets(docs, 4, 85, shingle_join.fitting_log_cells(docs))
    assert listed.where("tokens is not null").count() == 0  # no shingle stands in two documents


def test_vector_join_finds_every_link(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(8, 12))
    vectors = [(centres[i % 8] + draw.normal(size=12) * (0.1 + i % 5 * 0.12)).tolist() for i in range(150)]
    vectors += vectors[:20] + [None, [0.0] * 12, [1.0, None] + [0.0] * 10, [float("nan")] * 12, [float("inf")] * 12, [1e-300] * 12, [1.0] * 12]
    usable = [i for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)]
    units = np.array([vectors[i] for i in usable])
    units /= np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    np.fill_diagonal(linked, False)
    labels = np.arange(len(usable))
    components.unite(labels, *np.nonzero(linked))
    want = {i: (0, i) for i in range(len(vectors))} | {i: (int(n), usable[c]) for i, n, c in zip(usable, linked.sum(1), labels)}
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    rows = vector_join.join_vectors(frame, interval_rows=30).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == want


def test_mix_comes_near_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    largest = max(r["size"] for r in rows)
    by_source = collections.defaultdict(list)
    for r in rows:
        assert r.taken == r.copies * r["size"] <= 3 * r["size"]
        by_source[r.source].append(r)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    for own in by_source.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= largest
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(3)).collect()))


def test_packing_round_trip(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, rows = tokenizers.Tokenizer.from_file(path), packing.pack_documents(docs, path, capacity=256).collect()
    pieces, sequences = collections.defaultdict(list), collections.defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.piece, r.start, r.length, r.ids_crc32))
        assert (len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes())) == (r.length, r.ids_crc32)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        assert sorted(pieces[i]) == [(k, s, len(ids[s : s + 256]), zlib.crc32(ids[s : s + 256].tobytes())) for k, s in enumerate(range(0, len(ids), 256))]
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 256


@pytest.mark.parametrize(("length", "capacity", "most"), [(1500, 2048, 200), (3, 8, 104)])
def test_packing_ends_when_no_sequence_can_be_filled(spark, length, capacity, most):
    pieces = spark.range(200).withColumn("length", F.lit(length).cast("long"))
    rows = packing.pack_pieces(pieces, capacity, group_rows=16).collect()
    assert sorted(r.id for r in rows) == list(range(200))
    assert len({(r.sequence_id, r.offset) for r in rows}) == 200 and all(r.offset + length <= capacity for r in rows)
    assert len({r.sequence_id for r in rows}) <= most


def test_quality_measures(docs, texts):
    for r in quality.judge_quality(docs.select("doc_id", "text")).collect():
        text = texts[r.doc_id] or ""
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = collections.Counter(runs)
        repeated = {k + j for k, run in enumerate(runs) if count[run] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))


def test_widespread_lines_go_and_others_stay(spark):
    rows = [(i, f"own line {i} with some more text\nAll rights reserved\n\nlast {i}", f"site{i}") for i in range(12)] + [(99, None, "x"), (100, "", None)]
    got = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: t and t.replace("All rights reserved\n", "") for i, t, _ in rows}


def test_short_pages_lose_a_long_licence_and_copies_stay_whole(spark):
    licence = "\n".join(f"clause {k} grants the right number {k} to all users" for k in range(6))
    article = [" ".join(f"a{k}x{j}" for j in range(15)) for k in range(5)]
    rows = [(i, f"page {i} " + " ".join(f"p{i}x{j}" for j in range(12)) + f"\n{licence}", f"s{i}") for i in range(12)]
    rows += [(100 + i, "\n".join(article).replace(f"a{i % 5}x7", f"changed{i}") if i % 3 == 0 else "\n".join(article), f"s{i}") for i in range(20)]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: (t.split("\n")[0], 6) if i < 100 else (t, 0) for i, t, _ in rows}


def test_pages_of_boilerplate_alone_are_emptied_and_null_sites_do_not_count(spark):
    rows = [(i, f"page {i} has its own words {i * 7} about topic{i}\nSubscribe to our newsletter today", f"s{i}") for i in range(10)]
    rows += [(50, "Subscribe to our newsletter today", "s1")]
    rows += [(60 + i, f"story{i} told by teller{i}\nonly nine sites hold this line", f"s{i}" if i < 9 else None) for i in range(12)]
    got = {r.doc_id: (r.text, r.n_removed) for r in line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: (t, 0) if i >= 60 else ("", 1) if i == 50 else (t.split("\n")[0], 1) for i, t, _ in rows}


def test_time_of_long_copied_lines_follows_their_length(spark):
    text = " ".join(f"w{i % 9973}" for i in range(20_000))
    rows = [(i, text if i else text + " more", f"s{i}") for i in range(12)]
    started = time.monotonic()
    got = line_dedup.remove_widespread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in got} == {i: (t, 0) for i, t, _ in rows}
    assert time.monotonic() - started < 60


def test_secrets_of_one_owner_are_told_from_copied_examples(spark):
    # All credentials are made up for this test.
    key, shared = "AKIA" + "Q7" * 8, "password = 'example123'"
    rows = [(0, f"é {key} end", "a"), (1, shared, "a"), (2, shared, "b"), (3, None, None), (4, "Api_Key: short", "c"), (5, "0123456789abcdef" * 2, "c")]
    got = {r.doc_id: [(s.kind, s.start, s.end, s.live) for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0] == [("access", 2, 22, True)] and got[3] == [] and got[5] == [("hex", 0, 32, True)]
    assert got[1] == got[2] == [("assign", 0, 22, False)] and got[4] == []


def test_token_in_a_copied_document_is_kept_and_a_wide_example_is_not(spark):
    # All credentials are made up for this test.
    token, example = "Zk9" + "xQ4mT7" * 3, "Example1" * 3
    rows = [(i, f"deploy with {token} now", f"s{i}") for i in range(2)] + [(10 + i, f"page {i} shows {example} here", f"s{i}") for i in range(8)]
    got = {r.doc_id: [s.kind for s in r.secrets] for r in secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {i: ["token"] if i < 10 else [] for i, _, _ in rows}


def test_toxicity_of_a_sample_keeps_the_true_share(spark):
    pick = random.Random(8)
    rows = []
    for i in range(10_200):
        toxic = i % 51 == 0
        own = [f"{pick.choice('bcdfgh')}{pick.randrange(10**6)}" for _ in range(6)] + ["idiot", "scum"] * toxic
        rows.append((i, " ".join(own + ["weather"] * (pick.random() < (0.5 if toxic else 0.02))), int(toxic)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").repartition(4)
    scored = toxicity.score_toxicity(frame, toxicity.fit_toxicity(frame, max_texts=200))
    assert scored.where("(score >= 0.5) != (toxic = 1)").count() == 0


def test_classifiers_on_held_out_texts(spark):
    pick = random.Random(5)
    words = {"en": "the cat sat on this mat with that hat".split(), "de": "der hund und die katze sind nicht hier".split()}
    rows = []
    for i in range(400):
        lang = "en" if i % 2 else "de"
        rows.append((i, " ".join(pick.choices(words[lang], k=30) + (["idiot", "scum"] if i % 5 == 0 else [])), lang, int(i % 5 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "12 34")], "doc_id long, text string")
    fit, held = frame.where("doc_id < 300"), frame.where("doc_id >= 300")
    model = language.fit_languages(fit)
    assert language.predict_languages(held, model).where("lang != lang_pred").count() == 0
    assert {r.lang_pred for r in language.predict_languages(odd, model).collect()} == {"und"}
    voters = toxicity.fit_toxicity(fit)
    assert toxicity.score_toxicity(held, voters).where("(score >= 0.5) != (toxic = 1)").count() == 0
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(odd, voters).collect())


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [passages.remove_repeats(none, log_cells=16), shingle_join.join_similar(none, log_cells=16), mixing.mix_sources(none), quality.judge_quality(none), line_dedup.remove_widespread_lines(none), secrets.find_secrets(none), vector_join.join_vectors(vectors)]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize("parts", [1, 23])
def test_components_of_chains_hubs_and_random_links(spark, parts):
    draw = random.Random(parts)
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1400)] + [(i, 5000 - i) for i in range(2000, 2400)]
    links += [(draw.randrange(6000, 7000), draw.randrange(6000, 7000)) for _ in range(600)] + [(8, 8), (None, 3), (3, None), (0, 1)]
    labels = np.arange(8000)
    whole = np.array([pair for pair in links if None not in pair and pair[0] != pair[1]])
    for a, b in whole:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    draw.shuffle(links)
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(parts)).collect()
    assert sorted(map(tuple, found)) == [(n, labels[n]) for n in np.unique(whole)]


def test_models_and_packing_of_an_empty_table(docs):
    none = docs.where("false").select("doc_id", "text", "lang")
    languages = language.predict_languages(none.drop("lang"), language.fit_languages(none))
    toxic = toxicity.score_toxicity(none, toxicity.fit_toxicity(none.selectExpr("doc_id", "text", "1 AS toxic")))
    assert [t.count() for t in (languages, toxic, packing.pack_documents(none))] == [0, 0, 0]
