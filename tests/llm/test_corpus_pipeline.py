"""The corpus pipeline from documents to packed sequences, on a corpus made up for the test."""

import random

import pytest

import corpus_pipeline
from xdrlens.llm.toxicity import INSULTS

BANNER = "Subscribe to the weekly newsletter of this site"


def _corpus():
    """Rows of documents and labels: clean, toxic, copied, repeated, null and empty texts."""
    pick = random.Random(9)
    words = ["".join(pick.choices("abcdefghiklmnoprstu", k=pick.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(pick.choices(words, k=n))
    texts = [f"{prose(60)}\n{BANNER}\n{prose(30)}" for _ in range(120)]
    toxic = [" ".join(w if j % 6 else pick.choice(INSULTS) for j, w in enumerate(prose(50).split())) for _ in range(40)]
    rows = [(i, t, f"s{i % 12}") for i, t in enumerate(texts)]
    rows += [(200 + i, t, f"s{i % 12}") for i, t in enumerate(toxic)]
    rows += [(300 + i, texts[i].replace(texts[i].split()[5], "changed", 1), "s1") for i in range(20)]
    rows += [(None, texts[30], "s2"), (None, texts[30], "s2"), (40, texts[40], "s4"), (400, None, None), (401, "", "s3")]
    labels = [(i, int(200 <= i < 300)) for i in [*range(120), *range(200, 240)]]
    return [(i, t, "en", s, len(t or "")) for i, t, s in rows], labels


def _write(spark, folder, rows, labels):
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """What each stage keeps."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    _write(spark, folder, *_corpus())
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        found[name] = docs.collect()
    return found


def test_each_stage_takes_effect(stages):
    rows, _ = _corpus()
    kept = {r.doc_id for r in stages["toxicity"]}
    assert not any(200 <= i < 300 for i in kept if i is not None) and kept >= {i for i, *_ in rows if i is not None and not 200 <= i < 300}
    assert not any(BANNER in (r.text or "") for r in stages["line dedup"]) and len(stages["line dedup"]) == len(stages["toxicity"])
    texts = [r.text for r in stages["near duplicates"] if r.text]
    assert len(texts) == len(set(texts)) == 120
    assert {r.text for r in stages["source mix"]} <= {r.text for r in stages["near duplicates"]}
    ends = {}
    for r in sorted(stages["packing"], key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 2048


def test_an_empty_corpus_gives_an_empty_result(spark, tmp_path):
    _write(spark, str(tmp_path), [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
