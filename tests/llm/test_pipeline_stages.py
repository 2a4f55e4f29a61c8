"""The stages of the corpus pipeline over a small corpus made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(pick, lines=8):
    return "\n".join("It " + " ".join(f"w{pick.randint(0, 5000)}" for _ in range(9)) + "." for _ in range(lines))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Ids below 100 are clean.  From 100 on: menus, copies of document 1, and documents with a benchmark passage."""
    pick = random.Random(8)
    item = " ".join(f"question{i}" for i in range(20))
    shared = "This line stands in very many documents."
    texts = {i: f"{prose(pick)}\n\n{prose(pick)}" + (f"\n{shared}" if i % 2 else "") for i in range(40)}
    texts |= {100 + i: "\n".join(f"Home {i} | News {k} | About {k} | Contact {k} | Imprint {k}" for k in range(12)) for i in range(3)}
    texts |= {110 + i: texts[1] for i in range(4)} | {120 + i: f"{prose(pick)}\nHere is {item} again." for i in range(3)} | {130: None, 131: ""}
    rows = [(i, text, "en", "ab"[i % 3 == 0] if i % 5 else None, len(text or "")) for i, text in texts.items()]
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("a", item), ("b", "the"), ("c", "It")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder), texts, shared


def test_each_stage_takes_away_its_own(spark, corpus):
    folder, texts, shared = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns
        docs = result.checkpoint()
        kept.append({r.doc_id: r.text for r in docs.collect()})
        assert all(r.n_chars == len(r.text) for r in docs.collect())
    clean = set(range(40))
    assert set(kept[0]) == clean | {110, 111, 112, 113, 120, 121, 122}
    assert kept[0][2] == texts[2] and "\n\n" in kept[0][2]
    assert set(kept[1]) == set(kept[0]) and not any(shared in text for text in kept[1].values())
    assert set(kept[2]) == clean | {120, 121, 122}
    assert set(kept[3]) == clean


def test_the_mix_is_text_in_order(spark, corpus):
    folder, texts, _ = corpus
    rows = corpus_pipeline.run(spark, folder).collect()
    places = [(r.slot, r.part) for r in rows]
    assert places == sorted(places) and {r.doc_id for r in rows} <= set(range(40))
    assert all(r.text.strip() in texts[r.doc_id] for r in rows)
    assert sum(r.words for r in rows) > sum(len(texts[i].split()) for i in range(40))


def test_an_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
