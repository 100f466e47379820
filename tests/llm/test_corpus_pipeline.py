"""The corpus pipeline from its first stage to its last, on small tables made up for the test."""

import os
import random

import pytest

import corpus_pipeline
from lotwatch.sources import storage

WORDS = [a + b for a in ("ba", "ko", "mi", "tu", "re", "sal", "von", "dek") for b in ("la", "net", "rim", "os", "und", "ep")]


def _prose(seed, n=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def _write(spark, root, documents, labels, benchmark):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long, `meta.url` string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")


def test_every_stage_takes_effect(spark, tmp_path):
    passage = _prose("benchmark item", 20)
    texts = {i: _prose(i) for i in range(200)}
    texts |= {i: texts[i] + " idiot scum idiot scum" for i in range(0, 200, 4)}
    texts |= {300: texts[1] + " more", 301: texts[2], 302: _prose(302) + " " + passage + " " + _prose(303), 304: None, 305: "", 306: "!?"}
    documents = [(i, t, "en", "ab"[i % 2] if i != 305 else None, len(t or ""), "u") for i, t in texts.items()] + [(1, texts[1], "en", "b", 1, None), (None,) * 6]
    _write(spark, tmp_path, documents, [(i, 1, int(i % 4 == 0)) for i in range(200)] + [(None, None, None)], [("x", passage), ("y", None)])
    before = set(os.listdir(storage.checkpoint_root(spark)))
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = {r.doc_id: r.text for r in rows}
    assert not any("idiot" in (t or "") for t in kept.values())
    assert len(kept.keys() & {1, 300}) == len(kept.keys() & {2, 301}) == 1
    assert passage not in kept[302] and kept[302].startswith(_prose(302)[:40])
    # The mix reads source "b" more than once and "a" in part; each text stays as it was, or is cut at a budget's end.
    assert {i for i in range(3, 200, 2)} <= kept.keys()
    changed = [i for i in kept.keys() & set(range(3, 200)) if kept[i] != texts[i]]
    assert len(changed) <= 2 and all(texts[i].startswith(kept[i]) for i in changed)
    # Only the stages' results stay in the shared folder.
    made = {name.rsplit("-", 1)[0] for name in set(os.listdir(storage.checkpoint_root(spark))) - before if name.startswith("lotwatch-")}
    assert made == {f"lotwatch-pipeline-{name}" for name, _ in corpus_pipeline.STAGES}


@pytest.mark.parametrize("documents, kept", [([], []), ([(None,) * 6], []), ([(1, _prose(1), "en", "a", 1, "u"), (None,) * 6], [1])])
def test_tables_without_labels_or_items(spark, tmp_path, documents, kept):
    """Without labels nothing is toxic; a mix of words takes no text without words."""
    _write(spark, tmp_path, documents, [], [])
    assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()] == kept
