"""The corpus operators on small tables with odd rows. All texts are made up for the test."""

import math
import random
import re

import pytest
from pyspark.sql import functions as F

from lotwatch.llm import (components, credentials, decontamination, language, licenses, mixing, near_duplicates, neighbours,
                          personal_data, sharding, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hits string, score string"


def _prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Nulls in every column, empty and long texts, repeated rows, and columns that operators also use."""
    rows = [(i, _prose(i), "en", "ab"[i % 2], 1, "h", "s") for i in range(20)]
    rows += [(20, None, None, None, None, None, None), (21, "", "en", None, 0, None, None), (22, "!!! …", "en", "a", 5, None, None),
             (23, _prose(1), "en", "a", 1, "h", "s"), (23, _prose(1), "en", "a", 1, "h", "s"), (24, "word " * 30_000, "en", "b", 1, "h", "s"),
             (25, _prose(2) + " tail", None, "b", 1, "h", "s"), (None, _prose(99), "en", "a", 1, "h", "s")]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(docs):
    return docs.limit(0)


def test_components(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 50), (60, 60)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40}


def test_near_duplicates(docs, none):
    classes = {r.doc_id: r.class_id for r in near_duplicates.find_classes(docs).collect()}
    assert {k: v for k, v in classes.items() if k != v} == {23: 1, 25: 2} and len(classes) == 26
    kept = near_duplicates.keep_one_of_each(docs)
    assert kept.columns == docs.columns and kept.count() == 25
    assert near_duplicates.find_classes(none).count() == 0 == near_duplicates.keep_one_of_each(none).count()


def test_links_of_repeated_ids_and_names_with_dots(spark):
    """One id has two texts, each linked to another document."""
    first, second = _prose(80), _prose(81)
    rows = [(1, first, "a"), (5, first, "b"), (5, second, "c"), (7, second + " word", "d"), (9, _prose(82), "e")]
    table = spark.createDataFrame(rows, "doc_id long, text string, `meta.url` string")
    assert {r.doc_id: r.class_id for r in near_duplicates.find_classes(table).collect()} == {1: 1, 5: 1, 7: 1, 9: 9}
    kept = near_duplicates.keep_one_of_each(table)
    assert sorted(r["meta.url"] for r in kept.collect()) == ["a", "e"]
    assert sorted(r["meta.url"] for r in sharding.add_shards(table).collect()) == list("abcde")
    alone = near_duplicates.keep_one_of_each(table.where("doc_id = 5")).collect()
    assert len(alone) == 1 and alone == near_duplicates.keep_one_of_each(table.where("doc_id = 5").orderBy(F.desc("text"))).collect()


def test_near_duplicates_in_blocks(spark, monkeypatch):
    """A neighbourhood of many copies, some strays and a chain equals the plain comparison of all pairs."""
    rng, base, texts = random.Random(8), _prose(70, 100).split(), {}
    for i in range(90):
        words = base[:]
        for k in rng.sample(range(100), rng.choice([0, 1, 1, 2, 3, 4, 5])):
            words[k] = f"x{i}"
        texts[i] = words
    texts |= {100 + i: base[3 * i:3 * i + 70] for i in range(10)}
    sets = {i: {tuple(t[k:k + 5]) for k in range(len(t) - 4)} for i, t in texts.items()}
    want = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((want[a], want[b]))
                want = {k: low if v == high else v for k, v in want.items()}
    frame = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)
    found = {r.doc_id: r.class_id for r in near_duplicates.find_classes(frame).collect()}
    assert found == want and 5 < len(set(want.values())) < 60


def test_near_duplicates_with_repeated_passages(spark):
    """One text of each pair repeats half of its words twenty times."""
    rows = []
    for i in range(40):
        words = _prose(2000 + i, 200).split()
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:100] * 20 + words[100:185]))]
    found = near_duplicates.find_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert all(r.class_id == r.doc_id // 2 * 2 for r in found) and len(found) == 80


def test_decontamination(spark, docs, none):
    passage = " ".join(_prose(5).split()[10:25]).upper()
    items = spark.createDataFrame([("x", passage), ("x", passage), ("short", "zz yy"), (None, "qq"), ("empty", None)], "item_id string, text string")
    found = {r.doc_id: r for r in decontamination.contamination(docs, items).collect()}
    assert (found[5].n_words, found[5].n_hit, found[5].n_items) == (60, 15, 1)
    assert [i for i, r in found.items() if r.contaminated] == [5] and found[20].n_words == 0
    clean = decontamination.remove_benchmark_passages(docs, items)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    text = clean.where("doc_id = 5").first()
    assert passage.lower() not in text.text and len(text.text.split()) == 45 and text.n_chars == len(text.text)
    assert decontamination.contamination(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontamination.contamination(none, items).count() == 0


def test_decontamination_in_blocks_of_items(spark, docs, monkeypatch):
    words = _prose(7).split()
    items = spark.createDataFrame([(str(i), " ".join(words[i:i + 12])) for i in range(0, 40, 6)], "item_id string, text string")
    whole = decontamination.contamination(docs, items).drop("passages").where("contaminated").collect()
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 30)
    assert decontamination.contamination(docs, items).drop("passages").where("contaminated").collect() == whole


def test_mix(docs, none):
    rows = mixing.mix_report(docs).collect()
    assert sum(r.taken for r in rows) == pytest.approx(sum(r["size"] for r in rows), abs=3)
    assert all(r.taken <= 3 * r["size"] for r in rows) and len(rows) == docs.count()
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    assert mixed.agg(F.sum(F.size(F.split(F.trim("text"), r"\s+")))).first()[0] == sum(r.taken for r in rows)
    assert mixing.mix_report(none).count() == 0


def test_shards_fit_their_limit(docs, none):
    rows = sharding.shard_report(docs, 2000).collect()
    total = {}
    for r in rows:
        total.setdefault(r.shard, []).append(r.bytes)
    assert len(rows) == docs.count() and all(sum(b) <= 2000 or len([x for x in b if x]) == 1 for b in total.values())
    assert {r.shard for r in sharding.shard_report(docs, 10**9).collect()} == {"all"}
    assert sharding.add_shards(none).columns == [*docs.columns, "shard"]


def test_directory_follows_the_number_of_shards(spark):
    """Many small rows, and a third of them under one key."""
    rows = spark.range(60_000).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"), F.lit("x" * 20).alias("text"))
    placed = rows.select(sharding._hash("doc_id").alias("hash"), F.lit(20).cast("long").alias("bytes"))
    tables = sharding.build_directory(placed, 20_000)
    shards = {r.shard: r.shard_bytes for r in sharding.shard_report(rows, 20_000).select("shard", "shard_bytes").distinct().collect()}
    assert max(shards.values()) <= 20_000 and sum(shards.values()) == 1_200_000
    assert sum(table.count() for _, table in tables) < 200 * len(shards)


def test_repeated_rows_split_too(spark):
    same = spark.createDataFrame([(1, "x" * 100)] * 64, "doc_id long, text string")
    assert max(r.shard_bytes for r in sharding.shard_report(same, 1000).collect()) <= 1000


def test_toxicity(spark, docs, none):
    """Offensive words are invented ones that only toxic documents hold."""
    texts = [(i, _prose(i) + (" grumblesnort" + " krr" * (i % 5) + " grumblefest" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(1000, 1200)]
    known = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.fit(known, known.select("doc_id", "toxic").union(spark.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")))
    new = spark.createDataFrame([(1, _prose(5) + " Grumblesnort!"), (2, _prose(6)), (3, None)], "doc_id long, text string")
    rows = {r.input_row.doc_id: r for r in toxicity.score(new, model).collect()}
    assert rows[1].score > 0.5 > max(rows[2].score, rows[3].score)
    span = rows[1].offensive[0]
    assert (_prose(5) + " Grumblesnort!")[span.start:span.end] == "Grumblesnort"
    assert toxicity.keep_civil(docs, model).columns == docs.columns and toxicity.score(none, model).count() == 0
    blank = toxicity.fit(none, known.select("doc_id", "toxic").limit(0))
    assert toxicity.score(new, blank).count() == 3


def test_language(spark, docs, none):
    english, french, greek = "the house and the garden with trees ", "la maison et le jardin avec des arbres ", "το σπίτι και ο κήπος "
    model = language.fit(spark.createDataFrame([(english, "en"), (french, "fr"), (greek, "el"), (None, "en"), ("x", None)], "text string, lang string"))
    texts = [english * 3 + french * 3, french, greek, "123 !", None, "…"]
    rows = language.label_languages(spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1), model).collect()
    found = {r.input_row.text: r for r in rows}
    assert [found[t].lang_pred for t in texts[1:]] == ["fr", "el", "und", "und", "und"]
    assert [s.lang for s in found[texts[0]].stretches] == ["en", "fr"]
    assert language.label_languages(docs, model).count() == docs.count()
    assert {r.lang_pred for r in language.label_languages(docs, language.fit(none)).collect()} == {"und"}


def test_language_of_most_letters(spark):
    """Cyrillic letters take two bytes each and still count once."""
    english, russian = "the house and the garden with trees ", "дом и большой сад с деревьями "
    model = language.fit(spark.createDataFrame([(english, "en"), (russian, "ru")], "text string, lang string"))
    found = language.label_languages(spark.createDataFrame([(english * 5 + russian * 4,)], "text string"), model).first()
    letters = [sum(c.isalpha() for c in t) for t in (english * 5, russian * 4)]
    assert found.lang_pred == "en" and found.score == pytest.approx(letters[0] / sum(letters))


def test_licenses(docs, none, spark):
    notice = licenses.NOTICES["MIT"][2].replace("free of charge", "for free").replace(",", "")
    rows = [(1, "See below. " + notice + " End."), (2, "Released under the\n MIT license! Released under the MIT license"), (3, "the license of the version"), (4, None)]
    found = {r.doc_id: r for r in licenses.license_report(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(found[i].license, found[i].n_notices) for i in (1, 2, 3, 4)] == [("MIT", 1), ("MIT", 2), (None, 0), (None, 0)]
    assert 0.9 < found[1].coverage < 1 and licenses.license_report(none).count() == 0


def test_licenses_in_tags_and_metadata(spark):
    cases = {
        '{"name": "x", "license": "MIT"}': ["MIT"],
        'license = "Apache-2.0"\nversion = "1"': ["Apache-2.0"],
        "License: GPLv3": ["GPL-3.0"],
        "This library is MIT licensed.": ["MIT"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0\nint x;": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) AND BSD-3-Clause": ["GPL-2.0", "MIT", "BSD-3-Clause"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        # Words of other meaning: a German preposition, and a name that no field holds.
        "Sie erhalten die License mit dem Paket": [],
        "the license, MIT or not: read it": [],
        "SPDX-License-Identifier: Foo or later": [],
    }
    rows = spark.createDataFrame(list(enumerate(cases)), "doc_id long, text string")
    found = {r.doc_id: [x.license for x in r.licenses] for r in licenses.license_report(rows).collect()}
    assert found == dict(enumerate(cases.values()))


def test_personal_data(spark, none):
    """Addresses and numbers are invented."""
    texts = {1: "é😀 a@b.co_c@d.org 1.2.3.4 999.1.1.1 or 4111 1111 1111 1111 +1 (212) 555-0100", 2: "9" * 30_000 + " " + "1 " * 30_000, 3: None,
             **{i: f"passport {4111111111111111 if i % 2 else 5500005555555559}, passport +1 212 555 01{i}" for i in range(10, 40)}, 50: "Passport: AB1234567"}
    rows = {r.doc_id: r for r in personal_data.personal_data_report(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert [texts[1][int(a):int(b)] for a, b in re.findall(r":(\d+):(\d+)", rows[1].spans)] == ["a@b.co", "_c@d.org", "1.2.3.4", "4111 1111 1111 1111", "+1 (212) 555-0100"]
    assert rows[2].spans == rows[3].spans == "" and rows[50].spans == "context:10:19"
    assert personal_data.personal_data_report(none).count() == 0


def test_identifiers_of_any_form_after_a_trusted_word(spark):
    """Values are invented."""
    values = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "AB12CD34EF56", "x-2024-000-111-222-333-444-555", "12-34-56"]
    texts = [f"passport {4111111111111111 if i % 2 else 5500005555555559}, passport +1 212 555 01{i}" for i in range(10, 60)]
    texts += [f"Passport: {v}." for v in values] + ["passport renewal, passport 2024, passport abcdefgh"]
    report = personal_data.personal_data_report(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    found = {r.doc_id: r.spans for r in report.where("doc_id >= 50").collect()}
    assert found == {50 + i: f"context:10:{10 + len(v)}" for i, v in enumerate(values)} | {55: ""}


def test_patterns_lead_to_further_patterns(spark):
    """Values are invented."""
    rows = [("passport", f"k{i}", True) for i in range(3000)] + [(p, f"a{i}", False) for p in ("passport", "ssn") for i in range(300)]
    rows += [(p, f"b{i}", False) for p in ("ssn", "employee") for i in range(30)] + [("page", f"c{i}", False) for i in range(30)]
    found = personal_data.trusted_patterns(spark.createDataFrame(rows, "pattern string, value string, known boolean"))
    assert {r.pattern for r in found.collect()} == {"passport", "ssn", "employee"}


def test_credentials(spark, none):
    """Keys are invented."""
    rng = random.Random(4)
    key = lambda: "".join(rng.choices("0123456789abcdefXYZ", k=40))
    texts = [(i, _prose(i) + (f' token = "{key()}" ' if i % 3 == 0 else " ") + _prose(i + 500)) for i in range(300)]
    texts += [(900, "secret: token: abcdef Password='hunter22' AKIA" + "A1" * 8), (901, None)]
    frame = spark.createDataFrame(texts, "doc_id long, text string")
    rows = {r.doc_id: r for r in credentials.secret_report(frame).collect()}
    assert (rows[900].n_assign, rows[900].n_access, rows[3].n_assign, rows[901].spans) == (1, 1, 1, "")
    other = _prose(7) + f' tokens = "{key()}" ' + _prose(8)
    spans = credentials.find_secrets(spark.createDataFrame([(1, other)], "doc_id long, text string"), credentials.fit(frame)).first()
    assert spans.assign == [] and len(spans.tagged) == 1
    plain = spark.createDataFrame([(1, "no secrets here"), (2, "")], "doc_id long, text string").coalesce(1)
    assert {r.spans for r in credentials.secret_report(plain).collect()} == {""}
    assert credentials.secret_report(none).count() == 0


def test_short_secrets_under_other_names(spark):
    """Passwords are invented."""
    rng = random.Random(5)
    word = lambda: rng.choice(["Winter", "Summer", "Garden", "Orange"]) + str(rng.randint(1000, 9999)) + "!"
    texts = [(i, f'{_prose(i)} password: "{word()}" {_prose(i + 500)}' if i % 2 else f"{_prose(i)} year: {i} {_prose(i + 500)}") for i in range(300)]
    field = credentials.fit(spark.createDataFrame(texts, "doc_id long, text string"))
    new = spark.createDataFrame([(1, f'{_prose(7)} pwd: "Harbor7351!" {_prose(8)}'), (2, f"{_prose(9)} year: 2023 {_prose(10)}")], "doc_id long, text string")
    found = {r.input_row.doc_id: [r.input_row.text[s.start:s.end] for s in r.tagged] for r in credentials.find_secrets(new, field).collect()}
    assert len(found[1]) == 1 and found[1][0].endswith("Harbor7351!") and found[2] == []


def test_neighbours_leave_out_unusable_vectors(spark):
    rows = [(i, [1.0, float(i)]) for i in range(8)] + [(50, [1.0, 3.0]), (51, None), (52, [0.0, 0.0]), (53, [None, 1.0]), (54, [float("nan"), 1.0]), (55, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.search(table, table.where("vec_id % 50 = 0 OR vec_id > 50")).collect()
    assert {r.query_id for r in found} == {0, 50}
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 50][:1] == [3]
    assert neighbours.search(table.limit(0), table.limit(0)).count() == 0


def test_every_query_gets_all_its_neighbours(spark, monkeypatch):
    """One tight cluster, queries far from it, and fewer vectors than are asked for."""
    rng = random.Random(6)
    near = [(i, [10.0] + [rng.gauss(0, 0.1) for _ in range(15)]) for i in range(40)]
    far = [(100 + i, [-10.0 if k == i else 0.0 for k in range(16)]) for i in range(4)]
    table = spark.createDataFrame(near + far, "vec_id long, embedding array<float>")
    monkeypatch.setattr(neighbours, "INDEX_ROWS", 15)
    found = neighbours.search(table, table).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: 5 for i, _ in near + far}
    few = table.where("vec_id >= 100")
    assert {r["count"] for r in neighbours.search(few, few).groupBy("query_id").count().collect()} == {3}


def test_exact_search_equals_brute_force(spark, monkeypatch):
    """Directions without clusters, where nearest vectors are far away."""
    rng = random.Random(8)
    vectors = [[float(rng.randint(-9, 9)) for _ in range(24)] for _ in range(300)]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    monkeypatch.setattr(neighbours, "INDEX_ROWS", 80)
    found = neighbours.search(table, table.where("vec_id % 10 = 0"), exact=True).orderBy("query_id", "rank").collect()

    def cosine(a, b):
        return sum(x * y for x, y in zip(a, b)) / math.sqrt(sum(x * x for x in a)) / math.sqrt(sum(x * x for x in b))

    want = [(q, v) for q in range(0, 300, 10)
            for v in sorted(set(range(300)) - {q}, key=lambda v: (-round(cosine(vectors[q], vectors[v]), 12), v))[:5]]
    assert [(r.query_id, r.vec_id) for r in found] == want


def test_repeated_vectors_count_once(spark):
    rows = [(i, [1.0, i / 10]) for i in range(12)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    twice = spark.createDataFrame(rows + rows[:3] + rows[:1], once.schema)
    want = sorted(neighbours.search(once, once).collect())
    assert len(want) == 60 and sorted(neighbours.search(twice, twice).collect()) == want
