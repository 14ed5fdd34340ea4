"""Operators on documents, on small rows made up here."""

import os
import random
import uuid
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece

import corpus_pipeline
from rivulet.llm import languages, mixing, near_copies, resharding, sentence_pieces, toxicity
from rivulet.llm.word_hashes import hashed_words
from rivulet.session import checkpoint_root

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, mix string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))


def frame(spark, texts):
    """Documents with an extra column whose name an operator uses too."""
    return spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}" if i != 4 else None, 0, "x") for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def copies():
    rng = random.Random(1)
    base = [words(rng, 60) for _ in range(12)]
    texts = [(i, t) for i, t in enumerate(base)]
    for k in range(40):
        own = base[k % 3].split()
        own[rng.randrange(60)] = "changed"
        texts.append((100 + k, " ".join(own)))
    return [*texts, (200, base[5].upper()), (201, ""), (202, None), (203, "one two"), (204, "ONE  two\n"), (205, ""),
            (None, base[0]), (5, base[5]), (206, words(rng, 30_000))]


def shingles(text):
    own = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(own[k:k + 5]) for k in range(max(1, len(own) - 4))} if own else set()


def test_near_copies_equal_a_comparison_of_all_pairs(spark, copies):
    root = {i: i for i, _ in copies if i is not None}
    sets = [(i, shingles(t)) for i, t in copies if i is not None]
    changed = True
    while changed:
        changed = False
        for a, x in sets:
            for b, y in sets:
                if x and 100 * len(x & y) >= 75 * len(x | y) and root[a] < root[b]:
                    root[b], changed = root[a], True
    rows = near_copies.near_copies(frame(spark, copies)).collect()
    assert len(rows) == len(copies)
    assert {(r.doc_id, r.component_id) for r in rows if r.doc_id is not None} == set(root.items())
    assert sorted(r.n_shingles for r in rows) == sorted(len(shingles(t)) for _, t in copies)
    assert all(r.kept == (r.component_id == r.doc_id) for r in rows if r.doc_id is not None)


def test_large_groups_are_compared_block_by_block(spark, copies, monkeypatch):
    whole = {(r.doc_id, r.component_id) for r in near_copies.near_copies(frame(spark, copies)).collect()}
    monkeypatch.setattr(near_copies, "BLOCK_SHINGLES", 300)
    assert {(r.doc_id, r.component_id) for r in near_copies.near_copies(frame(spark, copies)).collect()} == whole


def test_words_do_not_depend_on_how_texts_are_cut(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aB é\n", k=rng.choice([0, 3, 300]))) for _ in range(50)] + [None]
    monkeypatch.setattr("rivulet.llm.word_hashes.PIECE", 16)
    known = {}
    for first, bounds, hashes in hashed_words(pa.array(texts)):
        for k in range(len(bounds) - 1):
            own = (texts[first + k] or "").replace("B", "b").split()
            for word, value in zip(own, hashes[bounds[k]:bounds[k + 1]], strict=True):
                assert known.setdefault(word, value) == value
    assert len(set(known.values())) == len(known)


def test_operators_take_empty_tables(spark):
    none = frame(spark, [])
    assert near_copies.near_copies(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert resharding.numbered(resharding.reshard(none, mixing.F.lit(0))).count() == 0
    assert languages.languages(none, languages.fit(none)).count() == 0
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.fit(none, labels) is None
    assert toxicity.toxicity(none, None).count() == 0


def test_toxicity_finds_insults_in_texts_not_learned_from(spark):
    # made-up texts; "zork" and its forms stand for insults
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(400):
        own = words(rng, rng.choice([5, 40, 300])).split()
        if i % 4 == 0:
            for _ in range(3):
                own.insert(rng.randrange(len(own)), "zork" + rng.choice(["", "an", "ish", "!!"]))
        texts.append((i, " ".join(own)))
        labels.append((i, int(i % 4 == 0)))
    docs = frame(spark, [*texts, (900, None), (901, "")])
    test = {i for i, _ in texts if zlib.crc32(str(i).encode()) % 5 == 0}
    known = spark.createDataFrame([x for x in labels if x[0] not in test] + [(None, 1), (7, None)], "doc_id long, toxic int")
    scorer = toxicity.fit(docs, known)
    rows = {r.doc_id: r for r in toxicity.toxicity(docs, scorer).collect()}
    assert np.mean([rows[i].predicted == (i % 4 == 0) for i in test]) >= 0.95
    assert rows[900].score == rows[901].score == 0
    assert {r.doc_id for r in toxicity.civil(docs, scorer).collect()} == {i for i, r in rows.items() if not r.predicted}


def test_languages_of_texts_not_learned_from(spark):
    rng = random.Random(7)
    letters = {"aa": "abcde", "bb": "defgh", "cc": "éñüab"}
    rows = [(i, words(rng, 30, letters[lang]), lang) for i, lang in enumerate([*letters] * 40)]
    docs = spark.createDataFrame([*rows, (900, None, "aa"), (901, "12 !?", None), (902, "\u2764\ufe0f", None)],
                                 "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in languages.languages(docs, languages.fit(docs.where("doc_id % 3 <> 0 or doc_id < 60"))).collect()}
    assert all(found[i].lang_pred == lang for i, _, lang in rows)
    assert found[900].lang_pred == found[901].lang_pred == found[902].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in found.values())


def test_mix_meets_targets(spark):
    rng = random.Random(9)
    texts = [(i, words(rng, rng.randint(1, 30))) for i in range(900)] + [(901, None), (902, ""), (3, "a b"), (3, "a b")]
    rows = mixing.mix(frame(spark, texts)).select("source", "mix").collect()
    total, by = 0, {}
    for r in rows:
        m = r.mix
        assert m.taken == m.copies * m.size <= 2 * m.size
        total += m.size
        own = by.setdefault(r.source, [m.source_size, m.target, 0])
        own[2] += m.taken
    assert set(by) == {"s0", "s1", "s2", None}
    assert sum(v[1] for v in by.values()) == pytest.approx(1.5 * total)
    for size, target, taken in by.values():
        assert target <= 2 * size and abs(taken - target) <= 30


def test_shards_are_equal_and_keep_equal_texts_together(spark):
    rng = random.Random(11)
    texts = [(i, words(rng, rng.randint(1, 60))) for i in range(2000)]
    texts += [(5000 + i, texts[i % 50][1]) for i in range(100)] + [(9000, None), (9001, "")]
    docs = frame(spark, texts)
    text = mixing.F.coalesce("text", mixing.F.lit(""))
    moved = resharding.reshard(docs, mixing.F.pmod(mixing.F.xxhash64(text), mixing.F.lit(7)), 10)
    rows = resharding.numbered(moved).collect()
    assert len(rows) == len(texts)
    size, slots, place = {}, {}, {}
    for r in rows:
        size[r.shard] = size.get(r.shard, 0) + len((r.text or "").encode()) + 16
        slots.setdefault(r.shard, []).append(r.slot)
        place.setdefault(r.text or "", set()).add(r.shard)
    assert max(size.values()) < 1.02 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in place.values())


def test_only_the_copies_of_a_heavy_text_are_spread(spark, monkeypatch):
    monkeypatch.setattr(resharding, "BLOCKS", 64)
    rng = random.Random(13)
    texts = [(i, words(rng, 30)) for i in range(2000)]
    texts += [(5000 + i, texts[i % 1000][1]) for i in range(1000)] + [(9000 + i, "heavy " * 30) for i in range(400)]
    place = {}
    for r in resharding.reshard(frame(spark, texts), mixing.F.lit(0), 10).collect():
        place.setdefault(r.text, set()).add(r.shard)
    assert len(place.pop("heavy " * 30)) > 1
    assert all(len(p) == 1 for p in place.values())


def test_columns_with_clashing_names(spark):
    F = mixing.F
    docs = frame(spark, [(i, "a b c") for i in range(20)]).withColumns({"mix": F.lit(1), "shard": F.lit("x"), "old_shard": F.lit("y")})
    rows = mixing.mix(docs, into="own").collect()
    assert all(r.mix == 1 and r.own.size == 3 for r in rows) and len(rows) == 20
    assert {r.old_shard for r in resharding.reshard(docs, F.lit(3), 4).collect()} == {3}


def test_a_move_to_fewer_shards_keeps_each_document_once(spark):
    rng = random.Random(12)
    folder = f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}"
    docs = spark.createDataFrame([(i, words(rng, 20), i % 7) for i in range(700)], "doc_id long, text string, shard int")
    docs.write.partitionBy("shard").parquet(f"{folder}/old")
    old = docs.withColumnRenamed("shard", "old_shard")
    rows = resharding.rewrite_shards(resharding.reshard(old, old.old_shard, 4), f"{folder}/old", f"{folder}/new").collect()
    assert sorted(r.doc_id for r in rows) == list(range(700))
    assert {r.shard for r in rows} == set(range(4))


def test_only_changed_shards_are_written(spark):
    folder = f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}"
    moves = spark.createDataFrame([(i, "x", i % 4, 1 if i % 4 == 3 else i % 4) for i in range(40)],
                                  "doc_id long, text string, old_shard int, shard int")
    moves.drop("shard").withColumnRenamed("old_shard", "shard").write.partitionBy("shard").parquet(f"{folder}/old")
    rows = resharding.rewrite_shards(moves, f"{folder}/old", f"{folder}/new").collect()
    assert {(r.doc_id, r.shard) for r in rows} == {(i, 1 if i % 4 == 3 else i % 4) for i in range(40)} and len(rows) == 40
    assert {name for name in os.listdir(f"{folder}/new".removeprefix("file:")) if name.startswith("shard=")} == {"shard=1"}


def test_texts_that_share_an_id_are_not_lost(spark):
    rng = random.Random(14)
    one, two = words(rng, 50), words(rng, 50)
    docs = frame(spark, [(1, one), (5, one), (5, two), (5, two), (6, None), (6, None), (None, one)])
    kept = corpus_pipeline.keep_one_copy(spark, docs, "").collect()
    assert sorted(((r.doc_id or 0, r.text or "") for r in kept)) == sorted([(1, one), (5, two), (6, ""), (0, one)])


def test_transfers_move_the_least():
    assert resharding.transfers({0: 10, 1: 2}, {0: 6, 1: 6}) == {(0, 0): 6, (0, 1): 4, (1, 1): 2}


def test_pieces_equal_the_library_also_in_parts(spark):
    rng = random.Random(13)
    path = sentence_pieces.model_path(os.environ["TOKENIZER_DIR"])
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    bits = [" ", "  ", "a", "aa", "the", "ing", "\n", "é", "𝒳", "日", "!", "!!!", "=", "1", "\t", "<s>"]
    texts = [(i, "".join(rng.choices(bits, k=rng.randint(1, 90)))) for i in range(300)]
    rows = sentence_pieces.encode(frame(spark, [*texts, (900, None), (901, "")]), path, part=40).collect()
    found = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.part)):
        assert r.restored
        found.setdefault(r.doc_id, []).extend(r.ids)
    assert found == {i: model.encode(t) for i, t in texts} | {900: [], 901: []}
