"""Common lines, spelling variants and token alignment, on rows made up here
and checked against plain loops."""

import hashlib
import os
import random
import uuid
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from rivulet.llm import line_runs, spelling, token_alignment
from rivulet.session import checkpoint_root

SPACE = " \t\n\x0b\x0c\r"
#: ``line``, ``word`` and ``pair`` are names that the operators use too.
SCHEMA = "doc_id long, text string, line string, word string, pair string"


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y", "z") for i, t in texts], SCHEMA)


def fresh(spark):
    return f"{checkpoint_root(spark)}/{uuid.uuid4().hex}"


@pytest.fixture(scope="module")
def lined():
    rng = random.Random(4)
    shared = ["Terms of use", " terms of USE\t", "Ünder", "a\x1cb", ""]
    texts = [(i, "\n".join(rng.choices([*shared, f"own {i}", f"pair {i // 2}"], k=rng.randint(1, 9)))) for i in range(60)]
    return [*texts, (70, None), (71, ""), (72, "\n\n"), (None, "Terms of use\nx"), (3, texts[3][1]), (80, "Terms of use\n" * 20_000)]


def line_key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def kept_lines(texts, enough=10):
    counts = Counter(k for _, t in texts for k in {line_key(x) for x in (t or "").split("\n")} if k)
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if counts[line_key(x)] < enough]
        yield i, len(lines), len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("batches", [1, 2, 7])
def test_common_lines_go_from_every_document(spark, lined, batches):
    dealt = [frame(spark, lined[k::batches]) for k in range(batches)]
    rows = line_runs.drop_common_lines(dealt, frame(spark, lined), fresh(spark))
    assert rows.columns == ["doc_id", "text", "line", "word", "pair", "deduped"]
    assert Counter((r.doc_id, *r.deduped) for r in rows.collect()) == Counter(kept_lines(lined))


def test_runs_are_merged_and_survive_their_session(spark, lined):
    folder = fresh(spark)
    for number in range(5):
        runs = line_runs.LineRuns(spark, folder)
        runs.add(frame(spark, lined[number::5]), number=number)
        runs.add(frame(spark, lined[number::5]), number=number)
    assert [(first, last) for first, last, _ in runs.runs] == [(0, 3), (4, 4)]
    with pytest.raises(ValueError, match="batch 5 is due"):
        runs.add(frame(spark, lined), number=6)
    want = {k for k, n in Counter(k for _, t in lined for k in {line_key(x) for x in (t or "").split("\n")} if k).items() if n >= 10}
    assert runs.common().count() == len(want)
    plan = runs.runs[0][2].join(runs.runs[0][2].withColumnRenamed("docs", "n"), "line")._jdf.queryExecution().toString()
    assert "Exchange hashpartitioning" not in plan.split("Physical Plan")[-1]


def test_lines_of_an_empty_table(spark):
    assert line_runs.drop_common_lines([], frame(spark, []), fresh(spark)).count() == 0


def one_letter_apart(v, w):
    if len(v) > len(w):
        v, w = w, v
    if len(v) == len(w):
        return sum(a != b for a, b in zip(v, w, strict=True)) == 1
    return len(v) + 1 == len(w) and any(w[:k] + w[k + 1:] == v for k in range(len(w)))


def variants(counts):
    near = {w: [v for v in counts if one_letter_apart(v, w)] for w in counts}
    best = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if counts[v] >= 10 * counts[w]}
    for w, n in counts.items():
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n, len(near[w]), counts.get(form.get(w))


@pytest.fixture(scope="module")
def vocabulary():
    rng = random.Random(5)
    counts = {}
    for _ in range(250):
        word = "".join(rng.choices("abàß", k=rng.randint(7, 9)))
        counts[word] = rng.choice([2, 3, 30, 400, 5000])
    # a chain of forms, and words far longer than the others
    return counts | {"kkkkkkk": 2, "kkkkkkkk": 20, "kkkkkkkkk": 200, "kkkkkkkkkk": 2000, "ab" * 1500: 3, "ab" * 1499 + "a": 50}


@pytest.mark.parametrize("sharing", [spelling.SHARING, 8])
def test_variants_equal_a_comparison_of_all_pairs(spark, vocabulary, monkeypatch, sharing):
    monkeypatch.setattr(spelling, "SHARING", sharing)
    monkeypatch.setattr(spelling, "INDEX_LETTERS", 500)
    rows = spelling.group_variants(spark.createDataFrame(list(vocabulary.items()), "word string, n long")).collect()
    assert {tuple(r) for r in rows} == set(variants(vocabulary)) and len(rows) == len(vocabulary)


def test_words_are_counted_over_whole_texts(spark):
    docs = frame(spark, [(1, "Straßen, STRAßEN straßen' short"), (2, None), (None, "élégante Élégante ÷éégante×"), (4, "")])
    rows = spelling.word_counts(docs, spelling.text_words(F.col("text")), least_n=1).collect()
    assert {tuple(r) for r in rows} == {("straßen", 3), ("élégante", 1), ("Élégante", 1), ("÷éégante×", 1)}
    assert spelling.group_variants(spelling.word_counts(docs.limit(0), spelling.text_words(F.col("text")))).count() == 0


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def aligned(texts, a_file, b_file):
    """The expected row of each text, one token at a time."""
    encoder, model = tokenizers.Tokenizer.from_file(a_file), sentencepiece.SentencePieceProcessor(model_file=b_file)
    encoder.encode_special_tokens = True
    a, b = token_alignment.byte_level(a_file), token_alignment.pieces(b_file)
    cut, counts = [], Counter()
    for _, t in texts:
        groups = []
        if t and "▁" not in t:
            ids_a, ids_b = encoder.encode(" " + t, add_special_tokens=False).ids, model.encode(t)
            at, to, mine, other = 0, 0, [], []
            while ids_a or ids_b:
                if at <= to and ids_a:
                    mine.append(ids_a.pop(0))
                    at += len(a.token_bytes[mine[-1]])
                else:
                    other.append(ids_b.pop(0))
                    to += len(b.token_bytes[other[-1]])
                if at == to:
                    groups.append((mine, other))
                    mine, other = [], []
        cut.append([[(x, y) for x in g for y in h] for g, h in groups])
        cut[-1].append(groups)
        counts.update({link for group in cut[-1][:-1] for link in group})
    best = Counter()
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    for (i, _), (*linked, groups) in zip(texts, cut, strict=True):
        every = [link for group in linked for link in group]
        spelled = ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)
        yield (i, sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(every),
               sum(counts[x] == best[x[0]] for x in every), sum(counts[x] for x in every),
               hashlib.sha256(spelled.encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT, 20])
def test_alignment_equals_a_walk_over_all_tokens(spark, files, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    rng = random.Random(6)
    texts = [(i, "".join(rng.choices(["the ", "Straße", " 日本語", "\n\n", "  ", "x1", "'s", "🙂", "<s>", "<|endoftext|>", "\x00"], k=rng.randint(1, 40))))
             for i in range(40)]
    texts += [(50, None), (51, ""), (52, " "), (53, "a▁b"), (None, texts[0][1]), (1, texts[1][1]), (54, "日" * 3000), (55, "=" * 5000)]
    rows = token_alignment.align(frame(spark, texts), *files).collect()
    assert Counter(map(tuple, rows)) == Counter(aligned(texts, *files))
    assert token_alignment.align(frame(spark, []), *files).count() == 0


def test_long_texts_are_encoded_in_parts(files):
    a, b = token_alignment.byte_level(files[0]), token_alignment.pieces(files[1])
    rng = random.Random(7)
    text = "".join(rng.choices(["word", " ", "  ", "\n", " né", "9", ". "], k=3000))
    parts = list(token_alignment.parts(text, 100))
    assert len(parts) > 20 and " ".join(parts) == text
    for tokenizer in (a, b):
        assert [i for p in parts for i in tokenizer.encode(p).tolist()] == tokenizer.encode(text).tolist()
