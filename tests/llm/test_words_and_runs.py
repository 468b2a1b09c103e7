"""Spelling variants, periodic runs and toxicity against brute force on small rows."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from barflow.llm import spelling
from barflow.llm.periodic_runs import collapse_runs, periodic_runs, run_digests, strongest_run
from barflow.llm.spelling import lower_case_runs, spelling_variants
from barflow.llm.toxicity import Lexicon, offensive_clauses, score_toxicity, train_toxicity


# ------------------------------------------------------------- spelling variants

def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("block_words", [7, 30_000])
def test_variants_equal_brute_force(spark, monkeypatch, block_words):
    """Few letters make many near words; small blocks cut every list."""
    monkeypatch.setattr(spelling, "BLOCK_WORDS", block_words)
    draw = random.Random(5)
    words = ["".join(draw.choice("abé") for _ in range(draw.randint(5, 9))) for _ in range(150)]
    rows = [w for w in words for _ in range(draw.choice([1, 2, 3, 30, 400]))] + [None, "", "𝄞bbabab", "𝄞bbabab"]
    counts = {w: n for w, n in Counter(rows).items() if w and len(w) >= 7 and n >= 2}
    want = {}
    for w, n in counts.items():
        near = [x for x in counts if one_edit(w, x)]
        best = min(near, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= 10 * n else None
        want[w] = [form, n, len(near), counts.get(form)]
    for w in want:
        root = w
        while want[root][0]:
            root = want[root][0]
        want[w].append(root)
    got = spelling_variants(spark.createDataFrame([(w,) for w in rows], "word string")).collect()
    assert {r.word: [r.form, r.n, r.n_near, r.form_n, r.root] for r in got} == want
    assert len(got) == len(want) and any(r.form for r in got)


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_runs_of_letters_are_whole_and_only_ascii_is_lowered(spark):
    docs = spark.createDataFrame([(1, "ÉTAT Ab-cd é1x"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.run for r in lower_case_runs(docs).collect()] == ["État", "ab", "cd", "é", "x"]
    assert [r.run for r in lower_case_runs(docs, 3).collect()] == ["État"]


# ------------------------------------------------------------- periodic runs

def runs_by_brute_force(words: list, least_words: int, least_turns: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // least_turns + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            n = j - i + q
            own = words[i:i + n]
            if j > i and n >= max(least_words, least_turns * q) and not any(own[p:] == own[:-p] for p in range(1, q)):
                found.append((i, n, q))
            i = max(j, i + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def looping_words(draw: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(draw.randint(1, 12)):
        words += [draw.randint(0, draw.choice([1, 2, 9])) for _ in range(draw.randint(1, 7))] * draw.choice([1, 1, 3, 5, 9])
    return words


@pytest.mark.parametrize("least_words, least_turns", [(24, 3), (6, 3), (12, 4)])
def test_runs_equal_brute_force(least_words, least_turns):
    draw = random.Random(least_words)
    found = 0
    for _ in range(600):
        words = looping_words(draw)
        want = runs_by_brute_force(words, least_words, least_turns)
        assert periodic_runs(np.array(words), least_words, least_turns) == want
        found += len(want)
    assert found > 100


def test_collapsed_texts_and_digests(spark):
    import hashlib
    draw = random.Random(11)
    texts = [" \n".join(map(str, looping_words(draw))) for _ in range(120)] + [None, "", " \t", "a\x1cb\xa0c", "x " * 5000]
    rows = [(i, text, "kept") for i, text in enumerate([*texts, texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = {r.row.doc_id: r for r in collapse_runs(docs).collect()}
    digests = {r.doc_id: r for r in run_digests(docs).collect()}
    assert len(got) == len(digests) == len(rows)
    for i, text, _ in rows:
        words = (text or "").encode().split()
        runs = runs_by_brute_force(words, 24, 3) if len(words) < 1000 else [(0, len(words), 1)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(x) for x in got[i].runs] == runs and got[i].collapsed == kept.decode() and got[i].row.runs == "kept"
        d, best = digests[i], min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (d.n_runs, d.start, d.length, d.period) == (len(runs), *best)
        assert d.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert d.collapsed_sha256 == hashlib.sha256(kept).hexdigest()
        assert d.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()


def test_strongest_run_and_empty_table(spark):
    runs = "array(named_struct('start', 0L, 'length', 9L, 'period', 3L), named_struct('start', 5L, 'length', 10L, 'period', 3L))"
    best = spark.range(1).select(F.expr(runs).alias("r")).select(strongest_run(F.col("r")).alias("b")).first().b
    assert best.start == 5
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []


# ------------------------------------------------------------- toxicity
# All texts below are made up for the test.

@pytest.mark.parametrize("text, kind", [
    ("You are an idiot.", 4), ("An idiot at work", 5), ("I will kill you!", 2), ("They kill time", 3),
    ("You are not an idiot", 1), ("He said you are an idiot", 0), ("Not that it matters much today, idiot", 5),
    ("Not an idiot but a moron and, well, a moron", 5)])
def test_kind_of_clause(text, kind):
    assert [x[0] for x in offensive_clauses(text, Lexicon({}))[1]] == [kind]


def test_clauses_are_told_apart_and_placed():
    n, clauses = offensive_clauses("Fine day. You idiot! No harm; scum\nbye", Lexicon({}))
    assert n == 8 and [(c[0], c[2], c[3]) for c in clauses] == [(4, 2, 2), (5, 6, 1)]


def toxic_examples(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Random words; toxic ones have words that begin with one of two made-up stems."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(draw.randint(3, 7)))
    rows = []
    for i in range(n):
        toxic = i % 4 == 0
        words = [draw.choice(["zork", "vlim"]) + word() if toxic and draw.random() < 0.06 else word() for _ in range(120)]
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_learned_stems_tell_unseen_texts_apart(spark):
    columns = "doc_id long, text string, toxic int"
    odd = [(900, None, 1), (901, "", 0), (902, "abc", None)]
    model = train_toxicity(spark.createDataFrame(toxic_examples(500, 1) + odd, columns))
    assert any(x.startswith("zork") for x in model.stems)
    unseen = toxic_examples(200, 2)
    rows = [*unseen, unseen[0], (901, None, 0), (902, "", 0), (903, "zork" * 50_000 + " a" * 50_000, 0)]
    docs = spark.createDataFrame(rows, columns).withColumnRenamed("toxic", "score")
    out = score_toxicity(docs, model).collect()
    assert len(out) == len(rows) and all(0 <= r.score <= 1 for r in out)
    right = [(r.score >= 0.5) == (r.row.score == 1) for r in out if r.row.doc_id < 900]
    assert sum(right) / len(right) > 0.97
    by_id = {}
    for r in out:
        by_id.setdefault(r.row.doc_id, set()).add(r.score)
    assert all(len(x) == 1 for x in by_id.values()) and by_id[901] == by_id[902]


def test_without_labels_the_grammar_decides(spark):
    model = train_toxicity(spark.createDataFrame([], "text string, toxic int"))
    docs = spark.createDataFrame([(1, "You idiot"), (2, "Good morning")], "doc_id long, text string")
    assert {r.row.doc_id: r.score >= 0.5 for r in score_toxicity(docs, model).collect()} == {1: True, 2: False}
    assert score_toxicity(docs.limit(0), model).collect() == []
