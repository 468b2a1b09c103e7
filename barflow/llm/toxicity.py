"""Scores texts for toxicity by their clauses: who is insulted or threatened, and is it meant?

Five small transducers read the words of a clause side by side: insult, threat, target, negation and reported speech.
Composed into one machine they give each clause a kind, and the clause weighs as much as its offensive words. "You are
an idiot" thus counts for more than "she never called him an idiot". Which words offend, and how much, is learned from
labelled texts, as beginnings of words, because endings vary; a few common ones are known from the start. A logistic
model over the weights of each kind gives the score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barflow.llm.shingles import PART_BYTES
from barflow.session import ensure_checkpoint_dir

#: About so many labelled texts are learned from: half of them for words, half for the weights of clauses.
TRAINING_TEXTS = 12_000
#: Letters of a word's beginning that may carry a weight; longer words also count as a whole.
SHORTEST_STEM, LONGEST_STEM = 3, 10
#: Evidence (log-likelihood ratio) that a stem needs; by chance about one in ten million reaches it.
LEAST_EVIDENCE = 30.0
#: Words whose kind a worker remembers before it starts anew; bounds its memory.
MOST_WORDS = 300_000

OTHER, END, TARGET, NEGATION, REPORT, THREAT, INSULT = range(7)
#: Common words of each kind in English, German, French and Spanish.
WORDS = {
    TARGET: "you your yours yourself du dich dir dein deine ihr euch toi tu te vous votre tes usted ustedes tú ti tus",
    NEGATION: "not no never isn aren don doesn nicht kein keine nie niemals ne pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote called quoted reported sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó",
    THREAT: "kill killed murder hurt destroy töten umbringen verletzen vernichten tuer frapper détruire matar golpear destruir",
    INSULT: "idiot moron stupid scum loser trash dumm trottel abschaum versager crétin abruti ordure imbécile estúpido basura",
}
KNOWN_WEIGHT = 3.0
TOKENS = re.compile(r"[^\W\d_]+|[.!?;:\n]")
KINDS = ("reported", "negated", "aimed threat", "threat", "aimed insult", "insult")
CLAUSES = "clauses array<struct<kind: string, weight: double, first_word: bigint, words: bigint>>"
CLAUSE_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("weight", pa.float64()), ("first_word", pa.int64()),
                                  ("words", pa.int64())]))

Steps = dict[tuple[str, int], str]
#: Each transducer starts in "" and stays where it is unless a step says otherwise; its last state is its output.
TRANSDUCERS: tuple[Steps, ...] = (
    {("", INSULT): "insult"},
    {("", THREAT): "threat"},
    {("", TARGET): "aimed"},
    # A negation reaches over the next three words; one offence outside of its reach is meant.
    {("", NEGATION): "3", ("3", OTHER): "2", ("2", OTHER): "1", ("1", OTHER): "", ("3", TARGET): "2", ("2", TARGET): "1",
     ("1", TARGET): "", **{(state, offence): "negated" for state in "321" for offence in (INSULT, THREAT)},
     **{(state, offence): "meant" for state in ("", "negated") for offence in (INSULT, THREAT)}},
    # What follows a word of saying is reported; what comes before it is the writer's own.
    {("", REPORT): "says", **{("says", offence): "reported" for offence in (INSULT, THREAT)},
     **{("", offence): "own" for offence in (INSULT, THREAT)}},
)


def composed(transducers: tuple[Steps, ...]) -> tuple[list[list[int]], list[tuple[str, ...]]]:
    """The machine that runs all transducers at once: its steps by state and kind of word, and each state's outputs."""
    states = [tuple("" for _ in transducers)]
    steps: list[list[int]] = []
    for state in states:
        row = []
        for kind in range(INSULT + 1):
            after = tuple(t.get((own, kind), own) for t, own in zip(transducers, state))
            if after not in states:
                states.append(after)
            row.append(states.index(after))
        steps.append(row)
    return steps, states


def clause_kind(outputs: tuple[str, ...]) -> int:
    """The number in KINDS of a clause that holds an insult or a threat."""
    insult, threat, aimed, meaning, speech = outputs
    if speech == "reported":
        return 0
    if meaning == "negated":
        return 1
    return (2 if threat else 4) + (not aimed)


STEPS, OUTPUTS = composed(TRANSDUCERS)


class Lexicon(dict):
    """The kind and weight of each word; words are looked up by their heaviest stem and then remembered."""

    def __init__(self, stems: dict[str, float]):
        super().__init__()
        self.stems = stems
        self.common = {word: kind for kind, words in WORDS.items() for word in words.split()}

    def __missing__(self, token: str) -> tuple[int, float]:
        if token in ".!?;:\n":
            found = (END, 0.0)
        else:
            stems = (token[:k] for k in range(SHORTEST_STEM, min(len(token), LONGEST_STEM) + 1))
            weight = max((self.stems.get(x, 0.0) for x in (*stems, token + "$")), default=0.0)
            kind = self.common.get(token, OTHER)
            if kind in (THREAT, INSULT):
                weight = max(weight, KNOWN_WEIGHT)
            found = (kind, weight) if kind != OTHER or not weight else (INSULT, weight)
        self[token] = found
        return found


def offensive_clauses(text: str, lexicon: Lexicon) -> tuple[int, list[tuple[int, float, int, int]]]:
    """The number of words, and (kind, weight, first word, words) of each clause with an insult or a threat."""
    if len(lexicon) > MOST_WORDS:
        lexicon.clear()
    found = [lexicon[token] for token in TOKENS.findall(text.lower())]
    n_words = sum(kind != END for kind, _ in found)
    if not any(kind >= THREAT for kind, _ in found):
        return n_words, []
    clauses = []
    state = first = at = 0
    weight = 0.0
    for kind, own in [*found, (END, 0.0)]:
        if kind != END:
            at += 1
            state = STEPS[state][kind]
            weight += own if kind >= THREAT else 0.0
            continue
        if weight:
            clauses.append((clause_kind(OUTPUTS[state]), weight, first, at - first))
        state, first, weight = 0, at, 0.0
    return n_words, clauses


def features(n_words: int, clauses: list[tuple[int, float, int, int]]) -> np.ndarray:
    """For each kind of clause its total weight, and its weight per 100 words, both on a log scale."""
    total = np.zeros(len(KINDS))
    for kind, weight, _, _ in clauses:
        total[kind] += weight
    both = np.append(total, total.sum())
    return np.log1p(np.concatenate([both, 100 * both / max(n_words, 20)]))


@dataclass(frozen=True)
class ToxicityModel:
    stems: dict[str, float]
    bias: float
    weights: np.ndarray

    def score(self, values: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.bias + values @ self.weights, -30, 30))))


def offensive_stems(examples: DataFrame) -> dict[str, float]:
    """Stems that texts with label 1 use far more often, with the logarithm of how much more.

    Each text counts a word once, so that a text which repeats itself has one voice.
    """
    words = examples.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    counted = words.groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).checkpoint()
    totals = counted.agg(F.sum("bad"), F.sum("n")).first()
    if not totals[0] or totals[0] == totals[1]:
        return {}
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.greatest(F.lit(SHORTEST_STEM), F.least(F.lit(LONGEST_STEM), F.length("word"))))
    stems = F.array_append(F.transform(lengths, lambda k: F.substring(F.col("word"), F.lit(1), k)), F.concat("word", F.lit("$")))
    bad, rest = F.col("bad"), F.col("n") - F.col("bad")
    share = totals[0] / totals[1]
    evidence = 2 * (bad * F.log(bad / (F.col("n") * share)) +
                    F.when(rest > 0, rest * F.log(rest / (F.col("n") * (1 - share)))).otherwise(0))
    weight = F.log((bad / totals[0]) / ((rest + 0.5) / (totals[1] - totals[0])))
    found = counted.where(F.length("word") >= SHORTEST_STEM).select(F.explode(stems).alias("stem"), "bad", "n").groupBy(
        "stem").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n")).where("bad > 0").select(
        "stem", evidence.alias("evidence"), weight.alias("weight"))
    return {r.stem: r.weight for r in found.where((F.col("evidence") >= LEAST_EVIDENCE) & (F.col("weight") > 1)).collect()}


def fitted(values: np.ndarray, labels: np.ndarray, penalty: float = 1.0) -> tuple[float, np.ndarray]:
    """Bias and weights of a logistic model, by Newton's method; the bias isn't penalised."""
    x = np.column_stack([np.ones(len(values)), values])
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    ridge[0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (labels - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), w[1:]


def train_toxicity(examples: DataFrame) -> ToxicityModel:
    """Learns from rows (text, toxic 0 or 1) chosen by a hash of the text, about TRAINING_TEXTS of them.

    Rows without text or label are left out. Without examples of both labels, clauses with an insult or a threat score
    above one half and all other texts below.
    """
    ensure_checkpoint_dir(examples.sparkSession)
    known = examples.where(F.col("text").isNotNull() & F.col("toxic").isin(0, 1)).select("text", F.col("toxic").cast("long"))
    share = min(1.0, TRAINING_TEXTS / max(known.count(), 1))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    chosen = known.where(place < share * 1_000_000).withColumn("half", place % 2)
    stems = offensive_stems(chosen.where("half = 0"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(stems)
        for batch in batches:
            rows = [features(*offensive_clauses(text, lexicon)) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "toxic"])

    rows = sorted(chosen.where("half = 1").select("text", "toxic").mapInArrow(
        described, "x array<double>, toxic long").collect())
    labels = np.array([r.toxic for r in rows], dtype=float)
    if len(set(labels)) < 2:
        return ToxicityModel(stems, -1.0, np.ones(2 * len(KINDS) + 2))
    return ToxicityModel(stems, *fitted(np.array([r.x for r in rows]), labels))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The input's columns but ``text`` as ``row``, the ``score`` (0 to 1) and the offensive ``clauses`` with their place.

    Texts are read whole. A null text scores like an empty one; repeated rows get equal scores.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(model.stems)
        for batch in batches:
            # Few texts at a time are Python strings.
            step = max(1, PART_BYTES * len(batch) // max(batch.column(1).nbytes, 1))
            scores, clauses = [], []
            for i in range(0, len(batch), step):
                for text in batch.column(1)[i:i + step].to_pylist():
                    n_words, own = offensive_clauses(text or "", lexicon)
                    scores.append(model.score(features(n_words, own)))
                    clauses.append([(KINDS[kind], *rest) for kind, *rest in own])
            found = [[dict(zip(("kind", "weight", "first_word", "words"), x)) for x in own] for own in clauses]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(found, CLAUSE_TYPE)],
                                             ["row", "score", "clauses"])

    rows = docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns if x != "text")).alias("row"), "text")
    return rows.mapInArrow(scored, f"row {rows.schema['row'].dataType.simpleString()}, score double, {CLAUSES}")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document; a fifth of them, by a checksum of the id, is never learned from."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))
    model = train_toxicity(docs.where(~held_out).join(labels, "doc_id").select("text", "toxic"))
    return score_toxicity(docs, model).select("row.doc_id", "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
