"""Toxic documents, scored clause by clause with a weighted pattern grammar.

Every word becomes a symbol: insult, threat, target ("you"), negation, reported
speech or other. Small transducers run over the symbols of a clause together.
One weighs the insults and threats, the others change that weight: a negation
shortly before takes most of it away, a target in the clause raises it, and
reported speech lowers it. A document's evidence is gathered from its matched
clauses, never from single words, and a logistic model turns it into a score.

Which words insult is partly given, partly learned from labelled documents:
words and word beginnings that are much more frequent in toxic ones, whatever
their language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.llm.corpus import keyed_texts, read_table, rows_of, staged
from millwright.llm.text_arrays import ALNUM, Words, mixed, pieces, range_hashes, signed, words_of

# Labelled documents that the lexicon and the model are fitted on, at most.
TRAINING_DOCUMENTS = 20_000
# Learned terms: how many at most, how clear (log-likelihood ratio) and how strong (log odds) they must be.
LEARNED_TERMS, MIN_CLEARNESS, MIN_LOG_ODDS = 2_000, 20.0, 2.5
# Beginnings of words, in bytes, that are learned beside whole words.
STEMS = (4, 5, 6)

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
# Everyday words of each kind in English, German, French and Spanish.
WORDS = {
    INSULT: "idiot idiots moron morons stupid scum trash loser losers pathetic worthless disgusting imbecile bastard idioten trottel abschaum crétin imbécile ordure estúpido imbécil basura",
    THREAT: "kill murder destroy hurt strangle töten umbringen tuer détruire matar destruir",
    TARGET: "you your you're du dich dir ihr euch tu toi te vous tú ti usted ustedes",
    NEGATION: "not no never nobody isn't nicht kein keine nie pas jamais aucun nunca ningún",
    REPORT: "said says wrote called quoted claims sagte sagt schrieb dit écrit dijo dice escribió",
}
GIVEN_WEIGHT = 4.0
CLAUSE_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n|", np.uint8))
FEATURES = ["evidence", "strongest", "clauses", "density"]
# Coefficients, the constant first, while there are too few labels to fit them.
UNFITTED = [-3.0, 1.0, 0.3, 0.5, 0.0]
FEWEST_OF_A_LABEL = 10


@dataclass(frozen=True)
class Transducer:
    """Moves on symbols, with a factor on the weight of the symbol read and one for the clause at its end.

    A symbol without a move leads to ``otherwise`` of the state, or stays.
    """

    moves: dict[tuple[int, int], int] = field(default_factory=dict)
    otherwise: dict[int, int] = field(default_factory=dict)
    factors: dict[tuple[int, int], float] = field(default_factory=dict)
    final: dict[int, float] = field(default_factory=dict)

    def step(self, state: int, symbol: int) -> tuple[int, float]:
        return self.moves.get((state, symbol), self.otherwise.get(state, state)), self.factors.get((state, symbol), 1.0)


# States 3, 2 and 1 count down the words after a negation.
NEGATED = Transducer({(s, NEGATION): 3 for s in range(4)}, {3: 2, 2: 1, 1: 0}, {(s, kind): 0.2 for s in (1, 2, 3) for kind in (INSULT, THREAT)})
TARGETED = Transducer({(0, TARGET): 1}, final={1: 1.5})
REPORTED = Transducer({(0, REPORT): 1}, final={1: 0.6})
# A threat without an insult or a target before it weighs less.
THREATENING = Transducer({(0, INSULT): 1, (0, TARGET): 1}, factors={(0, THREAT): 0.3})
GRAMMAR = (NEGATED, TARGETED, REPORTED, THREATENING)


@cache
def _composed(states: tuple[int, ...], symbol: int) -> tuple[tuple[int, ...], float]:
    """One step of all transducers together."""
    steps = [machine.step(state, symbol) for machine, state in zip(GRAMMAR, states, strict=True)]
    return tuple(state for state, _ in steps), float(np.prod([factor for _, factor in steps]))


def clause_weight(symbols: list[int], weights: list[float]) -> float:
    """What the grammar makes of a clause whose words have these symbols and weights."""
    states, total = (0,) * len(GRAMMAR), 0.0
    for symbol, weight in zip(symbols, weights, strict=True):
        states, factor = _composed(states, symbol)
        total += weight * factor
    for machine, state in zip(GRAMMAR, states, strict=True):
        total *= machine.final.get(state, 1.0)
    return total


def term_hashes(words: Words) -> list[np.ndarray]:
    """Hashes of all words and of their beginnings; 0 where a word is no longer than the beginning."""
    found = [words.hashes()]
    for length in STEMS:
        stem = np.minimum(words.end, words.start + length)
        found.append(np.where(words.end > words.start + length, mixed(range_hashes(words.data, words.start, stem, salt=length)), np.uint64(0)))
    return found


def _given() -> dict[int, tuple[int, float]]:
    lexicon = {}
    for kind, listed in WORDS.items():
        for word in listed.split():
            hashes = words_of(pa.array([word]), ALNUM, lower=True).hashes()
            if len(hashes) == 1:
                lexicon[int(hashes[0])] = (kind, GIVEN_WEIGHT if kind in (INSULT, THREAT) else 0.0)
    return lexicon


class Lexicon:
    """Symbol and weight by term hash."""

    def __init__(self, learned: dict[int, float]):
        terms = _given() | {term: (INSULT, weight) for term, weight in learned.items()}
        self.terms = np.array(sorted(terms), np.uint64)
        self.kinds = np.array([terms[t][0] for t in self.terms.tolist()])
        self.weights = np.array([terms[t][1] for t in self.terms.tolist()])

    def read(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Symbol and weight of every word; of several terms in a word the heaviest counts."""
        kinds, weights = np.zeros(len(words.start), np.int64), np.zeros(len(words.start))
        for hashes in term_hashes(words):
            at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
            better = (self.terms[at] == hashes) & ((self.weights[at] > weights) | (kinds == OTHER))
            kinds[better], weights[better] = self.kinds[at[better]], self.weights[at[better]]
        return kinds, weights


def evidence(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``texts`` with the FEATURES of each text in place of the text itself.

    ``evidence``: log of the summed clause weights; ``strongest``: the heaviest
    clause; ``clauses``: log of how many matched; ``density``: matches per word.
    """
    kept = [f for f in texts.schema.fields if f.name != "text"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = words_of(batch["text"], ALNUM, lower=True)
            kinds, weights = lexicon.read(words)
            total, most, count = np.zeros((3, batch.num_rows))
            # Clauses are numbered through the piece; the first words of texts begin new ones.
            begins = np.zeros(len(words.start), np.int64)
            begins[words.first[:-1][words.counts > 0]] = 1
            clause = np.cumsum(CLAUSE_ENDS[words.data])[words.start] + np.cumsum(begins)
            for number in np.unique(clause[(kinds == INSULT) | (kinds == THREAT)]):
                lo, hi = np.searchsorted(clause, [number, number + 1])
                weight = clause_weight(kinds[lo:hi].tolist(), weights[lo:hi].tolist())
                text = np.searchsorted(words.first, lo, side="right") - 1
                total[text], most[text], count[text] = total[text] + weight, max(most[text], weight), count[text] + 1
            features = [np.log1p(total), np.minimum(most, 20.0), np.log1p(count), count / np.maximum(words.counts, 1)]
            yield pa.RecordBatch.from_arrays([*(batch[f.name] for f in kept), *map(pa.array, features)], names=[*(f.name for f in kept), *FEATURES])

    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), *(f"{f} double" for f in FEATURES)])
    return texts.mapInArrow(score, schema)


def learned_terms(labelled: DataFrame, toxic: int, clean: int) -> dict[int, float]:
    """Terms that mark toxic texts, with their log odds, from ``labelled`` (``text``, ``toxic``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = words_of(batch["text"], ALNUM, lower=True)
            terms, of_text = term_hashes(words), batch["toxic"].to_numpy()
            found: list[list[np.ndarray]] = [[], []]
            for text, (lo, hi) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                found[of_text[text]].append(np.unique(np.concatenate([t[lo:hi] for t in terms])))
            for label, parts in enumerate(found):
                if parts:
                    values, counts = np.unique(np.concatenate(parts), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(signed(values)), pa.array(counts * label), pa.array(counts * (1 - label))], names=["term", "t", "c"])

    counts = labelled.select("text", "toxic").mapInArrow(count, "term long, t long, c long").where("term != 0").groupBy("term").agg(F.sum("t").alias("t"), F.sum("c").alias("c"))
    share = F.lit(toxic / max(1, toxic + clean))
    seen = F.col("t") + F.col("c")
    part = lambda observed, expected: F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(0.0)
    clear = part(F.col("t"), seen * share) + part(F.col("c"), seen * (1 - share))
    odds = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    terms = counts.select("term", clear.alias("clear"), odds.alias("odds")).where((F.col("clear") >= MIN_CLEARNESS) & (F.col("odds") >= MIN_LOG_ODDS))
    rows = terms.orderBy(F.desc("clear"), "term").limit(LEARNED_TERMS).collect()
    return {row["term"] % (1 << 64): row["odds"] for row in rows}


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> list[float]:
    """Coefficients, the constant first, by Newton's method with an L2 penalty on the others."""
    x = np.column_stack([np.ones(len(x)), x])
    ridge, beta = np.diag([1e-6] + [penalty] * (x.shape[1] - 1)), np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ beta)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return beta.tolist()


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    coefficients: list[float]

    def score(self, docs: DataFrame) -> DataFrame:
        """Per document row: ``doc_id``, ``text_key`` and ``score`` from 0 to 1.

        Only the text counts. Null, empty and wordless texts have the score of
        a text without any matched clause.
        """
        constant, *slopes = self.coefficients
        margin = sum((F.col(f) * c for f, c in zip(FEATURES, slopes, strict=True)), F.lit(constant))
        return evidence(keyed_texts(docs), self.lexicon).select("doc_id", "text_key", (1 / (1 + F.exp(-margin))).alias("score"))


def is_held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is never learned from; so are documents without an id."""
    return F.crc32(F.encode(F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "UTF-8")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> ToxicityModel:
    """Learn from up to ``most`` labelled documents, drawn by a hash of their ids, none of them held out.

    With fewer than ten documents of either label the given words and fixed
    coefficients are used.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out()).select(F.col("doc_id").cast("long").alias("_id"), F.col("toxic").cast("long").alias("toxic"))
    drawn = known.groupBy("_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(most)
    texts = keyed_texts(docs)
    # An id can stand in any number of rows; one text of each keeps the bound.
    of_drawn = texts.join(F.broadcast(drawn), texts["doc_id"] == drawn["_id"]).groupBy("_id").agg(F.min(F.struct("text_key", "text", "toxic")).alias("row"))
    labelled = staged(of_drawn.select("row.text", "row.toxic"), "labelled")
    numbers = {row["toxic"]: row["count"] for row in labelled.groupBy("toxic").count().collect()}
    if min(numbers.get(0, 0), numbers.get(1, 0)) < FEWEST_OF_A_LABEL:
        return ToxicityModel(Lexicon({}), UNFITTED)
    lexicon = Lexicon(learned_terms(labelled, numbers[1], numbers[0]))
    rows = evidence(labelled, lexicon).toArrow()  # a few numbers for each training document
    return ToxicityModel(lexicon, _fit_logistic(np.column_stack([rows[f] for f in FEATURES]), rows["toxic"].to_numpy()))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether it was kept from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_toxicity(docs, read_table(spark, data_dir, "labels")).score(docs)
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns as they are, without those that score 0.5 or more."""
    return rows_of(docs, fit_toxicity(docs, labels).score(docs).where("score >= 0.5"), "left_anti")
