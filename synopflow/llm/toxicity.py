"""Toxicity scored with a learned lexicon matched by Aho-Corasick.

Texts are folded first, so look-alike letters of other scripts and digits written for
letters don't hide a word. The lexicon holds words and word beginnings with weights
learned from labelled texts; longer entries and phrases that are clearly harmless are
exceptions that hide the shorter entries they contain. A text's score rests on the weight it matches
in proportion to its length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from synopflow.llm.quality import labelled_sample
from synopflow.stored import stored

# Greek and Cyrillic letters that look like Latin ones.
HOMOGLYPHS = str.maketrans("аеорсухіјѕԁһкмтвнαεορυικντ", "aeopcyxijsdhkmtbhaeopuiknt")
# Digits and signs written for letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
_SUBSTITUTED = re.compile(r"[013457@$]+(?=[^\W\d_])")
_BETWEEN_WORDS = re.compile(r"[\W_]+")

SHORTEST_BEGINNING, LONGEST_BEGINNING = 3, 9
# An entry must be this much likelier in toxic texts, in log odds and in standard errors.
MIN_LOG_ODDS, MIN_SCORE, MIN_TOXIC_TEXTS = 1.5, 3.5, 3
MOSTLY = 0.8
# An exception is no likelier in toxic texts, by at least this many standard errors.
MAX_EXCEPTION_SCORE = -1
# Words of the longest phrases that can be exceptions.
PHRASE_WORDS = 3
# Labelled documents that training reads at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 8_000
TEXTS_AT_ONCE = 500


def folded(text: str | None) -> str:
    """Words in lower case with a space around each, look-alikes and substitutes undone."""
    text = (text or "").lower().translate(HOMOGLYPHS)
    text = _SUBSTITUTED.sub(lambda m: m[0].translate(SUBSTITUTES), text)
    return f" {_BETWEEN_WORDS.sub(' ', text).strip()} "


def entries_of(text: str | None) -> Counter:
    """How many distinct words of a text each possible lexicon entry begins.

    An entry is a space and the beginning of a word; a whole word ends in a space. The
    empty entry counts all words.
    """
    found: Counter = Counter()
    for word in set(folded(text).split()):
        found.update(f" {word[:n]}" for n in range(SHORTEST_BEGINNING, min(len(word), LONGEST_BEGINNING) + 1))
        found[f" {word} "] += 1
        found[""] += 1
    return found


def evidence(toxic: np.ndarray, clean: np.ndarray, toxic_total: int, clean_total: int) -> tuple[np.ndarray, np.ndarray]:
    """Log odds of entries in toxic against clean texts, plain and in standard errors."""
    prior = toxic_total / max(1, toxic_total + clean_total)
    a, b = toxic + prior, clean + 1 - prior
    known = (toxic_total > a) & (clean_total > b)
    odds = np.where(known, np.log(np.where(known, a / (toxic_total + 1 - a), 1)) - np.log(np.where(known, b / (clean_total + 1 - b), 1)), 0.0)
    return odds, odds / np.sqrt(1 / np.maximum(a, 1e-9) + 1 / np.maximum(b, 1e-9))


def weigh(entries: DataFrame, toxic_total: int, clean_total: int) -> dict[str, float]:
    """Weights of a lexicon from each ``entry``'s counts in ``toxic`` and ``clean`` texts and the toxic ``texts`` with it.

    An entry joins with its log odds where they are clearly positive, unless one longer
    entry accounts for nearly all its toxic texts and is more to the point. Entries are judged
    on the executors, so only the lexicon reaches the driver.
    """

    @F.pandas_udf("double")
    def weight(toxic: pd.Series, clean: pd.Series) -> pd.Series:
        odds, scores = evidence(toxic.to_numpy(float), clean.to_numpy(float), toxic_total, clean_total)
        return pd.Series(np.where((odds >= MIN_LOG_ODDS) & (scores >= MIN_SCORE), odds, 0.0))

    longer = entries.groupBy(F.expr("left(entry, char_length(entry) - 1)").alias("entry")).agg(F.max("toxic").alias("longer"))
    apart = entries.where(F.col("texts") >= MIN_TOXIC_TEXTS).join(longer, "entry", "left").where(
        F.coalesce("longer", F.lit(0)) < MOSTLY * F.col("toxic"))
    members = apart.select("entry", weight("toxic", "clean").alias("weight")).where("weight > 0")
    return {row.entry: row.weight for row in sorted(members.collect())}


def member_of(word: str, lexicon: dict[str, float]) -> str | None:
    """The longest entry of a lexicon that a word begins with or is."""
    if f" {word} " in lexicon:
        return f" {word} "
    return next((f" {word[:n]}" for n in range(min(len(word), LONGEST_BEGINNING), SHORTEST_BEGINNING - 1, -1)
                 if f" {word[:n]}" in lexicon), None)


def longer_entries_of(text: str | None, lexicon: dict[str, float], known: dict[str, list[str] | None]) -> Counter:
    """Entries and phrases of a text that contain a member of a lexicon and are longer.

    Entries count the distinct words they begin, phrases count once. ``known`` keeps what
    was found for each word.
    """
    found: Counter = Counter()
    words = folded(text).split()
    for word in set(words):
        if word not in known:
            entries = [f" {word[:n]}" for n in range(SHORTEST_BEGINNING, min(len(word), LONGEST_BEGINNING) + 1)] + [f" {word} "]
            first = next((k for k, entry in enumerate(entries) if entry in lexicon), None)
            known[word] = None if first is None else [entry for entry in entries[first + 1:] if entry not in lexicon]
        found.update(known[word] or ())
    phrases = {(start, n) for at, word in enumerate(words) if known[word] is not None
               for n in range(2, PHRASE_WORDS + 1) for start in range(max(0, at - n + 1), min(at, len(words) - n) + 1)}
    found.update({f" {' '.join(words[start:start + n])} " for start, n in phrases})
    return found


def with_exceptions(lexicon: dict[str, float], harmless: list[str]) -> dict[str, float]:
    """A lexicon with harmless longer entries and phrases at weight 0.

    Phrases join where a word in them would still match.
    """
    phrases = [entry for entry in harmless if " " in entry.strip()]
    lexicon = lexicon | dict.fromkeys(set(harmless) - set(phrases), 0.0)
    return lexicon | {p: 0.0 for p in phrases if any(lexicon.get(member_of(word, lexicon), 0) for word in p.split())}


class ToxicityModel:
    """A lexicon and the logistic curve that turns matched weight into a probability."""

    def __init__(self, lexicon: dict[str, float]):
        self.lexicon = lexicon
        self.curve = np.zeros(3)
        self._automaton = None

    def __getstate__(self) -> dict:
        return {"lexicon": self.lexicon, "curve": self.curve, "_automaton": None}

    def automaton(self):
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for entry, weight in self.lexicon.items():
                self._automaton.add_word(entry, (len(entry.rstrip()), weight, " " in entry.strip()))
            self._automaton.make_automaton()
        return self._automaton

    def features(self, text: str | None) -> tuple[float, float]:
        """Weight matched per word, and weight of the distinct words matched, both damped."""
        words = folded(text)
        found: dict[int, tuple[int, int, float]] = {}
        hidden: set[int] = set()
        if self.lexicon:
            for end, (length, weight, phrase) in self.automaton().iter(words):
                whole = words[end] == " "
                start = end - length + (not whole)
                if phrase:
                    hidden.update(k for k in range(start, end) if words[k] == " ")
                    continue
                found[start] = max(found.get(start, (0, 0, 0.0)), (length, whole, weight))
        matched = {start: weight for start, (_, _, weight) in found.items() if weight and start not in hidden}
        distinct = {words[start + 1:words.index(" ", start + 1)]: weight for start, weight in matched.items()}
        n_words = max(1, words.count(" ") - 1)
        # Repeating one word says no more than using it a few times.
        repeated = min(sum(matched.values()), 3 * sum(distinct.values()))
        return float(np.log1p(100 * repeated / (n_words + 10))), float(np.log1p(100 * sum(distinct.values()) / (n_words + 10)))

    def fit_curve(self, features: np.ndarray, labels: np.ndarray) -> ToxicityModel:
        """Logistic regression by Newton's method with a small ridge."""
        x = np.column_stack([np.ones(len(labels)), features.reshape(len(labels), 2)])
        ridge = np.diag([1e-3, 1e-2, 1e-2])
        curve = np.zeros(3)
        for _ in range(30 if len(labels) else 0):
            p = 1 / (1 + np.exp(-np.clip(x @ curve, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
            curve = curve + np.clip(np.linalg.solve(hessian, x.T @ (labels - p) - ridge @ curve), -2, 2)
        self.curve = curve
        return self

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.curve @ [1, *self.features(text)], -30, 30))))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn the lexicon and the curve from at most ``max_documents`` labelled documents.

    Only whole texts and labels are read; null labels and ids are left out, an id labelled
    twice takes its higher label, and null texts count as empty. Entries are counted on the
    executors, and those that tell toxic texts from clean ones make the lexicon. A
    second count finds the exceptions among all longer entries and phrases that contain a
    member of the lexicon. Without labelled toxic texts every score is the same.
    """
    sample = labelled_sample(docs, labels, label_col, id_col, text_col, max_documents)

    def totals(entries: Callable[[str | None], Counter]) -> DataFrame:
        def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in (b.slice(k, TEXTS_AT_ONCE) for b in batches for k in range(0, b.num_rows, TEXTS_AT_ONCE)):
                counts = {0: Counter(), 1: Counter()}
                texts: Counter = Counter()
                for text, label in zip(batch.column(0), batch.column(1).to_pylist()):
                    found = entries(text.as_py())
                    counts[label].update(found)
                    if label:
                        texts.update(found.keys())
                names = list(counts[0].keys() | counts[1].keys())
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())] + [
                    pa.array([c[n] for n in names], pa.int64()) for c in (counts[1], counts[0], texts)], ["entry", "toxic", "clean", "texts"])

        return sample.mapInArrow(counted, "entry string, toxic long, clean long, texts long").groupBy("entry").agg(
            *(F.sum(c).alias(c) for c in ("toxic", "clean", "texts")))

    often = stored(totals(entries_of).where((F.col("entry") == "") | (F.col("texts") >= MIN_TOXIC_TEXTS)), "toxic_entries")
    whole = often.where("entry = ''").first()
    n_toxic, n_clean = (whole.toxic, whole.clean) if whole else (0, 0)
    lexicon = weigh(often.where("entry <> ''"), n_toxic, n_clean)
    if lexicon:
        members, known = docs.sparkSession.sparkContext.broadcast(lexicon), {}

        @F.pandas_udf("boolean")
        def harmless(toxic: pd.Series, clean: pd.Series) -> pd.Series:
            odds, scores = evidence(toxic.to_numpy(float), clean.to_numpy(float), n_toxic, n_clean)
            return pd.Series((odds <= 0) & (scores <= MAX_EXCEPTION_SCORE))

        longer = totals(lambda text: longer_entries_of(text, members.value, known))
        lexicon = with_exceptions(lexicon, [r.entry for r in longer.where(harmless("toxic", "clean")).select("entry").collect()])
    model = ToxicityModel(lexicon)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([list(shared.value.features(text)) for text in texts], dtype=object)

    points = sample.select(features("_text").alias("f"), "_label").collect()
    return model.fit_curve(np.array([p.f for p in points]), np.array([p._label for p in points], float))


def toxicity_score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> Column:
    """Column with the probability, 0 to 1, that each whole text of ``docs`` is toxic.

    Null and empty texts score like texts without a match.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(text) for text in texts], dtype=float)

    return scores(F.col(text_col))
