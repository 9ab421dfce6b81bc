"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

Spark counts the words and stems in the labelled documents to find candidates that occur almost only in toxic ones.
A logistic regression selects the candidates that add predictive value, and these are added to the seed terms.
A second regression learns each term's weight, its discount for misspellings, and the weight given to context.
Near-duplicates share the weight of a single text throughout, so heavily duplicated texts do not bias training.
"""

import logging
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache
from itertools import batched
from math import log, log1p
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    expr,
    greatest,
    length,
    lit,
    xxhash64,
)

from outfall.llm.automaton import STEM_MARK, LexiconAutomaton, Match, allowed_edits
from outfall.llm.batches import split_batches
from outfall.llm.near_duplicates import find_near_duplicate_groups
from outfall.llm.stages import StagingTables
from outfall.llm.training import Adam, balanced_sample, sigmoid

# Common English insults that form the initial lexicon before training.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dumbass",
    "fuck*",
    "halfwit",
    "idiot",
    "imbecile",
    "jackass",
    "moron",
    "motherfuck*",
    "scumbag",
    "shithead",
    "stupid",
)
# English words that are one edit away from a seed term but are not misspellings of it.
ALLOWLIST_WORDS = frozenset(
    "aitch batch birch boron botch bustard butch cretan ditch hitch idiom itch mormon morn pitch witch".split()
)
# Context words indicating that a term is reported or discussed, negated, or directed at someone.
MENTION_CUES = frozenset(
    "said says wrote writes called calling quote quoted quoting word term insult slur".split()
)
NEGATION_CUES = frozenset("not never isn aren wasn weren".split())
SECOND_PERSON_CUES = frozenset(
    "you your yourself ur du dich dein tu toi vous tú eres usted".split()
)

CONTEXT_WORDS = 4
MAX_QUOTATION_CHARS = 300
CONTEXT_SCORES = {"quoted": 0.2, "mentioned": 0.4, "denied": 0.5, "addressed": 1.5}
"""Multiplier applied to a term's count for each context cue."""

# Soft hyphen and zero-width characters, which can split a word invisibly.
_INVISIBLE = "\xad\u200b\u200c\u200d\u2060\ufeff"
_TOKEN = re.compile(
    rf"[a-z](?:[ .-][a-z](?!\w)){{3,}}|\w+(?:(?:[@$!*]|[{_INVISIBLE}]+)\w+)*"
)
_QUOTED = [
    f"{left}[^{left}{right}\n]{{1,{MAX_QUOTATION_CHARS}}}{right}"
    for left, right in ('""', "“”", "„“", "«»")
]
_QUOTATION = re.compile("|".join([*_QUOTED, "^>.*"]), re.MULTILINE)
# Map leetspeak digits and symbols to letters, and strip separators.
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi", f" ._-{_INVISIBLE}")
# Cyrillic and Greek letters that look like Latin ones.
_HOMOGLYPH_MAP = str.maketrans("аеіјорсѕухαιορυ", "aeijopcsyxaiopu")
_REPEATED_CHARS = re.compile(r"(.)\1{2,}")
_STEM_LENGTH_RANGE = (3, 12)
_MAX_TERM_LENGTH = 40
_SEED_WEIGHT = 5.0
_BIAS = -3.0
_EDIT_DISCOUNT = 0.8
_MIN_TERM_WEIGHT = 0.5
_WORD_CACHE_SIZE = 1 << 18
_TERM_BATCH_SIZE = 2000
# Multiples of this value sum without rounding error, so term ranking does not depend on summation order.
_WEIGHT_UNIT = 2.0**-24

logger = logging.getLogger(__name__)


class Hit(NamedTuple):
    """An occurrence of a lexicon term, with its lexicon index, edit distance and context score."""

    term: int
    edits: int
    context: float


class TermFinder:
    """Finds lexicon terms in text. Recent lookups are cached, so a task should reuse one instance for all its rows.

    A transposition of adjacent letters counts as one edit. ``ordinary_words`` are never treated as misspellings.
    """

    def __init__(
        self,
        terms: Sequence[str],
        exact: bool = False,
        ordinary_words: Collection[str] = ALLOWLIST_WORDS,
    ):
        automaton = LexiconAutomaton(terms, exact)
        transpositions = {} if exact else _build_transposition_variants(terms)

        def match_token(token: str) -> Match | None:
            word = plain_spelling(token)
            best_match = min(
                filter(None, (automaton.match(word), transpositions.get(word))),
                default=None,
            )
            return (
                None
                if best_match and best_match[0] and token in ordinary_words
                else best_match
            )

        self._match = lru_cache(_WORD_CACHE_SIZE)(match_token)

    def hits(self, text: str | None) -> list[Hit]:
        """Return all occurrences of lexicon terms in the text, in order."""
        text = (text or "").lower()
        tokens = _TOKEN.findall(text)
        matches = {
            token: match for token in set(tokens) if (match := self._match(token))
        }
        if not matches:
            return []
        is_quoted = np.zeros(len(text), bool)
        for quotation in _QUOTATION.finditer(text):
            is_quoted[quotation.start() : quotation.end()] = True
        hits = []
        for pos, token in enumerate(_TOKEN.finditer(text)):
            if token[0] in matches:
                edits, term_index = matches[token[0]]
                before = tokens[max(0, pos - CONTEXT_WORDS) : pos]
                after = tokens[pos : pos + CONTEXT_WORDS + 1]
                hits.append(
                    Hit(
                        term_index,
                        edits,
                        context_score(before, after, is_quoted[token.start()]),
                    )
                )
        return hits


class ToxicityModel:
    """A lexicon with logistic regression weights. Before training, the only weighted terms are the ``seed_terms``.

    The features are each term's count, each term's misspelling count, the total context discount across all terms,
    the text length, and an intercept.
    """

    def __init__(
        self,
        seed_terms: Sequence[str] = SEED_TERMS,
        learned_terms: Sequence[str] = (),
        ordinary_words: Collection[str] = ALLOWLIST_WORDS,
    ):
        self.ordinary_words = frozenset(word.lower() for word in ordinary_words)
        seeds = dict.fromkeys(plain_spelling(term.lower()) for term in seed_terms)
        self.terms = list(seeds | dict.fromkeys(learned_terms))
        self.weights = np.zeros(2 * len(self.terms) + 3)
        self.weights[: len(seeds)], self.weights[-1] = _SEED_WEIGHT, _BIAS

    def features(self, text: str | None, hits: Sequence[Hit]) -> dict[int, float]:
        """Return a text's nonzero features by index. Counts are log-scaled to limit the effect of repetition."""
        counts, n_terms = Counter(), len(self.terms)
        for term_index, edits, context in hits:
            counts[term_index] += context * _EDIT_DISCOUNT**edits
            counts[n_terms + term_index] += (
                context * _EDIT_DISCOUNT**edits * (edits > 0)
            )
            counts[2 * n_terms] += max(0.0, 1 - context)
        counts[2 * n_terms + 1] = len(text or "") / 2000
        return {index: log1p(count) for index, count in counts.items() if count} | {
            2 * n_terms + 2: 1.0
        }

    def probability(self, text: str | None, hits: Sequence[Hit]) -> float:
        """Return the probability that a text with these hits is toxic."""
        return float(
            sigmoid(
                sum(
                    self.weights[index] * value
                    for index, value in self.features(text, hits).items()
                )
            )
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    seed_terms: Sequence[str] = SEED_TERMS,
    ordinary_words: Collection[str] = ALLOWLIST_WORDS,
    max_examples: int = 20_000,
    max_terms: int = 2000,
) -> ToxicityModel:
    """Train on up to ``max_examples`` documents that ``labels`` (``doc_id``, ``label``) marks toxic (1) or not (0).

    Duplicates and near-duplicates count once per label. Every candidate term is evaluated, and the predictive ones
    are added to the seeds. If there are more than ``max_terms``, those with the highest log-likelihood ratio are kept
    and a warning is logged. If either label is missing, the model contains only the seeds. ``ordinary_words``, such
    as dictionary words, are never treated as misspelled terms.
    """
    with StagingTables(documents.sparkSession) as staging:
        sample = _downweight_duplicates(
            balanced_sample(documents, labels, max_examples), staging
        )
        sizes = dict(
            sample.groupBy("label").agg(F.sum(length("text") * col("weight"))).collect()
        )
        if not (sizes.get(0) and sizes.get(1)):
            return ToxicityModel(seed_terms, (), ordinary_words)
        selected = _select_predictive_terms(
            sample,
            seed_terms,
            _rank_candidate_terms(sample, sizes[1] / (sizes[0] + sizes[1])),
        )
        if len(selected) > max_terms:
            logger.warning(
                "%d terms are useful, but max_terms admits only %d of them",
                len(selected),
                max_terms,
            )
        model = ToxicityModel(seed_terms, selected[:max_terms], ordinary_words)
        _fit_logistic_regression(
            model, _collect_training_examples(sample, model, exact=False)
        )
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched lexicon ``terms`` for each ``text``, overwriting those columns.

    Null or empty text is scored as text with no matches. No shuffle is required, and duplicate rows are preserved.
    """
    result_type = pa.struct([("score", pa.float64()), ("terms", pa.list_(pa.string()))])

    @arrow_udf("score double, terms array<string>")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(model.terms, ordinary_words=model.ordinary_words)
        for chunk in split_batches(
            pa.record_batch({"text": texts}) for texts in batches
        ):
            rows = []
            for text in chunk["text"].to_pylist():
                hits = finder.hits(text)
                rows.append(
                    (
                        model.probability(text, hits),
                        sorted({model.terms[hit.term] for hit in hits}),
                    )
                )
            yield pa.array(rows, result_type)

    scored = documents.withColumn("score", score_texts.asNondeterministic()("text"))
    return scored.withColumns(
        {"score": col("score.score"), "terms": col("score.terms")}
    )


def plain_spelling(token: str) -> str:
    """Normalize a lowercase token: map leetspeak and homoglyphs, strip separators, and cap character runs at two.

    Numbers and words written entirely in another script are not mapped to Latin letters.
    """
    if token.isdigit():
        return token
    if not token.isascii():
        token = unicodedata.normalize("NFKC", token).lower()
        token = (
            token.translate(_HOMOGLYPH_MAP) if any(map(str.isascii, token)) else token
        )
    return _REPEATED_CHARS.sub(
        r"\1\1", token if token.isalpha() else token.translate(_LEETSPEAK_MAP)
    )


def context_score(
    before: Sequence[str], after: Sequence[str], is_quoted: bool
) -> float:
    """Return a term's context multiplier: 1 by default, lower if quoted, mentioned or negated, higher if targeted."""
    cues = {
        "quoted": is_quoted,
        "mentioned": not MENTION_CUES.isdisjoint(before),
        "denied": not NEGATION_CUES.isdisjoint(before),
        "addressed": not is_quoted
        and not SECOND_PERSON_CUES.isdisjoint([*before, *after]),
    }
    return float(
        np.prod([CONTEXT_SCORES[cue] for cue, is_present in cues.items() if is_present])
    )


def _build_transposition_variants(terms: Sequence[str]) -> dict[str, Match]:
    return {
        term[:i] + term[i + 1] + term[i] + term[i + 2 :]: (1, term_index)
        for term_index, term in enumerate(terms)
        if allowed_edits(term) and not term.endswith(STEM_MARK)
        for i in range(len(term) - 1)
    }


def _downweight_duplicates(sample: DataFrame, staging: StagingTables) -> DataFrame:
    """Deduplicate on ``text`` and ``label``, and add a ``weight`` that sums to 1 per near-duplicate group and label."""
    texts = staging.save(
        sample.select("text", "label")
        .distinct()
        .withColumn("doc_id", xxhash64("text", "label"))
    )
    groups = find_near_duplicate_groups(texts).join(
        texts.select("doc_id", "label"), "doc_id"
    )
    weight = ceil(1 / F.count("*") / _WEIGHT_UNIT) * _WEIGHT_UNIT
    group_weights = groups.groupBy("component_id", "label").agg(weight.alias("weight"))
    doc_weights = groups.join(
        broadcast(group_weights), ["component_id", "label"]
    ).select("doc_id", "weight")
    return texts.join(broadcast(staging.save(doc_weights)), "doc_id").drop("doc_id")


def _rank_candidate_terms(sample: DataFrame, toxic_share: float) -> list[str]:
    """Return words and stems at least ten times as frequent in toxic text, ranked by log-likelihood ratio, then length.

    Each word counts once per document, using the document's weight. A stem's count must come from several words.
    """

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            counters = defaultdict(Counter)
            for text, label, weight in zip(
                *(chunk[name].to_pylist() for name in ("text", "label", "weight"))
            ):
                counters[label == 1, weight].update(set(_TOKEN.findall(text.lower())))
            for (is_toxic, weight), doc_freqs in counters.items():
                words = pa.array(map(plain_spelling, doc_freqs), pa.string())
                counts = weight * np.fromiter(doc_freqs.values(), np.int64)
                yield pa.record_batch(
                    {
                        "word": words,
                        "toxic": counts * is_toxic,
                        "clean": counts * (1 - is_toxic),
                    }
                )

    totals = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    word_counts = sample.mapInArrow(
        count_words, "word string, toxic double, clean double"
    )
    is_valid_word = (length("word") <= _MAX_TERM_LENGTH) & ~col("word").contains(
        STEM_MARK
    )
    stem_lengths = f"filter(sequence{_STEM_LENGTH_RANGE}, n -> n <= length(word))"
    stems = expr(f"transform({stem_lengths}, n -> left(word, n) || '{STEM_MARK}')")
    toxic, clean = col("toxic"), col("clean")
    # Compare the term's toxic share against the baseline share across all text.
    log_likelihood_ratio = toxic * F.log(
        toxic / (toxic + clean) / toxic_share
    ) + clean * F.log(
        greatest(clean, lit(_WEIGHT_UNIT)) / (toxic + clean) / (1 - toxic_share)
    )
    ranked_terms = (
        word_counts.filter(is_valid_word)
        .groupBy("word")
        .agg(*totals)
        .select(
            explode(array_append(stems, col("word"))).alias("term"), "toxic", "clean"
        )
        .groupBy("term")
        .agg(*totals, F.max("toxic").alias("commonest"))
        .filter(~col("term").endswith(STEM_MARK) | (2 * col("commonest") < toxic))
        .filter(toxic / toxic_share >= 10 * clean / (1 - toxic_share))
        .filter(
            log_likelihood_ratio >= log(20 * sample.select(F.sum("weight")).first()[0])
        )
        .orderBy(log_likelihood_ratio.desc(), length("term").desc(), "term")
    )
    return ranked_terms.select("term").toArrow()["term"].to_pylist()


def _select_predictive_terms(
    sample: DataFrame, seed_terms: Sequence[str], ranked_terms: Sequence[str]
) -> list[str]:
    """Return the terms that add predictive value beyond the seeds and other terms, preserving rank order.

    Candidates are evaluated in batches alongside the terms selected so far, which bounds the number of features in
    memory. When terms overlap, the higher-ranked one is kept.
    """
    n_seeds = len(ToxicityModel(seed_terms).terms)
    selected = []
    for batch in batched(ranked_terms, _TERM_BATCH_SIZE):
        candidates = list(selected)
        for candidate in batch:
            if not any(
                _stem_matches(candidate, term) or _stem_matches(term, candidate)
                for term in candidates
            ):
                candidates.append(candidate)
        model = ToxicityModel(seed_terms, candidates)
        _fit_logistic_regression(
            model, _collect_training_examples(sample, model, exact=True)
        )
        term_weights = zip(model.terms[n_seeds:], model.weights[n_seeds:])
        selected = [term for term, weight in term_weights if weight >= _MIN_TERM_WEIGHT]
    return selected


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith(STEM_MARK) and term.startswith(stem[:-1])


def _collect_training_examples(
    sample: DataFrame, model: ToxicityModel, exact: bool
) -> list[Row]:
    """Collect the label, weight and sparse features of every text in the sample to the driver."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TermFinder(model.terms, exact, model.ordinary_words)
        for chunk in split_batches(batches):
            rows = [
                model.features(text, finder.hits(text))
                for text in chunk["text"].to_pylist()
            ]
            indices = [list(row) for row in rows]
            values = [list(row.values()) for row in rows]
            labels = chunk["label"].cast(pa.int64())
            yield pa.record_batch(
                {
                    "label": labels,
                    "weight": chunk["weight"],
                    "numbers": indices,
                    "values": values,
                }
            )

    schema = "label long, weight double, numbers array<long>, values array<double>"
    return sorted(sample.mapInArrow(extract_features, schema).collect())


def _fit_logistic_regression(
    model: ToxicityModel, examples: list[Row], steps: int = 600, l2_reg: float = 0.1
) -> None:
    """Fit the weights in place, with L2 regularization towards their initial values.

    Term and misspelling weights are clipped so that no term contributes negatively to the score.
    """
    labels, sample_weights, indices, values = zip(*examples)
    row_indices = np.repeat(np.arange(len(labels)), list(map(len, indices)))
    sample_weights = np.array(sample_weights)
    labels = np.equal(labels, 1)
    indices = np.concatenate(indices)
    values = np.concatenate(values)
    weights = model.weights
    initial_weights = model.weights.copy()
    n_terms = len(model.terms)
    optimiser = Adam({"weights": weights}, 0.1, steps)
    for _ in range(steps):
        errors = sample_weights * (
            sigmoid(np.bincount(row_indices, weights[indices] * values)) - labels
        )
        gradient = np.bincount(indices, errors[row_indices] * values, len(weights))
        optimiser.step({"weights": gradient + l2_reg * (weights - initial_weights)})
        weights[:n_terms] = np.maximum(weights[:n_terms], 0)
        weights[n_terms : 2 * n_terms] = np.clip(
            weights[n_terms : 2 * n_terms], -weights[:n_terms], 0
        )
