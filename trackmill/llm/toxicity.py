"""A toxicity classifier trained for counterfactual fairness across identity terms.

See Garg et al., "Counterfactual Fairness in Text Classification through Robustness" (2019). Toxic text often names
its targets, so a naive classifier learns identity terms and flags neutral mentions. Here every labelled sentence
with an identity term is paired with counterfactuals that substitute it, and the loss penalises the score difference.

The model is logistic regression on *terms*: whole words and their prefixes, which cover inflections. A term's feature
value (*evidence*) grows with the number of distinct matching words in a text, discounted by the count expected in a
clean text of that size. Weights are non-negative, so padding with harmless text cannot mask a toxic-only term.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.llm.arrays import (
    Parts,
    expand_ranges,
    list_lengths,
    to_list_array,
    lengths_to_offsets,
    mark_run_starts,
)
from trackmill.llm.descent import minimize_adam, sigmoid
from trackmill.llm.runtime import (
    Columns,
    map_slices,
    materialize,
    sanitize_text,
    with_arrow_columns,
)
from trackmill.operators.grouping import summarize
from trackmill.operators.joins import broadcast_if_small

# English identity terms. Terms in the same tuple are interchangeable; the first is a neutral placeholder.
IDENTITY_TERMS = (
    (
        "local",
        "christian",
        "muslim",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "locals",
        "christians",
        "muslims",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    (
        "ordinary",
        "straight",
        "gay",
        "lesbian",
        "bisexual",
        "transgender",
        "queer",
        "heterosexual",
        "homosexual",
    ),
    (
        "nearby",
        "black",
        "white",
        "asian",
        "african",
        "european",
        "hispanic",
        "arab",
        "mexican",
        "chinese",
        "indian",
    ),
    (
        "people",
        "men",
        "women",
        "immigrants",
        "refugees",
        "foreigners",
        "gays",
        "lesbians",
    ),
    ("person", "man", "woman", "immigrant", "refugee", "foreigner", "jew"),
    ("other", "young", "elderly", "deaf", "blind", "disabled"),
)

_STEM_LENGTHS = range(3, 9)
_SCORING_BATCH_PAIRS = 500
_NON_WORD_PATTERN = r"[^\pL\pN\pM]+"
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
# Feature selection: a term must occur in at least two toxic texts, be at least four times as frequent per word in
# toxic texts as in clean ones, and pass a likelihood-ratio test (G-test) at p = 0.001.
_MIN_TOXIC_TEXTS = 2
_MIN_LIFT = 4
_MIN_G_SQUARED = 10.8
# A term's count is halved if the term occurs in one in this many clean texts of the same size.
_CHANCE_TEXTS = 32
_TERM_COUNT_COLUMNS = ("toxic", "clean", "toxic_texts", "clean_texts")
_VECTOR_SCHEMA = "terms array<int>, evidence array<double>"


def _words(texts: pa.Array) -> Parts:
    """Tokenize into lowercase words. The slower Unicode rules only run on distinct whitespace-delimited chunks."""
    chunks = Parts.of(pc.ascii_split_whitespace(texts))
    words = Parts.of(
        pc.split_pattern_regex(pc.utf8_lower(chunks.distinct), _NON_WORD_PATTERN)
    )
    words = words.where(pc.not_equal(words.distinct, ""))
    chunk_sizes = np.bincount(words.rows, minlength=len(chunks.distinct))
    word_indices = expand_ranges(
        lengths_to_offsets(chunk_sizes)[chunks.codes], chunk_sizes[chunks.codes]
    )
    return Parts(
        np.repeat(chunks.rows, chunk_sizes[chunks.codes]),
        words.codes[word_indices],
        words.distinct,
    )


class _TermCounts(NamedTuple):
    """Sparse document-term counts.

    ``counts[i]`` distinct words of text ``rows[i]`` match term ``known[codes[i]]``. ``sizes`` holds the total number
    of distinct words in each text.
    """

    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    sizes: np.ndarray
    known: pa.Array

    def evidence(self, clean_rates: np.ndarray) -> np.ndarray:
        expected_counts = clean_rates[self.codes] * self.sizes[self.rows]
        return np.log2(1 + self.counts / (1 + _CHANCE_TEXTS * expected_counts))


def _extract_terms(texts: pa.Array, known_terms: pa.Array | None = None) -> _TermCounts:
    """Count each text's terms, limited to ``known_terms`` if given. A stem is a proper prefix followed by a hyphen."""
    words = _words(texts)
    tokens = words.distinct.cast(pa.string())
    pairs = np.sort(words.rows * len(tokens) + words.codes)
    words = Parts(
        *np.divmod(pairs[mark_run_starts(pairs)], max(len(tokens), 1)), tokens
    )
    text_sizes = np.bincount(words.rows, minlength=len(texts))
    lengths = pc.utf8_length(tokens)
    stems = (
        pc.utf8_slice_codeunits(
            pc.if_else(pc.greater(lengths, size), tokens, None), 0, size
        )
        for size in _STEM_LENGTHS
    )
    terms = pa.concat_arrays(
        [tokens, *(pc.binary_join_element_wise(stem, "-", "") for stem in stems)]
    )
    known_terms = terms.unique().drop_null() if known_terms is None else known_terms
    term_lookup = (
        pc.index_in(terms, known_terms)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(_STEM_LENGTHS) + 1, len(tokens))
    )
    words = words.where(pa.array((term_lookup >= 0).any(axis=0)))
    codes = term_lookup[:, words.codes]
    width = max(len(known_terms), 1)
    flat_indices, counts = np.unique(
        (words.rows * width + codes)[codes >= 0], return_counts=True
    )
    return _TermCounts(*np.divmod(flat_indices, width), counts, text_sizes, known_terms)


class Vocabulary(NamedTuple):
    """The ``terms`` used as features, with each term's frequency among the distinct words of clean texts."""

    terms: pa.Array
    clean_rates: np.ndarray

    def vectors(self, texts: pa.Array) -> Columns:
        """Return each text's sparse feature vector as ``terms`` (indices) and ``evidence`` (values)."""
        counts = _extract_terms(texts, self.terms)
        lengths = np.bincount(counts.rows, minlength=len(texts))
        evidence = counts.evidence(self.clean_rates)
        return {
            "terms": to_list_array(counts.codes.astype(np.int32), lengths),
            "evidence": to_list_array(evidence, lengths),
        }

    def differences(self, before: pa.Array, after: pa.Array) -> Columns:
        """Return the feature vectors of ``before`` minus those of ``after``, rounded so similar deltas are equal."""
        old = _extract_terms(before, self.terms)
        new = _extract_terms(after, self.terms)
        width = max(len(self.terms), 1)
        flat_indices = np.concatenate(
            [counts.rows * width + counts.codes for counts in (old, new)]
        )
        unique_indices, inverse = np.unique(flat_indices, return_inverse=True)
        signed_evidence = np.concatenate(
            (old.evidence(self.clean_rates), -new.evidence(self.clean_rates))
        )
        deltas = np.bincount(inverse, signed_evidence).astype(float).round(2)
        rows, codes = np.divmod(unique_indices[deltas != 0], width)
        lengths = np.bincount(rows, minlength=len(before))
        return {
            "terms": to_list_array(codes.astype(np.int32), lengths),
            "evidence": to_list_array(deltas[deltas != 0], lengths),
        }


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model: a text's log odds are ``intercept`` plus the weighted sum of its term evidence."""

    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame, *, text_column: str = "text") -> DataFrame:
        """Add a ``score`` column between 0 and 1. Null or empty text gets the model's minimum score."""

        def score_batch(texts: pa.Array) -> Columns:
            counts = _extract_terms(texts, self.vocabulary.terms)
            contributions = self.weights[counts.codes] * counts.evidence(
                self.vocabulary.clean_rates
            )
            return {
                "score": sigmoid(
                    self.intercept + np.bincount(counts.rows, contributions, len(texts))
                )
            }

        return with_arrow_columns(
            docs, [sanitize_text(text_column)], score_batch, "score double", 4 << 20
        )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        terms = _extract_terms(batch["text"])
        toxic, size = batch["toxic"].to_numpy(zero_copy_only=False)[terms.rows], len(
            terms.known
        )
        freqs = [
            np.bincount(terms.codes[mask], terms.counts[mask], size).astype(np.int64)
            for mask in (toxic, ~toxic)
        ]
        doc_freqs = [
            np.bincount(terms.codes[mask], minlength=size) for mask in (toxic, ~toxic)
        ]
        yield {"term": terms.known, **dict(zip(_TERM_COUNT_COLUMNS, freqs + doc_freqs))}


def _select_significant_terms(examples: DataFrame) -> pa.Table:
    """Return each ``term`` significantly more frequent in toxic examples, with its ``clean_rate`` and ``doubt``.

    Rates are per word rather than per text, since long texts contain nearly every stem and would mask the predictive
    ones. ``doubt`` is the smoothed ratio of clean to toxic document frequency.
    """
    schema = ", ".join(
        ["term string", *(f"{name} long" for name in _TERM_COUNT_COLUMNS)]
    )
    sum_exprs = (f"double(sum({name})) AS {name}" for name in _TERM_COUNT_COLUMNS)
    counts = materialize(
        summarize(
            map_slices(examples, _count_terms, schema, 4 << 20), ["term"], *sum_exprs
        )
    )
    totals = (
        counts.where("NOT endswith(term, '-')")
        .selectExpr("sum(toxic) AS toxic", "sum(clean) AS clean")
        .first()
    )
    num_words = {name: int(total or 1) for name, total in totals.asDict().items()}
    g_squared = " + ".join(
        f"IF({name} > 0, 2 * {name} * ln({name} / (toxic + clean) * {sum(num_words.values())} / {total}), 0)"
        for name, total in num_words.items()
    )
    significant_terms = counts.where(
        f"""toxic_texts >= {_MIN_TOXIC_TEXTS} AND toxic / {num_words["toxic"]} >= {_MIN_LIFT} * clean / {num_words["clean"]}
            AND {g_squared} >= {_MIN_G_SQUARED}"""
    )
    rate_exprs = (
        f"clean / {num_words['clean']} AS clean_rate",
        "(clean_texts + 1) / (toxic_texts + 1) AS doubt",
    )
    return significant_terms.selectExpr("term", *rate_exprs).toArrow().sort_by("term")


def _swap_identity_terms(
    text: str, term_to_group: Mapping[str, Sequence[str]]
) -> Iterator[tuple[str, str]]:
    """Yield (sentence, counterfactual) pairs, replacing each identity term with every other term in its group."""
    for sentence in _SENTENCE_END.split(text.lower()):
        tokens = re.split(r"([\W_]+)", sentence)
        for term in term_to_group.keys() & tokens:
            for replacement in set(term_to_group[term]) - {term}:
                yield sentence, "".join(
                    replacement if token == term else token for token in tokens
                )


def _compute_counterfactual_deltas(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    groups: Sequence[Sequence[str]],
) -> Iterator[Columns]:
    """Yield the feature deltas between each sentence and its counterfactuals."""
    term_to_group = {
        term.lower(): [other.lower() for other in group]
        for group in groups
        for term in group
    }
    for batch in batches:
        mentions = _words(batch["text"])
        mentions = mentions.where(
            pc.is_in(mentions.distinct, pa.array(list(term_to_group), pa.string()))
        )
        texts = batch["text"].take(np.unique(mentions.rows)).to_pylist()
        for pairs in batched(
            (
                pair
                for text in texts
                for pair in _swap_identity_terms(text, term_to_group)
            ),
            _SCORING_BATCH_PAIRS,
        ):
            yield vocabulary.differences(*map(pa.array, zip(*pairs)))


class _SparseMatrix:
    """A sparse matrix in COO format, built from rows of ``terms`` (column indices) and ``evidence`` (values)."""

    def __init__(self, vectors: pa.Table, width: int):
        terms, evidence = (
            vectors[name].combine_chunks() for name in ("terms", "evidence")
        )
        self._height, self._width = len(terms), width
        self._rows = np.repeat(np.arange(len(terms)), list_lengths(terms))
        self._columns = terms.flatten().to_numpy()
        self._values = evidence.flatten().to_numpy()

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._rows, weights[self._columns] * self._values, self._height
        )

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self._columns, values[self._rows] * self._values, self._width
        )


def _fit(
    vocabulary: Vocabulary,
    examples: pa.Table,
    swaps: pa.Table,
    fairness: float,
    penalty: np.ndarray,
) -> ToxicityModel:
    features = _SparseMatrix(examples, len(penalty))
    deltas = _SparseMatrix(swaps, len(penalty))
    toxic = examples["toxic"].to_numpy()
    total = examples["total"].to_numpy()
    swap_counts = swaps["count"].to_numpy()

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        intercept, weights = parameters[0], parameters[1:]
        residuals = total * sigmoid(intercept + features.times(weights)) - toxic
        fairness_grad = 2 * fairness * swap_counts * deltas.times(weights)
        weight_grad = features.transposed_times(residuals) + deltas.transposed_times(
            fairness_grad
        )
        # One featureless pseudo-example per class keeps the intercept finite.
        return np.append(
            residuals.sum() + 2 * sigmoid(intercept) - 1,
            weight_grad + penalty * (1 + weights),
        )

    initial = np.append(
        np.log((toxic.sum() + 1) / ((total - toxic).sum() + 1)), np.zeros(len(penalty))
    )
    fitted = minimize_adam(
        compute_gradient,
        initial,
        steps=400,
        rate=0.2,
        floor=np.append(-np.inf, np.zeros(len(penalty))),
    )
    nonzero = np.flatnonzero(fitted[1:])
    pruned_vocabulary = Vocabulary(
        vocabulary.terms.take(nonzero), vocabulary.clean_rates[nonzero]
    )
    return ToxicityModel(pruned_vocabulary, fitted[1:][nonzero], float(fitted[0]))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    fairness: float = 1.0,
    sparsity: float = 0.1,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a model on ``docs`` joined by id to ``labels`` (1 for toxic, 0 for clean).

    At most ``max_examples`` labelled ids are used, sampled by hash. Null ids and null labels are ignored. Examples
    are deduplicated by id and by text, and are toxic if any duplicate is labelled toxic. With fewer than two
    classes, every text's score is the smoothed fraction of toxic examples, or 0.5 if there are no examples.

    The loss is the log loss of the examples, plus ``fairness`` times the squared change in log odds for each
    swap of ``identity_terms``, plus an elastic-net penalty scaled by ``sparsity``.
    """
    targets = labels.select(
        F.col(id_column).alias("id"),
        (F.col(label_column).cast("int") > 0).alias("toxic"),
    ).dropna()
    sampled = (
        summarize(targets, ["id"], "max(toxic) AS toxic")
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_examples)
    )
    texts = docs.select(
        F.col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    labelled = texts.join(broadcast_if_small(sampled, max_examples), "id")
    deduplicated = summarize(labelled, ["id", "toxic"], "min(text) AS text")
    examples = materialize(summarize(deduplicated, ["text"], "max(toxic) AS toxic"))

    term_stats = _select_significant_terms(examples)
    vocabulary = Vocabulary(
        term_stats["term"].combine_chunks(), term_stats["clean_rate"].to_numpy()
    )
    vector_cols = ["terms", "evidence"]
    features = with_arrow_columns(
        examples, [F.col("text")], vocabulary.vectors, _VECTOR_SCHEMA
    )
    label_counts = summarize(
        features, vector_cols, "count_if(toxic) AS toxic", "count(*) AS total"
    ).orderBy(vector_cols)
    compute_deltas = partial(
        _compute_counterfactual_deltas, vocabulary=vocabulary, groups=identity_terms
    )
    swaps = (
        map_slices(examples, compute_deltas, _VECTOR_SCHEMA)
        .groupBy(vector_cols)
        .count()
        .orderBy(vector_cols)
    )
    # Penalise terms by their frequency in clean texts, so those that co-occur with an insult by chance get no weight.
    return _fit(
        vocabulary,
        label_counts.toArrow(),
        swaps.toArrow(),
        fairness,
        sparsity * term_stats["doubt"].to_numpy(),
    )
