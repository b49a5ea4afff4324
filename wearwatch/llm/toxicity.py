"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight, each term has a short vector, and every two terms of a text add the product of their vectors to the
log-odds (Rendle, "Factorization Machines", 2010). The model can thus learn that an insult is toxic beside the mention
of a group and harmless elsewhere, which no sum of weights can express.

Terms are words and their stems. One that occurs again in a text is a further term, so that a stray hit in a long text
can weigh less than a habit.
"""

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearwatch.functions.arrays import concat_ranges
from wearwatch.llm.chunks import (
    OTHER,
    SPACE,
    CodePointBuffer,
    build_character_classes,
    chunks,
    map_texts,
    sizes_to_offsets,
)
from wearwatch.llm.corpus import DOC_ID, TEXT, stored, select_texts
from wearwatch.session import broadcast_with_code

# A word's beginnings of these lengths are terms too, so that what is learned of a word extends to its inflections.
_STEM_LENGTHS = (4, 5, 6)
_HASH_BASE = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 2**20

# The G statistic beyond which a term's tie to the label has a chance of under one in a thousand.
_CHI_SQUARED_THRESHOLD = 10.83


class TrainingConfig(NamedTuple):
    """How a model is fitted. It learns from at most ``examples_per_label`` documents of each label, drawn by a hash.

    It knows at most ``telling_terms`` terms that are significantly more frequent in toxic texts, and the
    ``context_terms`` most frequent others, which may matter only in pairs.
    """

    examples_per_label: int = 20_000
    telling_terms: int = 4096
    context_terms: int = 256
    factors: int = 8
    steps: int = 600
    step_examples: int = 256
    learning_rate: float = 0.05
    seed: int = 0


class TermHasher:
    """Hashes the lower-cased words of texts, and their stems, to 64 bits by one polynomial over a whole chunk."""

    def __init__(self):
        self._is_letter = ~np.isin(build_character_classes(), [OTHER, SPACE])
        self._powers = self._inverses = np.zeros(0, np.uint64)

    def __call__(self, chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the text and the hash of every word and stem. It is even, and the next one means "again"."""
        characters = CodePointBuffer(pc.utf8_lower(chunk))
        points = characters.points
        is_letter = self._is_letter[characters.points]
        if len(self._powers) < len(points):
            self._powers = np.cumprod(np.full(len(points), _HASH_BASE, np.uint64))
            self._inverses = np.cumprod(
                np.full(len(points), pow(_HASH_BASE, -1, 2**64), np.uint64)
            )
        is_break = characters.is_text_edge.copy()
        is_break[1:-1] |= is_letter[1:] != is_letter[:-1]
        starts = np.flatnonzero(is_break[:-1] & is_letter)
        ends = np.flatnonzero(is_break[1:] & is_letter) + 1
        text_of = np.repeat(
            np.arange(len(chunk)), np.diff(np.searchsorted(starts, characters.offsets))
        )
        sums = np.zeros(len(points) + 1, np.uint64)
        np.cumsum(points * self._powers[: len(points)], out=sums[1:])
        before = sums[starts]
        inverse = self._inverses[starts]
        owners = [text_of]
        hashes = [(sums[ends] - before) * inverse]
        for letters in _STEM_LENGTHS:
            long = np.flatnonzero(ends - starts >= letters)
            owners.append(text_of[long])
            hashes.append(
                ~((sums[starts[long] + letters] - before[long]) * inverse[long])
            )
        return np.concatenate(owners), np.concatenate(hashes).view(np.int64) << 1


def _encode_term_occurrences(
    text_of: np.ndarray, numbers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sorted pairs of a text and a term: 2n where the text has the number n, and also 2n + 1 where it has it again."""
    pairs = np.sort(text_of << 32 | 2 * numbers)
    pairs += np.diff(pairs, prepend=-1) == 0
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & 0xFFFFFFFF


def _row_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(sizes), *values.shape[1:]), values.dtype)
    sums[sizes > 0] = np.add.reduceat(values, sizes_to_offsets(sizes)[:-1][sizes > 0])
    return sums


class FactorizationMachine:
    """A model of ``terms`` by their hashes. A text is the set of those terms that it has, each with its ``value``."""

    def __init__(self, terms: np.ndarray, values: np.ndarray, factors: int, seed: int):
        self.terms = terms
        self.values = values.astype(np.float32)
        self._hasher = TermHasher()
        self.bias = np.zeros(1, np.float32)
        self.weights = np.zeros(len(terms), np.float32)
        self.vectors = (
            np.random.default_rng(seed)
            .normal(0, 0.05, (len(terms), factors))
            .astype(np.float32)
        )
        self._known, known_as = np.unique(terms & ~1, return_inverse=True)
        self._term_numbers = np.full(2 * len(self._known), -1, np.int32)
        self._term_numbers[2 * known_as + (terms & 1)] = np.arange(len(terms))

    def features(self, chunk: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the known terms of all texts, text after text, and how many each text has."""
        text_of, hashes = self._hasher(chunk)
        known_as = pc.index_in(hashes, pa.array(self._known)).fill_null(-1).to_numpy()
        text_of, found = _encode_term_occurrences(
            text_of[known_as >= 0], known_as[known_as >= 0]
        )
        term = self._term_numbers[found]
        return term[term >= 0], np.bincount(text_of[term >= 0], minlength=len(chunk))

    def _forward(
        self, terms: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All pairs of a text add up to half the square of its summed vectors, less each vector's own square."""
        scaled = self.vectors * self.values[:, None]
        alone = self.weights * self.values - 0.5 * np.square(scaled).sum(axis=1)
        vectors = scaled.take(terms, axis=0)
        summed = _row_sums(vectors, sizes)
        log_odds = (
            self.bias
            + _row_sums(alone[terms], sizes)
            + 0.5 * np.square(summed).sum(axis=1)
        )
        return 0.5 + 0.5 * np.tanh(log_odds.astype(np.float64) / 2), vectors, summed

    def score(self, chunk: pa.Array) -> np.ndarray:
        return self._forward(*self.features(chunk))[0]

    def _gradients(
        self, terms: np.ndarray, sizes: np.ndarray, labels: np.ndarray
    ) -> list[np.ndarray]:
        scores, vectors, summed = self._forward(terms, sizes)
        errors = ((scores - labels) / len(labels)).astype(np.float32)
        pull = np.repeat(errors, sizes) * self.values[terms]
        partners = (np.repeat(summed, sizes, axis=0) - vectors) * pull[:, None]
        by_term = np.stack(
            [np.bincount(terms, part, len(self.terms)) for part in (pull, *partners.T)],
            axis=1,
        )
        return [errors.sum(keepdims=True), by_term[:, 0], by_term[:, 1:]]

    def fit(
        self,
        terms: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        training: TrainingConfig,
    ) -> None:
        """Minimise the log loss by Adam on random examples, under a Gaussian prior that fades as examples grow."""
        random = np.random.default_rng(training.seed)
        starts = sizes_to_offsets(sizes)
        parameters = [self.bias, self.weights, self.vectors]
        penalties = np.array([0, 0.1, 1]) / len(labels)
        moments = [
            (np.zeros_like(parameter), np.zeros_like(parameter))
            for parameter in parameters
        ]
        for step in range(training.steps):
            drawn = random.integers(len(labels), size=training.step_examples)
            gradients = self._gradients(
                terms[concat_ranges(starts[drawn], sizes[drawn])],
                sizes[drawn],
                labels[drawn],
            )
            unbiased = (1 - 0.999 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
            rate = training.learning_rate * (1 - step / training.steps) * unbiased
            for parameter, gradient, penalty, (mean, square) in zip(
                parameters, gradients, penalties, moments
            ):
                gradient = gradient + penalty * parameter
                mean += 0.1 * (gradient - mean)
                square += 0.001 * (np.square(gradient) - square)
                parameter -= rate * mean / (np.sqrt(square) + 1e-4)


def _sample_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> tuple[DataFrame, float]:
    """Distinct labelled texts, and the log-odds that undo the different shares in which the labels were drawn."""
    given = labels.selectExpr(
        f"{DOC_ID} AS doc_id", "cast(label AS double) AS label"
    ).where("label IN (0, 1)")
    merged = given.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    usable = stored(
        merged.join(
            docs.selectExpr(f"{DOC_ID} AS doc_id").distinct(), "doc_id", "left_semi"
        )
    )
    most = training.examples_per_label
    totals = dict(usable.groupBy("label").count().collect())
    order = [F.xxhash64(F.lit(training.seed), "doc_id"), "doc_id"]
    clean, toxic = (
        usable.where(f"label = {label}").orderBy(*order).limit(most) for label in (0, 1)
    )
    drawn = select_texts(docs).join(F.broadcast(clean.unionByName(toxic)), "doc_id")
    examples = stored(
        drawn.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )
    return examples, log(max(totals.get(1, 0), most) / max(totals.get(0, 0), most))


def _count_terms(examples: DataFrame) -> DataFrame:
    """For each ``term``, in how many examples it occurs (``total``) and in how many toxic ones (``toxic``)."""
    hasher = broadcast_with_code(examples.sparkSession, TermHasher())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 2 * _CHUNK_BYTES):
            text_of, hashes = hasher.value(chunk["text"])
            numbered = pc.dictionary_encode(hashes)
            text_of, term = _encode_term_occurrences(
                text_of, numbered.indices.to_numpy()
            )
            terms = np.add.outer(numbered.dictionary.to_numpy(), [0, 1]).ravel()
            is_toxic = chunk["label"].to_numpy()[text_of] == 1
            total, toxic = (
                np.bincount(part, minlength=len(terms))
                for part in (term, term[is_toxic])
            )
            yield pa.record_batch(
                {"term": terms, "total": total, "toxic": toxic}
            ).filter(total > 0)

    partial = examples.mapInArrow(count, "term long, total long, toxic long")
    return (
        partial.groupBy("term")
        .agg(F.sum("total").alias("total"), F.sum("toxic").alias("toxic"))
        .where("total > 1")
    )


def _select_terms(
    examples: DataFrame, toxic: int, clean: int, training: TrainingConfig
) -> pa.Table:
    """The model's terms. A telling term's value grows with the evidence for it, so that it is learned sooner."""
    share_toxic = toxic / (toxic + clean)
    cells = {
        "toxic": f"total * {share_toxic}D",
        "total - toxic": f"total * {1 - share_toxic}D",
        f"{toxic} - toxic": f"({toxic + clean} - total) * {share_toxic}D",
        f"{clean} - total + toxic": f"({toxic + clean} - total) * {1 - share_toxic}D",
    }
    statistic = " + ".join(
        f"if({seen} = 0, 0, 2 * ({seen}) * ln(({seen}) / ({due})))"
        for seen, due in cells.items()
    )
    log_ratio = f"ln((toxic + {share_toxic}D) / {toxic}) - ln((total - toxic + {1 - share_toxic}D) / {clean})"
    terms = stored(
        _count_terms(examples).selectExpr(
            "term", "total", f"{statistic} AS g", f"{log_ratio} AS log_ratio"
        )
    )
    is_telling = F.expr(f"g > {_CHI_SQUARED_THRESHOLD} AND log_ratio > 0")
    telling = (
        terms.where(is_telling)
        .orderBy(F.desc("g"), "term")
        .limit(training.telling_terms)
    )
    context = (
        terms.where(~is_telling)
        .orderBy(F.desc("total"), "term")
        .limit(training.context_terms)
    )
    valued = telling.selectExpr("term", "greatest(log_ratio / 4, 0.1D) AS value")
    return (
        valued.unionByName(context.selectExpr("term", "0.1D AS value"))
        .toArrow()
        .sort_by("term")
    )


def train_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Fit a model to the documents that ``labels`` (``doc_id``, and ``label`` 0 or 1) covers. Only texts are inputs.

    Spark draws the examples, counts their terms and reduces each to its term numbers; those are collected and fitted.
    Null ids and other labels are ignored. An id with both labels is toxic, one with several texts lends its greatest,
    and equal texts count once. Unless both labels occur, every text gets the smoothed share of toxic examples.
    """
    examples, sampling_log_odds = _sample_examples(docs, labels, training)
    counts = dict(examples.groupBy("label").count().collect())
    toxic, clean = counts.get(1, 0), counts.get(0, 0)
    terms, values = np.zeros(0, np.int64), np.zeros(0)
    if toxic and clean:
        terms, values = (
            column.to_numpy()
            for column in _select_terms(examples, toxic, clean, training).columns
        )
    model = FactorizationMachine(terms, values, training.factors, training.seed)
    model.bias += log((toxic + 0.1) / (clean + 1))
    if len(terms):
        shared = broadcast_with_code(docs.sparkSession, model)

        def reduce(chunk: pa.Array) -> dict:
            numbers, sizes = shared.value.features(chunk)
            return {
                "terms": pa.ListArray.from_arrays(
                    sizes_to_offsets(sizes).astype(np.int32), numbers
                )
            }

        ordered = examples.withColumn("position", F.xxhash64("text", "label"))
        table = (
            map_texts(ordered, reduce, "terms array<int>")
            .toArrow()
            .sort_by("position")
            .combine_chunks()
        )
        numbers = pc.list_flatten(table["terms"]).to_numpy()
        sizes = pc.list_value_length(table["terms"]).to_numpy()
        model.fit(numbers, sizes, table["label"].to_numpy(), training)
    model.bias += sampling_log_odds
    return model


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score``, the chance that the text is toxic, without a shuffle.

    A text without known terms, such as a null or empty one, gets the score of the model's bias.
    """
    shared = broadcast_with_code(docs.sparkSession, model)
    return map_texts(
        select_texts(docs),
        lambda chunk: {"score": shared.value.score(chunk)},
        "score double",
        _CHUNK_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float
) -> DataFrame:
    """The rows that score below the threshold, with all their columns, without a shuffle."""
    shared = broadcast_with_code(docs.sparkSession, model)

    @F.arrow_udf("double")
    def score(batch: pa.Array) -> pa.Array:
        parts = chunks([pa.record_batch({"text": batch})], _CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [np.zeros(0), *(shared.value.score(part["text"]) for part in parts)]
            )
        )

    return docs.where(score(F.expr(TEXT)) < threshold)
