"""Score toxicity with a support vector machine on a subsequence string kernel, using the Nystroem approximation.

The kernel of two sentences is the sum of `subsequences` kernels over their distinct words, and a document's score is
the maximum over its sentences. Labelled texts may be single sentences or longer. All sentences of a clean text are
negative instances, while a toxic text is represented by its highest-scoring sentences, which are reselected after each
fit (Andrews, Tsochantaridis and Hofmann, "Support Vector Machines for Multiple-Instance Learning", 2002). There is no
built-in list of toxic words.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from mendwatch.llm.batches import (
    flatten_with_parent_indices,
    counts_to_offsets,
    concat_ranges,
    mark_run_starts,
    slice_text_batches,
)
from mendwatch.llm.expressions import let, split_words
from mendwatch.llm.frames import read_table, text_or_empty
from mendwatch.llm.subsequences import Landmarks
from mendwatch.operators.joins import broadcast_if_small
from mendwatch.storage import materialize

NON_LETTER_PATTERN = r"[^\p{L}\s]+"
# Longer sentences are split into chunks of this many words, so that length alone cannot inflate the score.
SENTENCE_WORDS = 12
# A run of at least this many single letters is also treated as one word.
SPELT_OUT_LETTERS = 4
# Minimum smoothed toxic rate for a word to be considered toxic on its own.
HIGH_CONFIDENCE_THRESHOLD = 0.7
WORD_CACHE_SIZE = 2**19
# The margin of a sentence with no similarity to any landmark. It is fixed so that unfamiliar text scores as clean.
BIAS = -1.0
# The logistic slope that converts a margin to a score. A margin of 1 gives 0.98.
SLOPE = 4.0
NUM_FOLDS = 5


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `texts_per_label` caps the training sample, which is selected by a hash of the id.

    Up to `landmarks` words are taken from toxic texts, and each of the `fits` iterations adds up to `foils` more from
    hard negatives. Per iteration, a text contributes its highest-scoring sentence, and up to `sentences_per_text` if
    they appear toxic. `cost` is the SVM's C parameter: the weight of the loss relative to the regularization term.
    """

    texts_per_label: int = 2000
    landmarks: int = 192
    foils: int = 32
    fits: int = 3
    sentences_per_text: int = 3
    cost: float = 3.0


class _Sentences:
    """Tokenized sentences of a batch of texts, as pairs of a `sentence` index and a `word` index into `vocabulary`."""

    def __init__(self, texts: pa.Array):
        lines, line_to_text = flatten_with_parent_indices(pc.split_pattern(texts, "\n"))
        tokens, token_to_line = flatten_with_parent_indices(
            pc.ascii_split_whitespace(lines)
        )
        encoded = tokens.dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(encoded.dictionary), NON_LETTER_PATTERN, ""
        ).dictionary_encode()
        word_ids = normalized.indices.to_numpy()[token_ids].astype(np.int64)
        self.vocabulary: list[str] = normalized.dictionary.to_pylist()

        is_single_letter = np.append(
            pc.utf8_length(normalized.dictionary).to_numpy()[word_ids] == 1, False
        )
        offsets = np.flatnonzero(
            mark_run_starts(is_single_letter, np.append(token_to_line, -1))
        )
        for run in np.flatnonzero(
            is_single_letter[offsets[:-1]] & (np.diff(offsets) >= SPELT_OUT_LETTERS)
        ):
            self.vocabulary.append(
                "".join(
                    self.vocabulary[i]
                    for i in word_ids[offsets[run] : offsets[run + 1]]
                )
            )
            word_ids[offsets[run]] = len(self.vocabulary) - 1

        ends_sentence = pc.is_in(
            pc.utf8_slice_codeunits(encoded.dictionary, -1), pa.array(list(".!?"))
        )
        starts_sentence = mark_run_starts(token_to_line)
        starts_sentence[1:] |= ends_sentence.to_numpy(zero_copy_only=False)[
            token_ids[:-1]
        ]
        positions = np.arange(len(starts_sentence))
        starts_sentence = (
            positions - np.maximum.accumulate(positions * starts_sentence)
        ) % SENTENCE_WORDS == 0
        pairs = np.sort((np.cumsum(starts_sentence) - 1) << 32 | word_ids)
        pairs = pairs[mark_run_starts(pairs)]
        self.sentence = pairs >> 32
        self.word = pairs & (2**32 - 1)
        # Splitting an empty text yields one empty token, so every text has at least one sentence.
        self.text_bounds = counts_to_offsets(
            np.bincount(line_to_text[token_to_line[starts_sentence]])
        )

    def sums(self, word_scores: np.ndarray) -> np.ndarray:
        return np.bincount(self.sentence, word_scores[self.word])


@dataclass(frozen=True)
class ToxicityModel:
    """Kernel SVM in which a sentence's margin is `bias` plus its landmark kernel values weighted by `coefficients`."""

    landmarks: Landmarks | None
    coefficients: np.ndarray
    bias: float = BIAS

    def _read(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, _Sentences, np.ndarray]]:
        """Yield each batch slice with its sentences and each vocabulary word's contribution to the margin."""
        cache = {"": 0.0}
        for batch in slice_text_batches(batches):
            sentences = _Sentences(batch["text"])
            words = sentences.vocabulary
            word_scores = np.fromiter(
                map(cache.get, words, repeat(np.nan)), float, len(words)
            )
            misses = np.flatnonzero(np.isnan(word_scores))
            uncached_words = [words[i] for i in misses.tolist()]
            word_scores[misses] = (
                self.landmarks.project(uncached_words, self.coefficients)
                if self.landmarks
                else 0.0
            )
            if len(cache) < WORD_CACHE_SIZE:
                cache.update(zip(uncached_words, word_scores[misses].tolist()))
            yield batch, sentences, word_scores

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score` (0 to 1) and `predicted` (0 or 1) for each input row, including duplicates.

        The score depends only on the text, which is never truncated. A null or empty text scores as an empty sentence.
        Null ids are preserved, and other columns are ignored. No shuffle is required.
        """

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sentences, word_scores in self._read(batches):
                # Summation order depends on the batch, so round to give identical texts identical scores.
                margins = (
                    np.maximum.reduceat(
                        sentences.sums(word_scores), sentences.text_bounds[:-1]
                    ).round(6)
                    + self.bias
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": (1 + np.tanh(SLOPE * margins / 2)) / 2,
                    }
                )

        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
        )
        scored = texts.mapInArrow(score_batches, "doc_id long, score double")
        return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

    def worst_sentences(self, sample: DataFrame, per_text: int) -> list[Row]:
        """Collect the `per_text` highest-scoring sentences of each text to the driver. The sample must be bounded.

        Each row has `toxic`, `rank`, `words` (sorted by descending score) and `margin`.
        """

        def select_top_sentences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, sentences, word_scores in self._read(batches):
                margins = sentences.sums(word_scores) + self.bias
                offsets = sentences.text_bounds
                text_ids = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
                positions = concat_ranges(
                    offsets[:-1], np.minimum(np.diff(offsets), per_text)
                )
                top_ids = np.lexsort((-margins.round(9), text_ids))[positions]
                word_ids = np.split(
                    sentences.word,
                    np.flatnonzero(mark_run_starts(sentences.sentence))[1:],
                )
                ranked = (
                    sorted(
                        (-round(word_scores[w], 9), sentences.vocabulary[w])
                        for w in word_ids[i]
                    )
                    for i in top_ids
                )
                words = pa.array(
                    [[word for _, word in pairs if word] for pairs in ranked],
                    pa.list_(pa.string()),
                )
                toxic = batch["toxic"].take(text_ids[top_ids])
                rank = positions - offsets[text_ids[top_ids]]
                yield pa.record_batch(
                    {
                        "toxic": toxic,
                        "rank": rank,
                        "words": words,
                        "margin": margins[top_ids],
                    }
                )

        return sorted(
            sample.mapInArrow(
                select_top_sentences,
                "toxic int, rank long, words array<string>, margin double",
            ).collect()
        )


def _sample_training_texts(
    docs: DataFrame, labels: DataFrame, per_label: int
) -> DataFrame:
    """Return a deduplicated sample of `text` and `toxic`, excluding texts with no words.

    Exact duplicates and most near-duplicates are removed; otherwise every rare word in a heavily duplicated toxic text
    would be learnt as toxic. They are detected by the minimum or maximum hash of their word bigrams.
    """
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("toxic")
    ).dropna()
    clean, toxic = (
        valid_labels.filter(f"toxic = {label}")
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    labelled_texts = texts.join(
        broadcast_if_small(clean.union(toxic), 2 * per_label), "doc_id"
    )

    def hash_bigrams(words: Column) -> Column:
        return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))

    sample = labelled_texts.filter(F.col("text").rlike(r"\p{L}"))
    for select_hash in (F.array_min, F.array_max):
        buckets = sample.groupBy(
            "toxic",
            select_hash(let(split_words(F.col("text")), hash_bigrams)).alias("hash"),
        )
        sample = buckets.agg(F.min("text").alias("text")).drop("hash")
    return materialize(sample, "sample")


def _score_candidate_words(sample: DataFrame, limit: int) -> dict[str, float]:
    """Map each candidate word to the smoothed toxic rate of the texts that contain it.

    Each toxic text votes for a few of its words with the highest toxic-to-clean ratio, and the words with the most
    votes are selected. This stops near-duplicates of one toxic text from filling the list with its ordinary words.
    """
    words = F.array_distinct(
        split_words(F.regexp_replace(F.lower("text"), NON_LETTER_PATTERN, ""))
    )
    texts = sample.select(F.xxhash64("text").alias("id"), "toxic", words.alias("words"))
    texts_with_votes = texts.withColumn(
        "votes", F.least(2 + F.size("words") / 100, F.lit(8))
    )
    tokens = texts_with_votes.select(
        "id", "toxic", "votes", F.explode("words").alias("word")
    )
    counts = tokens.groupBy("word").agg(
        F.sum("toxic").alias("in_toxic"), F.sum(1 - F.col("toxic")).alias("in_clean")
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy(F.expr("-in_toxic / (in_clean + 1)"), "word")
    )
    candidates = (
        tokens.filter("toxic = 1").join(counts, "word").withColumn("place", rank)
    )
    candidates = candidates.filter(
        "place = 1 or (place <= votes and in_toxic >= in_clean + 3)"
    )
    vote_counts = candidates.groupBy(
        "word", F.expr("in_toxic / (in_toxic + in_clean + 3) as share")
    ).count()
    return {
        row.word: row.share
        for row in vote_counts.orderBy(F.desc("count"), "word").take(limit)
    }


def _build_initial_model(toxic_rates: dict[str, float]) -> ToxicityModel:
    """Fit a kernel ridge regression whose margin is positive roughly for the words found mostly in toxic texts."""
    landmarks = Landmarks(list(toxic_rates))
    regularized_kernel = (
        landmarks.kernel(landmarks.words) + np.eye(len(toxic_rates)) / 2
    )
    return ToxicityModel(
        landmarks,
        np.linalg.solve(
            regularized_kernel, -2 * BIAS * np.array(list(toxic_rates.values()))
        ),
    )


def _solve_svm(features: np.ndarray, labels: np.ndarray, cost: float) -> np.ndarray:
    """Return the weights minimizing the L2-regularized squared hinge loss at a fixed BIAS, by damped Newton steps."""
    signed_features = features * labels[:, None]
    targets = 1 - labels * BIAS

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights
            + cost * np.square(np.maximum(targets - signed_features @ weights, 0)).sum()
        )

    weights = np.zeros(signed_features.shape[1])
    while True:
        is_active = signed_features @ weights < targets
        active = signed_features[is_active]
        newton_weights = np.linalg.solve(
            np.eye(len(weights)) / cost + active.T @ active, targets[is_active] @ active
        )
        best_weights = min(
            (
                weights + (newton_weights - weights) / 2**halvings
                for halvings in range(12)
            ),
            key=loss,
        )
        if loss(best_weights) >= loss(weights) * (1 - 1e-9):
            return weights
        weights = best_weights


def fit_sentences(
    toxic: Sequence[Sequence[str]],
    clean: Sequence[Sequence[str]],
    landmarks: Landmarks,
    cost: float,
) -> ToxicityModel:
    """Fit the SVM on labelled sentences, each given as its distinct words."""
    sentences = [*toxic, *clean]
    whitening = landmarks.whitening()
    vocabulary = sorted(set(chain.from_iterable(sentences)))
    word_ids = {word: i for i, word in enumerate(vocabulary)}
    word_features = landmarks.project(vocabulary, whitening)
    features = np.array(
        [
            word_features[[word_ids[word] for word in sentence]].sum(axis=0)
            for sentence in sentences
        ]
    )
    labels = np.repeat([1, -1], [len(toxic), len(clean)])
    return ToxicityModel(landmarks, whitening @ _solve_svm(features, labels, cost))


def _augment_toxic_sentences(
    toxic: Sequence[Sequence[str]], toxic_rates: dict[str, float]
) -> Iterator[list[str]]:
    """Yield each sentence's top word, if high-confidence, both alone and in context with a character inserted."""
    for i, (word, *other_words) in enumerate(toxic):
        if toxic_rates.get(word, 0) >= HIGH_CONFIDENCE_THRESHOLD:
            position = 1 + i % len(word)
            yield [word]
            yield [f"{word[:position]}*{word[position:]}", *other_words]


def _calibrate_threshold(model: ToxicityModel, sample: DataFrame) -> ToxicityModel:
    """Raise the decision threshold, if needed, to minimize document-level errors.

    Taking the maximum over many sentences makes false positives more likely for a document than for a sentence.
    """
    top_sentences = model.worst_sentences(sample, per_text=1)
    clean, toxic = (
        np.sort([row.margin for row in top_sentences if row.toxic == label])
        for label in (0, 1)
    )
    flagged_margins = np.unique(
        [row.margin for row in top_sentences if row.margin >= 0]
    )
    thresholds = np.append(0.0, (flagged_margins[:-1] + flagged_margins[1:]) / 2)
    errors = np.searchsorted(toxic, thresholds) - np.searchsorted(clean, thresholds)
    return replace(model, bias=model.bias - thresholds[errors.argmin()])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the `text` of the documents whose `doc_id` has `toxic` 0 or 1 in `labels`. Other labels are ignored.

    Training requires texts with words in both classes. Without them the model is constant: it predicts toxic if only
    that label occurs, and clean otherwise.
    """
    sample = _sample_training_texts(docs, labels, config.texts_per_label)
    classes = {row.toxic for row in sample.select("toxic").distinct().collect()}
    toxic_rates = (
        _score_candidate_words(sample, config.landmarks) if len(classes) == 2 else {}
    )
    if not toxic_rates:
        return ToxicityModel(None, np.zeros(0), -BIAS if classes == {1} else BIAS)

    model = _build_initial_model(toxic_rates)
    clean = set()
    for _ in range(config.fits):
        top_sentences, landmark_words = (
            model.worst_sentences(sample, config.sentences_per_text),
            model.landmarks.words,
        )
        positives = [row for row in top_sentences if row.toxic and row.words]
        toxic = [
            row.words
            for row in positives
            if row.rank == 0
            or toxic_rates.get(row.words[0], 0) >= HIGH_CONFIDENCE_THRESHOLD
        ]
        hard_negatives = [
            row.words
            for row in top_sentences
            if not row.toxic and (row.rank == 0 or row.margin > 0)
        ]
        clean.update(tuple(sorted(sentence)) for sentence in hard_negatives)
        negative_counts = Counter(
            word
            for sentence in hard_negatives
            for word in sentence[:1]
            if word not in landmark_words
        )
        landmarks = Landmarks(
            landmark_words
            + [word for word, _ in negative_counts.most_common(config.foils)]
        )
        model = fit_sentences(
            [*toxic, *_augment_toxic_sentences(toxic, toxic_rates)],
            sorted(clean),
            landmarks,
            config.cost,
        )
    return _calibrate_threshold(model, sample)


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
