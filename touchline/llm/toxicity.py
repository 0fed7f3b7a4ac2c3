"""Toxicity classification using noisy-OR multiple-instance learning (Maron and Lozano-Pérez, 1998).

A logistic model scores each sentence from its words and their stems. A document is toxic unless all of its sentences
are non-toxic: `1 - (1 - p1)(1 - p2)...`. Labels are document-level, so training infers which sentences explain them,
and the model can then report those sentences. Weights are non-negative, so no amount of non-toxic text can mask an
insult. Ambiguous words get more weight when they are frequent in the rest of the document.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length

from touchline.llm.arrays import to_list_array, find, mix64, segment_ids
from touchline.llm.frames import (
    to_struct_array,
    apply_text_udf,
    iter_slices,
    with_struct_fields,
)
from touchline.llm.labels import stratified_sample
from touchline.llm.words import (
    TokenizedTexts,
    byte_membership_mask,
    tokenize_alphanumeric,
)
from touchline.sources.scratch import ScratchSpace

_SENTENCE_DELIMITERS = b".!?\n"
_STEM_BYTES = (4, 5, 6, 7, 8)
_RESULT_SCHEMA = "score double, predicted int, offending array<struct<start: bigint, end: bigint, score: double>>"

_TRAINING_STEPS = 300
_LEARNING_RATE = 0.3
_SPARSITY = 0.3
# Pseudo-count of unexplained toxic sentences. Keeps the bias finite when the features explain every label.
_UNEXPLAINED_THRESHOLD = 0.5
# Probability that a text with no toxic sentence is labelled toxic, so that label noise does not inflate its weights.
_LEAK_PROBABILITY = 0.005
_INITIAL_CONTEXT_GAIN = 10
_GAIN_PENALTY = 0.02
# A feature is exclusive to toxic texts if at most this fraction of the texts containing it are labelled non-toxic.
_LABEL_NOISE_RATE = 0.01
# Expected number of features allowed to appear exclusive by chance.
_FALSE_DISCOVERY_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted hashes of the active `features`, their `weights`, and the `bias` (log-odds of a sentence with none).

    A sentence's weights are scaled by 1 + `context_gain` times the document's per-word weight from other sentences.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    context_gain: float = 0.0

    def assess(self, texts: pa.Array) -> pa.StructArray:
        sentences = _Sentences.of(texts)
        sentence_idx, feature_idx = sentences.occurrences(self.features)
        evidence = np.bincount(
            sentence_idx, self.weights[feature_idx], len(sentences.text)
        )
        context = _context_evidence(
            evidence, sentences.text, np.diff(sentences.words.bounds)
        )
        hazards = np.logaddexp(
            0, self.bias + evidence * (1 + self.context_gain * context)
        )
        scores = -np.expm1(
            -np.bincount(sentences.text, hazards, len(texts)).astype(float)
        )

        max_hazards = np.zeros(len(texts))
        np.maximum.at(max_hazards, sentences.text, hazards)
        is_candidate = hazards >= np.minimum(np.log(2), max_hazards[sentences.text])
        offending_idx = np.flatnonzero(is_candidate & (scores[sentences.text] >= 0.5))
        start, end = sentences.words.code_point_spans(
            sentences.bounds[offending_idx], sentences.bounds[offending_idx + 1] - 1
        )
        spans = to_struct_array(
            start=start, end=end, score=-np.expm1(-hazards[offending_idx])
        )
        offending = to_list_array(
            spans,
            np.searchsorted(sentences.text[offending_idx], np.arange(len(texts) + 1)),
        )
        return to_struct_array(
            score=scores,
            predicted=(scores >= 0.5).astype(np.int32),
            offending=offending,
        )


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1), `predicted` (1 if the score is at least 0.5) and `offending` sentences, without a shuffle.

    Offending sentences score at least 0.5 on their own. If a toxic document has none, its highest-scoring sentences
    are used. Each span runs from the first word to the last, in code points, with an exclusive end. A text that is
    null or has no words scores 0.
    """
    return with_struct_fields(docs, apply_text_udf(model.assess, _RESULT_SCHEMA))


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    rows_per_class: int = 4000,
    max_bytes: int = 32 << 20,
    max_features: int = 5000,
) -> ToxicityModel:
    """Train on a sample of at most `rows_per_class` full documents per class and `max_bytes` of text in total.

    The sample is collected to the driver for fitting. With no toxic examples, the model never predicts toxic.
    """
    with ScratchSpace(docs.sparkSession) as scratch:
        sample = stratified_sample(docs, labels, label, rows_per_class, scratch)
        # Deduplicate, or a heavily duplicated toxic text would make all of its words look toxic.
        sample = sample.groupBy("text", "label", "weight").agg(
            F.min("draw").alias("draw")
        )
        remaining_bytes, selected_draws = max_bytes, []
        for draw, size in sorted(sample.select("draw", octet_length("text")).collect()):
            if size <= remaining_bytes:
                remaining_bytes -= size
                selected_draws.append(draw)
        selected_df = docs.sparkSession.createDataFrame(
            pa.table({"draw": pa.array(selected_draws, pa.int64())})
        )
        examples = sample.join(broadcast(selected_df), "draw").orderBy("draw").toArrow()
    return fit_noisy_or(examples, max_features)


def fit_noisy_or(examples: pa.Table, max_features: int = 5000) -> ToxicityModel:
    """Maximize the likelihood of each `text`'s `label` using projected gradient ascent with a sparsity penalty.

    Toxic words tend to co-occur, so a few of them could explain every label. To retain the rest, each word that is
    common in toxic texts and absent from non-toxic ones is also added as a single-word toxic example.
    """
    texts = examples["text"]
    is_toxic = examples["label"].to_numpy() == 1
    if not is_toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    feature_counts = _FeatureCounts.of(texts, is_toxic)
    features = feature_counts.suspects(max_features)
    toxic_words = _find_discriminative_words(texts, is_toxic, feature_counts)
    sample_weights = np.append(
        examples["weight"].to_numpy() / examples["weight"].to_numpy().min(),
        np.ones(len(toxic_words)),
    )
    is_toxic = np.append(is_toxic, np.ones(len(toxic_words), bool))
    bags = _SentenceBags.of(
        pa.chunked_array([*texts.chunks, pa.array(toxic_words, texts.type)]),
        features,
        is_toxic,
        sample_weights,
    )

    # The last two parameters are the bias and the logarithm of the context gain.
    initial_odds = is_toxic.sum() / (1 + sample_weights @ bags.sentences)
    parameters = np.append(
        np.zeros(len(features)), np.log([initial_odds, _INITIAL_CONTEXT_GAIN])
    )
    weights = parameters[:-2]
    momentum = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, _TRAINING_STEPS + 1):
        bias = parameters[-2]
        gain = np.exp(parameters[-1])
        weight_grad, bias_grad, log_gain_grad = bags.gradient(weights, bias, gain)
        weight_grad = weight_grad - _SPARSITY / np.sqrt(1 + weights)
        scalar_grads = (
            bias_grad + _UNEXPLAINED_THRESHOLD * np.tanh(-bias / 2),
            log_gain_grad - _GAIN_PENALTY * gain,
        )
        gradient = np.append(
            weight_grad * ((weights > 0) | (weight_grad > 0)), scalar_grads
        )
        momentum = 0.8 * momentum + 0.2 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        # The shared term damps updates to weak features, so that strong features explain a document first.
        direction = momentum / np.sqrt(
            second_moment + 0.1 * second_moment.max() + 1e-12
        )
        parameters += (
            _LEARNING_RATE * min(1, 3 - 3 * step / _TRAINING_STEPS) * direction
        )
        np.maximum(weights, 0, out=weights)
    bias = float(parameters[-2])
    gain = float(np.exp(parameters[-1]))
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias, gain)


def _context_evidence(
    evidence: np.ndarray, text_idx: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """For each sentence, sum the evidence of the other sentences in its text and divide by the text's word count."""
    return (
        np.bincount(text_idx, evidence, len(word_counts))[text_idx] - evidence
    ) / word_counts[text_idx]


@dataclass(frozen=True)
class _Sentences:
    """Sentence `i` holds the words `bounds[i]:bounds[i + 1]` and belongs to `text[i]`."""

    words: TokenizedTexts
    bounds: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _Sentences:
        words = tokenize_alphanumeric(texts)
        delimiter_offsets = np.flatnonzero(
            byte_membership_mask(words.buffer, _SENTENCE_DELIMITERS)
        )
        next_word_idx = np.append(0, np.searchsorted(words.starts, delimiter_offsets))
        bounds = next_word_idx[np.diff(next_word_idx, prepend=-1) > 0]
        return cls(
            words, bounds, np.searchsorted(words.bounds, bounds[:-1], "right") - 1
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every word and stem. Consecutive repeats of a word count once."""
        sentence_idx = segment_ids(self.bounds)
        word_hashes = self.words.hashes()
        prefixes = self.words.heads(max(_STEM_BYTES))
        is_run_start = word_hashes != np.roll(word_hashes, 1)
        is_run_start[self.bounds[:-1]] = True
        lengths = self.words.lengths * is_run_start
        sentences = [sentence_idx[is_run_start]]
        hashes = [word_hashes[is_run_start]]
        for size in _STEM_BYTES:
            eligible_idx = np.flatnonzero(lengths >= size)
            sentences.append(sentence_idx[eligible_idx])
            hashes.append(mix64(prefixes[eligible_idx] << np.uint64(64 - 8 * size)))
        return np.concatenate(sentences), np.concatenate(hashes)

    def occurrences(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and vocabulary index of every feature found in the sorted `vocabulary`."""
        sentence_idx, hashes = self.features()
        prefilter = np.zeros(1 << 16, bool)
        prefilter[vocabulary.astype(np.uint16)] = True
        candidates = np.flatnonzero(prefilter[hashes.astype(np.uint16)])
        vocab_idx = find(hashes[candidates], vocabulary)
        return sentence_idx[candidates[vocab_idx >= 0]], vocab_idx[vocab_idx >= 0]


@dataclass(frozen=True)
class _FeatureCounts:
    """Document frequencies of the sorted `features` that recur in toxic texts. `share` is the toxic text fraction."""

    features: np.ndarray
    in_toxic: np.ndarray
    in_any: np.ndarray
    share: float

    @classmethod
    def of(cls, texts: pa.ChunkedArray, is_toxic: np.ndarray) -> _FeatureCounts:
        features, toxic_counts = np.empty(0, np.uint64), np.empty(0, np.int64)
        for hashes, counts in _iter_document_frequencies(texts, is_toxic):
            new_features = hashes[find(hashes, features) < 0]
            insert_idx = np.searchsorted(features, new_features)
            features, toxic_counts = np.insert(
                features, insert_idx, new_features
            ), np.insert(toxic_counts, insert_idx, 0)
            toxic_counts[np.searchsorted(features, hashes)] += counts
        is_recurring = toxic_counts >= min(2, is_toxic.sum())
        features, toxic_counts = features[is_recurring], toxic_counts[is_recurring]
        non_toxic_counts = (
            np.append(counts, 0)[find(features, hashes)]
            for hashes, counts in _iter_document_frequencies(texts, ~is_toxic)
        )
        return cls(
            features,
            toxic_counts,
            sum(non_toxic_counts, toxic_counts),
            is_toxic.sum() / (len(texts) + 1),
        )

    @property
    def beyond_chance(self) -> float:
        """Minimum document frequency for a toxic-only feature to be significant, corrected for multiple testing."""
        return np.log(_FALSE_DISCOVERY_RATE / max(1, len(self.features))) / np.log(
            self.share
        )

    def suspects(self, max_features: int) -> np.ndarray:
        """Return the features most strongly associated with toxic texts, sorted by hash."""
        std_dev = np.sqrt((self.in_any + 2) * self.share * (1 - self.share))
        z_scores = (self.in_toxic - self.share * self.in_any) / std_dev
        top_idx = np.argsort(-z_scores, kind="stable")[:max_features]
        return np.sort(self.features[top_idx[z_scores[top_idx] > 0]])

    def exclusive(self) -> np.ndarray:
        """Return the sorted features that occur in many toxic texts and almost no non-toxic ones."""
        return self.features[
            self.in_toxic
            >= np.maximum(self.beyond_chance, (1 - _LABEL_NOISE_RATE) * self.in_any)
        ]


def _find_discriminative_words(
    texts: pa.ChunkedArray, is_toxic: np.ndarray, feature_counts: _FeatureCounts
) -> list[str]:
    """Return the words that, along with all their stems, are exclusive to toxic texts.

    Each word must also occur in many distinct contexts, which excludes words that only recur in near-duplicate texts.
    """
    exclusive_features = feature_counts.exclusive()
    contexts_by_word = defaultdict(set)
    for chunk in iter_slices(texts):
        words = tokenize_alphanumeric(
            texts[chunk].combine_chunks().filter(pa.array(is_toxic[chunk]))
        )
        word_hashes = words.hashes()
        word_idx, hashes = _Sentences(
            words, np.arange(len(word_hashes) + 1), segment_ids(words.bounds)
        ).features()
        context_hashes = mix64(np.roll(word_hashes, 1)) ^ np.roll(word_hashes, -1)
        for i in np.flatnonzero(
            np.bincount(
                word_idx, find(hashes, exclusive_features) < 0, len(word_hashes)
            )
            == 0
        ):
            contexts_by_word[
                words.buffer[words.starts[i] : words.ends[i]].decode()
            ].add(context_hashes[i])
    return sorted(
        word
        for word, contexts in contexts_by_word.items()
        if len(contexts) >= feature_counts.beyond_chance
    )


def _iter_document_frequencies(
    texts: pa.ChunkedArray, mask: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice, yield the sorted features of the texts selected by `mask` and their document frequencies."""
    for chunk in iter_slices(texts):
        sentences = _Sentences.of(
            texts[chunk].combine_chunks().filter(pa.array(mask[chunk]))
        )
        sentence_idx, hashes = sentences.features()
        unique_idx = np.unique(
            hashes ^ mix64(sentences.text[sentence_idx]), return_index=True
        )[1]
        yield np.unique(hashes[unique_idx], return_counts=True)


@dataclass(frozen=True)
class _SentenceBags:
    """Labelled texts as bags of sentences. `words` and `sentences` hold the per-text counts.

    Sentence `i` belongs to `text[i]`, and occurrence `j` is `feature[j]` appearing in `sentence[j]`.
    """

    is_toxic: np.ndarray
    importance: np.ndarray
    words: np.ndarray
    sentences: np.ndarray
    text: np.ndarray
    sentence: np.ndarray
    feature: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.ChunkedArray,
        vocabulary: np.ndarray,
        is_toxic: np.ndarray,
        sample_weights: np.ndarray,
    ) -> _SentenceBags:
        chunk_arrays, sentence_offset = [], 0
        for chunk in iter_slices(texts):
            sentences = _Sentences.of(texts[chunk].combine_chunks())
            sentence_idx, feature_idx = sentences.occurrences(vocabulary)
            chunk_arrays.append(
                (
                    np.diff(sentences.words.bounds),
                    sentences.text + chunk.start,
                    sentence_idx + sentence_offset,
                    feature_idx,
                )
            )
            sentence_offset += len(sentences.text)
        word_counts, text_idx, sentence_idx, feature_idx = (
            np.concatenate(column) for column in zip(*chunk_arrays)
        )
        return cls(
            is_toxic,
            sample_weights,
            word_counts,
            np.bincount(text_idx, minlength=len(texts)),
            text_idx,
            sentence_idx,
            feature_idx,
        )

    def gradient(
        self, weights: np.ndarray, bias: float, gain: float
    ) -> tuple[np.ndarray, float, float]:
        """Return the gradient of the log-likelihood with respect to the weights, the bias and the log of the gain.

        Most sentences have no evidence. Within a text they share the same baseline terms, which are computed once.
        """
        active_idx = np.flatnonzero((weights > 0)[self.feature])
        active_sentences, inverse = np.unique(
            self.sentence[active_idx], return_inverse=True
        )
        text_idx = self.text[active_sentences]
        evidence = np.bincount(inverse, weights[self.feature[active_idx]])
        boost = gain * _context_evidence(evidence, text_idx, self.words)
        logits = bias + evidence * (1 + boost)
        hazards = np.logaddexp(0, logits)
        baseline_hazard = np.logaddexp(0, bias)

        def sum_by_text(values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(text_idx, values, len(self.words))

        baseline_counts = self.sentences - sum_by_text()
        total_hazard = np.minimum(
            _LEAK_PROBABILITY
            + sum_by_text(hazards)
            + baseline_counts * baseline_hazard,
            50,
        )
        hazard_grad = self.importance * np.where(
            self.is_toxic, 1 / np.expm1(total_hazard), -1
        )
        logit_grad = hazard_grad[text_idx] * np.exp(logits - hazards)
        baseline_grad = hazard_grad * np.exp(bias - baseline_hazard)

        # Evidence raises its own sentence's score directly, and those of the text's other sentences through context.
        context_grad = (
            gain
            * (
                baseline_grad * sum_by_text(evidence)
                + sum_by_text(logit_grad * evidence)
            )
            / np.maximum(self.words, 1)
        )
        evidence_grad = (baseline_grad + context_grad)[self.text]
        evidence_grad[active_sentences] = logit_grad * (
            1 + boost
        ) + gain * _context_evidence(logit_grad * evidence, text_idx, self.words)
        weight_grad = np.bincount(
            self.feature, evidence_grad[self.sentence], len(weights)
        )
        return (
            weight_grad,
            logit_grad.sum() + (baseline_counts * baseline_grad).sum(),
            (logit_grad * evidence * boost).sum(),
        )
