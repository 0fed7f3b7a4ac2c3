"""Finding personal data by weak supervision.

Mail addresses, IP addresses, card numbers and international phone numbers are certain from their form. Everything
else, such as names, local phone numbers, streets and credentials, starts as a doubtful span (`pii_patterns`). Labelers
that use patterns, gazetteers and context vote on those spans (`pii_labelers`). Their reliabilities are estimated from
all votes in the corpus, and the probabilities that follow train the classifier that decides. No text is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    exists,
    inline,
    transform,
    xxhash64,
)

from touchline.llm.arrays import segment_ids
from touchline.llm.frames import to_struct_array, apply_text_udf, with_struct_fields
from touchline.llm.pii_labelers import LABELERS, Candidate, Labeler
from touchline.llm.pii_patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    AMBIGUOUS_PATTERNS,
    matches,
)
from touchline.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    sigmoid,
    vote_weights,
)
from touchline.sources.scratch import ScratchSpace

HIGH_CONFIDENCE_KINDS = tuple(pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS)
PII_KINDS = tuple(
    dict.fromkeys(
        pattern.kind for pattern in HIGH_CONFIDENCE_PATTERNS + AMBIGUOUS_PATTERNS
    )
)

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, probability: double>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "probability": pa.float64(),
    }
)
_EVIDENCE_TYPE = pa.struct(
    {"kind": pa.string(), "votes": pa.list_(pa.int8()), "traits": pa.list_(pa.int64())}
)

Span = tuple[str, int, int, float]


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a span's labeler votes and hashed features. `accuracies` has one entry per labeler."""

    labelers: Sequence[Labeler]
    accuracies: np.ndarray
    by_vote: list[float]
    by_trait: dict[int, float]

    def probability(self, span: Candidate) -> float:
        vote_score = sum(
            weight * labeler(span)
            for weight, labeler in zip(self.by_vote, self.labelers)
        )
        return float(
            sigmoid(
                vote_score
                + sum(
                    self.by_trait.get(feature, 0.0) for feature in _hash_features(span)
                )
            )
        )

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row, text, matched in matches(
            texts, HIGH_CONFIDENCE_PATTERNS + AMBIGUOUS_PATTERNS
        ):
            scored_spans = [
                (
                    *span,
                    (
                        1.0
                        if span[0] in HIGH_CONFIDENCE_KINDS
                        else self.probability(Candidate.at(text, *span))
                    ),
                )
                for span in matched
            ]
            covered = bytearray(len(text))
            for kind, start, end, probability in sorted(
                scored_spans, key=lambda span: -span[3]
            ):
                if kind in HIGH_CONFIDENCE_KINDS or (
                    probability > 0.5 and covered.find(1, start, end) < 0
                ):
                    covered[start:end] = b"\1" * (end - start)
                    spans_by_row[row].append((kind, start, end, probability))
            spans_by_row[row].sort(key=lambda span: (PII_KINDS.index(span[0]), span[1]))
        return spans_by_row


def with_personal_data(
    docs: DataFrame, classifier: SpanClassifier, redact: bool = False
) -> DataFrame:
    """Add the `spans` of personal data, and with `redact` also the text with `[KIND]` in their place, as `redacted`.

    A span has a `kind`, a `start` and an exclusive `end` in code points, and a `probability`. Spans come in the order
    of `KINDS`, then by start. Certain ones all stay, even where different kinds overlap. A doubtful one needs more
    than 0.5 and must overlap no likelier span; in a tie the kind listed first wins. Null and empty texts have none.
    """

    def detect_pii(texts: pa.Array) -> pa.StructArray:
        spans = classifier.spans(texts)
        fields = {"spans": pa.array(spans, pa.list_(_SPAN_TYPE))}
        if redact:
            fields["redacted"] = pa.array(
                map(_redact_spans, texts.to_pylist(), spans), pa.string()
            )
        return to_struct_array(**fields)

    return with_struct_fields(
        docs,
        apply_text_udf(
            detect_pii, f"{_SPANS_SCHEMA}, redacted string" if redact else _SPANS_SCHEMA
        ),
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def train_span_classifier(
    docs: DataFrame,
    labelers: Sequence[Labeler] = LABELERS,
    per_stratum: int = 200,
    max_examples: int = 100_000,
) -> SpanClassifier:
    """Estimate labeler accuracies from all ambiguous spans in `docs` and fit the classifier on a stratified sample.

    The sample has about `per_stratum` distinct spans per kind and vote pattern, so that rare patterns are represented,
    and at most `max_examples` in total. If there are no spans, the classifier falls back to a majority vote.
    """

    def extract_evidence(texts: pa.Array) -> pa.Array:
        evidence = [[] for _ in range(len(texts))]
        for row, text, matched in matches(texts, AMBIGUOUS_PATTERNS):
            spans = (Candidate.at(text, *span) for span in matched)
            evidence[row] = [
                (
                    span.kind,
                    [labeler(span) for labeler in labelers],
                    _hash_features(span),
                )
                for span in spans
            ]
        return pa.array(evidence, pa.list_(_EVIDENCE_TYPE))

    evidence_col = apply_text_udf(
        extract_evidence,
        "array<struct<kind: string, votes: array<tinyint>, traits: array<bigint>>>",
    )
    labeled_spans = (
        docs.select(evidence_col.alias("spans"))
        .select(inline("spans"))
        .where(exists("votes", lambda vote: vote != 0))
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        spans = scratch.save(labeled_spans.groupBy("kind", "votes", "traits").count())
        # Safe to collect: the size of this table is bounded by the number of labelers, regardless of corpus size.
        strata = spans.groupBy("kind", "votes").agg(
            F.sum("count").alias("spans"), F.count("*").alias("different")
        )
        patterns = sorted(strata.select("votes", "spans").collect())
        # Approximate each span's rank in a random ordering of its (kind, votes) stratum.
        sample_rank = (xxhash64("kind", "votes", "traits") / 2.0**64 + 0.5) * col(
            "different"
        )
        sampled = spans.join(broadcast(strata), ["kind", "votes"]).where(
            sample_rank < per_stratum
        )
        examples = sampled.orderBy(sample_rank).limit(max_examples).toArrow()
    votes = np.array([pattern for pattern, _ in patterns]).reshape(-1, len(labelers))
    return _fit_classifier(
        examples,
        labelers,
        estimate_accuracies(votes, np.array([count for _, count in patterns])),
    )


def _fit_classifier(
    examples: pa.Table, labelers: Sequence[Labeler], accuracies: np.ndarray
) -> SpanClassifier:
    """Train on each example both with and without its votes, so features can decide when all labelers abstain."""
    votes = (
        examples["votes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(labelers))
    )
    feature_lists = examples["traits"].combine_chunks()
    feature_hashes, feature_idx = np.unique(
        feature_lists.flatten().to_numpy(), return_inverse=True
    )
    feature_rows, (vote_rows, labeler_idx) = segment_ids(
        feature_lists.offsets.to_numpy()
    ), np.nonzero(votes)
    weights = fit_logistic(
        rows=np.concatenate([vote_rows, feature_rows, feature_rows + len(votes)]),
        features=np.concatenate([labeler_idx, np.tile(feature_idx + len(labelers), 2)]),
        values=np.concatenate(
            [votes[vote_rows, labeler_idx], np.ones(2 * len(feature_idx))]
        ),
        targets=np.tile(sigmoid(votes @ vote_weights(accuracies)), 2),
        start=np.concatenate([vote_weights(accuracies), np.zeros(len(feature_hashes))]),
    ).tolist()
    feature_weights = dict(zip(feature_hashes.tolist(), weights[len(labelers) :]))
    return SpanClassifier(
        labelers, accuracies, weights[: len(labelers)], feature_weights
    )


def _hash_features(span: Candidate) -> list[int]:
    return [crc32(feature.encode()) for feature in span.traits()]


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
