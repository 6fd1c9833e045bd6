"""Detect license notices in text using prioritized signatures.

Text is tokenized into lowercase words, so matching ignores punctuation and line breaks. A keyword prefilter
selects the candidate signatures for each text; most texts have none. When detections overlap, higher
confidence suppresses lower confidence, and at equal confidence a detection suppresses those it contains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    lit,
    sort_array,
    struct,
)

from listwright.llm.arrays import count_pairs, to_list_array
from listwright.llm.batches import with_arrow_columns, sanitize_text, with_struct_fields
from listwright.llm.license_signatures import SIGNATURES, Signature
from listwright.llm.words import LOWER_CASE_NO_PUNCTUATION_TABLE, TokenizedTexts


class Detection(NamedTuple):
    """A signature match spanning word indices `first_word` to `last_word` (zero-based, inclusive)."""

    label: str
    confidence: float
    first_word: int
    last_word: int
    phrase: str
    suppressed: bool = False


_DETECTION_SCHEMA = "label string, confidence double, first_word bigint, last_word bigint, phrase string, suppressed boolean"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES, text: str = "text"
) -> DataFrame:
    """Scan each row's full text for license signatures, without a shuffle, and add these columns:

    - `n_words`: the number of words (runs of digits, letters and non-ASCII characters);
    - `detections`: every `Detection` ordered by position, including suppressed ones;
    - `licenses`: the sorted, distinct labels of the unsuppressed detections;
    - `confidence`: the highest detection confidence, from 0 to 1.

    Null or empty texts, and texts without a notice, have no detections and a confidence of 0. Detections with
    the same span and confidence are prioritized by signature order. Existing columns with these names are replaced.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(LicenseScanner(signatures))
    schema = f"n_words bigint, detections array<struct<{_DETECTION_SCHEMA}>>"
    scanned = with_arrow_columns(
        docs, [sanitize_text(text)], lambda texts: scanner.value.scan(texts), schema
    )
    unsuppressed = F.filter("detections", lambda detection: ~detection.suppressed)
    summary = struct(
        sort_array(array_distinct(unsuppressed.label)).alias("licenses"),
        coalesce(array_max(unsuppressed.confidence), lit(0.0)).alias("confidence"),
    )
    return with_struct_fields(scanned, summary)


class LicenseScanner:
    """Matches compiled signatures against text, using an inverted keyword index as a prefilter."""

    def __init__(self, signatures: Sequence[Signature]):
        self._signatures = signatures
        self._patterns = [
            re.compile(f" (?:{signature.pattern})(?= )") for signature in signatures
        ]
        keyword_index = defaultdict(list)
        for signature_id, signature in enumerate(signatures):
            for keyword in signature.keywords.split():
                keyword_index[keyword].append(signature_id)
        self._keywords = pa.array(list(keyword_index), pa.string())
        self._opened = list(keyword_index.values())

    def scan(self, texts: pa.Array) -> tuple[np.ndarray, list[list[Detection]]]:
        """Return the word count and detections for each text."""
        words = TokenizedTexts.split(texts, LOWER_CASE_NO_PUNCTUATION_TABLE)
        keyword_ids = (
            pc.index_in(words.distinct, self._keywords)
            .fill_null(-1)
            .to_numpy()[words.ids]
        )
        candidates_by_row = defaultdict(set)
        for row, keyword_id, _ in zip(
            *count_pairs(words.rows[keyword_ids >= 0], keyword_ids[keyword_ids >= 0])
        ):
            candidates_by_row[row].update(self._opened[keyword_id])

        detections = [[] for _ in range(len(texts))]
        for row, signature_ids in candidates_by_row.items():
            row_words = words.distinct.take(
                words.ids[words.offsets[row] : words.offsets[row + 1]]
            )
            padded = f" {pc.binary_join(to_list_array(row_words, np.array([0, len(row_words)])), ' ')[0].as_py()} "
            detections[row] = resolve(
                match for i in sorted(signature_ids) for match in self._match(i, padded)
            )
        return words.per_text, detections

    def _match(self, signature_id: int, padded: str) -> Iterable[Detection]:
        signature = self._signatures[signature_id]
        word_idx = 0
        prev_start = 0
        for match in self._patterns[signature_id].finditer(padded):
            word_idx = word_idx + padded.count(" ", prev_start, match.start())
            prev_start = match.start()
            phrase = match[0][1:]
            yield Detection(
                signature.label,
                signature.confidence,
                word_idx,
                word_idx + phrase.count(" "),
                phrase,
            )


def resolve(detections: Iterable[Detection]) -> list[Detection]:
    """Mark detections as suppressed if they overlap a higher-confidence one or lie within one of equal confidence.

    Only unsuppressed detections suppress others. Input must be in signature order; output is sorted by position.
    """
    unsuppressed_by_word = defaultdict(list)
    resolved = []
    for detection in sorted(
        detections, key=lambda d: (-d.confidence, d.first_word - d.last_word)
    ):
        span = range(detection.first_word, detection.last_word + 1)
        suppressed = any(
            other.confidence > detection.confidence
            or other.first_word <= span[0] <= span[-1] <= other.last_word
            for word_idx in span
            for other in unsuppressed_by_word[word_idx]
        )
        resolved.append(detection._replace(suppressed=suppressed))
        if not suppressed:
            for word_idx in span:
                unsuppressed_by_word[word_idx].append(detection)
    return sorted(resolved, key=lambda d: d.first_word)
