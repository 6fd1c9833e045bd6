"""Test license signature matching and resolution of overlapping detections. All notices are synthetic."""

import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from listwright.llm import jobs
from listwright.llm.license_signatures import SIGNATURES, Signature
from listwright.llm.licenses import LicenseScanner, scan_licenses
from tests.llm.texts import lower

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under the Apache License,\nVersion 2.0.": ["apache-2.0"],
    "See <http://www.apache.org/licenses/LICENSE-2.0>.": ["apache-2.0"],
    "Released under the MIT License. All rights reserved.": [
        "all-rights-reserved",
        "mit",
    ],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
    "the GNU Affero General Public License": ["agpl"],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "Neither the name of Made Up Ltd. nor its staff may be used to endorse or promote": [
        "bsd-3-clause"
    ],
    "Copyright (c) 2020. Tous droits réservés.": ["all-rights-reserved", "copyright"],
    "Please submit license plates to the general public; the apache flew.": [],
    "a permit license, an émit license, the mit licenses": [],
}


def test_notices_get_most_specific_label(documents):
    docs = documents(NOTICES, "licenses", "detections", "n_words")
    scanned = scan_licenses(docs.union(docs)).collect()
    assert len(scanned) == 2 * len(NOTICES)
    for row in scanned:
        assert row.licenses == NOTICES[row.text]
        assert (0 < row.confidence <= 1) if row.licenses else row.confidence == 0


@settings(deadline=None, max_examples=5, database=None)
@given(data=st.data())
@pytest.mark.parametrize("first", range(0, len(SIGNATURES), 25))
def test_keyword_prefilter_has_no_false_negatives(first, data):
    for signature in SIGNATURES[first : first + 25]:
        phrase = data.draw(
            st.from_regex(signature.pattern.replace("[^ ]", "x"), fullmatch=True)
        )
        _, [detections] = LicenseScanner([signature]).scan(
            pa.array([f"see: {phrase}."])
        )
        assert [
            (detection.label, detection.first_word) for detection in detections
        ] == [(signature.label, 1)], phrase


def test_overlaps_resolve_by_priority_then_containment_then_order():
    signatures = [
        Signature("inner", "b", "b", 0.5),
        Signature("outer", "b", "a b c", 0.5),
        Signature("tied", "b", "a b c", 0.5),
        Signature("crossing", "c", "c d", 0.5),
        Signature("weak", "f", "e f g", 0.4),
        Signature("strong", "f", "f", 0.9),
    ]
    _, [detections] = LicenseScanner(signatures).scan(pa.array(["a b c d e f g"]))
    assert len(detections) == 6
    assert [
        detection.label for detection in detections if not detection.suppressed
    ] == ["outer", "crossing", "strong"]


def test_job_reports_every_base_license_mention(spark, corpus_dir, odd_texts):
    mentions = "MIT license mit_license; Lesser General\nPublic License, apache LICENSE 2.0, mit licensed, MIT licence"
    texts = [
        *odd_texts,
        *NOTICES,
        mentions,
        f"{odd_texts[-1]} {mentions}",
        "mit license " * 3000,
    ]
    for row in jobs.license_notices(
        spark, corpus_dir(documents=enumerate(texts))
    ).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(texts[row.doc_id]))
        matches = [
            (start, label)
            for phrase, label in (
                (phrase.split(), label)
                for phrase, label in jobs.BASE_LICENSE_PHRASES.items()
            )
            for start in range(len(words))
            if words[start : start + len(phrase)] == phrase
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:5] == (
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
