import re

import pyarrow.parquet as pq
from hypothesis import Phase, find, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    get_physical_plan,
)
from tests.support import sample_dir
from wearwatch.llm.jobs import license_report
from wearwatch.llm.license_signatures import SIGNATURES
from wearwatch.llm.licenses import MENTION_PHRASES, scan_licenses

# Synthetic license notices, mapped to the labels expected after overlap resolution.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: LGPL-2.1-or-later": ["lgpl"],
    "See the GNU Lesser General Public License, version 3.": ["lgpl"],
    "under the terms of the GNU Affero General Public License": ["agpl"],
    "Licensed under CC BY-NC-SA 4.0; all rights reserved": [
        "cc-by-nc-sa",
        "proprietary",
    ],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "This is not licensed under the MIT License but under the ISC licence.": ["isc"],
    "Er kommt mit dem Zug, and the apache helicopter has a general purpose.": [],
}


def split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def reference_mentions(text):
    words = split_words(text)
    candidates = (
        (start, phrase) for start in range(len(words)) for phrase in MENTION_PHRASES
    )
    matches = (
        (start, phrase)
        for start, phrase in candidates
        if words[start : start + len(phrase.split())] == phrase.split()
    )
    return tuple((start, MENTION_PHRASES[phrase]) for start, phrase in matches)


def reference_detections(text):
    """Apply every rule without a prefilter, then resolve overlaps by comparing all pairs of matches."""
    normalized = f" {' '.join(split_words(text))} "
    candidates = sorted(
        (
            normalized.count(" ", 0, match.start()),
            normalized.count(" ", 0, match.end()),
            rule_index,
            rule.label,
            rule.priority,
        )
        for rule_index, rule in enumerate(SIGNATURES)
        for match in re.finditer(f" ({rule.pattern})(?= )", normalized)
    )

    def suppresses(other, candidate):
        if other[4] != candidate[4]:
            return (
                other[4] > candidate[4]
                and other[0] < candidate[1]
                and candidate[0] < other[1]
            )
        return (
            other[0] <= candidate[0]
            and candidate[1] <= other[1]
            and (other[:2] != candidate[:2] or other[2] < candidate[2])
        )

    return tuple(
        candidate
        for candidate in candidates
        if candidate[3]
        and not any(suppresses(other, candidate) for other in candidates)
    )


def test_overlapping_detections_are_resolved(spark):
    results = (
        scan_licenses(create_corpus_df(spark, list(enumerate(NOTICES))))
        .orderBy("doc_id")
        .collect()
    )
    assert [[match.label for match in row.detections] for row in results] == list(
        NOTICES.values()
    )
    assert results[2].labels == ["gpl", "lgpl"] and results[6].labels == ["isc", "mit"]
    assert [row.score for row in results] == [0.8, 1.0, 0.8, 0.95, 0.8, 0.9, 0.8, 0.0]


def test_every_rule_passes_prefilter_and_scan_matches_unfiltered_reference(spark):
    fast_settings = settings(phases=[Phase.generate], database=None, derandomize=True)
    patterns = (rule.pattern.replace("[^ ]", "x") for rule in SIGNATURES)
    samples = [
        find(st.from_regex(pattern, fullmatch=True), bool, settings=fast_settings)
        for pattern in patterns
    ]
    assert len(samples) > 200
    assert [
        rule
        for rule, sample in zip(SIGNATURES, samples)
        if rule.keyword not in sample.split()
    ] == []
    texts = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet")[
        "text"
    ].to_pylist()
    texts += [*samples, " ".join(samples).upper()]
    texts += ["mit licensed, submit license; MIT_License mit\nlicense mit licenseé"]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = (
        (
            row.doc_id,
            row.n_words,
            tuple(map(tuple, row.detections)),
            tuple((mention.start, mention.label) for mention in row.mentions),
        )
        for row in scan_licenses(create_corpus_df(spark, rows)).collect()
    )
    expected = (
        (
            row[0],
            len(split_words(row[1])),
            reference_detections(row[1]),
            reference_mentions(row[1]),
        )
        for row in rows
    )
    assert to_multiset(actual) == to_multiset(expected)


def test_long_text_of_repeated_notices_is_fully_scanned(spark):
    scanned_df = scan_licenses(
        create_corpus_df(spark, [(1, "GNU Lesser General Public License. " * 30_000)])
    )
    actual = scanned_df.selectExpr(
        "size(detections)", "size(mentions)", "labels"
    ).first()
    assert tuple(actual) == (30_000, 30_000, ["gpl", "lgpl"])


def test_scan_uses_no_python_udf_or_shuffle(spark):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_physical_plan(license_report(spark, sample_dir("sf0.001"))),
    )
    assert scan_licenses(create_corpus_df(spark, [])).count() == 0
