import re
from collections import Counter

import pyarrow.parquet as pq

from tests.llm.corpora import (
    assert_columns_preserved,
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import override_size_limits, sample_dir
from wearwatch.llm.quality import QualityRules, apply_quality_rules, evaluate_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOOTER = "Visit us again in 2024, dear reader!"
MENU = generate_text("menu", 80, line_words=40)


def reference_base_metrics(text):
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def make_site_rows():
    """Return rows where host ``a`` repeats a menu and footer variants, and host ``b``'s footer is just within its limit."""
    footer_variants = [
        FOOTER,
        FOOTER.upper(),
        "  visit us  again in 1999 -- dear reader\r",
    ]
    rows = [
        (i, f"{generate_text(i, 60)}\n{footer_variants[i % 3]}\n", "a")
        for i in range(11)
    ]
    rows += [(100 + i, f"{MENU}\n{generate_text(100 + i, 10)}", "a") for i in range(11)]
    rows += [
        (200 + i, f"{FOOTER}\n{generate_text(200 + i, 60)}\n{FOOTER}", "b")
        for i in range(10)
    ]
    rows += [(300 + i, generate_text("copied", 60), "a") for i in range(40)]
    rows += [
        (400 + i, f"{FOOTER}\n{generate_text(400 + i, 60)}", None) for i in range(11)
    ]
    return rows


def test_base_metrics_match_reference(spark):
    sample = pq.read_table(f"{sample_dir('sf0.01')}/documents.parquet").to_pylist()
    rows = (
        make_edge_case_rows()
        + [(row["doc_id"], row["text"], row["source"]) for row in sample]
        + [(-5, "a a a a b c " * 3)]
    )
    results = evaluate_quality(create_corpus_df(spark, rows)).collect()
    assert to_multiset(row[:7] for row in results) == to_multiset(
        (row[0], *reference_base_metrics(row[1] or "")) for row in rows
    )
    assert not any(row.kept for row in results if row.base_failed)
    assert sum(row.kept for row in results) > 0.99 * sum(
        not row.base_failed for row in results
    )


def test_removes_lines_over_host_limit_and_rejects_mostly_boilerplate_documents(spark):
    with override_size_limits(spark):
        actual = {
            row.doc_id: (row.kept, row.removed_lines)
            for row in evaluate_quality(
                create_corpus_df(spark, make_site_rows())
            ).collect()
        }
    expected = [(True, [5]), (False, [0, 1]), (True, []), (True, []), (True, [0])]
    assert actual == {row[0]: expected[row[0] // 100] for row in make_site_rows()}


def test_boilerplate_limit_scales_with_host_size_up_to_cap(spark):
    docs = create_corpus_df(
        spark,
        [(i, generate_text(i, 50) + f"\n{FOOTER}" * (i < 20)) for i in range(100)],
    )

    def count_modified_docs(**limits):
        return (
            evaluate_quality(docs, QualityRules(**limits))
            .where("size(removed_lines) > 0")
            .count()
        )

    assert [
        count_modified_docs(host_share=0.19),
        count_modified_docs(host_share=0.2),
        count_modified_docs(host_share=0.2, highest_limit=19),
    ] == [20, 0, 20]


def test_only_boilerplate_is_removed_from_retained_rows(spark):
    docs = create_corpus_df(spark, make_site_rows() + make_edge_case_rows())
    cleaned_df = apply_quality_rules(docs)
    expected = [(i, generate_text(i, 60) + "\n") for i in range(11)]
    expected += [row[:2] for row in make_site_rows() if 200 <= row[0] < 400]
    expected += [(400 + i, generate_text(400 + i, 60)) for i in range(11)]
    expected += [
        row[:2]
        for row in make_edge_case_rows()
        if not reference_base_metrics(row[1] or "")[-1]
    ]
    assert to_multiset(cleaned_df.select("doc_id", "text", "n_chars")) == to_multiset(
        (*row, len(row[1])) for row in expected
    )
    assert_columns_preserved(cleaned_df, docs)


def test_empty_or_all_null_input_returns_no_rows(spark):
    assert evaluate_quality(create_corpus_df(spark, [])).count() == 0
    assert (
        apply_quality_rules(create_corpus_df(spark, [(None, None, None)])).count() == 0
    )
