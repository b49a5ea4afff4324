from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpora import (
    to_multiset,
    create_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from wearwatch.llm.merkle import (
    compare_trees,
    compare_versions,
    fingerprint_documents,
    build_merkle_tree,
)

SHORT_TEXTS = st.text("a#é\n", max_size=10)


@given(old=SHORT_TEXTS, new=SHORT_TEXTS)
def test_root_hashes_match_iff_texts_match_and_leaves_cover_text(old, new):
    tree = build_merkle_tree(old)
    assert (tree.digest == build_merkle_tree(new).digest) == (old == new)
    assert (
        "".join(
            old[leaf.start : leaf.end]
            for section in tree.children
            for leaf in section.children
        )
        == old
    )
    assert compare_trees(tree, tree) == {"likeness": 1, "removed": [], "added": []}
    forward_diff = compare_trees(tree, build_merkle_tree(new))
    reverse_diff = compare_trees(build_merkle_tree(new), tree)
    assert 0 <= forward_diff["likeness"] == reverse_diff["likeness"] <= 1


def test_tree_diff_locates_edits():
    lines = generate_text(1, 2400).splitlines(keepends=True)
    old = "".join(lines)
    new = "".join(
        [*lines[:20], "inserted\n", *lines[20:150], "changed\n", *lines[152:]]
    )
    old_tree = build_merkle_tree(old)
    new_tree = build_merkle_tree(new)
    diff = compare_trees(old_tree, new_tree)
    assert [old[span["start"] : span["end"]] for span in diff["removed"]] == [
        lines[150] + lines[151]
    ]
    assert [new[span["start"] : span["end"]] for span in diff["added"]] == [
        "inserted\n",
        "changed\n",
    ]
    assert diff["likeness"] == 1 - (len(lines[150] + lines[151]) + 17) / len(old + new)
    changed_digests = {section.digest for section in old_tree.children} - {
        section.digest for section in new_tree.children
    }
    assert len(changed_digests) <= 4 < len(old_tree.children)


@given(st.text("aé .!?。\r", min_size=1, max_size=10))
def test_sentences_cover_long_paragraph(fragment):
    text = fragment * 201 + "\n"
    (paragraph,) = build_merkle_tree(text).children[0].children
    assert "".join(text[leaf.start : leaf.end] for leaf in paragraph.children) == text


def test_tree_diff_locates_edit_in_text_without_newlines(spark):
    sentences = [f"{line} " for line in generate_text(1, 240).splitlines()]
    old = "".join(sentences)
    new = "".join([*sentences[:7], "Changed! ", *sentences[8:]])
    diff = compare_trees(build_merkle_tree(old), build_merkle_tree(new))
    assert [old[span["start"] : span["end"]] for span in diff["removed"]] == [
        sentences[7]
    ]
    assert [new[span["start"] : span["end"]] for span in diff["added"]] == ["Changed! "]
    (paragraph,) = (
        fingerprint_documents(create_corpus_df(spark, [(1, old)]))
        .first()
        .sections[0]
        .paragraphs
    )
    assert [old[leaf.start : leaf.end] for leaf in paragraph.sentences] == sentences


def test_blank_lines_and_headings_end_sections():
    text = "intro\n\nbody\n# Heading"
    sections = [
        text[section.start : section.end]
        for section in build_merkle_tree(text).children
    ]
    assert sections == ["intro\n\n", "body\n", "# Heading"]


def test_fingerprint_documents_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    results = fingerprint_documents(create_corpus_df(spark, rows)).collect()
    end_offsets = (
        row.sections[-1].paragraphs[-1].end if row.sections else 0 for row in results
    )
    assert to_multiset(
        (row.doc_id, row.fingerprint, end) for row, end in zip(results, end_offsets)
    ) == to_multiset(
        (doc_id, build_merkle_tree(text or "").digest.hex(), len(text or ""))
        for doc_id, text, _ in rows
    )
    assert fingerprint_documents(create_corpus_df(spark, [])).count() == 0


def test_compare_versions_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    docs = create_corpus_df(spark, rows).selectExpr(
        "*", "text AS same", "string(NULL) AS fingerprint"
    )
    result_df = compare_versions(docs, ["same", "fingerprint"])
    columns = [
        "doc_id",
        "versions.same.sha256",
        "versions.same.likeness",
        "versions.fingerprint.likeness",
    ]
    assert to_multiset(result_df.select(*columns)) == to_multiset(
        (doc_id, sha256((text or "").encode()).hexdigest(), 1.0, float(not text))
        for doc_id, text, _ in rows
    )
    assert compare_versions(docs.limit(0), ["same"]).count() == 0
