"""Document fingerprinting using a Merkle tree of sections and paragraphs.

Equal root hashes mean identical texts. When roots differ, the comparison descends only into the sections that differ
and reports their unmatched paragraphs as edits. Long paragraphs are further split into sentences, so edits can be
located even in text without newlines.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wearwatch.llm.chunks import chunks, map_texts
from wearwatch.llm.corpus import select_texts

_PARAGRAPH_PATTERN = re.compile(r"[^\n]+\n*|\n+")
_SENTENCE_PATTERN = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_LONG_PARAGRAPH_CHARS = 200
_DIGEST_BYTES = 16

# Content-defined chunking: on average, one in this many paragraphs ends a section, even in text without headings.
_SECTION_PARAGRAPHS = 8

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_NODE_FIELDS = "digest: binary, start: long, end: long"
_SECTIONS_TYPE = f"array<struct<digest: binary, paragraphs: array<struct<{_NODE_FIELDS}, sentences: array<struct<{_NODE_FIELDS}>>>>>>"


class Node(NamedTuple):
    """A Merkle tree node for a sentence, paragraph, section or document, spanning code points ``[start, end)``."""

    digest: bytes
    start: int
    end: int
    children: Sequence["Node"] = ()


def _build_branch(level_prefix: bytes, children: Sequence[Node]) -> Node:
    digest = sha256(
        level_prefix + b"".join(child.digest for child in children)
    ).digest()[:_DIGEST_BYTES]
    return (
        Node(digest, children[0].start, children[-1].end, children)
        if children
        else Node(digest, 0, 0)
    )


def _build_leaf(match: re.Match) -> Node:
    return Node(
        sha256(b"p" + match[0].encode()).digest()[:_DIGEST_BYTES], *match.span()
    )


def _build_paragraph_node(match: re.Match) -> Node:
    if len(match[0]) <= _LONG_PARAGRAPH_CHARS:
        return _build_leaf(match)
    return _build_branch(
        b"l",
        list(map(_build_leaf, _SENTENCE_PATTERN.finditer(match.string, *match.span()))),
    )


def build_merkle_tree(text: str) -> Node:
    """Build the Merkle tree for ``text`` and return its root.

    A paragraph is a line plus its trailing newlines. A section ends at a blank line, before a ``#`` heading, or at a
    content-defined boundary based on the paragraph digest, so an edit never shifts the boundaries of other sections.
    """
    sections, paragraphs = [], []
    for match in _PARAGRAPH_PATTERN.finditer(text):
        paragraphs.append(_build_paragraph_node(match))
        is_boundary = (
            match[0].endswith("\n\n")
            or text.startswith("#", match.end())
            or match.end() == len(text)
        )
        if is_boundary or paragraphs[-1].digest[0] % _SECTION_PARAGRAPHS == 0:
            sections.append(_build_branch(b"s", paragraphs))
            paragraphs = []
    return _build_branch(b"d", sections)


def _find_unmatched_nodes(
    nodes: Sequence[Node], other_nodes: Sequence[Node]
) -> list[Node]:
    digest_counts = Counter(node.digest for node in other_nodes)
    unmatched = []
    for node in nodes:
        digest_counts[node.digest] -= 1
        if digest_counts[node.digest] < 0:
            unmatched.append(node)
    return unmatched


def _expand_nodes(nodes: Sequence[Node]) -> list[Node]:
    """Replace each node with its children, keeping leaves and dropping the root of an empty text."""
    return [child for node in nodes if node.end for child in node.children or [node]]


def _leaves_to_spans(leaves: Sequence[Node]) -> list[dict]:
    spans = []
    for leaf in leaves:
        if spans and spans[-1]["end"] == leaf.start:
            spans[-1]["end"] = leaf.end
        else:
            spans.append({"start": leaf.start, "end": leaf.end})
    return spans


def compare_trees(old: Node, new: Node) -> dict:
    """Diff two Merkle trees.

    Returns the spans ``removed`` from the old text and ``added`` to the new one, plus the similarity ``likeness``: the
    fraction of both texts' code points outside those spans. Moved leaves do not count as edits, and two empty texts
    have a similarity of 1.
    """
    removed, added = _find_unmatched_nodes([old], [new]), _find_unmatched_nodes(
        [new], [old]
    )
    for _ in ("sections", "paragraphs", "sentences"):
        removed, added = _expand_nodes(removed), _expand_nodes(added)
        removed, added = _find_unmatched_nodes(removed, added), _find_unmatched_nodes(
            added, removed
        )
    edited_chars = sum(node.end - node.start for node in (*removed, *added))
    return {
        "likeness": 1 - edited_chars / max(old.end + new.end, 1),
        "removed": _leaves_to_spans(removed),
        "added": _leaves_to_spans(added),
    }


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Compute each document's Merkle fingerprint without a shuffle.

    Returns ``doc_id``, the hex-encoded root hash as ``fingerprint``, and the tree's ``sections``. Null text has the
    same fingerprint as empty text and no sections.
    """

    def serialize_section(section: Node) -> dict:
        paragraphs = [
            (*node[:3], [sentence[:3] for sentence in node.children])
            for node in section.children
        ]
        return {"digest": section.digest, "paragraphs": paragraphs}

    def fingerprint_chunk(chunk: pa.Array) -> dict:
        trees = [build_merkle_tree(text) for text in chunk.to_pylist()]
        return {
            "fingerprint": [tree.digest.hex() for tree in trees],
            "sections": [
                [serialize_section(section) for section in tree.children]
                for tree in trees
            ],
        }

    return map_texts(
        select_texts(docs),
        fingerprint_chunk,
        f"fingerprint string, sections {_SECTIONS_TYPE}",
    )


def compare_versions(docs: DataFrame, version_cols: Sequence[str]) -> DataFrame:
    """Compare each row's ``text`` with the texts in ``version_cols``, without a shuffle.

    Returns ``doc_id``, the text's ``n_chars`` and ``fingerprint``, and ``versions``: one struct per version column
    with its ``fingerprint``, its full-text ``sha256``, and ``likeness``, ``removed`` and ``added`` from
    ``compare_trees``. A null version is treated as empty text.
    """
    version_type = f"struct<fingerprint: string, sha256: string, likeness: double, removed: {_SPANS_TYPE}, added: {_SPANS_TYPE}>"
    fields = ", ".join(f"`{name}`: {version_type}" for name in version_cols)
    schema = StructType.fromDDL(
        f"doc_id long, n_chars long, fingerprint string, versions struct<{fields}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def diff_version(base_tree: Node, text: str) -> dict:
        version_tree = build_merkle_tree(text)
        digests = {
            "fingerprint": version_tree.digest.hex(),
            "sha256": sha256(text.encode()).hexdigest(),
        }
        return digests | compare_trees(base_tree, version_tree)

    def compare_row(row: dict) -> dict:
        tree = build_merkle_tree(row["text"])
        diffs = {
            name: diff_version(tree, text)
            for name, text in zip(version_cols, row["others"])
        }
        return {
            "doc_id": row["doc_id"],
            "n_chars": tree.end,
            "fingerprint": tree.digest.hex(),
            "versions": diffs,
        }

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 2**20):
            yield pa.RecordBatch.from_pylist(
                [compare_row(row) for row in chunk.to_pylist()], arrow_schema
            )

    versions_sql = ", ".join(
        f"coalesce(make_valid_utf8(cast(`{name}` AS string)), '')"
        for name in version_cols
    )
    return select_texts(docs, f"array({versions_sql}) AS others").mapInArrow(
        compare_batches, schema
    )
