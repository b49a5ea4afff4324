"""Quality filtering: remove per-host boilerplate lines and reject documents that lose too much content as a result."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from wearwatch.llm.chunks import flatten_strings, map_texts, segment_sums
from wearwatch.llm.corpus import (
    ROW_KEY,
    ROW_KEY_SQL,
    TEXT,
    pack_keyed_rows,
    stored,
    select_texts,
    unpack_with_text,
)
from wearwatch.operators.skew import Lookup

_SYMBOLS = b"#*$%&|<>"
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
_IGNORED_LINE_BYTES = (string.punctuation + " \t\r\v\f").encode()

_COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_LINES_SCHEMA = "lines array<struct<number: int, line_hash: long, line_chars: long>>"


class QualityRules(NamedTuple):
    """Thresholds for quality filtering and boilerplate detection.

    A line is boilerplate if the number of a host's distinct texts containing it exceeds that host's threshold:
    ``host_share`` times its distinct text count, clamped between ``lowest_limit`` and ``highest_limit``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    host_share: float = 0.01
    lowest_limit: int = 10
    highest_limit: int = 1000
    max_removed_share: float = 0.5


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as integer codes in ``[0, len(values))``."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _compute_word_stats(chunk: pa.Array) -> dict:
    tokens = pc.ascii_split_whitespace(chunk)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    doc_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    word_ids = _factorize(words)
    trigram_starts = np.flatnonzero(doc_indices[2:] == doc_indices[:-2])
    trigram_ids = doc_indices[trigram_starts]
    for position in range(3):
        trigram_ids = _factorize(
            trigram_ids * len(word_ids) + word_ids[trigram_starts + position]
        )
    is_repeat = np.zeros(len(word_ids), bool)
    is_repeat[
        trigram_starts[np.bincount(trigram_ids)[trigram_ids] > 1, None] + np.arange(3)
    ] = True
    word_offsets = np.searchsorted(doc_indices, np.arange(len(chunk) + 1))
    text_bytes, byte_offsets = flatten_strings(chunk)
    symbol_positions = np.flatnonzero(
        np.isin(np.arange(256), list(_SYMBOLS))[text_bytes]
    )
    return {
        "n_words": np.diff(word_offsets),
        "word_chars": segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, byte_offsets)),
        "n_repeat_words": segment_sums(is_repeat, word_offsets),
    }


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _hash_normalized_lines(text: str) -> list[tuple[int, int, int]]:
    """Hash lines after lowercasing, replacing digits with zero, and removing ASCII punctuation and whitespace."""
    normalized_lines = (
        text.lower()
        .encode()
        .translate(_DIGITS_TO_ZERO, _IGNORED_LINE_BYTES)
        .split(b"\n")
    )
    return [
        (line_number, xxh3_64_intdigest(line) - 2**63, len(original))
        for line_number, (line, original) in enumerate(
            zip(normalized_lines, text.split("\n"))
        )
        if line
    ]


def _profile_chunk(chunk: pa.Array) -> dict:
    texts = chunk.to_pylist()
    return _compute_word_stats(chunk) | {
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "lines": [_hash_normalized_lines(text) for text in texts],
    }


def _find_boilerplate_lines(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the lines whose document frequency exceeds their host's threshold.

    All counts use map-side partial aggregation, so no host or line becomes a hot key.
    """
    distinct_texts = profiles.selectExpr(
        "host", "text_hash", "array_distinct(lines.line_hash) AS hashes"
    ).distinct()
    threshold_sql = f"greatest({rules.lowest_limit}, least({rules.highest_limit}, {rules.host_share} * count(*))) AS most"
    host_thresholds = (
        profiles.select("host", "text_hash")
        .distinct()
        .groupBy("host")
        .agg(F.expr(threshold_sql))
    )
    line_counts = (
        distinct_texts.selectExpr("host", "explode(hashes) AS line_hash")
        .groupBy("host", "line_hash")
        .count()
    )
    frequent_lines = line_counts.where(f"count > {rules.lowest_limit}")
    return (
        frequent_lines.join(host_thresholds, "host")
        .where("count > most")
        .select("host", "line_hash")
    )


def _host_hash_expr(host_col: str) -> str:
    return f"xxhash64(`{host_col}`) AS host"


def _compute_quality_results(
    docs: DataFrame, rules: QualityRules, host_col: str
) -> DataFrame:
    keyed_texts = select_texts(
        docs, *ROW_KEY_SQL, _host_hash_expr(host_col), f"xxhash64({TEXT}) AS text_hash"
    )
    profiles = stored(
        map_texts(
            keyed_texts,
            _profile_chunk,
            ", ".join([*(f"{name} long" for name in _COUNT_COLUMNS), _LINES_SCHEMA]),
        )
    )
    lines = profiles.selectExpr(*ROW_KEY, "host", "inline(lines)")
    boilerplate = Lookup(
        _find_boilerplate_lines(profiles, rules), ["host", "line_hash"]
    ).join(lines, "left_semi")
    removals = boilerplate.groupBy(*ROW_KEY, "host").agg(
        F.expr("collect_set(struct(number, line_chars)) AS removed")
    )
    sum_line_chars = (
        "aggregate({}.line_chars, 0L, (total, chars) -> total + chars)".format
    )
    metrics = profiles.join(removals, [*ROW_KEY, "host"], "left").selectExpr(
        *ROW_KEY,
        "host",
        "doc_id",
        *_COUNT_COLUMNS,
        f"n_words < {rules.min_words} OR 100 * n_repeat_words > {rules.max_repeat_percent} * n_words AS base_failed",
        "coalesce(sort_array(removed.number), array()) AS removed_lines",
        f"coalesce(try_divide({sum_line_chars('removed')}, {sum_line_chars('lines')}), 0D) AS removed_share",
    )
    return metrics.withColumn(
        "kept",
        F.expr(f"NOT base_failed AND removed_share <= {rules.max_removed_share}"),
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Evaluate the quality rules for each document. Texts are read once, and lines are shuffled only as hashes.

    Words are split on ASCII whitespace. In addition to ``doc_id`` and ``n_words``, the result contains:

    - ``word_chars`` (code points in words), ``n_symbols`` (characters in ``#*$%&|<>``), ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words`` (words in a trigram repeated within the text);
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``kept``: the base checks pass, and boilerplate is at most ``max_removed_share`` of its line characters; and
    - ``removed_lines`` (zero-based line numbers) and ``removed_share``.

    Exact copies and duplicate rows count once towards a line's frequency, so heavily duplicated texts are left for
    deduplication to handle. Rows with a null host are grouped as one host. Null or empty text has no words and fails.
    """
    columns = [
        "doc_id",
        *_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "removed_lines",
        "removed_share",
    ]
    return _compute_quality_results(docs, rules, host_col).select(*columns)


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules(), host_col: str = "source"
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all columns preserved and boilerplate lines removed."""
    accepted = stored(
        _compute_quality_results(docs, rules, host_col)
        .where("kept")
        .select(*ROW_KEY, "host", "removed_lines")
        .distinct()
    )
    rows = pack_keyed_rows(docs, _host_hash_expr(host_col)).join(
        accepted, [*ROW_KEY, "host"]
    )
    # Bind the lines in a lambda so each text is split only once, regardless of how many lines are retained.
    cleaned_text_sql = r"""transform(array(split(row.text, '\n')), lines ->
        array_join(transform(array_except(sequence(0, size(lines) - 1), removed_lines), at -> lines[at]), '\n'))[0]"""
    return unpack_with_text(
        rows, F.expr(f"if(size(removed_lines) = 0, row.text, {cleaned_text_sql})")
    )
