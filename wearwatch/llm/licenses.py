"""License detection using prioritized signature rules, implemented in pure Spark SQL expressions with no shuffle."""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from wearwatch.llm.corpus import select_texts
from wearwatch.llm.license_signatures import SIGNATURES, Signature

# Phrases that are always reported, regardless of how the signature rules classify the surrounding text.
MENTION_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_WORD_DELIMITER_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_MENTION_PRIORITY = 0
_MENTION_SCORE = 0.25


def _sql_literal(text: str | None) -> str:
    return (
        "NULL"
        if text is None
        else "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def _let(name: str, value: str, body: str) -> str:
    """Build a SQL let binding that evaluates ``value`` once. The optimizer would inline a plain alias into loops."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _rules_by_keyword(rules: Sequence[Signature]) -> str:
    rule_map = defaultdict(list)
    for rule_index, (label, keyword, pattern, priority) in enumerate(rules):
        fields = f"{rule_index} AS number, string({_sql_literal(label)}) AS label, {priority} AS priority"
        rule_map[keyword].append(
            f"struct({fields}, {_sql_literal(f' ({pattern})(?= )')} AS pattern)"
        )
    return f"map({', '.join(f'{_sql_literal(keyword)}, array({", ".join(structs)})' for keyword, structs in rule_map.items())})"


def _find_matches(rules_sql: str) -> str:
    """Build a SQL expression that returns all rule matches in ``words``, sorted by position.

    Matches are wrapped in angle brackets, and the positions of those markers give the word offsets.
    """
    positions_where = (
        "array_compact(transform(marked, (word, at) -> if({}, at - 1, NULL)))".format
    )
    spans_sql = f"""zip_with({positions_where("startswith(word, '<')")}, {positions_where("endswith(word, '>')")}, (low, high) ->
        struct(low AS start, high + 1 AS end, rule.number AS rule, rule.label AS label, rule.priority AS priority))"""
    rule_matches_sql = _let(
        "marked", "split(regexp_replace(plain, rule.pattern, ' <$1>'), ' ')", spans_sql
    )
    matches_sql = f"sort_array(flatten(transform(filter({rules_sql}, rule -> plain RLIKE rule.pattern), rule -> {rule_matches_sql})))"
    return _let("plain", "concat(' ', array_join(words, ' '), ' ')", matches_sql)


def _unsuppressed_matches() -> str:
    """Build a SQL expression that returns the labeled matches in ``found`` that no other match suppresses.

    Matches of the same rule never overlap, so a conflicting match is at most ``reach`` positions away in the sorted
    array. This keeps the runtime linear in the number of matches.
    """
    overlaps = "rival.start < own.end AND own.start < rival.end"
    contains = "rival.start <= own.start AND own.end <= rival.end"
    wins_tiebreak = (
        "rival.end - rival.start > own.end - own.start OR rival.rule < own.rule"
    )
    wins_on_priority = f"rival.priority > own.priority AND {overlaps}"
    suppresses = f"if(rival.priority = own.priority, {contains} AND ({wins_tiebreak}), {wins_on_priority})"
    neighbors_sql = "slice(found, greatest(at + 1 - reach, 1), 2 * reach + 1)"
    radius_sql = "size(array_distinct(found.rule)) * array_max(transform(found, own -> own.end - own.start))"
    is_detection = (
        f"own.label IS NOT NULL AND NOT exists({neighbors_sql}, rival -> {suppresses})"
    )
    return _let("reach", radius_sql, f"filter(found, (own, at) -> {is_detection})")


def scan_licenses(
    docs: DataFrame,
    signatures: Sequence[Signature] = SIGNATURES,
    phrases: Mapping[str, str] = MENTION_PHRASES,
) -> DataFrame:
    """Detect the licenses named or quoted in each document.

    Text is lowercased and split on non-alphanumeric ASCII characters. A single set intersection finds the keywords
    present, and only the rules for those keywords are evaluated. When matches overlap, the higher priority wins. At
    equal priority, a match contained in another is dropped, and identical spans resolve to the earlier rule.

    Returns ``doc_id``, ``n_words``, the unsuppressed ``detections``, all ``mentions`` of ``phrases``, the sorted
    ``labels`` of both, and the highest confidence ``score`` among them, from 0 to 1. Each detection and mention has
    ``start`` and ``end`` (zero-based word offsets), ``rule``, ``label`` and ``priority``. Null or empty text yields
    zero words, empty arrays and a score of 0.
    """
    mention_rules = [
        Signature(
            label, max(phrase.split(), key=len), re.escape(phrase), _MENTION_PRIORITY
        )
        for phrase, label in phrases.items()
    ]
    rule_map_sql = _rules_by_keyword([*signatures, *mention_rules])
    keywords_sql = ", ".join(
        map(
            _sql_literal,
            dict.fromkeys(rule.keyword for rule in (*signatures, *mention_rules)),
        )
    )
    split_sql = f"split(lower(text), {_sql_literal(_WORD_DELIMITER_PATTERN)})"
    tokenized = select_texts(docs).selectExpr(
        "doc_id", f"array_remove({split_sql}, '') AS words"
    )
    with_keywords = tokenized.selectExpr(
        "*", f"array_intersect(words, array({keywords_sql})) AS keywords"
    )
    matches_sql = _find_matches(
        f"flatten(transform(keywords, keyword -> {rule_map_sql}[keyword]))"
    )
    matched = with_keywords.selectExpr(
        "doc_id",
        "bigint(size(words)) AS n_words",
        f"if(size(keywords) = 0, array(), {matches_sql}) AS matches",
    )
    candidates_sql = f"filter(matches, own -> own.priority > {_MENTION_PRIORITY})"
    resolved = matched.selectExpr(
        "doc_id",
        "n_words",
        f"{_let('found', candidates_sql, _unsuppressed_matches())} AS detections",
        f"filter(matches, own -> own.priority = {_MENTION_PRIORITY}) AS mentions",
    )
    return resolved.selectExpr(
        "*",
        "sort_array(array_union(detections.label, mentions.label)) AS labels",
        f"greatest(array_max(detections.priority) / 100D, if(size(mentions) > 0, {_MENTION_SCORE}D, 0D)) AS score",
    )
