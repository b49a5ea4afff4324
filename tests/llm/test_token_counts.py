import pyarrow.parquet as pq
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.corpora import to_multiset, create_corpus_df, make_edge_case_rows
from tests.support import sample_dir
from wearwatch.llm.token_counts import WordPieceCounter, count_tokens
from wearwatch.llm.vocabularies import read_word_pieces, get_tokenizer_path

PIECES = st.sets(st.text("abc", min_size=1, max_size=5), max_size=14)
WORD = regex.compile(r"[\p{L}\p{N}\p{M}]+|\P{White_Space}")


def greedy_count(word, initial, continuing):
    count = 0
    while word:
        matching_pieces = [
            piece
            for piece in (continuing if count else initial)
            if word.startswith(piece)
        ]
        if not matching_pieces:
            return 0
        word, count = word[max(map(len, matching_pieces)) :], count + 1
    return count


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    initial=PIECES,
    continuing=PIECES,
    words=st.lists(st.text("abc", max_size=12), max_size=8),
)
def test_automaton_counts_equal_greedy_longest_match(initial, continuing, words):
    counter = WordPieceCounter(initial, continuing)
    assert [counter.count(word) for word in words] == [
        greedy_count(word, initial, continuing) for word in words
    ]


def test_long_word_is_counted_without_truncation():
    assert (
        WordPieceCounter(["a"], ["a", "a" * 500 + "b"]).count("a" * 300_000) == 300_000
    )


def test_plain_text_vocab_marks_continuations_with_hash_prefix(tmp_path):
    (tmp_path / "vocab.txt").write_text("un\n##believ\n##able\n#\n")
    assert read_word_pieces(str(tmp_path / "vocab.txt")) == (
        ["un", "#"],
        ["believ", "able"],
    )


def test_sample_and_edge_case_counts_match_tokenizers_library(spark):
    initial, continuing = read_word_pieces(get_tokenizer_path("piece_bpe_32k.model"))
    vocab = dict.fromkeys(["[UNK]", *initial, *(f"##{piece}" for piece in continuing)])
    reference_tokenizer = WordPiece(
        {token: token_id for token_id, token in enumerate(vocab)},
        max_input_chars_per_word=10**6,
    )
    sample = pq.read_table(f"{sample_dir('sf0.001')}/documents.parquet").to_pylist()
    rows = make_edge_case_rows() + [(row["doc_id"], row["text"]) for row in sample]

    def reference_counts(text):
        words = WORD.findall(text or "")
        token_ids = [
            token.id for word in words for token in reference_tokenizer.tokenize(word)
        ]
        return len(words), len(token_ids), token_ids.count(0)

    counter = WordPieceCounter(initial, continuing)
    assert to_multiset(
        count_tokens(create_corpus_df(spark, rows), counter)
    ) == to_multiset((row[0], *reference_counts(row[1])) for row in rows)
    assert count_tokens(create_corpus_df(spark, []), counter).count() == 0
    assert to_multiset(
        count_tokens(create_corpus_df(spark, [(1, None)]), counter)
    ) == to_multiset([(1, 0, 0, 0)])
