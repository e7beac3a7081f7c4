"""Piece counts against greedy longest matches."""

from hypothesis import given
from hypothesis import strategies as st

from tidewire.llm import tokens


def plain_count(word, vocabulary):
    rest, count, mark = tokens.WORD_START + word, 0, True
    while rest:
        size = next((n for n in range(len(rest), 0, -1) if rest[:n] in vocabulary and rest.startswith(tokens.WORD_START) == mark), 0)
        rest, count, mark = rest[size or 1:], count + (1 if size else len(rest[0].encode())), False
    return count


@given(st.sets(st.text("abc", min_size=1, max_size=5), max_size=12), st.sets(st.text("abc", max_size=4), max_size=8),
       st.text("abcdé漢", min_size=1, max_size=20))
def test_counts_match_greedy_longest_matches(inner, starts, word):
    vocabulary = inner | {tokens.WORD_START + s for s in starts}
    assert tokens.count_pieces(word, tokens.build_automaton(vocabulary)) == plain_count(word, vocabulary)


def test_a_rare_character_in_an_unspaced_text_costs_only_its_bytes():
    automaton = tokens.build_automaton(["▁", "今日", "は", "晴れ"])
    assert tokens.count_pieces("今日は晴れ" * 50, automaton) == 151
    assert tokens.count_pieces("今日は晴れ" * 50 + "漢" + "今日は晴れ" * 50, automaton) == 304


def test_texts(spark):
    vocabulary = ["▁ab", "▁", "a", "b", "c", "abc"]
    rows = spark.createDataFrame([(1, None, 7), (2, "", 7), (3, " abc\nabcabc x ", 7), (3, "ab " * 100_000, 7)], "doc_id long, text string, n_tokens int")
    assert sorted(r.n_tokens for r in tokens.token_report(rows, vocabulary).collect()) == [0, 0, 7, 100_000]
    assert tokens.token_report(rows.limit(0), vocabulary).count() == 0
