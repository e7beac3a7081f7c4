"""Count the word pieces of whole texts without building the pieces.

A word is cut greedily into the longest pieces of a vocabulary. The vocabulary is
held as a trie. Where no longer match exists, a node's failure link leads to the
node of what is left after the longest pieces were taken off, and the node
knows how many pieces that are. A word of n characters is thus counted in about
n steps, however long its pieces are.

Words are separated by white space. Pieces that start a word carry the mark
``WORD_START``, the others do not. Where no piece fits, one character is cut
into the pieces of its UTF-8 bytes, and the rest of the word goes on after it.
Null and empty texts have no pieces.
"""

from __future__ import annotations

import os
import sys
from collections import deque
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

WORD_START = "▁"
_CACHED_WORDS = 200_000

# A node of the automaton: its children by character, its failure link (-1: nothing is left) and the pieces taken off on the way.
Automaton = tuple[list[dict[str, int]], list[int], list[int]]


def read_vocabulary(folder: str | None = None, file: str = "piece_bpe_32k.model") -> list[str]:
    """The text pieces of a SentencePiece model; the folder defaults to the variable TOKENIZER_DIR.

    Its byte pieces are not listed, as every byte has one.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], file))
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def _n_bytes(char: str) -> int:
    return len(char.encode("utf-8", "replace"))


def build_automaton(vocabulary: Iterable[str]) -> Automaton:
    """Trie with failure links. Node 0 is where words start, node 1 where the rest of a word goes on."""
    children: list[dict[str, int]] = [{}, {}]
    ends = [False, False]
    for piece in vocabulary:
        node = 0 if piece.startswith(WORD_START) else 1
        for char in piece:
            if char not in children[node]:
                children[node][char] = len(children)
                children.append({})
                ends.append(False)
            node = children[node][char]
        ends[node] = node > 1
    failure, popped = [-1] * len(children), [0] * len(children)
    queue = deque([0, 1])
    while queue:
        node = queue.popleft()
        for char, child in children[node].items():
            queue.append(child)
            if ends[child]:
                failure[child], popped[child] = 1, 1
                continue
            if node < 2:
                failure[child], popped[child] = 1, _n_bytes(char)
                continue
            at, taken = failure[node], popped[node]
            while at >= 0 and char not in children[at]:
                taken += popped[at]
                at = failure[at]
            # Without a piece that goes on with this character, it is left to its bytes.
            failure[child], popped[child] = (children[at][char], taken) if at >= 0 else (1, taken + _n_bytes(char))
    return children, failure, popped


def count_pieces(word: str, automaton: Automaton) -> int:
    """Number of longest-match pieces of one word, those of single bytes included."""
    children, failure, popped = automaton
    node, total = 0, 0
    for char in WORD_START + word:
        while node >= 0 and char not in children[node]:
            total += popped[node]
            node = failure[node]
        if node >= 0:
            node = children[node][char]
        else:
            node, total = 1, total + _n_bytes(char)
    while node > 1:
        total += popped[node]
        node = failure[node]
    return total


def with_token_count(df: DataFrame, vocabulary: Iterable[str], text_col: str = "text", out_col: str = "n_tokens") -> DataFrame:
    """Add the number of word pieces of each text; an input column of that name is replaced."""
    automaton = df.sparkSession.sparkContext.broadcast(build_automaton(vocabulary))

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tables, known = automaton.value, {}
        for texts in batches:
            counts = []
            for text in texts:
                total = 0
                for word in (text or "").split():
                    pieces = known.get(word)
                    if pieces is None:
                        if len(known) >= _CACHED_WORDS:
                            known.clear()
                        pieces = known[word] = count_pieces(word, tables)
                    total += pieces
                counts.append(total)
            yield pd.Series(counts, dtype="int64")

    return df.withColumn(out_col, F.pandas_udf(count, "long")(F.col(text_col)))


def token_report(df: DataFrame, vocabulary: Iterable[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id and the number of word pieces of every row."""
    return with_token_count(df.select(F.col(id_col), F.col(text_col).alias("text")), vocabulary).select(id_col, "n_tokens")
