"""Count greedy longest-match WordPiece tokens in linear time (Song et al., 2021) without materializing them."""

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from pacelake.llm.tasks import (
    Columns,
    BroadcastModel,
    select_document_fields,
    apply_text_udf,
)
from pacelake.llm.words import Words

# The trie has one root for word-initial pieces and one for continuation pieces.
_BEGINNING, _CONTINUING, _STUCK = 0, 1, -1


class PieceAutomaton:
    """A byte-level vocabulary trie with failure links, which matches words without backtracking.

    When the next byte has no edge, greedy matching would emit pieces from the front of the matched bytes. Each node
    stores the number of those pieces (its failure pops) and the node for the remaining suffix (its failure link).
    """

    def __init__(self, beginning: Iterable[str], continuation: Iterable[str]):
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in ((_BEGINNING, beginning), (_CONTINUING, continuation)):
            for piece in pieces:
                node = root
                for byte in piece.encode():
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._links = [_STUCK] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_BEGINNING, _CONTINUING])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._popped[node] = _CONTINUING, 1
                    continue
                link = self._links[parent]
                num_pops = self._popped[parent]
                while link != _STUCK and byte not in children[link]:
                    link, num_pops = self._links[link], num_pops + self._popped[link]
                if link != _STUCK:
                    self._links[node], self._popped[node] = (
                        children[link][byte],
                        num_pops,
                    )

    @classmethod
    def from_file(cls, path: str) -> "PieceAutomaton":
        """Load a SentencePiece `.model`, or a text file with one piece per line and `##` marking continuations."""
        return cls(*read_wordpiece_vocab(path))

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure_links = self._links
        failure_pops = self._popped
        node, num_pieces = _BEGINNING, 0
        for byte in word:
            while (child := edges.get(node << 8 | byte)) is None:
                node, num_pieces = failure_links[node], num_pieces + failure_pops[node]
                if node == _STUCK:
                    return 0
            node = child
        while node not in (_CONTINUING, _STUCK):
            node, num_pieces = failure_links[node], num_pieces + failure_pops[node]
        return num_pieces if node == _CONTINUING else 0


def read_wordpiece_vocab(path: str) -> tuple[list[str], list[str]]:
    """Read a vocabulary file and return its word-initial pieces and its continuation pieces."""
    if not path.endswith(".model"):
        pieces = [
            line for line in Path(path).read_text(encoding="utf-8").split("\n") if line
        ]
        return [p for p in pieces if not p.startswith("##")], [
            p[2:] for p in pieces if p.startswith("##")
        ]
    model = SentencePieceProcessor(model_file=path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.vocab_size())
        if not any(check(i) for check in special_checks)
    ]
    continuation = [piece for piece in pieces if "▁" not in piece]
    word_initial = [
        piece[1:] for piece in pieces if piece.rfind("▁") == 0 and len(piece) > 1
    ]
    # SentencePiece lets any known character start a word, even if it has no piece with the word boundary marker.
    return (
        sorted({*word_initial, *(piece for piece in continuation if len(piece) == 1)}),
        continuation,
    )


def count_wordpieces(docs_df: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Compute `n_words`, `n_tokens` and `n_unknown_words` for each document, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as a single
    unknown token. All counts are zero for a null or empty text.

    Texts are never truncated. Every input row produces an output row, including duplicates and rows with a null id.
    Other columns are ignored, and empty input produces an empty result.
    """
    broadcast_automaton = BroadcastModel(docs_df.sparkSession, automaton)

    def count_block(texts: pa.Array) -> Columns:
        words = Words.of(texts)
        word_bytes = words.distinct.view(pa.binary()).to_numpy(zero_copy_only=False)
        piece_counts = np.fromiter(
            map(broadcast_automaton.get().count, word_bytes), np.int64, len(word_bytes)
        )
        unknown_counts = words.total((piece_counts == 0).astype(np.int64))
        return {
            "n_words": words.counts,
            "n_tokens": words.total(piece_counts) + unknown_counts,
            "n_unknown_words": unknown_counts,
        }

    return select_document_fields(
        docs_df,
        apply_text_udf(
            count_block, "n_words long, n_tokens long, n_unknown_words long"
        ),
    )
