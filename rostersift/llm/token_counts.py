"""Count tokens under a unigram model (Kudo, 2018) without materializing them.

A pre-token is a word prefixed with the word-start marker. Its best segmentation is found by a Viterbi
forward pass whose state depends only on the prefix consumed so far. Distinct pre-tokens therefore form
a trie: each shared prefix is scored once, and each terminal node stores its word's token count.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from os.path import commonprefix
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from rostersift.llm.arrays import lengths_to_offsets
from rostersift.llm.expressions import expand_struct
from rostersift.llm.sharing import broadcast_model
from rostersift.llm.words import (
    WHITESPACE_SPLIT,
    WordCache,
    Words,
    map_texts,
    split_words,
)

WORD_START = "▁"

# Log probabilities are quantized to this unit so that sums and tie comparisons are exact.
_SCORE_UNIT = 2.0**-24
# Log probability penalty for an unknown character, relative to the rarest piece.
_UNKNOWN_PENALTY = 10


class UnigramModel:
    """A vocabulary of pieces and log probabilities. Unknown characters fall back to one token per UTF-8 byte."""

    def __init__(self, log_probabilities: Mapping[str, float]):
        self.log_probabilities = dict(log_probabilities)
        costs = {
            piece: round(-score / _SCORE_UNIT)
            for piece, score in log_probabilities.items()
        }
        self._unknown_cost = max(costs.values(), default=0) + round(
            _UNKNOWN_PENALTY / _SCORE_UNIT
        )
        # Map every prefix of a piece to its cost, or to None if the prefix is not itself a piece.
        self._beginnings = {
            piece[:end]: None for piece in costs for end in range(1, len(piece))
        } | costs
        self._terminals = WordCache(pa.int64())

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> UnigramModel:
        """Load the vocabulary from a SentencePiece model file, without training.

        Unigram models provide log probabilities. BPE models provide only merge ranks, which are converted
        using Zipf's law (probability proportional to 1 / rank), so the counts only approximate BPE's.
        """
        processor = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        piece_ids = [
            i
            for i in range(len(processor))
            if not any(check(i) for check in special_checks)
        ]
        scores = [processor.get_score(i) for i in piece_ids]
        if all(score.is_integer() for score in scores):
            harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
            scores = [
                -math.log(rank * harmonic_sum) for rank in range(1, len(scores) + 1)
            ]
        return cls(dict(zip(processor.id_to_piece(piece_ids), scores, strict=True)))

    def count_words(self, words: Words) -> np.ndarray:
        """Return the token count of each word's most likely segmentation, breaking ties by fewest tokens."""
        return self._terminals.look_up(words, self._count_new).to_numpy()

    def _count_new(self, words: list[bytes]) -> pa.Array:
        pre_tokens = [WORD_START + word.decode(errors="replace") for word in words]
        token_counts = dict(self._walk_trie(sorted(pre_tokens)))
        return pa.array([token_counts[pre_token] for pre_token in pre_tokens])

    def _walk_trie(self, sorted_pre_tokens: Iterable[str]) -> Iterator[tuple[str, int]]:
        """Traverse sorted pre-tokens as a trie and yield each with its token count.

        Sorted input never revisits a branch, so only the current path is kept in memory. Each node on
        it stores its best ``(cost, n_tokens)`` and the piece prefixes that end there.
        """
        prefix_costs, previous = self._beginnings, ""
        best, active_prefixes = [(0, 0)], [[""]]
        for pre_token in sorted_pre_tokens:
            common_length = len(commonprefix((previous, pre_token)))
            del best[common_length + 1 :], active_prefixes[common_length + 1 :]
            for character in pre_token[common_length:]:
                cost, n_tokens = best[-1]
                node_best = (
                    cost + self._unknown_cost,
                    n_tokens + len(character.encode()),
                )
                next_prefixes = [""]
                for prefix in active_prefixes[-1]:
                    if (piece := prefix + character) in prefix_costs:
                        next_prefixes.append(piece)
                        if (piece_cost := prefix_costs[piece]) is not None:
                            cost, n_tokens = best[-len(piece)]
                            node_best = min(
                                node_best, (cost + piece_cost, n_tokens + 1)
                            )
                best.append(node_best)
                active_prefixes.append(next_prefixes)
            previous = pre_token
            yield pre_token, best[-1][1]


def count_tokens(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Add ``n_pre_tokens`` (words in ``text``, split on ASCII whitespace) and ``n_tokens`` (their token count).

    Each row is counted in full and independently, without a shuffle, so duplicate rows and nulls in
    other columns are preserved and empty input gives empty output. Both counts are 0 for null or empty
    text, and whitespace produces no tokens. Existing columns with either name are overwritten.
    """
    model_broadcast = broadcast_model(docs.sparkSession, model)

    def count_batch(texts: pa.Array) -> pa.Array:
        words = split_words(texts, WHITESPACE_SPLIT)
        token_counts = np.diff(
            lengths_to_offsets(model_broadcast.value.count_words(words))[words.firsts]
        )
        return pa.StructArray.from_arrays(
            [words.counts(), token_counts], ["n_pre_tokens", "n_tokens"]
        )

    counts = map_texts(count_batch, "text", "n_pre_tokens long, n_tokens long")
    return expand_struct(docs, counts)
