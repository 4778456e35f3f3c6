"""Token counts under a unigram vocabulary, with the work shared between words that begin alike.

The best split of a word is found by forward scores: the best score of each prefix. A prefix
has the same score in every word, so the different words of a batch form a trie that is
walked depth first (which is their sorted order), each node is scored once, and a word's
count is stored where it ends.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.batches import slices
from shoplens.llm.ngrams import cut_words
from shoplens.llm.tokens import tokenizer_file
from shoplens.sources.tables import read_table

WORD_START = "▁"
#: Bytes of known words that a Python worker keeps, and what a word takes besides its characters.
KNOWN_BYTES, WORD_COST = 160 << 20, 160


class UnigramCounts:
    """Number of tokens in the likeliest split of a word into pieces.

    ``pieces`` holds the logarithm of each piece's probability. A character that no piece
    covers counts one token for each of its UTF-8 bytes, each less likely than any piece. Of
    equally likely splits the one with fewer tokens counts. Known words take up to ``most``
    bytes, besides those of the last call.
    """

    def __init__(self, pieces: dict[str, float], most: int = KNOWN_BYTES):
        self._pieces = pieces
        self._longest = max(map(len, pieces), default=1)
        self._byte = min(pieces.values(), default=0.0) - 10
        self._known: dict[str, int] = {}
        self._held, self._most = 0, most

    def counts(self, words: list[str]) -> list[int]:
        if self._held > self._most:
            self._known, self._held = {}, 0
        new = sorted({w for w in words if w not in self._known})
        self._walk(new)
        self._held += WORD_COST * len(new) + sum(map(len, new))
        return [self._known[w] for w in words]

    def _walk(self, words: list[str]) -> None:
        piece, longest, known = self._pieces.get, self._longest, self._known
        scores, tokens, before = [0.0], [0], ""
        for word in words:
            text = WORD_START + word
            shared = 0
            for a, b in zip(text, before):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1 :], tokens[shared + 1 :]
            for end in range(shared + 1, len(text) + 1):
                size = len(text[end - 1].encode("utf-8", "replace"))
                best, fewest = scores[end - 1] + size * self._byte, tokens[end - 1] + size
                for start in range(max(end - longest, 0), end):
                    if (score := piece(text[start:end])) is not None:
                        score += scores[start]
                        if score > best or score == best and tokens[start] < fewest:
                            best, fewest = score, tokens[start] + 1
                scores.append(best)
                tokens.append(fewest)
            known[word], before = tokens[-1], text


def vocabulary(path: str) -> dict[str, float]:
    """Pieces of a SentencePiece model with log-probabilities.

    Such a file lists pieces by falling frequency; by Zipf's law the piece at place k has a
    probability in proportion to 1 / (k + 1).
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    plain = [k for k in range(len(model)) if not (model.is_byte(k) or model.is_control(k) or model.is_unknown(k))]
    total = math.log(sum(1 / (k + 1) for k in range(len(plain))))
    return {model.id_to_piece(k): -math.log(place + 1) - total for place, k in enumerate(plain)}


@lru_cache(maxsize=2)
def unigram_counts(path: str) -> UnigramCounts:
    """The counts known to this Python worker; tasks that run later in the worker go on using them."""
    return UnigramCounts(vocabulary(path))


def count_tokens(docs: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of each row's whole text; null and empty texts have none.

    Words are cut at ASCII white space. Repeated rows are each counted; other columns are
    ignored; an empty table gives an empty result. Nothing is shuffled.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = unigram_counts(model)
        for batch in slices(batches, "text"):
            words, index, ends = cut_words(batch["text"])
            each = np.array(known.counts(words.to_pylist()), np.int64)
            totals = np.diff(np.concatenate([[0], np.cumsum(each[index])])[ends])
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.diff(ends)), pa.array(totals)], ["doc_id", "n_words", "n_tokens"])

    return rows.mapInArrow(counted, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_tokens long")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))
