"""Count the tokens a unigram tokenizer would make, without making them.

An Aho-Corasick automaton lists the vocabulary pieces that end at each character; dynamic
programming carries the best score and its number of pieces. Ties go as in the tokenizers
library: of equally good segmentations, the one whose last piece starts first. Spaces are
written as U+2581 and belong to the word after them. Where no piece reaches from a word into the
next one, words are counted apart and recent counts are remembered.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from alertlake.llm.texts import schema_with

SPACE = "▁"
REMEMBERED = 300_000  # words per worker
UNKNOWN_PENALTY = 10.0  # below the lowest score in the vocabulary


def load_vocabulary(path: str | None = None) -> list[tuple[str, float]]:
    """The pieces and scores of a sentencepiece model file; the default is the file
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. Control, unknown and byte
    pieces, which match no text, are left out."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    return [(model.id_to_piece(i), model.get_score(i)) for i in ids]


class WordCounts(dict):
    """Token counts by word, filled in on demand. A character outside the vocabulary
    counts as its UTF-8 bytes."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        super().__init__()
        self.found = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self.found.add_word(piece, (len(piece), score))
        self.found.make_automaton()
        # No piece goes on from a word into the space behind it, in the usual vocabularies: words count apart from each other.
        self.apart = not any(SPACE in piece.lstrip(SPACE) for piece, _ in vocabulary)
        self.unknown = min((score for _, score in vocabulary), default=0.0) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        count = self.count((SPACE + word).replace(" ", SPACE))
        if len(word) <= 64:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = count
        return count

    def total(self, text: str | None) -> int:
        """The tokens of a text. One space that starts it is the space a tokenizer puts there."""
        if not text:
            return 0
        text = text.removeprefix(" ")
        if not self.apart:
            return self.count((SPACE + text).replace(" ", SPACE))
        # A run of spaces belongs to the word after it, as pieces may hold several.
        words = re.findall(" ( *[^ ]*)", " " + text) if text.startswith(" ") or "  " in text else text.split(" ")
        return sum(map(self.__getitem__, words))

    def count(self, text: str) -> int:
        ends: list[list[tuple[int, float]]] = [[] for _ in text]
        for end, piece in self.found.iter(text):
            ends[end].append(piece)
        score, count = [0.0], [0]
        for end, pieces in enumerate(ends):
            best, number, single = None, 0, False
            for length, value in pieces:  # the longest, which starts first, comes first
                start = end + 1 - length
                single = single or length == 1
                if best is None or value + score[start] > best:
                    best, number = value + score[start], count[start] + 1
            if not single and (best is None or self.unknown + score[end] > best):
                best, number = self.unknown + score[end], count[end] + len(text[end].encode("utf-8", "surrogatepass"))
            score.append(best)
            count.append(number)
        return count[-1]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Count the tokens of every whole text of ``docs``: the columns ``keep`` and ``n_tokens``, which is
    0 for a null or empty text. Nothing is shuffled."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordCounts(shared.value)
        for batch in batches:
            counts = [words.total(t.as_py()) for t in batch.column(batch.schema.get_field_index("text"))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(counts, pa.int64())], [*keep, "n_tokens"])

    return docs.select(*keep, "text").mapInArrow(read, schema_with(docs.select(*keep), n_tokens="long"))
