"""BPE token counting with a heap and a linked list, without materializing token ids."""

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from ratebook.llm.piece_model import SPACE_MARK, Normaliser, PieceModel
from ratebook.llm.tasks import WorkerCache, add_columns, text_or_empty
from ratebook.llm.words import WordCache, segment_sums


def count_tokens(
    docs: DataFrame, model_path: str | Path, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of each text under a SentencePiece BPE model.

    BOS and EOS tokens are not counted, and literal control tokens are treated as ordinary text.
    Null or empty text has 0 tokens. Each row, including duplicates, is counted independently,
    without truncation or a shuffle. Other columns pass through; an existing ``n_tokens`` is
    replaced.
    """
    model = PieceModel.read(model_path)
    if not (model.is_byte_pair and model.byte_pieces()):
        raise ValueError(f"{model_path} is not a byte-pair model with byte fallback")
    counter = WorkerCache(docs.sparkSession, lambda: TokenCounter(model))
    text = make_valid_utf8(text_or_empty(text_col))
    return add_columns(
        docs,
        lambda texts: {"n_tokens": counter.get().count(texts)},
        [text],
        "n_tokens long",
    )


class TokenCounter:
    """Counts tokens in batches of texts, caching the count for each distinct word."""

    def __init__(self, model: PieceModel):
        self._normaliser = Normaliser(model)
        self._ranks = model.costs()
        self._alphabet = {piece for piece in self._ranks if len(piece) == 1}
        self._memo = WordCache(
            lambda units: [self._count_unit(unit.decode()) for unit in units]
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        units = self._normaliser.units(texts)
        return segment_sums(
            np.array(self._memo(units.distinct()), np.int64)[units.ids], units.offsets
        )

    def _count_unit(self, unit: str) -> int:
        """Return the initial symbol count minus the number of merges.

        Unmerged out-of-vocabulary characters fall back to one token per byte.
        """
        merges = list(iter_merges(unit, self._ranks))
        n_symbols = len(unit)
        if not self._alphabet.issuperset(unit):
            merged_positions = {
                pos for _, start, end in merges for pos in (start, end - 1)
            }
            n_symbols += sum(
                len(character.replace(" ", SPACE_MARK).encode()) - 1
                for pos, character in enumerate(unit)
                if character not in self._alphabet and pos not in merged_positions
            )
        return n_symbols - len(merges)


def iter_merges(text: str, ranks: dict[str, float]) -> Iterator[tuple[float, int, int]]:
    """Yield (rank, start, end) for each BPE merge: lowest rank first, then leftmost.

    A doubly linked list tracks the symbol boundaries. Each heap entry stores a candidate pair's
    outer boundaries, and is stale once they are no longer two links apart.
    """
    size, get_rank = len(text), ranks.get
    tombstone = size + 1
    next_boundary = [*range(1, size + 2), tombstone]
    prev_boundary = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(text[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = pair = heappop(heap)
        middle = next_boundary[start]
        if next_boundary[middle] != end:
            continue
        yield pair
        next_boundary[start], next_boundary[middle], prev_boundary[end] = (
            end,
            tombstone,
            start,
        )
        if start and (rank := get_rank(text[prev_boundary[start] : end])) is not None:
            heappush(heap, (rank, prev_boundary[start], end))
        if (
            end < size
            and (rank := get_rank(text[start : next_boundary[end]])) is not None
        ):
            heappush(heap, (rank, start, next_boundary[end]))
