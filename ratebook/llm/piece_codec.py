"""SentencePiece encoding and decoding with weighted finite-state transducers.

A model compiles to a cascade ``N ∘ L ∘ M``. ``N`` is the normaliser. ``L`` is the lexicon: it
consumes characters along a trie and emits a piece, weighted by its cost, on returning to the root;
out-of-vocabulary characters take the byte-fallback loop. The encoding of a text is the shortest
path through ``text ∘ N ∘ L ∘ M`` in the tropical semiring, where costs are summed along a path
and the minimum is taken across paths.

For a unigram model ``M`` accepts every sequence. For a byte-pair encoding (BPE) model the costs
are merge ranks, and minimising their sum does not reproduce BPE. However, a piece sequence is a
valid BPE output if and only if every adjacent pair is, so ``M`` tracks the previous piece and
assigns infinite weight to any piece that BPE would never emit after it.
"""

import functools
import math
import re
from array import array
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, make_valid_utf8

from ratebook.llm.piece_model import (
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    Normaliser,
    PieceModel,
)
from ratebook.llm.tasks import MEGABYTE, WorkerCache, add_columns, text_or_empty
from ratebook.llm.token_counts import iter_merges
from ratebook.llm.words import (
    PackedWordCache,
    is_run_start,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    to_utf8_buffers,
)

_START = ""
_ARC_CACHE_SIZE = 1 << 16
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(
    docs: DataFrame,
    model_path: str | Path,
    text_col: str = "text",
    decode_again: bool = False,
) -> DataFrame:
    """Add an ``ids`` column with the SentencePiece ids of each full text, without BOS or EOS.

    With ``decode_again``, the same worker also adds ``decoded``, as ``decode_pieces`` would.

    Null or empty text yields an empty list. Rows are encoded independently, with no deduplication
    or shuffle. Ties between paths are broken by the longest final piece. Existing columns with
    the output names are replaced; all others pass through.
    """
    model = PieceModel.read(model_path)
    codec_cache = WorkerCache(
        docs.sparkSession, lambda: (Encoder(model), Decoder(model))
    )

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        encoder, decoder = codec_cache.get()
        ids = encoder.encode(texts)
        return (
            {"ids": ids, "decoded": decoder.decode(ids)}
            if decode_again
            else {"ids": ids}
        )

    schema = "ids array<int>, decoded string" if decode_again else "ids array<int>"
    return add_columns(
        docs, encode_batch, [make_valid_utf8(text_or_empty(text_col))], schema, MEGABYTE
    )


def decode_pieces(
    df: DataFrame, model_path: str | Path, ids_col: str = "ids"
) -> DataFrame:
    """Add or replace a ``decoded`` column with the text decoded from each list of ids.

    A null or empty list decodes to an empty string. Control pieces are skipped, and invalid UTF-8
    bytes become U+FFFD. Null or out-of-range ids are treated as the unknown piece.
    """
    model = PieceModel.read(model_path)
    decoder_cache = WorkerCache(df.sparkSession, lambda: Decoder(model))
    ids = coalesce(col(ids_col), F.array()).cast("array<int>")
    return add_columns(
        df,
        lambda batch: {"decoded": decoder_cache.get().decode(batch)},
        [ids],
        "decoded string",
    )


class MergeOrderAcceptor:
    """Finite-state acceptor for the piece sequences that BPE merging can produce.

    States are pieces. The full automaton needs an arc for every pair, so arcs are computed lazily.
    """

    def __init__(self, ranks: dict[str, float]):
        # Caching bound methods would create a reference cycle that outlives the job in idle workers.
        edges = functools.partial(
            _trace_boundary_symbols, ranks, {piece: piece for piece in ranks}
        )
        self._edges = functools.lru_cache(2 * len(ranks))(edges)
        weight = functools.partial(_arc_weight, ranks, self._edges)
        self.weight = functools.lru_cache(_ARC_CACHE_SIZE)(weight)

    def can_form(self, piece: str) -> bool:
        return len(self._edges(piece)) == 3 * len(piece)


def _arc_weight(
    ranks: dict[str, float], edges: Callable[[str], tuple], left: str, right: str
) -> float:
    """Replay both pieces' merges; return infinity if a cross-boundary merge comes first, else 0."""
    if left == _START:
        return 0.0
    left_trace = edges(left)
    right_trace = edges(right)
    left_idx = right_idx = 0
    while True:
        left_rank = left_trace[left_idx]
        right_rank = right_trace[right_idx]
        boundary_rank = ranks.get(
            left_trace[left_idx + 2] + right_trace[right_idx + 1], math.inf
        )
        if boundary_rank < left_rank and boundary_rank <= right_rank:
            return math.inf
        if right_rank < left_rank:
            right_idx += 3
        elif left_rank < math.inf:
            left_idx += 3
        else:
            return 0.0


def _trace_boundary_symbols(
    ranks: dict[str, float], shared: dict[str, str], piece: str
) -> tuple:
    """Return the rank of each merge in a piece, with the first and last symbols before that merge.

    To save memory, the triples are flattened and reuse the interned symbols in ``shared``.
    """
    steps, first, last = [], piece[0], piece[-1]
    for rank, start, end in iter_merges(piece, ranks):
        steps += rank, first, last
        first = shared[piece[:end]] if start == 0 else first
        last = shared[piece[start:]] if end == len(piece) else last
    return (*steps, math.inf, first, last)


class Encoder:
    """The compiled transducer cascade, composed lazily once per distinct text unit."""

    def __init__(self, model: PieceModel):
        costs = model.costs()
        self._normaliser = Normaliser(model)
        self._order = MergeOrderAcceptor(costs) if model.is_byte_pair else None
        self._piece_ids = model.text_pieces()
        self._byte_ids = model.byte_pieces()
        self._unknown_id = model.kinds.index(UNKNOWN)
        # SentencePiece's penalty for an out-of-vocabulary character.
        self._fallback_cost = max(costs.values()) + 10

        # Trie states are keyed by prefix. Non-terminal states map to an empty tuple.
        self._exits: dict[str, tuple[str, float] | tuple[()]] = {}
        for piece, cost in costs.items():
            if not self._order or self._order.can_form(piece):
                self._add_to_lexicon(piece, cost)
        self._memo = PackedWordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        units = self._normaliser.units(texts)
        ids = units.expand(self._memo.results(units.distinct(), self._encode_unit))
        return ids if self._byte_ids else self._fuse_unknowns(ids)

    def _add_to_lexicon(self, piece: str, cost: float) -> None:
        self._exits.setdefault(piece[0], (piece[0], self._fallback_cost))
        for end in range(2, len(piece)):
            self._exits.setdefault(piece[:end], ())
        self._exits[piece] = piece, cost

    def _compose(self, text: str) -> list[tuple[int, int, tuple[str, float]]]:
        """Return the ``(start, end, (piece, cost))`` arcs of ``text ∘ L`` in topological order."""
        get_output = self._exits.get
        length = len(text)
        lattice = []
        for start, character in enumerate(text):
            output, end = get_output(character), start + 1
            if output is None:
                lattice.append((start, end, (character, self._fallback_cost)))
            while output is not None and end <= length:
                if output:
                    lattice.append((start, end, output))
                end += 1
                output = get_output(text[start:end])
        return lattice

    def _shortest_path(self, text: str) -> list[str]:
        """Run Viterbi on the lattice composed with ``M``. States are (position, context) pairs."""
        arc_weight = self._order.weight if self._order else None
        best_paths = [{_START: (0.0, None, None)}, *({} for _ in text)]
        for start, end, (piece, cost) in self._compose(text):
            for context, path in best_paths[start].items():
                distance = path[0] + cost
                if arc_weight:
                    distance += arc_weight(context, piece)
                    context = piece
                if distance < math.inf:
                    current_best = best_paths[end].get(context)
                    if current_best is None or distance < current_best[0]:
                        best_paths[end][context] = distance, piece, path

        pieces = []
        _, piece, path = min(best_paths[-1].values(), key=lambda path: path[0])
        while path:
            pieces.append(piece)
            _, piece, path = path
        return pieces[::-1]

    def _encode_unit(self, unit: bytes) -> bytes:
        ids = array("i")
        for piece in self._shortest_path(unit.decode()):
            if piece in self._piece_ids:
                ids.append(self._piece_ids[piece])
            elif self._byte_ids:
                ids.extend(
                    self._byte_ids[byte]
                    for byte in piece.replace(" ", SPACE_MARK).encode()
                )
            else:
                ids.append(self._unknown_id)
        return ids.tobytes()

    def _fuse_unknowns(self, ids: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown ids into one, for models without byte fallback."""
        values = ids.values.to_numpy()
        offsets = ids.offsets.to_numpy()
        run_start_mask = is_run_start(values) | is_run_start(
            offsets_to_segment_ids(offsets)
        )
        keep_mask = run_start_mask | (values != self._unknown_id)
        return to_list_array(values[keep_mask], sizes_to_offsets(keep_mask)[offsets])


class Decoder:
    """The inverse of the lexicon. It is deterministic, so decoding is a table lookup."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._unknown_id = model.kinds.index(UNKNOWN)
        surfaces = [
            piece.replace(SPACE_MARK, " ").encode() if kind == NORMAL else b""
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        surfaces[self._unknown_id] = model.unknown_surface.encode()
        for byte, piece_id in model.byte_pieces().items():
            surfaces[piece_id] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = (
            id_lists.flatten()
            .fill_null(-1)
            .to_numpy(zero_copy_only=False, writable=True)
        )
        ids[(ids < 0) | (ids >= len(self._surfaces))] = self._unknown_id
        offsets = sizes_to_offsets(pc.list_value_length(id_lists).to_numpy())
        data, byte_offsets = to_utf8_buffers(self._surfaces.take(ids))
        texts = [
            _decode_utf8(
                data[
                    byte_offsets[start]
                    + self._added_spaces(ids[start:stop]) : byte_offsets[stop]
                ]
            )
            for start, stop in zip(offsets[:-1], offsets[1:])
        ]
        return pa.array(texts, pa.string())

    def _added_spaces(self, ids: list[int]) -> int:
        """Count the leading spaces that come from the normaliser rather than the original text."""
        model, n_spaces = self._model, 0
        for piece_id in ids if model.adds_space or model.squeezes_spaces else ():
            if model.kinds[piece_id] != CONTROL:
                n_spaces += model.pieces[piece_id].startswith(SPACE_MARK)
                if not model.squeezes_spaces or model.pieces[piece_id] != SPACE_MARK:
                    break
        return n_spaces


def _decode_utf8(data: memoryview) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("\ufffd", str(data, "utf-8", "surrogateescape"))
