"""Pack tokenised examples into training sequences using vector bin packing.

Each sequence has three capacity limits: tokens, segments and loss tokens. Sequences are filled with
the dot-product heuristic, which greedily adds the piece whose demand vector best aligns with the
remaining capacity. See Panigrahy, Talwar, Uyeda and Wieder, "Heuristics for vector bin packing",
2011. Each task packs its own partition using a bounded buffer, so no shuffle is needed. Task
retries produce the same sequences provided the input is a table or has a deterministic row order.

Null text is treated as empty and still gets an end token. Every row is an example, including rows
with null or duplicate ids. Other columns are ignored, and empty input produces no sequences.
"""

from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, monotonically_increasing_id

from beatledger.llm.tasks import (
    Batches,
    rows_to_batch,
    split_batches_by_size,
    map_batches,
)
from beatledger.llm.tokens import TokenizerFile, load_tokenizer

ID_TYPE = np.dtype("<u4")

_SEQUENCES_PER_BATCH = 1024
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset", "loss_tokens")
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("ids", pa.binary()),
        ("pieces", pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS]))),
    ]
)


class Limits(NamedTuple):
    """Capacity limits for a single sequence."""

    tokens: int = 1024
    segments: int = 64
    loss_tokens: int = 1024


class Piece(NamedTuple):
    """A slice of an example's `ids` from `start`. The last `loss_tokens` contribute to the loss."""

    doc_id: int | None
    start: int
    doc_tokens: int
    loss_tokens: int
    ids: np.ndarray

    @property
    def demand(self) -> Limits:
        """The capacity this piece requires in each dimension."""
        return Limits(len(self.ids), 1, self.loss_tokens)

    def fitting(self, capacity: Limits) -> int:
        """Return the length of the longest prefix that fits within `capacity`."""
        prompt_tokens = len(self.ids) - self.loss_tokens
        return (
            min(len(self.ids), capacity.tokens, prompt_tokens + capacity.loss_tokens)
            if capacity.segments
            else 0
        )

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split the piece into its first `length` tokens and the remainder."""
        tail_ids = self.ids[length:]
        tail_loss_tokens = min(self.loss_tokens, len(tail_ids))
        return (
            self._replace(
                ids=self.ids[:length], loss_tokens=self.loss_tokens - tail_loss_tokens
            ),
            self._replace(
                ids=tail_ids, loss_tokens=tail_loss_tokens, start=self.start + length
            ),
        )


def pack_sequences(
    examples: DataFrame,
    limits: Limits = Limits(),
    prompt_col: str | None = None,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    pad_id: int = 0,
    pool_pieces: int = 16_384,
    max_padding: int | None = None,
) -> DataFrame:
    """Tokenise each example's `text`, append `end_id` and pack the results into padded sequences.

    For instruction data, `prompt_col` names a column whose tokens are prepended and excluded from
    the loss. An example is split only if it exceeds the sequence limits or, when `max_padding` is
    set, to fill a sequence that would otherwise exceed that much padding. Each output row has a
    unique but non-consecutive `sequence_id`, `ids` as little-endian unsigned 32-bit integers, and
    `pieces` with the fields `doc_id`, `start`, `length`, `doc_tokens`, `offset` and `loss_tokens`.
    """
    if min(*limits, pool_pieces) < 1:
        raise ValueError("all limits and the pool must be positive")
    tokenizer = load_tokenizer(tokenizer_path)

    def pack_partition(batches: Batches) -> Batches:
        pieces = _tokenize_and_split(batches, tokenizer, limits, end_id)
        while pool := list(islice(pieces, pool_pieces)):
            bins = pack_bins(pool, limits)
            if max_padding is not None:
                bins = reduce_padding(bins, limits, max_padding)
            rows = (
                _serialize_sequence(bin_pieces, limits.tokens, pad_id)
                for bin_pieces in bins
            )
            while batch := list(islice(rows, _SEQUENCES_PER_BATCH)):
                yield rows_to_batch(batch, _SEQUENCE_SCHEMA)

    prompt_columns = [col(prompt_col).alias("prompt")] if prompt_col else []
    texts = examples.select(col("doc_id").cast("bigint"), "text", *prompt_columns)
    sequences = map_batches(texts, pack_partition, _SEQUENCE_SCHEMA)
    return sequences.select(
        monotonically_increasing_id().alias("sequence_id"), "ids", "pieces"
    )


def explode_sequence_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its `sequence_id` and its slice of the sequence's `ids`."""
    id_bytes = ID_TYPE.itemsize
    piece_ids = expr(
        f"substring(ids, int({id_bytes} * offset + 1), int({id_bytes} * length))"
    )
    return sequences.select("sequence_id", "ids", inline("pieces")).withColumn(
        "ids", piece_ids
    )


def pack_bins(pieces: Iterable[Piece], limits: Limits) -> Iterator[list[Piece]]:
    """Fill bins one at a time using the dot-product heuristic. Each piece must fit an empty bin.

    Dimensions are weighted by their average demand, so the most constrained one dominates.
    """
    pieces_by_demand = defaultdict(list)
    for piece in pieces:
        if len(piece.ids) == limits.tokens:
            yield [piece]
        else:
            pieces_by_demand[piece.demand].append(piece)
    if not pieces_by_demand:
        return
    demand_keys = sorted(pieces_by_demand)
    demands = np.array(demand_keys)
    counts = np.array([len(pieces_by_demand[key]) for key in demand_keys])
    relative_demands = demands / limits
    weighted_demands = (
        relative_demands * np.average(relative_demands, axis=0, weights=counts) / limits
    )
    while counts.any():
        bin_pieces = []
        capacity = np.array(limits)
        candidates = np.flatnonzero(counts)
        while len(candidates) and len(bin_pieces) < limits.segments:
            best = candidates[np.argmax(weighted_demands[candidates] @ capacity)]
            bin_pieces.append(pieces_by_demand[demand_keys[best]].pop())
            counts[best] -= 1
            capacity -= demands[best]
            fits = (demands[:, 0] <= capacity[0]) & (demands[:, 2] <= capacity[2])
            candidates = np.flatnonzero(fits & (counts > 0))
        yield bin_pieces


def reduce_padding(
    bins: Iterable[list[Piece]], limits: Limits, max_padding: int
) -> Iterator[list[Piece]]:
    """Fill bins with over `max_padding` unused tokens by splitting pieces from the emptiest ones.

    Whole pieces cannot always fill a bin: pieces just over half its size waste the remainder.
    """
    underfilled = []
    for bin_pieces in bins:
        if _remaining_capacity(bin_pieces, limits).tokens > max_padding:
            underfilled.append(bin_pieces)
        else:
            yield bin_pieces
    pending = deque(
        sorted(
            underfilled, key=lambda bin_pieces: _remaining_capacity(bin_pieces, limits)
        )
    )
    while pending:
        bin_pieces = pending.popleft()
        while pending and (
            length := pending[-1][-1].fitting(_remaining_capacity(bin_pieces, limits))
        ):
            head, tail = pending[-1].pop().cut(length)
            bin_pieces.append(head)
            if len(tail.ids):
                pending[-1].append(tail)
            elif not pending[-1]:
                pending.pop()
        yield bin_pieces


def _remaining_capacity(pieces: list[Piece], limits: Limits) -> Limits:
    return Limits(
        limits.tokens - sum(len(piece.ids) for piece in pieces),
        limits.segments - len(pieces),
        limits.loss_tokens - sum(piece.loss_tokens for piece in pieces),
    )


def _tokenize_and_split(
    batches: Batches, tokenizer: TokenizerFile, limits: Limits, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], ID_TYPE)
    for batch in split_batches_by_size(batches, "text"):
        has_prompts = "prompt" in batch.schema.names
        prompts = (
            tokenizer.encode(batch["prompt"])
            if has_prompts
            else [end_token[:0]] * len(batch)
        )
        texts = tokenizer.encode(batch["text"])
        for doc_id, prompt_ids, text_ids in zip(
            batch["doc_id"].to_pylist(), prompts, texts
        ):
            ids = np.concatenate((prompt_ids, text_ids, end_token))
            remainder = Piece(doc_id, 0, len(ids), len(ids) - len(prompt_ids), ids)
            while (length := remainder.fitting(limits)) < len(remainder.ids):
                head, remainder = remainder.cut(length)
                yield head
            yield remainder


def _serialize_sequence(
    pieces: list[Piece], sequence_length: int, pad_id: int
) -> tuple[bytes, list[tuple]]:
    ids = np.full(sequence_length, pad_id, ID_TYPE)
    piece_metadata = []
    offset = 0
    for doc_id, start, doc_tokens, loss_tokens, piece_ids in pieces:
        ids[offset : offset + len(piece_ids)] = piece_ids
        piece_metadata.append(
            (doc_id, start, len(piece_ids), doc_tokens, offset, loss_tokens)
        )
        offset += len(piece_ids)
    return ids.tobytes(), piece_metadata
