"""SentencePiece BPE encoding with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

A text starts as single characters. A priority queue holds every merge of adjacent symbols that the vocabulary allows,
ordered by best score and then leftmost position. The top candidate is popped and applied, and merges with its new
neighbours are queued. Dropout may skip a candidate instead, so that models see many segmentations of a word. Skipping
is determined by a hash of the seed, document, position and piece, so a retried task produces the same ids.
"""

import heapq
from functools import lru_cache, partial
from itertools import pairwise
from sys import maxunicode

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.arrays import (
    LookupTable,
    keyed_hash,
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from saleslake.llm.tasks import Columns, with_computed_columns
from saleslake.llm.vocabulary import (
    PIECE_MODEL_FILE,
    SPACE_MARK,
    PieceVocabulary,
    read_tokenizer,
)
from saleslake.llm.words import (
    byte_to_char_indices,
    code_points,
    utf8_bytes,
    valid_text,
)

SLICE_BYTES = 1 << 20
# Length buckets: segments up to these lengths are batched into a matrix; longer ones are merged one at a time.
WIDTHS = (2, 3, 4, 6, 8, 10, 12, 16, 24, 40, 64)
SEGMENTS_PER_MATRIX = 1 << 13
# A queue entry is packed into one integer, from high to low bits: merge rank, position, resulting piece id.
FIELD_BITS = 20
FIELD_MASK = (1 << FIELD_BITS) - 1
NO_MERGE = FIELD_MASK << 2 * FIELD_BITS
# Sentinel for a character that has been merged into the piece on its left.
ABSORBED = -1


def encode_pieces(
    documents: DataFrame,
    dropout: float = 0.0,
    seed: Column | int = 0,
    *,
    verify: bool = False,
    model: str = PIECE_MODEL_FILE,
) -> DataFrame:
    """Encode each ``text`` into a ``piece_ids`` column, replacing any existing column of that name.

    Each candidate merge is skipped with probability ``dropout``. At 0 the ids match SentencePiece's, except that a
    literal U+2581 is encoded as bytes so that it does not decode to a space. Rows with the same ``doc_id``, text and
    ``seed`` get the same ids; pass a column such as the epoch to vary them. A null id is treated as a regular id.

    A null text returns null, an empty text no ids, and an empty input no rows. There is no limit on text length. With
    ``verify``, the ids are decoded and a ``lossless`` column reports whether the text round-trips. ``model`` must be a
    BPE model with byte fallback and no text normalisation.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout must be from 0 to 1.")
    encode = partial(
        _encode_batch,
        model=_load_validated_model(model),
        dropout=dropout,
        verify=verify,
    )
    schema = (
        "piece_ids array<int>, lossless boolean" if verify else "piece_ids array<int>"
    )
    key = F.xxhash64(F.lit(seed).cast("long"), F.col("doc_id").cast("long"))
    return with_computed_columns(
        documents, encode, schema, slice_bytes=SLICE_BYTES, text=valid_text(), key=key
    )


def decode_pieces(encoded: DataFrame, model: str = PIECE_MODEL_FILE) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column, replacing any existing column of that name.

    A null array decodes to null, and control pieces are dropped. Null or unknown ids and invalid UTF-8 become U+FFFD.
    """
    decode = partial(_decode_batch, model=_load_validated_model(model))
    decoded = with_computed_columns(
        encoded,
        decode,
        "text binary",
        slice_bytes=SLICE_BYTES,
        piece_ids=F.col("piece_ids"),
    )
    return decoded.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))


class PieceCodec:
    """Batch encoder and decoder backed by lookup tables built from a SentencePiece model."""

    def __init__(self, model: bytes):
        vocabulary = PieceVocabulary(model)
        ids = vocabulary.ids
        self.size = vocabulary.size
        self.unknown = vocabulary.unknown
        self.byte_ids = vocabulary.byte_ids
        probe = " Ａﬁ\t  b "
        normalises = vocabulary.processor.normalize(probe) != f" {probe}".replace(
            " ", SPACE_MARK
        )
        if normalises or self.unknown in self.byte_ids:
            raise ValueError(
                "Lossless encoding needs a model with byte fallback that leaves text as it is."
            )

        self.symbol_of = np.full(maxunicode + 1, self.unknown, np.int32)
        for piece in filter(lambda piece: len(piece) == 1, ids):
            self.symbol_of[ord(piece)] = ids[piece]
        self.merge_of = {
            ids[piece[:split]] * self.size + ids[piece[split:]]: piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self.merges = LookupTable(self.merge_of, self.unknown)
        bigrams = {pair for piece in ids for pair in pairwise(piece)}
        self.may_join = LookupTable(
            {
                ids[a] * self.size + ids[b]: 1
                for a, b in bigrams
                if a in ids and b in ids
            },
            0,
        )

        self.ranks = np.unique(-vocabulary.scores, return_inverse=True)[1]
        self.entries = self.ranks << 2 * FIELD_BITS | np.arange(self.size)
        self.entries[self.unknown] = NO_MERGE
        self.piece_keys = keyed_hash(0, np.arange(self.size)) | np.uint64(1)

        piece_bytes = {piece_id: piece.encode() for piece, piece_id in ids.items()} | {
            self.unknown: "�".encode()
        }
        piece_bytes |= {
            piece_id: bytes([value]) for value, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [piece_bytes.get(piece_id, b"") for piece_id in range(self.size)]
        )

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.ListArray:
        """Encode each text to piece ids, using its key to seed the dropout."""
        content, offsets = utf8_bytes(texts)
        has_text = np.diff(offsets) > 0
        content = np.insert(content, offsets[:-1][has_text], ord(" "))
        offsets = offsets + lengths_to_offsets(has_text)
        symbols = self.symbol_of.take(code_points(content)).astype(np.int64)
        char_idx = byte_to_char_indices(content)
        lengths = pc.utf8_length(texts).fill_null(0).to_numpy() + has_text
        position_keys = keyed_hash(np.repeat(keys, lengths), concat_ranges(0, lengths))
        self._merge(
            symbols,
            self._stretches(symbols, lengths_to_offsets(lengths)),
            position_keys,
            int(dropout * 2**64),
        )

        byte_symbols = symbols.take(char_idx)
        token_starts = np.flatnonzero(
            (byte_symbols == self.unknown)
            | ((byte_symbols != ABSORBED) & ((content & 0xC0) != 0x80))
        )
        ids = byte_symbols[token_starts].astype(np.int32)
        fallback_idx = np.flatnonzero(ids == self.unknown)
        ids[fallback_idx] = self.byte_ids[content[token_starts[fallback_idx]]]
        return build_list_array(
            ids, np.diff(np.searchsorted(token_starts, offsets)), texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes, stripping the leading space added during encoding."""
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        piece_bytes = self.spellings.take(
            np.where((ids >= 0) & (ids < self.size), ids, self.unknown)
        )
        joined = pc.binary_join(
            build_list_array(piece_bytes, list_lengths(id_lists), id_lists.is_null()),
            b"",
        )
        return pc.replace_substring_regex(joined, "^ ", "", max_replacements=1)

    def _stretches(self, symbols: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the offsets of the segments (mostly words) that can be merged independently.

        A merge never spans two texts, or two characters that are not adjacent in any piece.
        """
        is_boundary = np.zeros(len(symbols) + 1, bool)
        is_boundary[1:-1] = self.may_join[symbols[:-1] * self.size + symbols[1:]] == 0
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _merge(
        self,
        symbols: np.ndarray,
        bounds: np.ndarray,
        position_keys: np.ndarray,
        skip_below: int,
    ) -> None:
        """Merge each segment of ``symbols`` in place, skipping the candidates whose hash is below ``skip_below``."""
        starts, lengths = bounds[:-1], np.diff(bounds)
        for prev_width, width in pairwise((1, *WIDTHS)):
            bucket = np.flatnonzero((lengths > prev_width) & (lengths <= width))
            for offset in range(0, len(bucket), SEGMENTS_PER_MATRIX):
                segment_ids = bucket[offset : offset + SEGMENTS_PER_MATRIX]
                # One column per segment, padded above and below with a symbol that never merges.
                rows = np.arange(-1, width + 1)[:, None]
                in_bounds = (rows >= 0) & (rows < lengths[segment_ids])
                positions = (starts[segment_ids] + rows) * in_bounds
                matrix = np.where(in_bounds, symbols.take(positions), self.unknown)
                self._merge_columns(
                    matrix, position_keys.take(positions).ravel(), skip_below
                )
                symbols[positions[in_bounds]] = matrix[in_bounds]
        for segment_id in np.flatnonzero(lengths > WIDTHS[-1]):
            segment = slice(bounds[segment_id], bounds[segment_id + 1])
            symbols[segment] = self._merge_one(
                symbols[segment].tolist(), position_keys[segment].tolist(), skip_below
            )

    def _merge_columns(
        self, matrix: np.ndarray, position_keys: np.ndarray, skip_below: int
    ) -> None:
        """Apply vectorised merges in place, popping one candidate from each column's queue per iteration."""
        symbols, n_cols = matrix.ravel(), matrix.shape[1]
        cells = np.arange(len(symbols))
        prev_idx = cells - n_cols
        next_idx = cells + n_cols
        queue = np.full(len(symbols), NO_MERGE)

        def pack_entries(
            positions: np.ndarray, left_ids: np.ndarray, right_ids: np.ndarray
        ) -> np.ndarray:
            return (
                self.entries.take(self.merges[left_ids * self.size + right_ids])
                | positions << FIELD_BITS
            )

        pair_starts = slice(n_cols, -2 * n_cols)
        queue[pair_starts] = pack_entries(
            cells[pair_starts], symbols[pair_starts], symbols[2 * n_cols : -n_cols]
        )
        while len(
            top := (best := queue.reshape(matrix.shape).min(axis=0))[best < NO_MERGE]
        ):
            left = top >> FIELD_BITS & FIELD_MASK
            piece = top & FIELD_MASK
            queue[left] = NO_MERGE
            applied = np.flatnonzero(
                position_keys.take(left) * self.piece_keys.take(piece) >= skip_below
            )
            left = left.take(applied)
            piece = piece.take(applied)
            before = prev_idx.take(left)
            right = next_idx.take(left)
            after = next_idx.take(right)
            symbols[left], symbols[right], queue[right] = piece, ABSORBED, NO_MERGE
            next_idx[left], prev_idx[after] = after, left
            queue[before] = pack_entries(before, symbols.take(before), piece)
            queue[left] = pack_entries(left, piece, symbols.take(after))

    def _merge_one(
        self, symbols: list[int], position_keys: list[int], skip_below: int
    ) -> list[int]:
        """Merge a single long segment, using a heap as the priority queue."""
        symbols.append(self.unknown)
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        queue = []

        def lookup_merge(left: int) -> int | None:
            return self.merge_of.get(
                symbols[left] * self.size + symbols[next_idx[left]]
            )

        def push_candidate(left: int) -> None:
            if left >= 0 and (piece := lookup_merge(left)) is not None:
                heapq.heappush(queue, (self.ranks.item(piece), left, piece))

        for left in range(len(symbols) - 1):
            push_candidate(left)
        while queue:
            _, left, piece = heapq.heappop(queue)
            if (
                lookup_merge(left) == piece
                and position_keys[left] * self.piece_keys.item(piece) % 2**64
                >= skip_below
            ):
                right = next_idx[left]
                symbols[left], symbols[right] = piece, ABSORBED
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[:-1]


@lru_cache(maxsize=2)
def piece_codec(model: bytes) -> PieceCodec:
    """Return the codec for a serialised model, cached per Python process."""
    return PieceCodec(model)


def _load_validated_model(model: str) -> bytes:
    """Read the model and validate it on the driver, so an unsupported model fails before any task starts."""
    content = read_tokenizer(model)
    piece_codec(content)
    return content


def _encode_batch(
    batch: pa.RecordBatch, model: bytes, dropout: float, verify: bool
) -> Columns:
    codec = piece_codec(model)
    ids = codec.encode(batch["text"], batch["key"].to_numpy(), dropout)
    if not verify:
        return {"piece_ids": ids}
    return {
        "piece_ids": ids,
        "lossless": pc.equal(
            codec.decode(ids), batch["text"].cast(pa.binary())
        ).fill_null(True),
    }


def _decode_batch(batch: pa.RecordBatch, model: bytes) -> Columns:
    return {"text": piece_codec(model).decode(batch["piece_ids"])}
