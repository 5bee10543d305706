"""Public tokenizer files, read once on the driver and shipped to executors in the task closure."""

import base64
import os
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"

# SentencePiece encodes a space as this character.
SPACE_MARK = "▁"
# GPT-2's byte-level BPE pre-tokenization pattern. GPT-2 also splits a whitespace run before its last character;
# that is done in a separate step, because a lookahead would force the whole pattern onto a slower, backtracking engine.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
# Exclude the four control characters that Python treats as whitespace but Unicode does not.
WHITESPACE_RUN_PATTERN = re.compile(r"[^\S\x1c-\x1f][^\S\x1c-\x1f]+")


def read_tokenizer(path: str) -> bytes:
    """Read a tokenizer file. A relative ``path`` is resolved against the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ.get(TOKENIZER_DIR_ENV_VAR, ""), path).read_bytes()


class PieceVocabulary:
    """A SentencePiece vocabulary. ``ids`` maps each non-special piece, with its spaces restored, to its token ID."""

    def __init__(self, model: bytes):
        self.processor = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        all_ids = list(range(len(processor)))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        is_special = np.any([check(all_ids) for check in special_checks], axis=0)
        self.size = len(all_ids)
        self.unknown = processor.unk_id()
        self.scores = np.array(processor.get_score(all_ids))
        self.byte_ids = np.array(
            processor.piece_to_id([f"<0x{value:02X}>" for value in range(256)]),
            np.int32,
        )
        self.ids = {
            piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(processor.id_to_piece(all_ids))
            if not is_special[piece_id]
        }


class ByteTokenizer:
    """A byte-level BPE tokenizer built from a ranks file. Its tokens concatenate to exactly the input bytes."""

    def __init__(self, ranks_file: bytes):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, ranks_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int32)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def token_sizes(self, text: str | None) -> np.ndarray:
        """Return the byte length of every token in ``text``. Null input yields no tokens."""
        text = text or ""
        splits = [
            match.end() - 1
            for match in WHITESPACE_RUN_PATTERN.finditer(text)
            if match.end() < len(text)
        ]
        segments = (
            text[start:end] for start, end in zip([0, *splits], [*splits, len(text)])
        )
        tokens = [
            self._encoding.encode_to_numpy(segment, disallowed_special=())
            for segment in segments
        ]
        return self._sizes.take(np.concatenate(tokens))


@lru_cache(maxsize=2)
def byte_tokenizer(ranks_file: bytes) -> ByteTokenizer:
    """Return the tokenizer for the given ranks file content, cached per Python process."""
    return ByteTokenizer(ranks_file)
