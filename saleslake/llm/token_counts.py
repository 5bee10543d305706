"""Document token counts and their attribution to fields or sections.

Tokenizing each section separately would miscount, because tokens can cross section boundaries. Instead, each document
is tokenized once, as a model will see it, and the character spans of its tokens are joined to the spans of its
sections. Both come from the same row, so this interval join runs inside the task and needs no shuffle.
"""

from collections.abc import Callable, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from saleslake.llm.arrays import (
    list_lengths,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from saleslake.llm.tasks import Columns, with_computed_columns
from saleslake.llm.vocabulary import BYTE_RANKS_FILE, byte_tokenizer, read_tokenizer
from saleslake.llm.words import byte_to_char_indices, utf8_bytes, valid_text

# The fraction of a boundary-crossing token attributed to a section, given the token's length in characters and how many
# of them lie before and after the section. Under every rule, sections that partition a text sum to its token count.
BOUNDARY_RULES: dict[
    str, Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]
] = {
    "first": lambda length, before, after: before == 0,
    "last": lambda length, before, after: after == 0,
    "middle": lambda length, before, after: (before <= length // 2)
    & (length // 2 < length - after),
    "proportional": lambda length, before, after: (length - before - after) / length,
}
TOKEN_COUNTS_SCHEMA = "document_tokens long, counted array<struct<start: int, end: int, tokens: double, crossing: int>>"


def with_token_count(
    documents: DataFrame, tokenizer: str = BYTE_RANKS_FILE
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full ``text``, or 0 if the text is null."""
    count_tokens = partial(_count, ranks_file=read_tokenizer(tokenizer))
    return with_computed_columns(
        documents, count_tokens, "n_tokens long", text=valid_text()
    )


def count_section_tokens(
    documents: DataFrame,
    sections: Column,
    rule: str = "middle",
    tokenizer: str = BYTE_RANKS_FILE,
) -> DataFrame:
    """Return one row per document section with its token count. ``sections`` is an array of ``section`` structs.

    The output columns are ``doc_id``, ``section`` (zero-based index), ``name``, the character offsets ``start`` and
    ``end``, ``tokens``, ``crossing`` (the number of boundary-crossing tokens) and ``document_tokens``. Depending on
    ``rule``, a crossing token is attributed to the section containing its "first", "middle" or "last" character, or
    is split by overlap ("proportional").

    Sections may overlap or leave gaps, and are clipped to the text. Null texts and sections of null or negative length
    are treated as empty. A document without sections yields one row with only its id and total. Duplicate rows are
    counted separately, texts are never truncated, other columns are ignored, and empty input gives empty output.
    ``tokenizer`` is the path to a file of byte-level BPE ranks.
    """
    if rule not in BOUNDARY_RULES:
        raise ValueError(f"The rule must be one of {', '.join(BOUNDARY_RULES)}.")
    with_sections = documents.select(
        "doc_id", valid_text().alias("text"), sections.alias("sections")
    )
    count_tokens = partial(
        _count_batch_tokens, ranks_file=read_tokenizer(tokenizer), rule=rule
    )
    span_cols = {"starts": F.col("sections.start"), "lengths": F.col("sections.length")}
    with_counts = with_computed_columns(
        with_sections,
        count_tokens,
        TOKEN_COUNTS_SCHEMA,
        text=F.col("text"),
        **span_cols,
    )
    explode_expr = F.posexplode_outer(F.arrays_zip("sections", "counted")).alias(
        "section", "each"
    )
    exploded = with_counts.select("doc_id", explode_expr, "document_tokens")
    return exploded.select(
        "doc_id", "section", "each.sections.name", "each.counted.*", "document_tokens"
    )


def section(
    name: Column | str, length: Column | int, start: Column | int | None = None
) -> Column:
    """Build a section struct of ``length`` characters. The ``start`` offset defaults to the previous section's end."""
    length = F.lit(length).cast("int")
    start = F.lit(start).cast("int")
    return F.struct(
        F.lit(name).alias("name"), start.alias("start"), length.alias("length")
    )


def split_prose_sections(text: Column | str) -> Column:
    """Split text into a "headline" (first sentence), a "lead" (rest of that line) and a "paragraph" per later line."""

    def split_line(line: Column, line_idx: Column) -> Column:
        length = F.length(line) + 1
        sentence_end = F.regexp_instr(line, F.lit("[.!?] "))
        headline_and_lead = F.array(
            section("headline", sentence_end + 1),
            section("lead", length - sentence_end - 1),
        )
        first_line_sections = F.when(sentence_end > 0, headline_and_lead).otherwise(
            F.array(section("headline", length))
        )
        return F.when(line_idx == 0, first_line_sections).otherwise(
            F.array(section("paragraph", length))
        )

    return F.flatten(F.transform(F.split(text, "\n"), split_line))


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str = "\n"
) -> tuple[Column, Column]:
    """Return the concatenated ``fields``, each followed by ``separator``, and a section per field. Nulls add no text."""
    parts = {
        name: F.coalesce(F.concat(value, F.lit(separator)), F.lit(""))
        for name, value in fields.items()
    }
    return F.concat(*parts.values()), F.array(
        *(section(name, F.length(part)) for name, part in parts.items())
    )


def _count(batch: pa.RecordBatch, ranks_file: bytes) -> Columns:
    tokenizer = byte_tokenizer(ranks_file)
    return {
        "n_tokens": [
            len(tokenizer.token_sizes(text)) for text in batch["text"].to_pylist()
        ]
    }


def _count_batch_tokens(batch: pa.RecordBatch, ranks_file: bytes, rule: str) -> Columns:
    """Count tokens per document and section, concatenating the texts so that one interval join covers the batch."""
    token_sizes = list(
        map(byte_tokenizer(ranks_file).token_sizes, batch["text"].to_pylist())
    )
    byte_to_char = byte_to_char_indices(utf8_bytes(batch["text"])[0])
    token_byte_offsets = lengths_to_offsets(np.concatenate(token_sizes))
    token_starts = byte_to_char[token_byte_offsets[:-1]]
    token_ends = byte_to_char[token_byte_offsets[1:] - 1] + 1

    section_counts = list_lengths(batch["starts"])
    text_lengths = pc.utf8_length(batch["text"]).fill_null(0).to_numpy()
    doc_offsets = np.repeat(lengths_to_offsets(text_lengths)[:-1], section_counts)
    doc_lengths = np.repeat(text_lengths, section_counts)
    starts, ends = np.clip(_section_spans(batch, section_counts), 0, doc_lengths)

    token_counts, crossing_counts = _join_spans(
        token_starts, token_ends, doc_offsets + starts, doc_offsets + ends, rule
    )
    columns = [
        starts.astype(np.int32),
        ends.astype(np.int32),
        token_counts,
        crossing_counts.astype(np.int32),
    ]
    section_stats = pa.StructArray.from_arrays(
        columns, ["start", "end", "tokens", "crossing"]
    )
    return {
        "document_tokens": list(map(len, token_sizes)),
        "counted": build_list_array(section_stats, section_counts),
    }


def _section_spans(
    batch: pa.RecordBatch, section_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's start and end. A null start defaults to the previous section's end, or 0 for the first."""
    raw_starts = batch["starts"].flatten()
    lengths = np.maximum(batch["lengths"].flatten().fill_null(0).to_numpy(), 0)
    has_known_start = raw_starts.is_valid().to_numpy(zero_copy_only=False) | (
        concat_ranges(0, section_counts) == 0
    )
    last_known_idx = np.maximum.accumulate(np.arange(len(raw_starts)) * has_known_start)
    offsets = lengths_to_offsets(lengths)[:-1]
    starts = (
        raw_starts.fill_null(0).to_numpy()[last_known_idx]
        + offsets
        - offsets[last_known_idx]
    )
    return starts, starts + lengths


def _join_spans(
    token_starts: np.ndarray,
    token_ends: np.ndarray,
    section_starts: np.ndarray,
    section_ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's token count under ``rule`` and its boundary-crossing count. Token spans must be sorted."""
    overlap_start = np.searchsorted(token_ends, section_starts, "right")
    overlap_stop = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends),
        overlap_start,
    )
    contained_start = np.clip(
        np.searchsorted(token_starts, section_starts), overlap_start, overlap_stop
    )
    contained_stop = np.clip(
        np.searchsorted(token_ends, section_ends, "right"),
        contained_start,
        overlap_stop,
    )

    token_counts = (contained_stop - contained_start).astype(np.float64)
    for start, stop in (
        (overlap_start, contained_start),
        (contained_stop, overlap_stop),
    ):
        section_idx = lengths_to_parent_indices(stop - start)
        token_idx = concat_ranges(start, stop - start)
        before = section_starts[section_idx] - token_starts[token_idx]
        after = token_ends[token_idx] - section_ends[section_idx]
        fractions = BOUNDARY_RULES[rule](
            token_ends[token_idx] - token_starts[token_idx],
            before.clip(0),
            after.clip(0),
        )
        token_counts += np.bincount(section_idx, fractions, len(section_starts))
    return token_counts, (overlap_stop - overlap_start) - (
        contained_stop - contained_start
    )
