"""Token counts per field or section, computed by tokenizing each whole document once.

Tokenizing sections separately would count tokens that the model never sees, since a token may span a
boundary. Instead, each token's character span is interval-joined to the sections, and an attribution
rule assigns a token that overlaps several sections to exactly one of them.
"""

import base64
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlake.llm.arrays import (
    sizes_to_bounds,
    flatten_bytes,
    list_array,
    parent_indices,
    concat_ranges,
    is_run_start,
    struct_array,
)
from spreadlake.llm.corpus import (
    broadcast_with_worker_cache,
    normalized_text,
    with_arrow_columns,
)

# Pre-tokenization regex used by the public byte-level BPE vocabularies.
BYTE_BPE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# How to assign a token that overlaps several sections: to the first, the last, or the one with the
# largest character overlap (ties go to the first).
ATTRIBUTION_RULES = ("first", "last", "largest")

_TOKEN_COUNT_SCHEMA = (
    "n_tokens long, n_outside long, "
    "section_tokens array<struct<name:string,start:long,end:long,n_tokens:long,n_crossing:long>>"
)


class OffsetEncoder:
    """Byte-level BPE encoder built from a rank file. Its tokens cover a text's bytes without gaps or overlaps."""

    def __init__(self, rank_file: bytes, pattern: str):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file.splitlines())
        }
        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._unsplit = tiktoken.Encoding(
            "unsplit", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={}
        )
        self._pattern = pattern
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token starts and ends as code point offsets into the concatenated texts, and counts per text.

        If a token contains part of a character, its span includes that whole character.
        """
        ids = [self._encode(text) for text in texts.to_pylist()]
        byte_offsets = sizes_to_bounds(self._sizes[np.concatenate(ids)])
        cumulative_chars = np.cumsum(
            np.frombuffer(flatten_bytes(texts)[0], np.uint8) & 0xC0 != 0x80
        )
        return (
            cumulative_chars[byte_offsets[:-1]] - 1,
            cumulative_chars[byte_offsets[1:] - 1],
            np.array([len(text_ids) for text_ids in ids]),
        )

    def _encode(self, text: str) -> np.ndarray:
        try:
            return self._encoding.encode_to_numpy(text, disallowed_special=())
        except ValueError:
            # tiktoken's regex engine fails on a million consecutive spaces, so fall back to `regex`.
            pieces = regex.findall(self._pattern, text)
            return np.concatenate(
                [
                    self._unsplit.encode_to_numpy(piece, disallowed_special=())
                    for piece in pieces
                ]
            )


def _line_sections(texts: pa.Array) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    sizes = pc.utf8_length(lines.flatten()).to_numpy() + 1
    bounds = lines.offsets.to_numpy()
    line_offsets = sizes_to_bounds(sizes)
    starts = line_offsets[:-1] - np.repeat(line_offsets[bounds[:-1]], np.diff(bounds))
    return list_array(
        struct_array(
            name=pa.repeat("line", len(sizes)), start=starts, end=starts + sizes
        ),
        bounds,
    )


def _select_token_sections(
    tokens: np.ndarray, overlaps: np.ndarray, rule: str
) -> np.ndarray:
    """Return the index of the pair that `rule` selects for each token, given pairs sorted by token and section."""
    positions = np.arange(len(tokens))
    sort_key = {"first": positions, "last": -positions, "largest": -overlaps}[rule]
    ranked = np.lexsort((sort_key, tokens))
    return ranked[is_run_start(tokens[ranked])]


def _attribute_tokens(
    encoder: Callable[[], OffsetEncoder],
    rule: str,
    texts: pa.Array,
    sections: pa.Array = None,
) -> dict:
    sections = _line_sections(texts) if sections is None else sections
    token_starts, token_ends, n_tokens = encoder().spans(texts)
    lengths = pc.utf8_length(texts).to_numpy()
    text_indices = pc.list_parent_indices(sections).to_numpy()
    flat_sections = sections.flatten()
    text_offsets = sizes_to_bounds(lengths)[text_indices]
    names, *bounds = flat_sections.flatten()
    starts, ends = (
        text_offsets + np.clip(bound.fill_null(0).to_numpy(), 0, lengths[text_indices])
        for bound in bounds
    )

    order = np.lexsort((starts, text_indices))
    first_tokens = np.searchsorted(token_ends, starts[order], "right")
    n_pairs = np.where(
        ends[order] > starts[order],
        np.searchsorted(token_starts, ends[order]) - first_tokens,
        0,
    )
    pair_tokens = concat_ranges(first_tokens, n_pairs)
    pair_sections = order[parent_indices(n_pairs)]
    crossing = np.flatnonzero(
        np.bincount(pair_tokens, minlength=len(token_starts))[pair_tokens] > 1
    )
    crossing = crossing[np.argsort(pair_tokens[crossing], kind="stable")]
    crossing_tokens = pair_tokens[crossing]
    crossing_sections = pair_sections[crossing]
    overlaps = np.minimum(
        token_ends[crossing_tokens], ends[crossing_sections]
    ) - np.maximum(token_starts[crossing_tokens], starts[crossing_sections])

    count_by_section = partial(np.bincount, minlength=len(text_indices))
    n_crossing = count_by_section(
        crossing_sections[_select_token_sections(crossing_tokens, overlaps, rule)]
    )
    n_assigned = (
        count_by_section(pair_sections)
        - count_by_section(crossing_sections)
        + n_crossing
    )
    section_counts = struct_array(
        name=names,
        start=starts - text_offsets,
        end=ends - text_offsets,
        n_tokens=n_assigned,
        n_crossing=n_crossing,
    )
    return {
        "n_tokens": n_tokens,
        "n_outside": n_tokens
        - np.bincount(text_indices, n_assigned, len(texts)).astype(np.int64),
        "section_tokens": list_array(
            section_counts,
            sizes_to_bounds(np.bincount(text_indices, minlength=len(texts))),
        ),
    }


def count_tokens(
    documents: DataFrame,
    ranks_path: str,
    sections: Column | None = None,
    rule: str = "largest",
    pattern: str = BYTE_BPE_PATTERN,
) -> DataFrame:
    """Add token counts to each row: `n_tokens` (total), `section_tokens` and `n_outside` (in no section).

    `sections` is an array of `name`, `start` and `end` structs, with offsets in code points. By default,
    each line including its line break is a section. Each section reports `n_tokens` and `n_crossing`, the
    subset that overlaps several sections and was assigned by `rule`. Every token is counted once, so
    the counts sum to the total even if sections overlap.

    Bounds are clipped to the text and a null bound is treated as 0. An empty or reversed section has no
    tokens, and a null array puts all tokens in `n_outside`. A null or empty text has no tokens. No
    shuffle is required.
    """
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {ATTRIBUTION_RULES}")
    encoder = broadcast_with_worker_cache(
        documents.sparkSession,
        Path(ranks_path).read_bytes(),
        partial(OffsetEncoder, pattern=pattern),
    )
    section_args = (
        []
        if sections is None
        else [sections.cast("array<struct<name:string,start:long,end:long>>")]
    )
    return with_arrow_columns(
        documents,
        partial(_attribute_tokens, encoder, rule),
        _TOKEN_COUNT_SCHEMA,
        normalized_text(),
        *section_args,
    )


def concat_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Concatenate `fields` into `text` with `separator`, and record each field's span in `sections`.

    Null fields are treated as empty. A token entirely within a separator belongs to no field.
    """
    values = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in fields]
    sections, start = [], F.lit(0)
    for name, value in zip(fields, values):
        end = start + F.char_length(value)
        sections.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return df.withColumns(
        {"text": F.concat_ws(separator, *values), "sections": F.array(*sections)}
    )
