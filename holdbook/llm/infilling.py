"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022) and its inverse.

A text is split into prefix, middle and suffix, and the middle is moved to the end, so that an
autoregressive model learns infilling. Splits fall between *units*: a run of the letters A to Z
in either case, or any other single character. The three formats are::

    plain   the unchanged text
    psm     <P>prefix<S>suffix<M>middle
    spm     <S>suffix<P>prefix<M>middle

The unit boundaries of a batch are stored in one :mod:`~holdbook.llm.boundary_sets` set, using at
most about one bit per byte. Rank queries count each text's units, and select queries give its two
split offsets. Only those three numbers are returned from Python; texts are sliced and concatenated
in the JVM, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdbook.functions.columns import case_when, named
from holdbook.llm.arrays import byte_view, to_struct_array
from holdbook.llm.boundary_sets import CHUNK_SIZE, BoundarySet
from holdbook.llm.frames import text_bytes

PLAIN, PSM, SPM = "plain", "psm", "spm"


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens for the three parts.

    They must not overlap, or adjacent text could combine with part of one to form a false match.
    """

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        tokens = astuple(self)
        is_nested = any(inner in outer for inner, outer in permutations(tokens, 2))
        suffixes = (token[i:] for token in tokens for i in range(1, len(token)))
        if is_nested or any(
            token.startswith(suffix) for token, suffix in product(tokens, suffixes)
        ):
            raise ValueError(
                f"the sentinels {tokens} overlap, so texts could not be restored"
            )


def _unit_starts(data: np.ndarray, bounds: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a mask per chunk of ``data``, set where a unit starts or a text ends."""
    for start in range(0, len(data) + 1, CHUNK_SIZE):
        lookback = min(start, 1)
        chunk = data[start - lookback : start + CHUNK_SIZE]
        is_letter = (chunk | 0x20) - np.uint8(ord("a")) < 26
        is_unit_start = chunk & 0xC0 != 0x80
        is_unit_start[1:] &= ~(is_letter[1:] & is_letter[:-1])
        mask = np.zeros(CHUNK_SIZE, bool)
        mask[: len(chunk) - lookback] = is_unit_start[lookback:]
        mask[
            bounds[slice(*np.searchsorted(bounds, [start, start + CHUNK_SIZE]))] - start
        ] = True
        yield mask


def compute_split_offsets(
    texts: pa.Array, draws: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's unit count and the split byte offsets selected by its two random draws."""
    data, bounds = byte_view(texts)
    boundaries = BoundarySet(_unit_starts(data, bounds))
    start_ranks = boundaries.rank(bounds)
    unit_counts = np.diff(start_ranks)
    split_ranks = start_ranks[:-1, None] + np.sort(
        draws % (unit_counts[:, None] + 1), axis=1
    )
    return (
        unit_counts,
        boundaries.select(split_ranks.ravel()).reshape(-1, 2) - bounds[:-1, None],
    )


def _seeded_random_columns(key: str, seed: int) -> list[Column]:
    """Return four pseudo-random integers below 2^32, derived only from the seed and row key."""
    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), named(key).cast("string")), 256)
    return [
        F.conv(digest.substr(pos, 8), 16, 10).cast("bigint") for pos in (1, 9, 17, 25)
    ]


def fill_in_middle(
    docs_df: DataFrame,
    key: str = "doc_id",
    seed: int = 1,
    cut_percent: int = 90,
    spm_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add ``training_text``: each row's full ``text`` in a randomly chosen FIM ``form``.

    Also adds ``n_units``, plus ``prefix_chars`` and ``middle_chars``, which are null for plain
    rows. ``cut_percent`` percent of the rows are split, and ``spm_percent`` percent of those put
    the suffix first. Randomness comes from a hash of ``seed`` and the ``key`` column, so reruns
    and task retries give the same output. Use a different seed for each epoch.

    Null texts and null keys are treated as empty strings. Empty texts and texts that contain a
    sentinel stay plain. Duplicate rows get identical results, empty input gives empty output, and
    existing columns with the output names are overwritten. Texts may be of any length.
    """

    @F.arrow_udf("n_units bigint, start int, end int")
    def find_splits(
        texts: pa.Array, first_draws: pa.Array, second_draws: pa.Array
    ) -> pa.Array:
        unit_counts, offsets = compute_split_offsets(
            texts, np.column_stack([first_draws, second_draws])
        )
        start, end = offsets.astype(np.int32).T
        return to_struct_array(n_units=unit_counts, start=start, end=end)

    text = text_bytes()
    splits = F.col("training_text")
    *offset_draws, split_draw, order_draw = _seeded_random_columns(key, seed)
    tokens = [F.lit(token) for token in astuple(sentinels)]
    has_sentinel = reduce(
        or_, (F.contains(text.cast("string"), token) for token in tokens)
    )
    form = (
        F.when(
            (splits["n_units"] == 0) | (split_draw % 100 >= cut_percent) | has_sentinel,
            PLAIN,
        )
        .when(order_draw % 100 < spm_percent, SPM)
        .otherwise(PSM)
    )
    bounds = (F.lit(0), splits["start"], splits["end"], F.length(text))
    prefix, middle, suffix = (
        text.substr(start + 1, end - start).cast("string")
        for start, end in zip(bounds, bounds[1:])
    )
    prefix_part, suffix_part, middle_part = zip(tokens, (prefix, suffix, middle))
    text_by_form = {
        PLAIN: text.cast("string"),
        PSM: F.concat(*prefix_part, *suffix_part, *middle_part),
        SPM: F.concat(*suffix_part, *prefix_part, *middle_part),
    }
    is_split = F.col("form") != PLAIN
    # Stage the splits in the output column, so no temporary name can collide with an input column.
    splits_df = docs_df.withColumn(
        "training_text", find_splits(text, *offset_draws)
    ).withColumn("form", form)
    return splits_df.withColumns(
        {
            "training_text": case_when("form", text_by_form),
            "n_units": splits["n_units"],
            "prefix_chars": F.when(is_split, F.length(prefix)).cast("bigint"),
            "middle_chars": F.when(is_split, F.length(middle)).cast("bigint"),
        }
    )


def restore_text(sentinels: Sentinels = Sentinels()) -> Column:
    """Invert :func:`fill_in_middle`, using only the ``training_text`` and ``form`` columns."""
    training_text = F.col("training_text")

    def extract_between(start_token: str, end_token: str) -> Column:
        return F.substring_index(
            F.substring_index(training_text, end_token, 1), start_token, -1
        )

    prefix, suffix, middle = astuple(sentinels)
    middle_text = F.substring_index(training_text, middle, -1)
    restored_by_form = {
        PLAIN: training_text,
        PSM: F.concat(
            extract_between(prefix, suffix),
            middle_text,
            extract_between(suffix, middle),
        ),
        SPM: F.concat(
            extract_between(prefix, middle),
            middle_text,
            extract_between(suffix, prefix),
        ),
    }
    return case_when("form", restored_by_form)
