"""Fill-in-the-middle (FIM) examples (Bavarian et al. 2022): move a text's middle to its end, marked by sentinels.

Each task indexes the unit boundaries of a block of texts in one ``BoundarySet`` and selects two split
points per text. Python returns only those offsets. Spark reorders the segments without a shuffle.
"""

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerprep.llm.arrays import (
    BLOCK_BYTES,
    sizes_to_offsets,
    slice_by_size,
    unpack_binary,
)
from offerprep.llm.boundary_set import BoundarySet
from offerprep.llm.documents import (
    document_id,
    seeded_random_ints,
    row_struct,
    sanitized_text,
)

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


def _token_starts(characters: np.ndarray) -> np.ndarray:
    lower = characters | 0x20
    is_letter = (lower >= ord("a")) & (lower <= ord("z"))
    return ~(is_letter & np.roll(is_letter, 1))


def _line_starts(characters: np.ndarray) -> np.ndarray:
    return np.roll(characters, 1) == ord("\n")


def _character_starts(characters: np.ndarray) -> np.ndarray:
    return np.ones(len(characters), bool)


# Each function takes the first UTF-8 byte of every code point and returns a mask of unit starts.
UNITS = {"token": _token_starts, "line": _line_starts, "character": _character_starts}


@dataclass(frozen=True)
class FillInMiddle:
    """The FIM transformation and its inverse.

    unit: split granularity. A 'token' is a run of ASCII letters or any other single code point.
    percent: percentage of texts to transform. suffix_first_percent: percentage of those that start with the suffix.
    sentinels: the markers placed before the prefix, the suffix and the middle.

    Split points and form depend on the seed and ``doc_id``, so reruns and duplicate rows give the same
    result. Null ids and null texts are treated as empty. Empty texts and texts that contain a sentinel
    stay plain. Equal split points give an empty middle. Long texts are not truncated, empty input gives
    empty output, and extra columns may have any name.
    """

    seed: int = 1
    unit: str = "token"
    percent: int = 90
    suffix_first_percent: int = 20
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if self.unit not in UNITS:
            raise ValueError(
                f"unit must be one of {', '.join(UNITS)}, not {self.unit!r}"
            )
        pairs = product(self.sentinels, repeat=2)
        has_overlap = any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        )
        if has_overlap or any(
            left in right for left, right in permutations(self.sentinels, 2)
        ):
            raise ValueError(
                "Sentinels that overlap or contain each other could not be found again."
            )

    def examples(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` per row.

        The form is 'psm' (prefix, suffix, middle), 'spm' or 'plain'. Lengths are in code points and
        are null for plain texts.
        """
        return self._transformed(docs, document_id()).withColumnRenamed("tag", "doc_id")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Replace ``text`` with the FIM output, keeping all other columns."""
        transformed_df = self._transformed(docs, row_struct())
        return transformed_df.select(
            F.col("tag").withField("text", F.col("output")).alias("row")
        ).select("row.*")

    def restore(self, output: Column, form: Column) -> Column:
        """Reconstruct the original text from a FIM output."""
        prefix, suffix, middle = self.sentinels

        def extract(opening: str, closing: str) -> Column:
            return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

        middle_text = F.substring_index(output, middle, -1)
        return (
            F.when(
                form == PREFIX_FIRST,
                F.concat(extract(prefix, suffix), middle_text, extract(suffix, middle)),
            )
            .when(
                form == SUFFIX_FIRST,
                F.concat(extract(prefix, middle), middle_text, extract(suffix, prefix)),
            )
            .otherwise(output)
        )

    def _transformed(self, docs: DataFrame, tag: Column) -> DataFrame:
        text = F.col("text")
        draws = F.col("draws")
        form = F.col("form")
        seeded_df = docs.select(
            tag.alias("tag"),
            sanitized_text().alias("text"),
            seeded_random_ints(self.seed, 4).alias("draws"),
        )
        is_plain = (text == "") | (draws[2] % 100 >= self.percent)
        for sentinel in self.sentinels:
            is_plain |= text.contains(sentinel)
        fim_form = F.when(
            draws[3] % 100 < self.suffix_first_percent, SUFFIX_FIRST
        ).otherwise(PREFIX_FIRST)
        split_df = seeded_df.withColumns(
            {
                "form": F.when(is_plain, PLAIN).otherwise(fim_form),
                "cuts": _cuts(text, draws[0], draws[1], self.unit),
            }
        )

        start = F.col("cuts.first")
        end = F.col("cuts.second")
        parts = (
            F.left(text, start),
            F.substr(text, end + 1),
            F.substr(text, start + 1, end - start),
        )
        prefix, suffix, middle = (
            (F.lit(sentinel), part) for sentinel, part in zip(self.sentinels, parts)
        )
        output = (
            F.when(form == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
            .when(form == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
            .otherwise(text)
        )
        return split_df.select(
            "tag",
            "cuts.n",
            "form",
            F.when(form != PLAIN, start).alias("prefix_chars"),
            F.when(form != PLAIN, end - start).alias("middle_chars"),
            output.alias("output"),
        )


def _cuts(text: Column, draw_a: Column, draw_b: Column, unit: str) -> Column:
    """Return the unit count and the code point offsets of the ``first`` and ``second`` split points."""

    @F.arrow_udf("n long, first long, second long")
    def find_split_points(
        texts: pa.Array, draws_a: pa.Array, draws_b: pa.Array
    ) -> pa.Array:
        draws = np.stack([draws_a.to_numpy(), draws_b.to_numpy()])
        blocks = slice_by_size(pc.binary_length(texts).to_numpy(), BLOCK_BYTES)
        return pa.concat_arrays(
            [_split_block(texts[block], draws[:, block], unit) for block in blocks]
        )

    return find_split_points(text, draw_a, draw_b)


def _split_block(texts: pa.Array, draws: np.ndarray, unit: str) -> pa.Array:
    """Compute unit counts and split points for a block. Texts are contiguous, so adjacent ones share a boundary."""
    utf8_bytes, _ = unpack_binary(texts, "u1")
    lead_bytes = utf8_bytes[(utf8_bytes & 0xC0) != 0x80]
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    is_boundary = np.append(UNITS[unit](lead_bytes), True)
    is_boundary[text_offsets] = True

    boundaries = BoundarySet(is_boundary)
    unit_offsets = boundaries.rank(text_offsets)
    unit_counts = np.diff(unit_offsets)
    ranks = unit_offsets[:-1] + np.sort(draws % (unit_counts + 1), axis=0)
    first, second = (
        boundaries.select(ranks.ravel()).reshape(ranks.shape) - text_offsets[:-1]
    )
    return pa.StructArray.from_arrays(
        [unit_counts, first, second], ["n", "first", "second"]
    )
