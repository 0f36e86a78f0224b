"""SimHash fingerprinting of word windows and Hamming distance search, using plain SQL expressions."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, count, pairwise

from pyspark.sql import DataFrame

from starloom.operators.frames import project

BITS = 64
_VOTES_PER_STEP = 13


def with_simhash(windows: DataFrame, max_size: int) -> DataFrame:
    """Add `simhash`: the bitwise majority of `last_hash` and `size` - 1 elements of `hashes`, from index `start`.

    `size` must be odd and at most `max_size`. Bit-sliced adders count the votes for all 64 bits in
    parallel. Smaller windows pad the unused inputs with an equal number of ones and zeros.
    """
    input_columns = windows.columns
    aliases = (f"wire{index}" for index in count())
    votes = [
        f"IF(size > {index + 1}, coalesce(get(hashes, start + {index}), 0), {-(index % 2)})"
        for index in range(max_size - 1)
    ]
    votes.append("coalesce(last_hash, 0)")
    digits: list[str] = []
    for offset in range(0, max_size, _VOTES_PER_STEP):
        vote_columns = {
            next(aliases): vote for vote in votes[offset : offset + _VOTES_PER_STEP]
        }
        columns_by_weight = {weight: [digit] for weight, digit in enumerate(digits)} | {
            0: [*digits[:1], *vote_columns]
        }
        windows, digits = _sum_bit_columns(
            project(windows, "*", **vote_columns),
            input_columns,
            columns_by_weight,
            aliases,
        )
        digits = digits[: (offset + len(vote_columns)).bit_length()]
        # A generator over all columns makes Spark codegen emit a separate method; one huge method would not be JIT-compiled.
        windows = windows.selectExpr(
            f"inline(array(struct({', '.join([*input_columns, *digits])})))"
        )
    return project(
        windows, *input_columns, simhash=_at_least(digits, max_size // 2 + 1)
    ).drop("hashes", "last_hash")


def _sum_bit_columns(
    df: DataFrame,
    passthrough_columns: Sequence[str],
    columns_by_weight: Mapping[int, list[str]],
    aliases: Iterator[str],
) -> tuple[DataFrame, list[str]]:
    """Reduce bit columns, keyed by binary weight, to the digits of their sum, using one projection per adder layer."""
    while any(len(columns) > 1 for columns in columns_by_weight.values()):
        layer_exprs, outputs = {}, defaultdict(list)
        for weight, inputs in columns_by_weight.items():
            for offset in range(0, len(inputs), 3):
                for carry, expression in enumerate(_add(inputs[offset : offset + 3])):
                    outputs[weight + carry].append(alias := next(aliases))
                    layer_exprs[alias] = expression
        df, columns_by_weight = (
            project(df, *passthrough_columns, **layer_exprs),
            outputs,
        )
    return df, [columns_by_weight[weight][0] for weight in sorted(columns_by_weight)]


def _add(inputs: Sequence[str]) -> list[str]:
    """Build the sum and carry expressions for up to three bits. A single input is returned unchanged."""
    match inputs:
        case [a, b, c]:
            return [f"{a} ^ {b} ^ {c}", f"({a} & {b}) | ({c} & ({a} | {b}))"]
        case [a, b]:
            return [f"{a} ^ {b}", f"{a} & {b}"]
    return list(inputs)


def _at_least(digits: Sequence[str], threshold: int) -> str:
    """Build a mask of the bits whose count is at least `threshold`. `digits` is ordered least significant first."""
    mask_expr = "-1L"
    for weight, digit in enumerate(digits):
        mask_expr = f"({digit} {'&' if threshold >> weight & 1 else '|'} {mask_expr})"
    return mask_expr


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi et al., 2012): finds every pair of fingerprints within `radius` bits.

    Fingerprints are split into `blocks` blocks. Any two within the radius differ by at most
    `radius // blocks` bits in some block, so the index stores each block's value and all variants
    within that distance, and a probe only looks up its own blocks. Fewer blocks make lookups more
    selective but the index larger.
    """

    radius: int = 11
    blocks: int = 6

    def __post_init__(self) -> None:
        if not (2 <= self.blocks <= BITS and 0 <= self.radius < BITS):
            raise ValueError(
                f"An index needs 2 to {BITS} blocks and a radius below {BITS}"
            )

    @property
    def entries_per_fingerprint(self) -> int:
        """The number of rows that `entries` produces per input row."""
        return sum(len(self._flips(width)) for _, width in self._layout)

    def entries(self, fingerprints: DataFrame) -> DataFrame:
        """Build the index entries for rows with `size` and `indexed_simhash` columns."""
        variants = ", ".join(
            f"transform(array({', '.join(f'{mask}L' for mask in self._flips(width))}),"
            f" flip -> struct({block} AS block, {self._key('indexed_simhash', block)} ^ flip AS key))"
            for block, (_, width) in enumerate(self._layout)
        )
        return fingerprints.selectExpr("* EXCEPT (size)", f"inline(concat({variants}))")

    def search(self, probes: DataFrame, entries: DataFrame) -> DataFrame:
        """Join each probe (`size`, `simhash`) to indexed rows of the same size within the radius, adding `distance`.

        A pair that matches in multiple blocks is reported only for the first.
        """
        join_keys = ", ".join(
            self._key("simhash", block) for block in range(self.blocks)
        )
        candidates = project(probes, "*", key=f"explode(array({join_keys}))").join(
            entries, "key"
        )
        xor_expr = "(simhash ^ indexed_simhash)"
        predicates = [f"bit_count({xor_expr}) <= {self.radius:d}"] + [
            f"(block <= {block} OR bit_count({self._bits(xor_expr, block)}) > {self.radius // self.blocks})"
            for block in range(self.blocks - 1)
        ]
        return project(
            candidates.filter(" AND ".join(predicates)),
            "* EXCEPT (key, block)",
            distance=f"bit_count({xor_expr})",
        )

    @property
    def _layout(self) -> list[tuple[int, int]]:
        bounds = [BITS * block // self.blocks for block in range(self.blocks + 1)]
        return [(start, end - start) for start, end in pairwise(bounds)]

    def _flips(self, width: int) -> list[int]:
        combinations_by_distance = (
            combinations(range(width), distance)
            for distance in range(self.radius // self.blocks + 1)
        )
        return [
            sum(1 << bit for bit in bits)
            for bit_combinations in combinations_by_distance
            for bits in bit_combinations
        ]

    def _bits(self, fingerprint: str, block: int) -> str:
        start, width = self._layout[block]
        return f"(shiftright({fingerprint}, {start}) & {2**width - 1}L)"

    def _key(self, fingerprint: str, block: int) -> str:
        max_width = max(width for _, width in self._layout)
        return f"(shiftleft(bigint(size * {self.blocks} + {block}), {max_width}) | {self._bits(fingerprint, block)})"
