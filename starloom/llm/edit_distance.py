"""Bounded edit distance predicates as Spark SQL expressions.

Two algorithms are implemented. The first is Myers's bit-parallel algorithm in the diagonal band form
of Hyyrö (2003): the 2k + 1 cells of a column that can lie on a path of at most k edits are packed
into one integer, and the band moves down one row per column. The second is the diagonal transition
algorithm of Ukkonen (1985), which supports any threshold. Spark evaluates both in interpreted mode, so
they are only fallbacks for texts that the banded Levenshtein in Commons Lang (bundled with Spark) can't handle.
"""

from starloom.functions.sql import case_when, record

MAX_EDITS = 30
_LONG_TEXT_THRESHOLD = 4096
_PREFILTER_THRESHOLD = 2048
_SHORT_TEXT_THRESHOLD = 128
_CHUNK_LENGTH = 12
_MIN_BAND_WIDTH = 16
_STRING_UTILS = "'org.apache.commons.lang3.StringUtils'"


def within_edit_distance(left: str, right: str, max_edits: int) -> str:
    """Build a predicate that the texts differ by at most `max_edits` inserted, deleted or substituted code points."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"The band holds 0 to {MAX_EDITS} edits")
    return f"({_bounded_distance(left, right, max_edits)} <= {max_edits})"


def within_budget(left: str, right: str, max_edits: str) -> str:
    """Like `within_edit_distance`, but `max_edits` is a SQL expression with no upper limit.

    Spark's built-in banded `levenshtein` is fastest for short texts, but is quadratic in their length.
    Longer texts use Commons Lang, falling back to Ukkonen's algorithm. Before that fallback, very long
    texts are prefiltered on shared chunks, and the longest then try the bit-parallel algorithm.
    Spark doesn't allow Java method calls in join conditions; use this in a projection or a filter.
    """
    ukkonen_check = _along_diagonals(left, right, max_edits)
    predicate = f"IF(least(found, {max_edits}) <= {MAX_EDITS}, found <= {max_edits}, {ukkonen_check})"
    long_text_check = _let(
        "found", _bounded_distance(left, right, MAX_EDITS), predicate
    )
    fast_paths = {
        f"length({left}) < {_SHORT_TEXT_THRESHOLD}": f"levenshtein({left}, {right}, int({max_edits})) >= 0",
        f"length({left}) >= {_PREFILTER_THRESHOLD} AND {_distance_lower_bound(left, right)} > {max_edits}": "false",
        f"length({left}) < {_LONG_TEXT_THRESHOLD}": ukkonen_check,
    }
    return f"coalesce({within_edit_distance_jvm(left, right, max_edits)}, {case_when(fast_paths, long_text_check)})"


def within_edit_distance_jvm(left: str, right: str, max_edits: str) -> str:
    """Build the Commons Lang fast path of `within_budget`, which evaluates to null where it doesn't apply.

    Commons Lang counts UTF-16 code units, so texts with surrogate pairs are skipped, as are short texts,
    for which it is slower. It never exits early, so the common prefix and suffix are stripped and, for a
    large threshold, narrower bands are tried first.
    """
    preconditions = [f"length({left}) >= {_SHORT_TEXT_THRESHOLD}", f"{max_edits} >= 0"]
    preconditions += [
        f"int({_call_string_utils('length', text)}) = length({text})"
        for text in (left, right)
    ]
    suffixes = {
        "a": _call_string_utils("difference", "texts.b", "texts.a"),
        "b": _call_string_utils("difference", "texts.a", "texts.b"),
    }
    reversed_suffixes = record(
        {
            side: _call_string_utils("reverse", suffix)
            for side, suffix in suffixes.items()
        }
    )
    stripped_pair = _let(
        "texts",
        _let("texts", record({"a": left, "b": right}), reversed_suffixes),
        record(suffixes),
    )
    attempts = (
        f"sequence(int(log(16, greatest(({max_edits}) / {_MIN_BAND_WIDTH}, 1))), 0, -1)"
    )
    distance = _call_string_utils(
        "getLevenshteinDistance",
        "middle.a",
        "middle.b",
        f"shiftright(int({max_edits}), 4 * tries_left)",
    )
    fails_prefilter = f"length(middle.a) >= {_PREFILTER_THRESHOLD} AND {_distance_lower_bound('middle.a', 'middle.b')} > {max_edits}"
    predicate = f"IF({fails_prefilter}, false, exists({attempts}, tries_left -> int({distance}) >= 0))"
    return f"IF({' AND '.join(preconditions)}, {_let('middle', stripped_pair, predicate)}, NULL)"


def _call_string_utils(method: str, *arguments: str) -> str:
    return f"java_method({_STRING_UTILS}, '{method}', {', '.join(arguments)})"


def _along_diagonals(left: str, right: str, max_edits: str) -> str:
    """Build an exact check with Ukkonen's algorithm, which skips matching runs and takes about `max_edits`^2 / 2 steps.

    `front.places` holds the furthest position in `left` reachable with `spent` edits on each diagonal,
    starting at `front.low`. Diagonals that can't reach the end with the remaining edits are pruned.
    Positions are 1-based byte offsets, with four bytes per character.
    """
    reached_end = "coalesce(get(front.places, gap - front.low) > length(a), false)"
    min_diagonal = "greatest(-spent, gap - budget + spent)"
    max_diagonal = "least(spent, gap + budget - spent)"
    position_after_edit = "greatest(get(known, slot - 1), greatest(get(known, slot), get(known, slot + 1)) + 4)"
    starts = f"transform(sequence({min_diagonal} - front.low, {max_diagonal} - front.low), slot -> {position_after_edit})"
    shifts = f"sequence(4 * {min_diagonal}, 4 * {max_diagonal}, 4)"
    positions = _let(
        "known",
        "front.places",
        f"zip_with({starts}, {shifts}, (start, shift) -> {_next_mismatch()})",
    )
    step = f"IF({reached_end}, front, {record({'low': min_diagonal, 'places': positions})})"
    initial_state = record({"low": "0", "places": "array(-3)"})
    predicate = f"aggregate(sequence(0, budget), {initial_state}, (front, spent) -> {step}, front -> {reached_end})"
    powers_of_two = (
        "transform(sequence(2, int(log2(length(a) + 4))), power -> shiftleft(1, power))"
    )
    bindings = {
        "a": f"encode({left}, 'UTF-32')",
        "b": f"encode({right}, 'UTF-32')",
        "budget": f"int({max_edits})",
    }
    predicate = _let(
        "strides",
        _let("rising", powers_of_two, "concat(rising, reverse(rising))"),
        predicate,
    )
    predicate = _let(
        "gap",
        "int((length(b) - length(a)) DIV 4)",
        f"IF(abs(gap) <= budget, {predicate}, abs(gap) <= budget)",
    )
    for name in bindings:
        predicate = _let(name, f"given.{name}", predicate)
    return _let("given", record(bindings), predicate)


def _next_mismatch() -> str:
    """Build a galloping search for the first position from `start` where `a` differs from `b` offset by `shift` bytes."""

    def substrings_match(position: str, stride: str) -> str:
        return f"substring(a, {position}, {stride}) = substring(b, {position} + shift, {stride})"

    # Cap the stride at the length matched so far plus one character, so short matches stay cheap in long texts.
    advance = f"IF(stride <= place - start + 4 AND {substrings_match('place', 'stride')}, place + stride, place)"
    galloping_search = f"aggregate(strides, start, (place, stride) -> {advance})"
    return case_when(
        {
            f"NOT {substrings_match('start', str(offset + 4))}": f"start + {offset}"
            for offset in range(0, 24, 4)
        },
        galloping_search,
    )


def _distance_lower_bound(left: str, right: str) -> str:
    """Build a linear-time lower bound on the distance: each chunk of `left` missing from `right` needs its own edit."""
    chunks = f"regexp_extract_all({left}, '(?s).{{{_CHUNK_LENGTH}}}', 0)"
    substrings = f"regexp_extract_all({right}, '(?s)(?=(.{{{_CHUNK_LENGTH}}})).', 1)"
    return f"size(array_except({chunks}, {substrings}))"


def _bounded_distance(left: str, right: str, max_edits: int) -> str:
    """Build an expression for the edit distance if it is at most `max_edits`, or some value above `max_edits` if not."""
    char_arrays = record(
        {
            "a": "split(pair.a, '')",
            "b": "split(pair.b, '')",
            "m": "length(pair.a)",
            "n": "length(pair.b)",
        }
    )
    grid = _let("pair", _strip_common_affixes(left, right), char_arrays)
    distance = _let(
        "grid", grid, f"IF(grid.n = 0, grid.m, {_banded_distance(max_edits)})"
    )
    return f"IF(abs(length({left}) - length({right})) > {max_edits}, {max_edits + 1}, {distance})"


def _strip_common_affixes(left: str, right: str) -> str:
    return _strip_prefix_and_reverse(
        _strip_prefix_and_reverse(record({"a": left, "b": right}))
    )


def _let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once and bind it to `name` in `body`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _strip_prefix_and_reverse(pair: str) -> str:
    """Strip the common prefix of texts `a` and `b`, then reverse them. Both steps preserve the edit distance."""
    candidate_length = "known + shiftleft(1, power)"
    prefixes_match = f"{candidate_length} <= length(texts.a) AND left(texts.a, {candidate_length}) = left(texts.b, {candidate_length})"
    powers = "sequence(int(log2(length(texts.a) + 1)), 0, -1)"
    prefix_length = f"aggregate({powers}, 0, (known, power) -> IF({prefixes_match}, {candidate_length}, known))"
    reversed_suffixes = record(
        {side: f"reverse(substring(texts.{side}, common + 1))" for side in "ab"}
    )
    return _let("texts", pair, _let("common", prefix_length, reversed_suffixes))


def _banded_distance(max_edits: int) -> str:
    """Build the bit-parallel edit distance between the character arrays `grid.a` and `grid.b`.

    If the distance exceeds `max_edits`, the result is only guaranteed to exceed it too. `up` and `down`
    are bit vectors marking the cells with a vertical delta of +1 and -1. `score` tracks the diagonal that
    ends in the last cell; it never decreases, so the remaining steps are skipped once it exceeds `max_edits`.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    above_first_row_mask = 2**max_edits - 1
    match_mask = " | ".join(
        f"IF(get(grid.a, j + {bit - max_edits}) = grid.b[j], {2**bit}L, 0L)"
        for bit in range(2 * max_edits + 1)
    )
    diagonal_zero = _let(
        "hit",
        match_mask,
        f"((((hit & cells.up) + cells.up) ^ cells.up) | hit | cells.down) & {band_mask}",
    )
    horizontal_pos = "(cells.down | ~(level | cells.up))"
    horizontal_neg = "(level & cells.up)"
    shifted_diagonal = "shiftright(level, 1)"
    next_state = {
        "up": f"({horizontal_neg} | ~({shifted_diagonal} | {horizontal_pos})) & {band_mask}",
        "down": f"{shifted_diagonal} & {horizontal_pos}",
        "score": f"cells.score + 1 - getbit(level, {max_edits} + grid.m - grid.n)",
    }
    initial_state = record(
        {
            "up": f"{band_mask - above_first_row_mask}L",
            "down": f"{above_first_row_mask}L",
            "score": "abs(grid.m - grid.n)",
        }
    )
    step = f"IF(cells.score > {max_edits}, cells, {_let('level', diagonal_zero, record(next_state))})"
    return f"aggregate(sequence(0, grid.n - 1), {initial_state}, (cells, j) -> {step}).score"
