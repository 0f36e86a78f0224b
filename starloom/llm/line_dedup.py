"""Corpus-wide line deduplication by exact match or edit distance, keeping the first occurrence.

The edit-distance join segments lines as in Pass-Join (Li et al., 2011). Only DataFrame functions run on the executors.
"""

from collections.abc import Iterator
from math import ceil, isqrt
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import DOCUMENT_ORDER
from starloom.llm.edit_distance import within_budget
from starloom.llm.postings import CODEGEN_CONF, shared_keys
from starloom.llm.tiles import TILE_KEYS, replicate_along_columns, replicate_along_rows
from starloom.llm.workspace import workspace
from starloom.operators.dedup import first_per_key
from starloom.operators.frames import (
    aggregate,
    observe_row_count,
    with_columns,
    literal_table,
    observe_metrics,
    project,
    union_all,
)
from starloom.operators.joins import (
    build_bloom_filter,
    skew_aware_join,
    join_with_match_flag,
)
from starloom.sources.scratch import stage

# Characters whose keys one task holds in memory. Small tasks keep keys short-lived, which reduces GC pressure.
CHARS_PER_TASK = 1_500_000

_DOCUMENT_KEYS = list(DOCUMENT_ORDER)
_LINES_EXPR = r"split(coalesce(text, ''), '\n')"
_IS_NOT_BLANK = r"RLIKE '\\S'"
_SKETCH_COLUMNS = [f"tally_{i}" for i in range(8)]
_SKETCH_CHARS = 4096
_MAX_LINE_LENGTH = 2**31 - 1
_SMALL_GROUP_LINES = 32
# Approximate maximum number of characters in a block of lines collected for comparison.
_BLOCK_CHARS = 100_000
_MEMBER_KEY = "circle, line_id"
# A cluster's groups are merged in batches of about this many postings. Large groups are spread across tasks.
_POSTINGS_PER_BATCH = 250_000
_MEMBERS_PER_SPLIT = 4096
# The low bits of a line id encode its length bucket. Buckets span a quarter of the edit budget and wrap around.
_LENGTH_BUCKETS = 32
_LENGTH_BUCKETS_PER_BUDGET = 4
# The keys are several times larger than the text. With this many passes, each pass is about the size of the text.
_MAX_PASSES = 8
_SAMPLES_PER_TASK = 16
_ROW_BITS = 33


class _LengthBand(NamedTuple):
    """Line lengths that share a key layout: `width`-character substrings at stride `step`, in `zone`-character zones."""

    shortest: int
    longest: int
    shortest_partner: int
    width: int
    step: int
    zone: int


class _EditBudget(NamedTuple):
    """The maximum edit distance allowed between a line and another of equal or shorter length."""

    max_edits: int
    min_length: int
    chars_per_edit: int

    def edits(self, length: int) -> int:
        return max(
            length // self.chars_per_edit,
            self.max_edits if length >= self.min_length else 0,
        )

    def edits_sql(self, length: str, other_length: str | None = None) -> str:
        fixed_edits = f"IF({other_length or length} >= {self.min_length:d}, {self.max_edits:d}, 0)"
        return f"greatest({length} DIV {self.chars_per_edit:d}, {fixed_edits})"

    def mark_sql(self, length: str) -> str:
        """Return SQL for the length bucket. Buckets are linear while the budget is fixed and logarithmic once it grows."""
        fixed_edits = max(self.max_edits, 1)
        crossover = fixed_edits * self.chars_per_edit
        scaled_length = f"least({length}, {crossover}) / {fixed_edits} + {self.chars_per_edit:d} * ln(greatest({length} / {crossover}, 1))"
        return f"floor({_LENGTH_BUCKETS_PER_BUDGET} * ({scaled_length})) % {_LENGTH_BUCKETS}"

    def marks_apart(self) -> int:
        """Return the maximum difference in length buckets between near-duplicate lines."""
        return (
            _LENGTH_BUCKETS_PER_BUDGET
            * self.chars_per_edit
            // (self.chars_per_edit - 1)
            + 1
        )

    def bands(self) -> Iterator[_LengthBand]:
        """Yield bands covering all lengths that allow edits. Each segment holds `step` substrings of `width` characters."""
        shortest = min(self.min_length, self.chars_per_edit)
        while shortest <= _MAX_LINE_LENGTH:
            longest = min(
                shortest * 5 // 4,
                self.min_length - 1 if shortest < self.min_length else _MAX_LINE_LENGTH,
            )
            edits = self.edits(shortest)
            # Segments are shortest at the start of the band or where the budget first increases.
            next_edit_length = min((edits + 1) * self.chars_per_edit, longest)
            segment_length = min(
                length // (self.edits(length) + 1)
                for length in (shortest, next_edit_length)
            )
            step = max(1, min(isqrt(segment_length), (segment_length - 7) // 3))
            yield _LengthBand(
                shortest,
                longest,
                shortest - edits,
                segment_length - step + 1,
                step,
                4 * edits + 1,
            )
            shortest = longest + 1


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 2,
    min_length: int = 30,
    chars_per_edit: int | None = None,
    tile_lines: int = 1024,
    chars_per_pass: int = 64_000_000,
) -> DataFrame:
    """Deduplicate lines, returning doc_id, the remaining text, n_lines, n_exact and n_near for each input row.

    Text is split on line feeds, and lines are ordered by `doc_id`, then by position. A line is removed if it
    equals an earlier line (counted in `n_exact`), or if it is within `max_edits` edits of one and both have at
    least `min_length` characters (counted in `n_near`); shorter lines can be a few edits apart yet unrelated.
    If `chars_per_edit` is set, lines of any length also match within one edit per that many characters of the
    longer line: 20 means at least 95% identical. Lines are compared against the input, so the earlier line
    may itself be removed. Blank lines are always kept.

    A line with a budget of k edits is split into k + 1 segments. Any near duplicate must contain one of them
    unchanged at a nearby offset, so there are no false negatives. When many lines share a segment, each line's
    search stops at its first verified match, and groups larger than `tile_lines` are compared in tiles. If the
    distinct lines exceed `chars_per_pass` characters in total, they are indexed in multiple passes with the same result.

    A null text stays null and has no lines. Texts and lines are never truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Duplicate rows are treated as one document
    and get the same result. Empty input returns no rows.
    """
    if min_length <= max_edits or (chars_per_edit is not None and chars_per_edit < 2):
        raise ValueError("A line needs at least one character for each of its segments")
    budget = _EditBudget(max_edits, min_length, chars_per_edit or _MAX_LINE_LENGTH + 1)
    texts = project(docs, "doc_id", "text", **DOCUMENT_ORDER)
    with workspace(docs.sparkSession, "line-verdicts", CODEGEN_CONF) as persist_result:
        lines, id_bound, total_chars = _assign_line_ids(
            _find_first_occurrences(texts), budget
        )
        bands = list(budget.bands())
        n_passes = min(max(1, ceil(total_chars / chars_per_pass)), _MAX_PASSES)
        groups, hot_postings = _find_candidate_groups(
            lines, id_bound, [bands[i::n_passes] for i in range(n_passes)], budget
        )
        duplicate_ids = _find_near_duplicate_lines(
            groups, hot_postings, lines, budget, tile_lines
        )
        flagged = join_with_match_flag(
            lines.drop("line"), duplicate_ids.distinct(), "line_id", "is_near"
        )
        kept_lines_expr = "collect_list(IF(is_near, NULL, line_no))"
        doc_results = persist_result(
            aggregate(
                flagged, _DOCUMENT_KEYS, kept=kept_lines_expr, n_near="count(is_near)"
            )
        )
    return _rebuild_documents(skew_aware_join(texts, doc_results, _DOCUMENT_KEYS))


def _find_first_occurrences(texts: DataFrame) -> DataFrame:
    """Return each distinct non-blank line with the position of its first occurrence."""
    lines = texts.selectExpr(
        *_DOCUMENT_KEYS, f"posexplode({_LINES_EXPR}) AS (line_no, line)"
    ).filter(f"line {_IS_NOT_BLANK}")
    distinct = first_per_key(
        with_columns(lines, digest="unhex(md5(line))"),
        ["digest"],
        [*_DOCUMENT_KEYS, "line_no"],
    )
    return with_columns(distinct.drop("digest"), n_chars="length(line)")


def _assign_line_ids(
    lines: DataFrame, budget: _EditBudget
) -> tuple[DataFrame, int, int]:
    """Return the staged lines with a compact `line_id`, an exclusive upper bound on ids, and the total character count."""
    partition_id = f"shiftright(line_id, {_ROW_BITS})"
    row_index = f"(line_id & {2**_ROW_BITS - 1})"
    metrics = {
        "tasks": f"max({partition_id}) + 1",
        "rows": f"max({row_index}) + 1",
        "chars": "sum(n_chars)",
    }
    lines, observation = observe_metrics(
        with_columns(lines, line_id="monotonically_increasing_id()"), **metrics
    )
    lines = stage(lines, "lines")
    n_partitions, max_rows, total_chars = (
        observation.get[name] or 1 for name in metrics
    )
    line_id = f"({partition_id} * {max_rows} + {row_index}) * {_LENGTH_BUCKETS} + {budget.mark_sql('n_chars')}"
    return (
        with_columns(lines, line_id=line_id),
        n_partitions * max_rows * _LENGTH_BUCKETS,
        total_chars,
    )


def _build_postings(
    lines: DataFrame, bands: list[_LengthBand], budget: _EditBudget
) -> DataFrame:
    """Build postings for line segments (flagged) and for probe substrings that could match a line at least as long.

    Each segment is indexed at `step` offsets, so candidates only need probing every `step` characters. There is
    always an unchanged segment with no more edits than segments on either side of it, which bounds its shift.
    `part` numbers a line's segments from 0 upwards and its probe zones from -1 downwards.
    """
    band_lookup = F.broadcast(
        literal_table(
            lines.sparkSession, dict.fromkeys(_LengthBand._fields, "bigint"), bands
        )
    )
    banded = lines.join(
        band_lookup, F.expr("n_chars BETWEEN shortest_partner AND longest")
    )
    # UTF-32 is fixed-width, so a substring can be located without scanning the line.
    banded = with_columns(
        banded, letters="encode(line, 'UTF-32')", edits=budget.edits_sql("n_chars")
    )
    last_zone = "greatest(length(letters) DIV 4 - width, 0) DIV step * step DIV zone"
    parts = with_columns(
        banded,
        part=f"explode(sequence(-1 - {last_zone}, IF(n_chars >= shortest, edits, -1)))",
    )
    first_probe = "((-1 - part) * zone + step - 1) DIV step * step"
    parts = with_columns(
        parts, first=f"IF(part < 0, {first_probe}, part * n_chars DIV (edits + 1))"
    )
    parts = with_columns(
        parts,
        last="IF(part < 0, least(-part * zone - 1, greatest(n_chars - width, 0)), first + step - 1)",
    )
    zone_bounds = "(first - greatest(part, 0)) DIV zone, (last + greatest(least(part, edits - part), 0)) DIV zone"
    # A zone narrower than the stride may contain no probes.
    parts = with_columns(
        parts.filter("first <= last"), zone_no=f"explode(sequence({zone_bounds}))"
    )
    return project(
        with_columns(
            parts, start="explode(sequence(first, last, IF(part < 0, step, 1)))"
        ),
        key="xxhash64(shiftleft(zone_no, 32) | shortest, substring(letters, int(4 * start + 1), int(4 * width)))",
        member="2 * line_id + int(part >= 0)",
    )


def _find_candidate_groups(
    lines: DataFrame,
    id_bound: int,
    bands_by_pass: list[list[_LengthBand]],
    budget: _EditBudget,
) -> tuple[DataFrame, DataFrame]:
    """Return the groups for keys shared by one line's segment and another line, and separately the hot-key postings.

    Bands share no keys, so each pass's shuffle data is released before the next pass starts.
    """
    spark = lines.sparkSession
    all_bands = [band for bands in bands_by_pass for band in bands]
    hot_keys, get_hot_key_count = observe_row_count(
        _find_hot_keys(lines, all_bands, budget)
    )
    hot_keys = stage(hot_keys, "crowded-keys")
    hot_keys = F.broadcast(hot_keys if get_hot_key_count() else hot_keys.limit(0))
    groups = []
    for bands in bands_by_pass:
        length_predicates = ", ".join(
            f"n_chars BETWEEN {band.shortest_partner} AND {band.longest}"
            for band in bands
        )
        pass_lines = lines.filter(
            f"array_contains(array({length_predicates}), true)"
        ).select("line_id", "line", "n_chars")
        (total_chars,) = aggregate(
            pass_lines, chars="coalesce(sum(n_chars), 0)"
        ).first()
        n_partitions = max(
            ceil(total_chars / CHARS_PER_TASK), spark.sparkContext.defaultParallelism
        )
        postings = _build_postings(
            pass_lines.repartition(n_partitions, "line_id"), bands, budget
        )
        groups.append(
            shared_keys(
                postings.join(hot_keys, "key", "left_anti"), id_bound, n_partitions
            )
        )
    return union_all(groups), stage(
        _build_postings(lines, all_bands, budget).join(hot_keys, "key", "left_semi"),
        "crowds",
    )


def _find_hot_keys(
    lines: DataFrame, bands: list[_LengthBand], budget: _EditBudget
) -> DataFrame:
    """Estimate which keys are too frequent to collect in one task. This only affects how a key is shuffled.

    Posting counts are estimated from a length-weighted sample of the lines.
    """
    sample_interval = ceil(CHARS_PER_TASK / _SAMPLES_PER_TASK)
    sample = stage(
        lines.filter(f"pmod(xxhash64(line_id), {sample_interval}) < n_chars"), "drawn"
    )
    weights = project(
        sample, "line_id", weight=f"greatest({sample_interval} / n_chars, 1)"
    )
    postings = skew_aware_join(
        with_columns(_build_postings(sample, bands, budget), line_id="member DIV 2"),
        weights,
        "line_id",
        "inner",
    )
    return (
        aggregate(postings, ["key"], size="sum(weight)")
        .filter(f"size >= {sample_interval}")
        .select("key")
    )


def _with_sketches(lines: DataFrame) -> DataFrame:
    """Replace `line` with a 512-bit sketch. One edit flips at most two bits, so most pairs can be pruned without the text.

    The line's leading characters are counted in 32 buckets. Each count is the offset of a 16-bit window into a
    repeating pattern of 16 ones and 16 zeros, so incrementing or decrementing it flips exactly one bit.
    """
    passthrough_cols = [name for name in lines.columns if name != "line"]
    chars = project(
        lines, "line_id", letter=f"explode(split(left(line, {_SKETCH_CHARS}), ''))"
    )
    char_buckets = project(chars, "line_id", kind="ascii(letter) & 31")
    count_exprs, sketch_exprs = {}, {}
    for i, name in enumerate(_SKETCH_COLUMNS):
        count_exprs[name] = (
            f"sum(IF((kind & 7) = {i}, shiftleft(1L, 2 * (kind & 24)), 0L))"
        )
        sketch_exprs[name] = " | ".join(
            f"shiftleft(shiftright({0xFFFF0000FFFF}L, int(shiftright({name}, {bit_offset}) & 31)) & 65535, {bit_offset})"
            for bit_offset in range(0, 64, 16)
        )
    return lines.select(*passthrough_cols).join(
        with_columns(
            aggregate(char_buckets, ["line_id"], **count_exprs), **sketch_exprs
        ),
        "line_id",
    )


def _find_near_duplicate_lines(
    groups: DataFrame,
    hot_postings: DataFrame,
    lines: DataFrame,
    budget: _EditBudget,
    tile_lines: int,
) -> DataFrame:
    """Return the ids of lines that are within the edit budget of an earlier line.

    Small groups are expanded directly into pairs. In the same pass, lines in a large group are compared with its
    earliest line and its most representative line, which resolves most of a group of near duplicates.
    """
    is_small = f"size(members) <= {min(_SMALL_GROUP_LINES, tile_lines):d}"
    candidates = stage(
        _find_candidates_by_length(groups.filter(is_small), budget), "met"
    )
    members = stage(
        _build_candidate_clusters(groups.filter(f"NOT {is_small}"), hot_postings),
        "members",
    )

    candidate_ids = project(
        candidates, line_id="explode(array_append(shorter_ids, line_id))"
    ).union(members.select("line_id"))
    line_texts = project(
        lines, "line_id", "line", "n_chars", place="struct(doc, variant, line_no)"
    )
    sketches = stage(
        _with_sketches(build_bloom_filter(candidate_ids, "line_id")(line_texts)),
        "tallied",
    )
    leaders_expr = "array_distinct(array(min_by(line_id, place), max_by(line_id, (n_keys, line_id))))"
    block_count_expr = _block_count(tile_lines)
    clusters = aggregate(
        skew_aware_join(members, sketches, "line_id", "inner"),
        ["circle"],
        blocks=block_count_expr,
        leaders=leaders_expr,
    )
    members = stage(skew_aware_join(members, clusters, "circle", "inner"), "placed")

    leader_candidates = aggregate(
        with_columns(members, leader="explode(leaders)"),
        ["line_id"],
        others="collect_set(leader)",
    )
    pairs = _filter_candidate_pairs(
        project(candidates, "line_id", others="shorter_ids").union(leader_candidates),
        sketches,
        budget,
    )
    duplicate_ids = stage(_verify_pairs(pairs, lines, budget), "near")
    return _search_clusters(members, sketches, lines, duplicate_ids, budget, tile_lines)


def _find_candidates_by_length(groups: DataFrame, budget: _EditBudget) -> DataFrame:
    """For each line, collect the `shorter_ids` that match one of its segment keys and have a compatible length bucket."""
    segments = project(groups, "members", one="explode(members)").filter("one % 2 = 1")
    pairs = with_columns(segments, other="explode(members)").filter(
        "other % 2 = 0 AND other + 1 != one"
    )
    pairs = project(pairs, line_id="one DIV 2", shorter_id="other DIV 2")
    pairs = pairs.filter(
        f"pmod(line_id - shorter_id, {_LENGTH_BUCKETS}) <= {budget.marks_apart()}"
    )
    return aggregate(
        pairs.distinct(), ["line_id"], shorter_ids="collect_list(shorter_id)"
    )


def _build_candidate_clusters(groups: DataFrame, hot_postings: DataFrame) -> DataFrame:
    """Cluster groups by their minimum id, returning `circle` (the cluster id), `line_id` and the line's `n_keys` in it.

    Near duplicates share dozens of keys, but only a few clusters.
    """
    is_shared = (
        "min(member) DIV 2 < max(member) DIV 2 AND min(member & 1) < max(member & 1)"
    )
    cluster_ids = aggregate(
        hot_postings, ["key"], circle="min(member) DIV 2", is_shared=is_shared
    ).filter("is_shared")
    hot_members = project(
        skew_aware_join(hot_postings, cluster_ids, "key", "inner"),
        "circle",
        line_id="member DIV 2",
        n_keys="1",
    )
    return aggregate(
        _merge_groups(groups).union(hot_members),
        ["circle", "line_id"],
        n_keys="sum(n_keys)",
    )


def _merge_groups(groups: DataFrame) -> DataFrame:
    """Pre-aggregate groups in batches, returning one row of `circle`, `line_id` and `n_keys` per line and batch."""
    groups = with_columns(groups, circle="array_min(members) DIV 2")
    groups = with_columns(
        groups, share=f"pmod(key, ceil(size(members) / {_MEMBERS_PER_SPLIT}))"
    )
    cumulative_postings = (
        "sum(size(members)) OVER (PARTITION BY circle, share ORDER BY key)"
    )
    batches = aggregate(
        with_columns(groups, batch=f"{cumulative_postings} DIV {_POSTINGS_PER_BATCH}"),
        ["circle", "share", "batch"],
        members="sort_array(flatten(collect_list(members)))",
    )
    is_boundary = (
        "get(members, place - 1) DIV 2 IS DISTINCT FROM get(members, place) DIV 2"
    )
    batches = with_columns(
        batches, bounds=f"filter(sequence(0, size(members)), place -> {is_boundary})"
    )
    run_struct = "struct(members[bounds[run - 1]] DIV 2 AS line_id, bounds[run] - bounds[run - 1] AS n_keys)"
    return batches.selectExpr(
        "circle",
        f"inline(transform(sequence(1, size(bounds) - 1), run -> {run_struct}))",
    )


def _block_count(tile_lines: int) -> str:
    return f"least(ceil(greatest(count(*) / {tile_lines:d}, sum(n_chars) / {_BLOCK_CHARS})), count(*))"


def _search_clusters(
    members: DataFrame,
    sketches: DataFrame,
    lines: DataFrame,
    duplicate_ids: DataFrame,
    budget: _EditBudget,
    tile_lines: int,
) -> DataFrame:
    """Extend `duplicate_ids` with the remaining cluster members that are within the edit budget of an earlier line.

    Lines are first compared within their own block of a cluster, which resolves almost all of a very large
    group of mutual near duplicates. Only unmatched lines are then compared with the other blocks.
    """
    (max_blocks,) = aggregate(members, most_blocks="max(blocks)").first()
    if not max_blocks:
        return duplicate_ids
    candidates = aggregate(
        members,
        ["line_id"],
        circles="sort_array(collect_list(struct(circle, blocks, n_keys)))",
    )
    bloom_filter = build_bloom_filter(members, "line_id")
    for table in (sketches, lines.select("line_id", "line")):
        candidates = candidates.join(bloom_filter(table), "line_id")
    members = stage(candidates, "candidates").selectExpr(
        "*", "posexplode(circles) AS (rank, own)"
    )
    members = project(
        members, "*", "own.*", before="slice(circles.circle, 1, rank)"
    ).drop("circles", "rank", "own")

    tiled = replicate_along_rows(members, _MEMBER_KEY, "blocks", "1")
    duplicate_ids = stage(
        duplicate_ids.union(
            _match_within_tiles(
                skew_aware_join(tiled, duplicate_ids, "line_id", "left_anti"),
                tiled,
                budget,
            )
        ),
        "near",
    )
    if max_blocks == 1:
        return duplicate_ids
    large_clusters = with_columns(
        tiled.filter("blocks > 1"), own_block="tile_row"
    ).drop(*TILE_KEYS)
    unmatched = stage(
        skew_aware_join(large_clusters, duplicate_ids, "line_id", "left_anti"),
        "unsettled",
    )
    grid_sizes = aggregate(unmatched, ["circle"], open_blocks=_block_count(tile_lines))
    probes = replicate_along_rows(
        skew_aware_join(unmatched, grid_sizes, "circle", "inner"),
        "line_id",
        "open_blocks",
        "blocks",
    )
    targets = replicate_along_columns(
        skew_aware_join(large_clusters, grid_sizes, "circle", "inner"),
        _MEMBER_KEY,
        "open_blocks",
        "blocks",
    )
    return duplicate_ids.union(
        _match_within_tiles(probes.filter("tile_column != own_block"), targets, budget)
    )


def _match_within_tiles(
    probes: DataFrame, targets: DataFrame, budget: _EditBudget
) -> DataFrame:
    """Return the ids of `probes` that are near duplicates of an earlier line from `targets` in the same tile.

    Pairs are never materialized as rows: each line checks its most likely candidates first and stops at the
    first match. Two lines are compared only in the first cluster they share.
    """
    join_keys = ["circle", *TILE_KEYS]
    member_struct = (
        f"struct(line_id, n_chars, place, before, {', '.join(_SKETCH_COLUMNS)}, line)"
    )
    is_first_shared_cluster = "NOT arrays_overlap(later.before, earlier.before)"
    should_compare = f"earlier.place < later.place AND {_is_candidate_pair('later', 'earlier', budget)} AND {is_first_shared_cluster}"
    # Tiles are small but CPU-heavy, so set the partition count explicitly to stop AQE from coalescing them by size.
    n_partitions = int(probes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    later = probes.repartition(n_partitions, *join_keys)
    earlier = targets.repartition(n_partitions, *join_keys)
    # The join condition uses codegen, so it prunes lines that only share a phrase before the interpreted search.
    join_condition = F.expr(
        " AND ".join(
            [*(f"later.{name} = earlier.{name}" for name in join_keys), should_compare]
        )
    )
    filtered_probes = later.alias("later").join(
        earlier.hint("merge").alias("earlier"), join_condition, "semi"
    )
    targets_by_tile = aggregate(
        earlier, join_keys, offered=f"collect_list({member_struct})"
    )
    rank_lambda = f"earlier -> struct({_sketch_hamming_distance('later', 'earlier')} AS flipped, earlier.n_chars, earlier.line)"
    candidates_expr = f"sort_array(transform(filter(offered, earlier -> {should_compare}), {rank_lambda}))"
    joined = project(filtered_probes, *join_keys, later=member_struct).join(
        targets_by_tile.hint("merge"), join_keys
    )
    return joined.filter(_is_near_any(candidates_expr, budget)).select("later.line_id")


def _filter_candidate_pairs(
    candidates: DataFrame, sketches: DataFrame, budget: _EditBudget
) -> DataFrame:
    """Pair each line with its `others` and keep the pairs that pass the length and sketch filters."""
    left = with_columns(
        skew_aware_join(candidates, sketches, "line_id", "inner"),
        other_id="explode(others)",
    ).drop("others")
    left = project(
        left.filter("other_id != line_id"), one="struct(*)", line_id="other_id"
    )
    pairs = skew_aware_join(
        left, project(sketches, "line_id", other="struct(*)"), "line_id", "inner"
    )
    return project(
        pairs.filter(_is_candidate_pair("one", "other", budget)),
        later_id="IF(one.place < other.place, other.line_id, one.line_id)",
        earlier_id="IF(one.place < other.place, one.line_id, other.line_id)",
        flipped=_sketch_hamming_distance("one", "other"),
    )


def _verify_pairs(pairs: DataFrame, lines: DataFrame, budget: _EditBudget) -> DataFrame:
    """Return the ids of the later lines in pairs that are within the edit budget.

    Similar lines share dozens of keys, so pairs are deduplicated by id and verified at most once. Each line
    checks its most likely candidates first and stops at the first match.
    """
    pairs = stage(pairs.distinct(), "pairs")
    lines = build_bloom_filter(
        project(pairs, line_id="explode(array(later_id, earlier_id))"), "line_id"
    )(lines)
    lines = stage(lines.select("line_id", "line", "n_chars"), "paired-lines")
    pairs = skew_aware_join(
        pairs, lines.withColumnRenamed("line_id", "earlier_id"), "earlier_id", "inner"
    )
    cumulative_chars = (
        "sum(n_chars) OVER (PARTITION BY later_id ORDER BY flipped, earlier_id)"
    )
    candidate_blocks = aggregate(
        with_columns(pairs, block=f"{cumulative_chars} DIV {_BLOCK_CHARS}"),
        ["later_id", "block"],
        offered="sort_array(collect_list(struct(flipped, n_chars, line)))",
    )
    joined = project(lines, later_id="line_id", later="struct(n_chars, line)").join(
        candidate_blocks.hint("merge"), "later_id"
    )
    return project(joined.filter(_is_near_any("offered", budget)), line_id="later_id")


def _sketch_hamming_distance(left: str, right: str) -> str:
    return " + ".join(
        f"bit_count({left}.{name} ^ {right}.{name})" for name in _SKETCH_COLUMNS
    )


def _is_candidate_pair(left: str, right: str, budget: _EditBudget) -> str:
    edits = budget.edits_sql(f"greatest({left}.n_chars, {right}.n_chars)")
    length_diff = f"abs({left}.n_chars - {right}.n_chars)"
    # When the sketches cover both lines in full, each edit that accounts for the length difference flips only one bit.
    length_correction = f"IF(greatest({left}.n_chars, {right}.n_chars) <= {_SKETCH_CHARS}, {length_diff}, 0)"
    return f"{length_diff} <= {edits} AND {_sketch_hamming_distance(left, right)} + {length_correction} <= 2 * {edits}"


def _is_near_any(candidates_expr: str, budget: _EditBudget) -> str:
    """Return SQL testing whether `later` is a near duplicate of any line in the `candidates_expr` array, in order."""
    lengths = "later.n_chars, earlier.n_chars"
    edits = budget.edits_sql(f"greatest({lengths})", f"least({lengths})")
    return f"exists({candidates_expr}, earlier -> {within_budget('later.line', 'earlier.line', edits)})"


def _rebuild_documents(docs: DataFrame) -> DataFrame:
    split_docs = with_columns(
        docs,
        lines=_LINES_EXPR,
        kept="coalesce(kept, array())",
        n_near="coalesce(n_near, 0)",
    )
    blank_lines_expr = f"array_compact(transform(lines, (line, line_no) -> IF(line {_IS_NOT_BLANK}, NULL, line_no)))"
    with_blank_lines = with_columns(
        split_docs, kept=f"sort_array(concat(kept, {blank_lines_expr}))"
    )
    return project(
        with_blank_lines,
        "doc_id",
        text=r"IF(text IS NULL, NULL, array_join(transform(kept, line_no -> lines[line_no]), '\n'))",
        n_lines="bigint(IF(text IS NULL, 0, size(lines)))",
        n_exact="size(lines) - size(kept) - n_near",
        n_near="n_near",
    )
