"""Detect benchmark contamination in training documents. Only DataFrame functions run on the executors."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import case_when, literal
from starloom.llm.documents import ROW_KEY, drop_documents
from starloom.llm.simhash import HammingIndex, with_simhash
from starloom.llm.workspace import workspace
from starloom.operators.frames import (
    aggregate,
    observe_row_count,
    with_columns,
    project,
    union_all,
)
from starloom.operators.joins import skew_aware_join
from starloom.operators.numbering import add_sequential_id
from starloom.sources.scratch import stage

# Maps each sliding window size (in words) to its step over a document. An item uses the largest size
# for which it has at least `step` windows, so one of them aligns with a window of any copy.
WINDOW_STEPS = {1: 1, 3: 1, 5: 1, 7: 2, 11: 3, 17: 4, 25: 6, 37: 9}

_WORDS_EXPR = f"regexp_extract_all(lower(text), {literal(r'[\p{L}\p{M}\p{N}]+')}, 0)"
_SHORT_WORD_BYTES = 4
_PASSAGE_COLUMNS = ["row_key", "doc_id", "item", "passage_start", "passage"]
# A document's word array is copied for every window unless they stay in a single whole-stage codegen stage.
_CODEGEN_CONF = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.hugeMethodLimit": "65535",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    width: int = 5,
    min_similarity: float = 0.75,
    index: HammingIndex = HammingIndex(),
    entries_per_pass: int = 4_000_000,
) -> DataFrame:
    """Return one row for each pair of a document and a benchmark item that it contains.

    Output columns: row_key, doc_id, item_id, similarity, distance, word_start.

    Texts are tokenized into lowercase runs of letters and digits, ignoring punctuation and whitespace.
    Candidates are document windows whose SimHash is within the index's radius of an item window,
    plus exact matches of `width` consecutive words of an item. The surrounding passage (the item's
    length plus a 25% margin on each side) is then verified exactly. `similarity` is the fraction of
    the item's `width`-word shingles found in the passage, each weighted by its count in the item and
    its IDF in the benchmark, so a question template shared by many items can't cause a false
    positive. An item with fewer than `width` words is treated as a single shingle.

    The highest-scoring passage is reported, with its Hamming `distance` and the word offset at which
    the item starts. Ties are broken by smallest distance, then earliest offset. A verbatim or edited
    copy is always verified if at least one shingle is intact. Its `distance` is null if no window is
    within the radius.

    At most `entries_per_pass` index entries are broadcast at once. A larger benchmark takes several
    passes over the documents, with the same result.

    Null texts and texts with no words never match, on either side. Texts are never truncated.
    Null ids are reported as null. Duplicate rows count once. Empty input returns no rows.
    """
    with workspace(docs.sparkSession, "contamination", _CODEGEN_CONF) as persist_result:
        items = (
            project(benchmark, "item_id", words=_WORDS_EXPR)
            .filter("size(words) > 0")
            .distinct()
        )
        items, get_item_count = observe_row_count(
            with_columns(items, item="xxhash64(item_id, words)")
        )
        items = stage(items, "items")
        windows = add_sequential_id(
            _build_item_windows(items), ["size", "item", "item_start"], "window_no"
        )
        windows_per_pass = max(1, entries_per_pass // index.entries_per_fingerprint)
        shingles = add_sequential_id(
            _build_item_shingles(items, width), ["item", "item_start"], "window_no"
        )
        candidate_dfs = [
            stage(_find_simhash_candidates(docs, batch, index), "passages")
            for batch in _split_into_passes(windows, windows_per_pass)
        ]
        candidate_dfs += [
            stage(_find_shingle_candidates(docs, batch, width), "quoted")
            for batch in _split_into_passes(shingles, entries_per_pass)
        ]
        candidates = aggregate(
            union_all(candidate_dfs), _PASSAGE_COLUMNS, distance="min(distance)"
        )
        return persist_result(
            _verify_candidates(
                candidates,
                _build_weighted_shingles(items, get_item_count(), width),
                min_similarity,
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the documents flagged by `find_contamination`, preserving all columns."""
    return drop_documents(docs, find_contamination(docs, benchmark, **options))


def _split_into_passes(windows: DataFrame, windows_per_pass: int) -> list[DataFrame]:
    passes = range(max(1, ceil(windows.count() / windows_per_pass)))
    return [
        windows.filter(f"(window_no - 1) DIV {windows_per_pass:d} = {pass_index}")
        for pass_index in passes
    ]


def _with_word_hashes(df: DataFrame) -> DataFrame:
    """Add a hash for each word.

    Short words are hashed together with the next word, since they are frequent enough to make
    unrelated windows look similar.
    """
    next_word_expr = (
        f"IF(octet_length(word) <= {_SHORT_WORD_BYTES}, get(words, place + 1), NULL)"
    )
    return with_columns(
        df,
        hashes=f"transform(words, (word, place) -> xxhash64(word, {next_word_expr}))",
    )


def _fingerprint_windows(windows: DataFrame, max_window_size: int) -> DataFrame:
    """Compute each window's SimHash. The last word is hashed alone so that words outside the window have no effect."""
    return with_simhash(
        with_columns(windows, last_hash="xxhash64(get(words, start + size - 1))"),
        max_window_size,
    )


def _build_item_windows(items: DataFrame) -> DataFrame:
    size_expr = case_when(
        {
            f"size(words) >= {size + step - 1}": str(size)
            for size, step in reversed(WINDOW_STEPS.items())
        }
    )
    sized_items = project(
        _with_word_hashes(items),
        "item",
        "words",
        "hashes",
        item_words="size(words)",
        size=size_expr,
    )
    windows = _fingerprint_windows(
        with_columns(sized_items, start="explode(sequence(0, item_words - size))"),
        max(WINDOW_STEPS),
    )
    return project(
        windows,
        "item",
        "item_words",
        "size",
        item_start="start",
        indexed_simhash="simhash",
    )


def _find_simhash_candidates(
    docs: DataFrame, item_windows: DataFrame, index: HammingIndex
) -> DataFrame:
    """Find passages with a window whose SimHash is close to an item window's, without shuffling the documents."""
    sizes = sorted(
        row.size for row in item_windows.select("size").distinct().collect()
    ) or [max(WINDOW_STEPS)]
    window_configs = ", ".join(
        f"struct({size} AS size, {WINDOW_STEPS[size]} AS step)" for size in sizes
    )
    tokenized = _with_word_hashes(
        project(docs, "doc_id", row_key=ROW_KEY, words=_WORDS_EXPR)
    )
    start_expr = "explode(IF(size(hashes) >= size, sequence(0, size(hashes) - size, step), NULL))"
    windows = with_columns(
        tokenized.selectExpr("*", f"inline(array({window_configs}))"), start=start_expr
    )
    entries = F.broadcast(index.entries(item_windows.drop("window_no")))
    return _extract_passages(
        index.search(_fingerprint_windows(windows, sizes[-1]), entries)
    )


def _explode_shingles(tokenized: DataFrame, width: int) -> DataFrame:
    start_expr = f"explode(IF(size(words) >= {width:d}, sequence(0, size(words) - {width:d}), NULL))"
    shingle_words = ", ".join(
        f"get(words, start + {offset})" for offset in range(width)
    )
    return with_columns(
        with_columns(tokenized, start=start_expr), key=f"xxhash64({shingle_words})"
    )


def _build_item_shingles(items: DataFrame, width: int) -> DataFrame:
    return project(
        _explode_shingles(items, width),
        "item",
        "key",
        item_words="size(words)",
        item_start="start",
    )


def _find_shingle_candidates(
    docs: DataFrame, item_shingles: DataFrame, width: int
) -> DataFrame:
    """Find passages that contain an exact item shingle.

    SimHash alone can miss these, because inserted words can push every large window outside the Hamming radius.
    """
    shingles = _explode_shingles(
        project(docs, "doc_id", row_key=ROW_KEY, words=_WORDS_EXPR), width
    )
    return _extract_passages(
        with_columns(
            shingles.join(F.broadcast(item_shingles.drop("window_no")), "key"),
            distance="int(NULL)",
        )
    )


def _extract_passages(matches: DataFrame) -> DataFrame:
    margin_expr = "int(item_words DIV 4)"
    matches = with_columns(
        matches, passage_start=f"greatest(start - item_start - {margin_expr}, 0)"
    )
    passage_words_expr = (
        f"slice(words, passage_start + 1, item_words + 2 * {margin_expr})"
    )
    matches = with_columns(
        matches, passage=f"concat(' ', array_join({passage_words_expr}, ' '), ' ')"
    )
    return aggregate(matches, _PASSAGE_COLUMNS, distance="min(distance)")


def _build_weighted_shingles(items: DataFrame, n_items: int, width: int) -> DataFrame:
    """Collect each item's shingles with TF-IDF weights. Weights are integers so that sums are order-independent."""
    exploded = with_columns(
        items, place=f"explode(sequence(1, greatest(size(words) - {width:d} + 1, 1)))"
    )
    shingle_expr = f"concat(' ', array_join(slice(words, place, {width:d}), ' '), ' ')"
    exploded = with_columns(exploded, shingle=shingle_expr)
    shingles = aggregate(
        exploded, ["item", "item_id", "shingle"], uses="count(*)", place="min(place)"
    )
    idf = aggregate(
        shingles, ["shingle"], rarity=f"ceil(1000 * ln(1 + {n_items} / count(*)))"
    )
    weighted = with_columns(
        skew_aware_join(shingles, idf, "shingle", "inner"), weight="uses * rarity"
    )
    return aggregate(
        weighted,
        ["item", "item_id"],
        shingles="collect_list(struct(place, shingle, weight))",
        total="sum(weight)",
    )


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, min_similarity: float
) -> DataFrame:
    joined = skew_aware_join(candidates, items, "item", "inner")
    joined = with_columns(
        joined, contained="filter(shingles, one -> contains(passage, one.shingle))"
    )
    scored = with_columns(
        joined,
        similarity="aggregate(contained, 0L, (found, one) -> found + one.weight) / total",
        first="array_min(contained)",
    ).filter(f"similarity >= {literal(float(min_similarity))}")
    word_position_expr = (
        "regexp_count(left(passage, instr(passage, first.shingle)), ' ')"
    )
    matches = with_columns(
        scored,
        word_start=f"greatest(passage_start + {word_position_expr} - first.place, 0)",
    )
    group_keys = ["row_key", "doc_id", "item_id"]
    sort_key = (
        "struct(-similarity AS lack, distance IS NULL AS is_far, distance, word_start)"
    )
    best_matches = aggregate(matches, group_keys, best=f"min({sort_key})")
    return best_matches.selectExpr(
        *group_keys, "-best.lack AS similarity", "best.distance", "best.word_start"
    )
