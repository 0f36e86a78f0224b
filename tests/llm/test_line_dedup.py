import random
from collections import Counter
from itertools import combinations_with_replacement
from string import ascii_lowercase
from time import monotonic

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.llm.edit_distance import (
    within_edit_distance_jvm,
    within_budget,
    within_edit_distance,
)
from starloom.llm.line_dedup import (
    _EditBudget,
    _build_candidate_clusters,
    _find_candidates_by_length,
    dedup_lines,
)
from starloom.llm.postings import shared_keys
from starloom.llm.queries import documents_without_repeated_lines
from starloom.sources.scratch import stage
from tests.llm.corpus import documents, generate_text, replace_words, table
from tests.support import collect_multiset, evaluate, collect_by_key


def add_typos(line, n_edits, rng, alphabet="abé😀"):
    for _ in range(n_edits):
        pos = rng.randint(0, len(line))
        line = (
            line[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


def deduplicate_lines_brute_force(texts, max_edits, min_length):
    distinct_lines = list(
        dict.fromkeys(
            line
            for text in texts
            for line in text.split("\n")
            if len(line) >= min_length
        )
    )
    with duckdb.connect() as conn:
        # DuckDB measures edit distance in bytes, so map multibyte characters to ASCII.
        ascii_lines = [
            line.translate(str.maketrans("éü😀", "EUS")) for line in distinct_lines
        ]
        conn.register(
            "lines", pa.table({"place": range(len(ascii_lines)), "line": ascii_lines})
        )
        is_near = f"levenshtein(a.line, b.line) <= {max_edits}"
        query = f"SELECT a.place FROM lines a, lines b WHERE b.place < a.place AND {is_near}"
        near_duplicates = {distinct_lines[i] for (i,) in conn.sql(query).fetchall()}
    seen, results = set(), {}
    for doc_id, text in enumerate(texts):
        statuses = []
        for line in text.split("\n"):
            status = (
                "exact"
                if line in seen
                else "near" if line in near_duplicates else "kept"
            )
            statuses.append(status if line.strip() else "kept")
            seen.add(line)
        deduped_text = "\n".join(
            line for line, status in zip(text.split("\n"), statuses) if status == "kept"
        )
        results[doc_id] = (
            deduped_text,
            len(statuses),
            statuses.count("exact"),
            statuses.count("near"),
        )
    return results


@pytest.mark.parametrize("edits, min_length, tile_lines", [(2, 30, 1024), (3, 8, 16)])
def test_dedup_lines_matches_brute_force(
    spark, like_a_cluster, edits, min_length, tile_lines
):
    rng = random.Random(edits)
    lines = [
        add_typos(generate_text(1 + seed % 9, seed % 45), rng.randrange(6), rng)
        for seed in range(500)
    ]
    lines += [
        f"This notice is the same on every page, number {rng.randrange(10**6)}"
        for _ in range(150)
    ]
    lines += ["", "", "  ", "  ", "ok", "ok", "a" * 40, "a" * 42, "a" * 46]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 7]) for start in range(0, len(lines), 7)]
    docs_df = documents(spark, enumerate(texts))
    result_df = dedup_lines(
        docs_df, max_edits=edits, min_length=min_length, tile_lines=tile_lines
    )
    assert collect_by_key(
        result_df, "doc_id", "text", "n_lines", "n_exact", "n_near"
    ) == deduplicate_lines_brute_force(texts, edits, min_length)


def test_report_removes_long_near_duplicate_lines(spark, tmp_path):
    short_text = generate_text(40, 1)
    long_text = generate_text(700, 2)
    texts = [
        short_text,
        replace_words(short_text, 1, 1),
        replace_words(short_text, 8, 2),
        long_text,
        replace_words(long_text, 20, 3),
        replace_words(long_text, 150, 4),
    ]
    pq.write_table(table(enumerate(texts)), tmp_path / "documents.parquet")
    result_df = documents_without_repeated_lines(spark, str(tmp_path))
    assert collect_by_key(result_df, "doc_id", "n_near") == {
        0: 0,
        1: 1,
        2: 0,
        3: 0,
        4: 1,
        5: 0,
    }


def test_relative_edit_budget_applies_to_short_lines(spark):
    # Synthetic lines and typos.
    cases = [
        ("Ra, so nuti kalomiz.", "Ra. so nuti kalomiz.", 1),
        ("kalo minu raso tize", "kalo minu raso tize!", 1),
        ("Twenty letters apart", "twenty letters aparT", 0),
        ("Chapter 11", "Chapter 12", 0),
    ]
    docs_df = documents(
        spark, enumerate(f"{first}\n{second}" for first, second, _ in cases)
    )
    expected = {doc_id: n_near for doc_id, (_, _, n_near) in enumerate(cases)}
    assert (
        collect_by_key(dedup_lines(docs_df, chars_per_edit=20), "doc_id", "n_near")
        == expected
    )


def test_dedup_with_relative_edit_budget_matches_brute_force(spark):
    def corrupt_segments(line, n_edits):
        # Spread synthetic edits across as many segments as possible, one per segment.
        inserted, n_removed = rng.choice([("😀", 0), ("😀", 1), ("", 1)])
        for segment in sorted(rng.sample(range(n_edits + 1), n_edits), reverse=True):
            pos = len(line) * (2 * segment + 1) // (2 * n_edits + 2)
            line = line[:pos] + inserted + line[pos + n_removed :]
        return line

    rng = random.Random(0)
    base_lines = [
        generate_text(150, length)[:length]
        for length in [*range(12, 130), *range(130, 900, 37)]
    ]
    lines = [
        *base_lines,
        *(
            corrupt_segments(base, len(base) // 20 + extra)
            for base in base_lines
            for extra in (0, 1)
        ),
    ]
    lines += [
        add_typos(generate_text(12, 1), rng.randrange(9), rng) for _ in range(100)
    ]
    lines = list(dict.fromkeys(lines))
    rng.shuffle(lines)
    with duckdb.connect() as conn:
        ascii_lines = [line.translate(str.maketrans("éü😀", "EUS")) for line in lines]
        conn.register(
            "lines",
            pa.table(
                {
                    "place": range(len(ascii_lines)),
                    "line": ascii_lines,
                    "n": map(len, ascii_lines),
                }
            ),
        )
        max_edits = "greatest(a.n // 20, b.n // 20, IF(least(a.n, b.n) >= 30, 2, 0))"
        is_near = f"IF(abs(a.n - b.n) <= {max_edits}, levenshtein(a.line, b.line) <= {max_edits}, false)"
        near_duplicates = conn.sql(
            f"SELECT a.place FROM lines a, lines b WHERE b.place < a.place AND {is_near}"
        ).fetchall()
    result_df = dedup_lines(
        documents(spark, enumerate(lines)),
        chars_per_edit=20,
        tile_lines=16,
        chars_per_pass=40_000,
    )
    assert collect_by_key(result_df, "doc_id", "n_near") == {
        i: int((i,) in near_duplicates) for i in range(len(lines))
    }


@pytest.mark.parametrize("edits", [0, 1, 2, 5])
def test_banded_edit_distance_matches_levenshtein(spark, edits):
    rng = random.Random(edits)
    left = ["".join(rng.choices("abé😀", k=rng.randrange(25))) for _ in range(3000)]
    right = [add_typos(text, rng.randrange(2 * edits + 3), rng) for text in left]
    matches_expr = f"{within_edit_distance('one', 'other', edits)} = (levenshtein(one, other) <= {edits})"
    assert all(evaluate(spark, matches_expr, one=left, other=right))


def test_handles_nulls_duplicate_rows_and_very_long_lines(spark):
    long_line = generate_text(30_000, 1)
    rows = [
        (1, None),
        (2, ""),
        (None, "first\nlast"),
        (3, f"first\n{long_line}"),
        (3, f"first\n{long_line}"),
        (4, f"X{long_line}X"),
    ]
    assert collect_multiset(dedup_lines(documents(spark, rows))) == {
        (1, None, 0, 0, 0): 1,
        (2, "", 1, 0, 0): 1,
        (None, "last", 2, 1, 0): 1,
        (3, f"first\n{long_line}", 2, 0, 0): 2,
        (4, "", 1, 0, 1): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert collect_multiset(dedup_lines(documents(spark, []))) == Counter()


def test_skips_edit_distance_for_lines_sharing_only_a_phrase(spark, monkeypatch):
    monkeypatch.setattr(
        "starloom.llm.line_dedup.within_budget",
        lambda left, right, _: f"int({left} || {right}) = 0",
    )
    # A shared synthetic phrase followed by random letters.
    lines = [
        generate_text(5, 0)
        + "".join(random.Random(seed).choices(ascii_lowercase, k=120))
        for seed in range(60)
    ]
    result_df = dedup_lines(documents(spark, enumerate(lines)), chars_per_edit=20)
    assert collect_multiset(result_df, "n_near") == {(0,): len(lines)}


def test_long_text_prefilter_matches_levenshtein(spark):
    # Synthetic typos.
    rng = random.Random(1)
    left = [generate_text(rng.randrange(90, 200), seed) for seed in range(60)]
    right = [add_typos(text, rng.randrange(30, 70), rng) for text in left]
    predicates = (
        f"({within_budget('one', 'other', '35')}, levenshtein(one, other) <= 35)"
    )
    assert set(map(tuple, evaluate(spark, predicates, one=left, other=right))) == {
        (True, True),
        (False, False),
    }


def test_within_budget_matches_levenshtein_at_threshold(spark):
    # Synthetic texts and typos.
    rng = random.Random(2)
    lengths = [*range(120, 420), 1000, 2047, 2048, 2500, 4095, 4096, 4200]
    left = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "ab", "abé😀 cd")
    ]
    right = [
        add_typos(text, rng.randrange(90), rng)[rng.choice([0, 0, 7]) :]
        for text in left
    ]
    left, right = [*left, "a" * 130], [*right, ""]
    distances = evaluate(
        spark, "string(levenshtein(one, other))", one=left, other=right
    )
    predicates = ", ".join(
        within_budget("one", "other", f"int(distance) + {margin}")
        for margin in (-1, 0, 5)
    )
    actual = evaluate(
        spark, f"({predicates})", one=left, other=right, distance=distances
    )
    assert set(map(tuple, actual)) == {(False, True, True)}


def test_within_budget_avoids_full_distance_matrix_near_threshold(spark):
    # 60 synthetic substitutions in 260,000 characters. The full distance matrix has over 60 billion cells.
    line = generate_text(30_000, 3)[:260_000]
    corrupted = "".join(
        "X" if pos % 4000 == 0 and pos < 240_000 else char
        for pos, char in enumerate(line)
    )
    predicates = ", ".join(
        within_budget("one", "other", max_edits) for max_edits in ("59", "60")
    )
    start_time = monotonic()
    assert tuple(
        evaluate(spark, f"({predicates})", one=[line], other=[corrupted])[0]
    ) == (False, True)
    assert monotonic() - start_time < 60


def test_shared_keys_require_multiple_owners_and_both_flags(spark):
    groups = [
        group
        for size in range(1, 6)
        for group in combinations_with_replacement(range(6), size)
    ]
    rows = [
        (group_id, member) for group_id, group in enumerate(groups) for member in group
    ]
    postings_df = spark.createDataFrame(rows, "number long, member long").selectExpr(
        "xxhash64(number) AS key", "member"
    )
    expected = [
        group
        for group in groups
        if len({member // 2 for member in group})
        > 1
        < len({member % 2 for member in group})
    ]
    actual = shared_keys(postings_df, owners=3, tasks=2).collect()
    assert sorted(sorted(row.members) for row in actual) == sorted(
        sorted(set(group)) for group in expected
    )


def test_hot_keys_bypass_buckets_without_losing_lines(spark, monkeypatch):
    def shared_keys_spy(postings, owners, _):
        max_key_counts.append(
            postings.groupBy("key").count().selectExpr("max(count)").first()[0]
        )
        return shared_keys(postings, owners, 4)

    max_key_counts, rng = [], random.Random(4)
    monkeypatch.setattr("starloom.llm.line_dedup.CHARS_PER_TASK", 1600)
    monkeypatch.setattr("starloom.llm.line_dedup.shared_keys", shared_keys_spy)
    # Synthetic boilerplate and typos.
    lines = [
        f"This notice is the same on every page, number {rng.randrange(10**6)}"
        for _ in range(300)
    ]
    lines += [
        add_typos(generate_text(6, seed % 30), rng.randrange(4), rng)
        for seed in range(90)
    ]
    result_df = dedup_lines(documents(spark, enumerate(lines)))
    assert collect_by_key(
        result_df, "doc_id", "text", "n_lines", "n_exact", "n_near"
    ) == deduplicate_lines_brute_force(lines, 2, 30)
    assert max(max_key_counts) < 100


def test_similar_lines_over_budget_do_not_materialize_all_pairs(spark, monkeypatch):
    def stage_spy(df, label):
        staged_df = stage(df, label)
        row_counts.append(staged_df.count())
        return staged_df

    row_counts, rng = [], random.Random(5)
    monkeypatch.setattr("starloom.llm.line_dedup.stage", stage_spy)
    # Synthetic lines: a shared prefix followed by a shuffled alphabet, plus a few copies with typos.
    lines = [
        generate_text(9, 0) + "".join(rng.sample(ascii_lowercase, 26))
        for _ in range(200)
    ]
    lines += [add_typos(line, 2, rng) for line in lines[::10]]
    result_df = dedup_lines(documents(spark, enumerate(lines)), tile_lines=64)
    assert collect_by_key(
        result_df, "doc_id", "text", "n_lines", "n_exact", "n_near"
    ) == deduplicate_lines_brute_force(lines, 2, 30)
    assert max(row_counts) < 10 * len(lines)


@pytest.mark.parametrize(
    "budget",
    [
        _EditBudget(2, 30, 20),
        _EditBudget(0, 1, 2),
        _EditBudget(7, 8, 3),
        _EditBudget(3, 8, 2**31),
    ],
)
def test_lengths_within_budget_stay_within_max_bucket_distance(spark, budget):
    gaps_df = spark.range(1, 3000).selectExpr(
        "id", f"explode(sequence(0, {budget.edits_sql('id')})) AS gap"
    )
    bucket_distance = (
        f"pmod({budget.mark_sql('id')} - {budget.mark_sql('(id - gap)')}, 32)"
    )
    assert gaps_df.filter(f"{bucket_distance} > {budget.marks_apart()}").isEmpty()


def test_candidates_sharing_a_key_are_filtered_by_length(spark):
    budget = _EditBudget(2, 30, 20)
    line_ids = evaluate(
        spark,
        f"32 * int(n) + {budget.mark_sql('int(n)')}",
        n=["400", "380", "350", "420"],
    )
    groups_df = spark.createDataFrame(
        [([2 * line_ids[0] + 1, *(2 * line_id for line_id in line_ids)],)],
        "members array<long>",
    )
    assert [
        tuple(row) for row in _find_candidates_by_length(groups_df, budget).collect()
    ] == [(line_ids[0], [line_ids[1]])]


def test_jvm_edit_distance_matches_levenshtein_at_threshold(spark):
    # Synthetic texts and typos.
    rng = random.Random(6)
    left = [
        "".join(rng.choices("abé語 cd", k=length))
        for length in [*range(128, 400, 3), 2047]
    ]
    right = [add_typos(text, rng.randrange(90), rng, "abé語") + "!" for text in left]
    distances = evaluate(
        spark, "string(levenshtein(one, other))", one=left, other=right
    )
    predicates = ", ".join(
        within_edit_distance_jvm("one", "other", f"int(distance) + {margin}")
        for margin in (-1, 0, 200)
    )
    actual = evaluate(
        spark, f"({predicates})", one=left, other=right, distance=distances
    )
    assert set(map(tuple, actual)) == {(False, True, True)}
    assert evaluate(
        spark,
        within_edit_distance_jvm("one", "other", "1"),
        one=left[:1],
        other=[left[0] + "😀"],
    ) == [None]


def get_max_output_rows(plan):
    metric = plan.metrics().get("numOutputRows")
    child_row_counts = [
        get_max_output_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    ]
    return max([metric.get().value() if metric.isDefined() else 0, *child_row_counts])


@pytest.mark.parametrize("n_lines, n_keys", [(100, 60), (6000, 200)])
def test_clustering_avoids_row_explosion_when_lines_share_many_keys(
    spark, configure, n_lines, n_keys
):
    configure({"spark.sql.adaptive.enabled": "false"})
    members_expr = (
        f"transform(sequence(0, {n_lines} - 1 - id), line -> 2 * line + id % 2)"
    )
    groups_df = spark.range(n_keys).selectExpr(
        "id AS key", f"{members_expr} AS members"
    )
    hot_postings_df = spark.range(2, 6).selectExpr("-1L AS key", "id AS member")
    clusters_df = _build_candidate_clusters(groups_df, hot_postings_df)
    expected = [(0, line, min(n_keys, n_lines - line)) for line in range(n_lines)] + [
        (1, 1, 2),
        (1, 2, 2),
    ]
    assert sorted(map(tuple, clusters_df.collect())) == expected
    assert (
        get_max_output_rows(clusters_df._jdf.queryExecution().executedPlan())
        < 10 * n_lines
    )


def test_jvm_edit_distance_handles_long_texts_and_prefix_or_suffix_edits(spark):
    # Synthetic texts and typos.
    rng = random.Random(7)
    text = generate_text(1500, 7)[:7000]
    pairs = [
        (text[:length], add_typos(text[:length], length // 9, rng, "abé語"))
        for length in (2048, 4096, 7000)
    ]
    pairs += [
        (text, variant)
        for variant in (text, text[9:], text[:-9], text[:90] + text[60:], "")
    ]
    pairs += [("ab" * 90, "ab" * 93), ("ab" * 90, "ba" * 90)]
    left, right = map(list, zip(*pairs))
    distances = evaluate(
        spark, "string(levenshtein(one, other))", one=left, other=right
    )
    budgets = [
        "greatest(int(distance) - 1, 0)",
        "int(distance)",
        "int(distance) + 5000",
    ]
    predicates = ", ".join(
        within_edit_distance_jvm("one", "other", budget) for budget in budgets
    )
    actual = evaluate(
        spark, f"({predicates})", one=left, other=right, distance=distances
    )
    assert list(map(tuple, actual)) == [(a == b, True, True) for a, b in pairs]


def test_large_group_uses_jvm_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(
        "starloom.llm.edit_distance._along_diagonals",
        lambda left, *_: f"int({left}) = 0",
    )
    rng = random.Random(8)
    # Synthetic lines: a long shared prefix followed by a shuffled alphabet, plus a few copies with typos.
    lines = [
        generate_text(30, 0)[:140] + "".join(rng.sample(ascii_lowercase, 26))
        for _ in range(80)
    ]
    lines += [add_typos(line, 2, rng, "abé") for line in lines[::8]]
    result_df = dedup_lines(documents(spark, enumerate(lines)), tile_lines=32)
    assert collect_by_key(
        result_df, "doc_id", "text", "n_lines", "n_exact", "n_near"
    ) == deduplicate_lines_brute_force(lines, 2, 30)


def test_surrogate_pair_fallback_avoids_full_distance_matrix_for_long_lines(spark):
    # 60 synthetic substitutions in 260,000 characters, each with a UTF-16 surrogate pair.
    line = generate_text(30_000, 3)[:260_000]
    corrupted = "".join(
        "😀" if pos % 4000 == 0 and pos < 240_000 else char
        for pos, char in enumerate(line)
    )
    predicates = ", ".join(
        within_budget("one", "other", max_edits) for max_edits in ("59", "60")
    )
    start_time = monotonic()
    assert tuple(
        evaluate(spark, f"({predicates})", one=[line], other=[corrupted])[0]
    ) == (False, True)
    assert monotonic() - start_time < 60
