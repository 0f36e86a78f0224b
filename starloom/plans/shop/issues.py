"""Data quality issue log recording every removal and correction made while cleaning the shop tables."""

from pyspark.sql import DataFrame

from starloom.concurrency import run_for_each
from starloom.functions.sql import literal
from starloom.operators.frames import (
    aggregate,
    with_columns,
    explode_variants,
    literal_table,
    project,
    union_all,
)
from starloom.operators.joins import build_bloom_filter
from starloom.plans.shop.cleaning import (
    ORDER_ATTRIBUTES,
    CleanShopTables,
    row_content_exprs,
)
from starloom.plans.shop.rules import RULES
from starloom.sources.feed import SHOP_SCHEMAS, get_primary_key
from starloom.sources.scratch import stage

EXACT_DUPLICATE = "exact_duplicate"
EXACT_DUPLICATE_DETAILS = "an earlier row has the same values"


def find_table_issues(clean_tables: CleanShopTables, table: str) -> DataFrame:
    """Return one issue per row removed from the table and one per correction to a retained row."""
    descriptions = {
        EXACT_DUPLICATE: EXACT_DUPLICATE_DETAILS,
        **RULES[table].explanations,
    }
    map_entries = ", ".join(
        f"{literal(issue_type)}, {literal(description)}"
        for issue_type, description in descriptions.items()
    )
    return (
        _find_removals(clean_tables, table)
        .unionByName(_find_corrections(clean_tables, table))
        .selectExpr(
            f"{literal(table)} AS table_name",
            "*",
            f"map({map_entries})[issue_type] AS details",
        )
    )


def build_issue_log(clean_tables: CleanShopTables) -> DataFrame:
    """Build the issue log for all seven tables. The cleaned tables are read repeatedly and should be staged.

    Each table's issues are staged separately: AQE re-optimizes seven small plans much faster than one large one.
    """
    issues_by_table = run_for_each(
        clean_tables.spark,
        SHOP_SCHEMAS,
        lambda table: stage(find_table_issues(clean_tables, table), "issues"),
    )
    return union_all(issues_by_table.values())


def stage_for_log(rows: DataFrame, table: str) -> DataFrame:
    """Stage only the cleaned columns required by the issue log, for jobs that build nothing else from the table."""
    required_columns = {
        "row_no",
        get_primary_key(table),
        RULES[table].key,
        *RULES[table].flags,
    }
    if table == "shop_orders":
        required_columns.update(ORDER_ATTRIBUTES)
    return stage(rows.drop(*set(rows.columns) - required_columns), table)


def summarize_issues(issues: DataFrame) -> DataFrame:
    """Count issues by table and type, add 'all' subtotals for both, and rank the per-type subtotals."""
    issue_counts = aggregate(
        issues,
        ["table_name", "issue_type"],
        corrected="count_if(action = 'corrected')",
        removed="count_if(action = 'removed')",
    )
    grouping_sets = [
        {"table_name": table_expr, "issue_type": issue_expr}
        for table_expr in ("table_name", "'all'")
        for issue_expr in ("issue_type", "'all'")
    ]
    expanded_counts = explode_variants(
        issue_counts, grouping_sets, ["corrected", "removed"]
    )
    zero_total = literal_table(
        issues.sparkSession, dict(expanded_counts.dtypes), [("all", "all", 0, 0)]
    )
    totals = aggregate(
        expanded_counts.unionByName(zero_total),
        ["table_name", "issue_type"],
        corrected="sum(corrected)",
        removed="sum(removed)",
        issues="sum(corrected + removed)",
    )
    is_type_subtotal = "(table_name = 'all' AND issue_type != 'all')"
    rank_expr = f"rank() OVER (PARTITION BY {is_type_subtotal} ORDER BY issues DESC)"
    return with_columns(totals, type_rank=f"IF({is_type_subtotal}, {rank_expr}, NULL)")


def _find_removals(clean_tables: CleanShopTables, table: str) -> DataFrame:
    """Return the rows removed during cleaning, each with its removal reason.

    An exact duplicate shares its original's key and is always removed, so only rows matching a Bloom filter
    of removed keys are compared; the rest are never shuffled. An aggregation reduces duplicates to their first
    occurrence, and only the removed first occurrences are parsed and validated again. Every other removed
    row is an exact duplicate.
    """
    raw_df = clean_tables.feed[table]
    clean_df = clean_tables[table]
    content_exprs = row_content_exprs(table)
    key = RULES[table].key
    raw_ids = raw_df.select("row_no", *dict.fromkeys((get_primary_key(table), key)))
    removed_ids = stage(raw_ids.join(clean_df, "row_no", "left_anti"), "removed")
    filter_by_keys = build_bloom_filter(removed_ids, key)
    first_occurrences = aggregate(
        project(filter_by_keys(raw_df), "row_no", **content_exprs),
        list(content_exprs),
        row_no="min(row_no)",
    )
    prepared_df = clean_tables.screen(
        table,
        first_occurrences.join(removed_ids, "row_no", "left_semi"),
        filter_by_keys,
    )
    removal_reasons = RULES[table].judge(prepared_df, filter_by_keys(clean_df))
    return project(
        removed_ids.join(removal_reasons.select("row_no", "removal"), "row_no", "left"),
        "row_no",
        issue_type=f"coalesce(removal, {literal(EXACT_DUPLICATE)})",
        record_id=get_primary_key(table),
        action="'removed'",
    )


def _find_corrections(clean_tables: CleanShopTables, table: str) -> DataFrame:
    flags = RULES[table].flags
    issue_type_exprs = ", ".join(f"IF({flag}, {literal(flag)}, NULL)" for flag in flags)
    corrected_df = clean_tables[table].filter(" OR ".join(flags))
    issues = project(
        corrected_df,
        "row_no",
        issue_type=f"explode(array({issue_type_exprs}))",
        record_id=get_primary_key(table),
        action="'corrected'",
    )
    return issues.filter("issue_type IS NOT NULL")
