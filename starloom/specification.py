"""Reference implementations of each query in plain DuckDB SQL over the raw tables.

The statements live in the `sql/` directories next to the jobs, one file per query or shared step. They
use windows and subqueries freely because they only run on test-sized data, and they share no code with
the Spark plans that the tests compare them against.
"""

import re
from functools import cache
from pathlib import Path


def _build_date_parse_sql(
    pattern: str, date_format: str, expr: str = "strip(@1)"
) -> str:
    return f"CASE WHEN regexp_full_match(strip(@1), '{pattern}') THEN try_strptime({expr}, '{date_format}')::DATE END"


_TIME_PATTERN = (
    r"([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?(Z|[+-]([01]\d|2[0-3])(:?[0-5]\d)?)?"
)
_DATE_PARSE_EXPRESSIONS = (
    _build_date_parse_sql(r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    _build_date_parse_sql(r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    _build_date_parse_sql(r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    _build_date_parse_sql(r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    _build_date_parse_sql(r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    _build_date_parse_sql(r"[A-Za-z]{3} +\d\d? +\d{4}", "%b %d %Y"),
    _build_date_parse_sql(r"\d\d? +[A-Za-z]{3} +\d{4}", "%d %b %Y"),
    _build_date_parse_sql(
        r"\d{4}-\d\d-\d\d[T ]" + _TIME_PATTERN, "%Y-%m-%d", "left(strip(@1), 10)"
    ),
)

# Macros available to the statements; @1 and @2 are argument placeholders. A macro may
# call those defined after it.
SQL_MACROS = {
    "read_date": "list_any_value(read_date_forms(@1))",
    "read_date_forms": f"list_transform([{', '.join(_DATE_PARSE_EXPRESSIONS)}], lambda x: if(year(x) >= 1, x, NULL))",
    "read_number": (
        r"CASE WHEN regexp_full_match(strip(@1), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
        " THEN TRY_CAST(strip(@1) AS DECIMAL(12,4)) END"
    ),
    "match_key": r"regexp_replace(strip_accents(replace(lower(strip(@1)), chr(160), ' ')), '[_-]', ' ', 'g')",
    "or_unknown": "coalesce(nullif(strip(@1), ''), 'Unknown')",
    "strip": r"regexp_replace(@1, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')",
    "cell": "CASE WHEN @1 NOT IN ('', 'NA', 'N/A', 'n/a', '#N/A', 'NULL', 'null', 'NaN', 'nan', 'None') THEN @1 END",
    "quotient": (
        "cents((sign(@1) * sign(@2) * ((200 * units(@1) + units(@2)) // nullif(2 * units(@2), 0)))"
        "::DECIMAL(30,0) * 0.01)"
    ),
    "units": "abs((@1::DECIMAL(38,4) * 10000)::HUGEINT)",
    "cents": "round(@1, 2)::DECIMAL(18,2)",
}


@cache
def statements() -> dict[str, str]:
    """Load all SQL statements, keyed by name. Statements can select from each other by name."""
    return {
        file.stem: file.read_text("utf-8")
        for file in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def build_duckdb_sql(name: str) -> str:
    """Build a self-contained SELECT for the named statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for source in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statements()[cte_name]):
            if source in statements() and source not in ctes:
                add_cte(source)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{statements()[cte_name]})"

    add_cte(name)
    sql = "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
    for macro_name, body in SQL_MACROS.items():
        sql = _expand_macro(sql, macro_name, body)
    return sql


def _expand_macro(sql: str, macro_name: str, body: str) -> str:
    for call in reversed(list(re.finditer(rf"\b{macro_name}\(", sql))):
        arguments, end = _parse_arguments(sql, call.end())
        expansion = body
        for position, argument in enumerate(arguments, 1):
            expansion = expansion.replace(f"@{position}", f"({argument.strip()})")
        sql = f"{sql[: call.start()]}({expansion}){sql[end:]}"
    return sql


def _parse_arguments(sql: str, start: int) -> tuple[list[str], int]:
    """Parse the argument list beginning at `start`; return it and the offset after its closing parenthesis."""
    arguments, depth = [], 0
    for delimiter in re.compile(r"[(),]").finditer(sql, start):
        depth += {"(": 1, ")": -1, ",": 0}[delimiter[0]]
        if depth < 0 or (depth == 0 and delimiter[0] == ","):
            arguments.append(sql[start : delimiter.start()])
            start = delimiter.end()
        if depth < 0:
            return arguments, start
    raise ValueError("Unbalanced parentheses")
