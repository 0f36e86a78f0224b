"""Filter a documents table using an operator's keep or drop decisions.

Operators read only `doc_id` and `text`, so other columns may have any name. Ids can be null or
duplicated, so decisions identify a row by `ROW_KEY`, which combines the id with a hash of the text.
"""

from pyspark.sql import DataFrame

from starloom.operators.dedup import first_per_key
from starloom.operators.frames import project
from starloom.operators.joins import skew_aware_join

ROW_KEY = "concat_ws(':', doc_id, xxhash64(text))"

# Sort documents by id (nulls last), breaking ties by text hash.
DOCUMENT_ORDER = {
    "doc": f"coalesce(bigint(doc_id), {2**63 - 1})",
    "variant": "xxhash64(text)",
}


def keep_distinct_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return the documents whose `row_key` is in `keys_to_keep`, deduplicated by id and text."""
    non_text_columns = [
        f"`{name.replace('`', '``')}`" for name in docs.columns if name != "text"
    ]
    keyed = project(
        docs,
        row_key=ROW_KEY,
        document="struct(*)",
        rest=f"to_json(struct({', '.join(non_text_columns)}))",
    )
    deduplicated = first_per_key(keyed, ["row_key"], ["rest"])
    return deduplicated.join(
        keys_to_keep.select("row_key"), "row_key", "left_semi"
    ).select("document.*")


def drop_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Drop the documents whose `row_key` is in `keys_to_drop`."""
    keyed = project(docs, row_key=ROW_KEY, document="struct(*)")
    return skew_aware_join(
        keyed, keys_to_drop.select("row_key").distinct(), "row_key", "left_anti"
    ).select("document.*")
