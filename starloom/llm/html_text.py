"""Extract the main text of web pages by classifying each text block with a decision tree.

The features follow Kohlschütter et al., "Boilerplate Detection using Shallow Text Features"
(2010): the word count and link density of a block and of its two neighbours. Additional features
cover the block's tag and any content hints in the markup.
"""

import csv
from dataclasses import dataclass
from importlib.resources import files
from typing import Any

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import case_when, literal, record
from starloom.llm.html_blocks import ContentHint, extract_text_blocks
from starloom.llm.tasks import make_value_udf
from starloom.operators.frames import aggregate, with_columns, literal_table, project

_BLOCKS_SCHEMA = (
    "array<struct<text string, tag string, mark int, words int, linked_words int>>"
)
_LABELLED_SCHEMA = {
    "page": "int",
    "tag": "string",
    "mark": "int",
    "words": "int",
    "linked_words": "int",
    "is_main": "int",
}


def _count_unlinked_words(min_hint: ContentHint) -> str:
    return f"aggregate(blocks, 0L, (n, one) -> n + IF(one.mark >= {min_hint:d}, one.words - one.linked_words, 0))"


# The strongest content hint covering over 10% of the page's unlinked, non-boilerplate words.
# The threshold prevents teasers alone from marking a page as an article.
_BODY_HINT_EXPR = case_when(
    {
        f"10 * {_count_unlinked_words(hint)} > {_count_unlinked_words(ContentHint.NONE)}": f"{hint:d}"
        for hint in (ContentHint.ARTICLE, ContentHint.MAIN)
    },
    f"{ContentHint.NONE:d}",
)

# SQL expressions over `block`, its index `place` in the page's `blocks`, and the page-level hint `body_mark`.
FEATURES = {
    "words": "block.words",
    "link_density": "block.linked_words / block.words",
    "previous_words": "coalesce(get(blocks, place - 1).words, 0)",
    "previous_link_density": "coalesce(get(blocks, place - 1).linked_words / get(blocks, place - 1).words, 0)",
    "next_words": "coalesce(get(blocks, place + 1).words, 0)",
    "next_link_density": "coalesce(get(blocks, place + 1).linked_words / get(blocks, place + 1).words, 0)",
    "is_title": "int(block.tag = 'h1')",
    "is_prose": "int(block.tag IN ('h1', 'p', 'blockquote', 'pre'))",
    # Ordinal encoding: -2 boilerplate, -1 outside the hinted body, 0 no body hint, 1 in main content, 2 in an article.
    "standing": case_when(
        {
            f"block.mark = {ContentHint.FURNITURE:d}": "-2",
            "block.mark < body_mark": "-1",
        },
        "body_mark",
    ),
}


@dataclass(frozen=True)
class BlockClassifier:
    """A decision tree compiled to a SQL predicate that is true for main content blocks."""

    condition: str


def load_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of hand-labelled blocks from synthetic pages with common layouts."""
    lines = (
        files("starloom.llm")
        .joinpath("labelled_blocks.csv")
        .read_text("utf-8")
        .splitlines()
    )
    rows = [
        row | {"mark": ContentHint[row["mark"].upper()].value}
        for row in csv.DictReader(lines)
    ]
    values = [
        (position, *(row[name] for name in _LABELLED_SCHEMA))
        for position, row in enumerate(rows)
    ]
    return literal_table(spark, {"place": "int", **_LABELLED_SCHEMA}, values)


def fit_block_classifier(
    labelled_blocks: DataFrame, max_depth: int = 8
) -> BlockClassifier:
    """Fit a decision tree on a small labelled dataset that contains every block of each page.

    Input columns: page, place, tag, mark, words, linked_words, is_main.
    """
    blocks_expr = "sort_array(collect_list(struct(place, tag, mark, words, linked_words, is_main)))"
    pages = with_columns(
        aggregate(labelled_blocks.coalesce(1), ["page"], blocks=blocks_expr),
        body_mark=_BODY_HINT_EXPR,
    )
    example_expr = record({**FEATURES, "label": "double(block.is_main)"})
    examples = pages.selectExpr(
        f"inline(transform(blocks, (block, place) -> {example_expr}))"
    )
    examples = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(examples)
    tree = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=256, impurity="entropy", seed=0
    ).fit(examples)
    return BlockClassifier(_tree_to_sql(tree._call_java("rootNode")))


def extract_main_text(
    pages: DataFrame, classifier: BlockClassifier | None = None
) -> DataFrame:
    """Replace the `html` column with `text`, the page's main content blocks separated by blank lines.

    If no classifier is given, one is fitted on the data from `load_labelled_blocks`. Pages are never
    truncated, and malformed HTML is handled much as in a browser. A null or empty page, or one without
    main content, yields an empty string. Rows are processed independently, with no deduplication or
    shuffle. An existing `text` column is overwritten; other columns are preserved, including nulls.
    Empty input returns no rows.
    """
    spark = pages.sparkSession
    classifier = classifier or fit_block_classifier(load_labelled_blocks(spark))
    extract_blocks_udf = make_value_udf(
        spark, lambda html: extract_text_blocks(html.as_py()), _BLOCKS_SCHEMA
    )
    passthrough_columns = [
        pages[f"`{name.replace('`', '``')}`"]
        for name in pages.columns
        if name.lower() not in ("html", "text")
    ]
    parsed = pages.select(
        F.struct(*passthrough_columns).alias("page"),
        extract_blocks_udf(F.make_valid_utf8("html")).alias("blocks"),
    )
    # Use a generator so the page-level hint is computed once instead of being inlined into the per-block predicate.
    parsed = with_columns(parsed, body_mark=f"explode(array({_BODY_HINT_EXPR}))")
    main_blocks_expr = f"filter(blocks, (block, place) -> {classifier.condition})"
    return project(
        parsed, "page.*", text=rf"array_join({main_blocks_expr}.text, '\n\n')"
    )


def _tree_to_sql(node: Any) -> str:
    if node.numDescendants() == 0:
        return literal(node.prediction() == 1)
    feature = list(FEATURES.values())[node.split().featureIndex()]
    split_condition = f"{feature} <= {literal(node.split().threshold())}"
    return f"IF({split_condition}, {_tree_to_sql(node.leftChild())}, {_tree_to_sql(node.rightChild())})"
