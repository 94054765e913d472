"""Extract the main text of web pages by classifying their text blocks.

A decision tree classifies each block from its own and its neighbours' word counts and link densities
(Kohlschütter, Fankhauser and Nejdl, WSDM 2010), and from its markup context. Only block parsing
runs in Python; features, tree and concatenation are column expressions, and there is no shuffle.

Null or empty HTML and pages without main text yield an empty string. Malformed markup is parsed on
a best-effort basis, and there is no limit on page length or depth. Duplicate rows and blocks are
preserved. Other columns are preserved unless an output column has the same name.
"""

import re
from collections.abc import Iterator
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from starcast.llm import batches, decision_tree
from starcast.llm.html_blocks import BOILERPLATE_TAGS, Block, text_blocks
from starcast.operators.sizing import collect_bounded

MAX_LABELLED_BLOCKS = 200_000
MAX_DEPTH = 7
MIN_LEAF = 3
# A bundled block appears in up to four variants of its page, so this also requires three distinct
# blocks per leaf.
MIN_BUNDLED_LEAF = 9

ARROW_TYPES = {str: pa.string(), int: pa.int32(), float: pa.float64(), bool: pa.bool_()}
BLOCK_LIST_TYPE = pa.list_(
    pa.struct(
        {name: ARROW_TYPES[py_type] for name, py_type in Block.__annotations__.items()}
    )
)

# The tree splits on these first, because word counts mean different things in each page zone.
ZONE_FEATURES = ("in_furniture", "in_content", "page_marks_content", "with_headline")
NEIGHBOURS = {"previous": -1, "next": 1}
NEIGHBOUR_FEATURES = ("words", "link_density")

SEMANTIC_TAG = re.compile(
    rf"(?<=<)(/?)(?:article|main|{'|'.join(sorted(BOILERPLATE_TAGS))})\b"
)
SEMANTIC_ATTRIBUTE = re.compile(r' (?:class|id)="[^"]*"')


def _parse_block_lists(pages: pa.Array) -> pa.Array:
    return pa.array(
        [text_blocks(page or "") for page in pages.to_pylist()], BLOCK_LIST_TYPE
    )


def _extract_blocks(spark: SparkSession, html_col: str) -> Column:
    return batches.make_text_udf(
        spark, _parse_block_lists, from_arrow_type(BLOCK_LIST_TYPE).simpleString()
    )(html_col)


def _block_features(
    blocks: Column, block: Column, position: Column
) -> dict[str, Column]:
    """Build the feature columns for a block. Features of a missing neighbour default to 0."""
    base_features = {name: block[name] for name in Block._fields if name != "text"}
    neighbour_features = {
        f"{side}_{name}": F.coalesce(F.get(blocks, position + offset)[name], F.lit(0))
        for side, offset in NEIGHBOURS.items()
        for name in NEIGHBOUR_FEATURES
    }
    return {
        name: value.cast("double")
        for name, value in (base_features | neighbour_features).items()
    }


def block_table(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Return one row per block, replacing the HTML with `position`, `text` and a `features` struct."""
    blocks = F.col(html_col)

    def build_block_struct(block: Column, position: Column) -> Column:
        feature_cols = (
            value.alias(name)
            for name, value in _block_features(blocks, block, position).items()
        )
        features = F.struct(*feature_cols).alias("features")
        return F.struct(
            position.alias("position"), block["text"].alias("text"), features
        )

    parsed_df = pages.withColumn(
        html_col, _extract_blocks(pages.sparkSession, html_col)
    )
    base_df = parsed_df.drop(*{"position", "text", "features"} - {html_col})
    return base_df.select("*", F.inline(F.transform(blocks, build_block_struct))).drop(
        base_df[html_col]
    )


def _labelled_pages() -> Iterator[dict]:
    """Yield the bundled pages with their main text blocks.

    Each page is augmented with three variants so that the tree does not depend on semantic markup:
    one with that markup stripped, the same wrapped in `<main>`, and the article alone.
    """
    source = (
        resources.files(__package__).joinpath("labelled_pages.txt").read_text("utf-8")
    )
    for page in source.strip().split("\n\n")[1:]:
        lines = page.split("\n")
        full_html = "".join(line[1:] for line in lines)
        article_html = "".join(line[1:] for line in lines if line.startswith("+"))
        plain_html = "".join(line[1:] for line in lines if not line.startswith("!"))
        main_texts = [block.text for block in text_blocks(article_html)]
        plain_html = SEMANTIC_TAG.sub(r"\1div", SEMANTIC_ATTRIBUTE.sub("", plain_html))
        for html in (full_html, plain_html, f"<main>{plain_html}", article_html):
            yield {"html": html, "main": main_texts}


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Return the block table of the bundled pages, with an `is_main` label."""
    pages = spark.createDataFrame(
        pa.Table.from_pylist(list(_labelled_pages()))
    ).coalesce(1)
    is_main = F.array_contains("main", F.col("text"))
    return block_table(pages).withColumn("is_main", is_main).drop("main")


def fit_tree(
    labelled_df: DataFrame,
    max_depth: int = MAX_DEPTH,
    min_leaf: int = MIN_LEAF,
    max_blocks: int = MAX_LABELLED_BLOCKS,
) -> decision_tree.Tree:
    """Fit a tree on a block table with a boolean `is_main` label and at most `max_blocks` rows."""
    examples = labelled_df.select("features.*", "is_main").dropna()
    rows = collect_bounded(examples, max_blocks, "labelled blocks")
    *values, labels = np.array(rows, float).reshape(-1, len(examples.columns)).T
    features = dict(zip(examples.columns, values))
    return decision_tree.build_tree(
        features, labels > 0, max_depth, min_leaf, ZONE_FEATURES
    )


def default_tree(spark: SparkSession) -> decision_tree.Tree:
    """Fit the default tree on the bundled pages."""
    return fit_tree(labelled_blocks(spark), min_leaf=MIN_BUNDLED_LEAF)


def extract_main_text(
    pages: DataFrame, tree: decision_tree.Tree | None = None, html_col: str = "html"
) -> DataFrame:
    """Add a `text` column with the blocks classified as main text, separated by blank lines.

    If no tree is given, one is fitted on the bundled pages.
    """
    if tree is None:
        tree = default_tree(pages.sparkSession)
    blocks = F.col("text")

    def is_main(block: Column, position: Column) -> Column:
        return decision_tree.classify(tree, _block_features(blocks, block, position))

    parsed_df = pages.withColumn("text", _extract_blocks(pages.sparkSession, html_col))
    return parsed_df.withColumn(
        "text", F.array_join(F.filter(blocks, is_main)["text"], "\n\n")
    )
