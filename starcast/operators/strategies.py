"""Frequent itemset mining over categories and attributes, with mean ratings per itemset.

An item (`trait` in column names) is a category (`c:Cafes`) or an attribute with a positive value
(`a:WiFi=1`). Itemsets grow one item at a time, and only frequent ones are extended (Apriori;
Agrawal and Srikant, 1994). MLlib's FPGrowth is unsuitable because it cannot limit the itemset size
or aggregate ratings.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starcast.functions.attributes import parse_attribute_cells
from starcast.functions.literals import array_literal
from starcast.operators.joins import lookup_join
from starcast.operators.listings import (
    distinct_categories,
    filter_business,
    filter_rated,
)
from starcast.operators.sizing import collect_bounded
from starcast.session import checkpoint

MAX_FREQUENT_ITEMS = 100_000


def _listing_items() -> Column:
    positive_cells = F.filter(
        parse_attribute_cells("attributes"), lambda cell: cell.value > 0
    )
    return F.concat(
        F.transform(
            distinct_categories(), lambda category: F.concat(F.lit("c:"), category)
        ),
        F.transform(
            positive_cells,
            lambda cell: F.concat(F.lit("a:"), cell.attr_key, F.lit("="), cell.value),
        ),
    )


def _find_frequent_items(businesses: DataFrame, min_count: int) -> list[str]:
    """Return the sorted items that occur in at least `min_count` businesses.

    The result is small at any scale: at most the mean items per listing divided by minimum support.
    """
    counts = (
        businesses.select(F.explode("traits").alias("trait")).groupBy("trait").count()
    )
    frequent = counts.filter(F.col("count") >= min_count)
    return sorted(
        row.trait
        for row in collect_bounded(frequent, MAX_FREQUENT_ITEMS, "common traits")
    )


def _find_frequent_itemsets(
    transactions: DataFrame, min_count: int, max_size: int
) -> Iterator[DataFrame]:
    """For each size, yield (set, n, stars) for itemsets in at least `min_count` businesses.

    `stars` is the sum of ratings. `candidates` has one row per transaction and itemset with a
    frequent prefix. Items are kept in ascending order to avoid generating duplicate itemsets.
    """
    candidates = transactions
    item_cols = []
    previous_item = F.lit(0)
    for size in range(1, max_size + 1):
        item_col = f"trait_{size}"
        item_cols.append(item_col)
        candidates = candidates.withColumn(item_col, F.explode("traits")).filter(
            F.col(item_col) > previous_item
        )
        itemsets = candidates.groupBy(item_cols).agg(
            F.sum("n").alias("n"), F.sum("stars").alias("stars")
        )
        frequent = checkpoint(itemsets.filter(F.col("n") >= min_count))
        yield frequent.select(F.array(*item_cols).alias("set"), "n", "stars")
        if size < max_size:
            candidates = lookup_join(
                candidates, frequent.select(item_cols), item_cols, "left_semi"
            )
            previous_item = F.col(item_col)


def frequent_strategies(
    listings: DataFrame,
    min_support: float = 0.05,
    min_businesses: int = 5,
    max_items: int = 4,
) -> DataFrame:
    """Return frequent itemsets among rated businesses: (strategy, n_traits, n, mean_stars)."""
    rated_listings = filter_rated(filter_business(listings))
    businesses = checkpoint(
        rated_listings.select(_listing_items().alias("traits"), "stars")
    )
    min_count = max(
        min_businesses, math.ceil(businesses.count() * Fraction(str(min_support)))
    )
    frequent_items = array_literal(
        _find_frequent_items(businesses, min_count), "string"
    )

    # Aggregate businesses with the same frequent items into one weighted transaction of item IDs.
    item_ids = F.transform(
        "traits", lambda item: F.array_position(frequent_items, item).cast("int")
    )
    transactions = checkpoint(
        businesses.select(
            F.sort_array(F.array_remove(item_ids, 0)).alias("traits"), "stars"
        )
        .groupBy("traits")
        .agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    )

    item_names = F.transform(
        "set", lambda item_id: F.element_at(frequent_items, item_id)
    )
    return reduce(
        DataFrame.union, _find_frequent_itemsets(transactions, min_count, max_items)
    ).select(
        F.array_join(item_names, "|").alias("strategy"),
        F.size("set").alias("n_traits"),
        "n",
        (F.col("stars") / F.col("n")).alias("mean_stars"),
    )
