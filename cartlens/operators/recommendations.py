"""Products to show each shopper, from what shoppers with the same interests looked into.

The shop has few products, so everything about pairs of products fits one
small matrix. Tasks add up how many users share each pair while they read
users once, and score all products of many users in one multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INTEREST = ("click", "add", "purchase")
# Product ids run from 1 to this number; the matrix has a row and a column for each.
PRODUCTS = 500


def user_interests(events: DataFrame) -> DataFrame:
    """Each user's different products: user_id, products."""
    shown = events.where(F.col("event_name").isin(*INTEREST) & F.col("user_id").isNotNull() & F.col("product_id").between(1, PRODUCTS))
    return shown.groupBy("user_id").agg(F.collect_set("product_id").alias("products"))


def _as_matrix(products: pd.Series) -> np.ndarray:
    """A row of ones and zeros for each list of products."""
    out = np.zeros((len(products), PRODUCTS))
    rows = np.repeat(np.arange(len(products)), products.map(len))
    out[rows, np.concatenate([np.empty(0, int), *products]).astype(int) - 1] = 1
    return out


def product_similarity(interests: DataFrame) -> np.ndarray:
    """For each pair of products, the users interested in both over the root of the product of each one's users."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = np.zeros((PRODUCTS, PRODUCTS))
        for batch in batches:
            users = _as_matrix(batch["products"])
            shared += users.T @ users
        a, b = np.nonzero(shared)
        yield pd.DataFrame({"a": a, "b": b, "users": shared[a, b].astype(np.int64)})

    pairs = interests.select("products").mapInPandas(count, "a int, b int, users long").groupBy("a", "b").agg(F.sum("users").alias("users"))
    shared = np.zeros((PRODUCTS, PRODUCTS))
    for a, b, users in pairs.collect():
        shared[a, b] = users
    of_each = np.sqrt(np.maximum(shared.diagonal(), 1))
    similarity = shared / of_each[:, None] / of_each
    np.fill_diagonal(similarity, 0)
    return similarity


def product_recommendations(interests: DataFrame, similarity: np.ndarray, n: int = 10) -> DataFrame:
    """The `n` products outside each user's interests that are most similar to these in sum: user_id, rank, product_id, score."""

    def recommend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            users = _as_matrix(batch["products"])
            scores = np.where(users > 0, 0, np.round(users @ similarity, 6))
            # A stable order puts the smaller id first where scores are equal.
            best = np.argsort(-scores, axis=1, kind="stable")[:, :n]
            row, place = np.nonzero(np.take_along_axis(scores, best, axis=1) > 0)
            product = best[row, place]
            yield pd.DataFrame(
                {"user_id": batch["user_id"].to_numpy()[row], "rank": place + 1, "product_id": product + 1, "score": scores[row, product]}
            )

    return interests.mapInPandas(recommend, "user_id long, rank int, product_id long, score double")
