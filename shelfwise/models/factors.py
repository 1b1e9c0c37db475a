"""What goes with success when other factors are held equal: penalised least squares over the current catalog."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.pricing import is_free
from shelfwise.functions.tags import ALLOWED_GENRES, allowed_genre_set, tag_count


def factor_columns() -> dict:
    """The factors by name: a flag for each allowed genre, then price and features of the game."""
    genres = {g: F.coalesce(F.array_contains(allowed_genre_set("genres"), g), F.lit(False)).cast("double") for g in ALLOWED_GENRES}
    others = {"is_free": is_free("price"), "price": F.col("price"), "num_platforms": F.coalesce(tag_count("platforms"), F.lit(0)), "has_achievements": F.col("has_achievements")}
    return genres | {name: value.cast("double") for name, value in others.items()}


def cross_products(rows: DataFrame, columns: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sums of products of every two ``columns`` over all rows, and how often each column is not 0.

    Every task sends one small table of sums, so nothing else reaches the driver.
    """
    n = len(columns)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products, filled = np.zeros((n, n)), np.zeros(n)
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            products += values.T @ values
            filled += (values != 0).sum(axis=0)
        i, j = np.indices((n, n + 1))
        yield pa.record_batch({"i": pa.array(i.ravel()), "j": pa.array(j.ravel()), "value": pa.array(np.column_stack([products, filled]).ravel())})

    table = rows.select(*columns).mapInArrow(sums, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros((n, n + 1))
    result[table["i"].to_numpy(), table["j"].to_numpy()] = table["value"].to_numpy()
    return result[:, :n], result[:, n]


def penalised_weights(products: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights that minimise the squared error plus ``penalty`` times their squares, with a free intercept.

    ``products`` are sums of products of a constant 1, the factors, and the target.
    """
    count = max(products[0, 0], 1.0)
    centred = products - np.outer(products[0], products[0]) / count
    factors = centred[1:-1, 1:-1] + penalty * np.eye(len(products) - 2)
    return np.linalg.solve(factors, centred[1:-1, -1])


def success_factors(current: DataFrame) -> DataFrame:
    """Each factor's weight for the success score, and the games that have it.

    ``current`` has one row a game; games without a price or score are left out.
    """
    factors = factor_columns()
    known = current.where("price IS NOT NULL AND success_metric IS NOT NULL")
    # Plain column names, since genres hold spaces.
    named = {f"x{k}": value for k, value in enumerate(factors.values())}
    rows = known.select(F.lit(1.0).alias("one"), *[v.alias(k) for k, v in named.items()], "success_metric")
    products, filled = cross_products(rows, ["one", *named, "success_metric"])
    weights = penalised_weights(products)
    result = [(name, float(w), int(n)) for name, w, n in zip(factors, weights, filled[1:-1])]
    return current.sparkSession.createDataFrame(result, "factor string, weight double, game_count bigint")
