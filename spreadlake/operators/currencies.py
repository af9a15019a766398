"""Conversion costs and cross rates on the currency graph, where each book is an edge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlake.functions.numbers import as_bigint, basis_points, spread_pct
from spreadlake.functions.times import second_to_timestamp
from spreadlake.operators.graphs import find_shortest_paths
from spreadlake.operators.lookup import lookup_join
from spreadlake.operators.ranks import compute_exact_quantiles
from spreadlake.session import pin


def with_currencies(rows: DataFrame) -> DataFrame:
    """Split `book` into `base` and `quote`, dropping rows where it is not two codes joined by an underscore."""
    return rows.filter(F.col("book").rlike(r"\A[^_]+_[^_]+\z")).withColumns(
        {
            "base": F.substring_index("book", "_", 1),
            "quote": F.substring_index("book", "_", -1),
        }
    )


def find_cheapest_conversion(
    observations: DataFrame, home_currency: str, min_rows: int = 60
) -> DataFrame:
    """Find each currency's cheapest path to `home_currency`, by total median spread in basis points."""
    medians = compute_exact_quantiles(
        observations, ["book"], "spread", median=50
    ).filter(F.col("n_rows") >= min_rows)
    edges = with_currencies(medians).select(
        F.col("base").alias("source"),
        F.col("quote").alias("target"),
        F.greatest(basis_points("median"), F.lit(0)).alias("cost"),
    )
    paths = find_shortest_paths(edges, home_currency).withColumn(
        "cost", as_bigint("cost")
    )
    return paths.toDF("currency", "cost_bp", "n_hops", "next_currency")


def find_currency_triangles(books: DataFrame) -> DataFrame:
    """Pair each `book` a_b with every currency `via` for which the books a_via and b_via also exist.

    Each book is joined on whichever of its currencies has the lower out-degree, which avoids a
    quadratic self-join on currencies with many books.
    """
    pairs = with_currencies(books).filter(F.col("base") != F.col("quote"))
    edges = pairs.select(F.col("base").alias("currency"), F.col("quote").alias("via"))
    degrees = edges.groupBy("currency").count()
    base_has_lower_degree = F.col("n_base") <= F.col("n_quote")
    return (
        pairs.join(degrees.toDF("base", "n_base"), "base")
        .join(degrees.toDF("quote", "n_quote"), "quote")
        .withColumn(
            "currency",
            F.when(base_has_lower_degree, F.col("base")).otherwise(F.col("quote")),
        )
        .withColumn(
            "other",
            F.when(base_has_lower_degree, F.col("quote")).otherwise(F.col("base")),
        )
        .join(edges, "currency")
        .join(edges.toDF("other", "via"), ["other", "via"], "left_semi")
        .select(
            "book",
            "via",
            F.concat_ws("_", "base", "via").alias("base_book"),
            F.concat_ws("_", "quote", "via").alias("quote_book"),
        )
    )


def compute_cross_rate_spreads(series: DataFrame) -> DataFrame:
    """Compare each book's direct quote with the cross rate implied by two other books in the same second."""
    quotes = pin(series.filter((F.col("bid") > 0) & (F.col("ask") > 0)))
    routes = (
        find_currency_triangles(pin(quotes.select("book").distinct()))
        .groupBy("book")
        .agg(F.collect_list(F.struct("via", "base_book", "quote_book")).alias("routes"))
    )

    def select_leg(prefix: str) -> DataFrame:
        prices = quotes.select("book", "second", "bid", "ask")
        return prices.toDF(f"{prefix}_book", "second", f"{prefix}_bid", f"{prefix}_ask")

    implied_bid = F.col("base_bid") / F.col("quote_ask")
    implied_ask = F.col("base_ask") / F.col("quote_bid")
    return (
        lookup_join(quotes, pin(routes), ["book"], max_broadcast_rows=100_000)
        .select(*quotes.columns, F.inline("routes"))
        .join(select_leg("base"), ["base_book", "second"])
        .join(select_leg("quote"), ["quote_book", "second"])
        .select(
            "book",
            "via",
            second_to_timestamp("second").alias("ts"),
            F.col("spread").alias("direct_spread"),
            implied_bid.alias("implied_bid"),
            implied_ask.alias("implied_ask"),
            spread_pct(implied_bid, implied_ask).alias("implied_spread"),
            ((F.col("bid") > implied_ask) | (F.col("ask") < implied_bid)).alias(
                "arbitrage"
            ),
        )
    )
