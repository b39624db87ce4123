"""Refresh every dashboard card from one state of the fact table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.analytics import cards
from cartload.functions.loyalty import DEFAULT_SEGMENTS, Segments
from cartload.sources import files
from cartload.sources.lake import overwrite_folder
from cartload.workspace import run_concurrently, scratch_scope, staged


class Card(NamedTuple):
    """How a card is computed, and the column that it charts."""

    name: str
    measure: str
    compute: Callable[[DataFrame], DataFrame]


class Panel(NamedTuple):
    """Cards that share a ``rollup`` of the fact table or, without one, read the table itself."""

    cards: Sequence[Card]
    rollup: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class Dashboard:
    """The thresholds, limits and segment bounds of the cards."""

    segments: Segments = DEFAULT_SEGMENTS
    ranking_length: int = 20
    min_lines: int = 5
    pair_ranking_length: int = 30
    min_pair_count: int = 3

    def panels(self) -> list[Panel]:
        """All cards, grouped by what they read."""

        def card(compute: Callable[..., DataFrame], measure: str, **parameters) -> Card:
            return Card(compute.__name__, measure, partial(compute, **parameters))

        pair_ranking = {
            "min_count": self.min_pair_count,
            "limit": self.pair_ranking_length,
        }
        rate_ranking = {"min_lines": self.min_lines, "limit": self.ranking_length}
        on_lines = [
            card(cards.product_pairs, "co_occurrence", **pair_ranking),
            card(cards.top_departments, "total_items"),
        ]
        on_orders = [
            card(cards.avg_days_between_orders, "avg_days_between_orders"),
            card(
                cards.basket_size_by_segment, "avg_basket_size", segments=self.segments
            ),
            card(cards.loyalty_segments, "total_users", segments=self.segments),
            card(cards.orders_by_day, "total_orders"),
            card(cards.orders_by_hour, "total_orders"),
            card(cards.avg_basket_size, "avg_basket_size"),
        ]
        on_products = [
            card(cards.top_products, "total_purchases", limit=self.ranking_length),
            card(cards.product_reorder_rate, "reorder_rate_pct", **rate_ranking),
            card(cards.aisle_performance, "reorder_rate_pct", **rate_ranking),
        ]
        return [
            Panel(on_lines),
            Panel(on_orders, cards.order_rollup),
            Panel(on_products, cards.product_rollup),
        ]

    def refresh(self, fact: DataFrame, output_dir: str) -> DataFrame:
        """Save each card in a folder of its name, and return an index of the saved cards.

        ``fact`` keeps the list of files it was created with, so all cards read the same rows
        without the table being copied, and each scan takes only the columns it needs.
        """
        spark = fact.sparkSession

        @scratch_scope()
        def save_panel(panel: Panel) -> list[DataFrame]:
            source = staged(panel.rollup(fact)) if panel.rollup else fact
            return run_concurrently(
                spark, partial(_save, source, output_dir), panel.cards
            )

        state = set(fact.inputFiles())
        entries = run_concurrently(spark, save_panel, self.panels())
        if set(fact.inputFiles()) != state:
            raise RuntimeError(
                "the fact table changed while the cards were computed; run again"
            )
        return reduce(DataFrame.unionByName, chain.from_iterable(entries))


@scratch_scope()
def _save(source: DataFrame, output_dir: str, card: Card) -> DataFrame:
    """Store a card, and return its row of the index."""
    saved = overwrite_folder(card.compute(source), files.join(output_dir, card.name))
    return saved.coalesce(1).agg(
        F.lit(card.name).alias("card"),
        F.count("*").alias("row_count"),
        F.max(card.measure).cast("double").alias("top_value"),
    )
