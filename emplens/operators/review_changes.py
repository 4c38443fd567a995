"""What happens to reviews between crawls: edits, removals, and lasting shifts of a company's ratings."""

from __future__ import annotations

from math import log

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARED = ["rating", "title", "pro", "con"]


def review_sightings(pages: DataFrame) -> DataFrame:
    """Every card of parsed review pages with its ``review_id`` and those directly ``above`` and ``below`` it on the page.

    The page state lists the ids in the order of the cards. Captures without an id for every card, or without a time, are left out.
    """
    ids = F.regexp_extract_all("page.app_state", F.lit(r'"reviewId":\s*(\d+)'), F.lit(1)).cast("array<bigint>")
    known = pages.where("page.parse_error is null and fetched_at is not null").select(
        "employer_code", "page_id", "fetched_at", ids.alias("ids"), "page.cards").where("size(ids) >= size(cards)")
    placed = known.select("employer_code", "page_id", "fetched_at", F.slice("ids", F.lit(1), F.size("cards")).alias("ids"), F.posexplode("cards").alias("pos", "card"))
    at = lambda step: F.when(F.col("pos") + step >= 0, F.get("ids", F.col("pos") + step))
    return placed.select("employer_code", at(0).alias("review_id"), F.struct("fetched_at", "page_id").alias("seen"), at(-1).alias("above"), at(1).alias("below"),
                         *[F.col(f"card.{name}").alias(name) for name in COMPARED])


def edited_reviews(sightings: DataFrame) -> DataFrame:
    """Reviews that changed since their previous sighting, or were taken down, with old and new text.

    ``sightings`` (see ``review_sightings``) is read several times and should be stored. A review is taken down when a later
    capture shows its former neighbours directly below each other. Reviews that only moved are no changes.
    """
    review = ["employer_code", "review_id"]
    version = F.struct(*COMPARED)
    previous = F.lag(version).over(Window.partitionBy(*review).orderBy("seen", "above"))
    edited = sightings.select(*review, "seen", version.alias("new"), previous.alias("old")).where(
        F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).withColumn("change", F.lit("edited"))

    last = sightings.groupBy(*review).agg(F.max("seen").alias("last"), F.max_by(version, "seen").alias("old"))
    between = sightings.where("above is not null and below is not null").select(*review, "above", "below").distinct()
    side_by_side = sightings.where("below is not null").select("employer_code", F.col("review_id").alias("above"), "below", "seen")
    removed = (between.join(last, review).join(side_by_side, ["employer_code", "above", "below"]).where("seen > last")
               .groupBy(*review).agg(F.min("seen").alias("seen"), F.first("old").alias("old"))
               .withColumns({"change": F.lit("removed"), "new": F.lit(None).cast(sightings.select(version.alias("v")).schema["v"].dataType)}))
    return edited.unionByName(removed).select(
        *review, "seen.page_id", "change", F.col("seen.fetched_at").alias("seen_at"),
        *[F.col(f"{side}.{name}").alias(f"{side}_{name}") for name in COMPARED for side in ("old", "new")])


def cheapest_cuts(months: list[tuple[int, float, float]], penalty: float) -> list[int]:
    """Where to cut months (number of ratings, their sum, sum of squares) so that squared deviations and penalties are least.

    Returns the places of the first month after each cut. Of equal costs fewer cuts win, then earlier ones.
    """
    sums = [(0, 0.0, 0.0)]
    for month in months:
        sums.append(tuple(a + b for a, b in zip(sums[-1], month)))
    close = 1e-9 * (1 + sums[-1][2])
    best: list[tuple[float, list[int]]] = [(-penalty, [])]
    for end in range(1, len(sums)):
        choice = None
        for start in range(end):
            count, total, squares = (a - b for a, b in zip(sums[end], sums[start]))
            cost = best[start][0] + penalty + squares - total * total / count
            cuts = best[start][1] + [start] * (start > 0)
            if choice is None or cost < choice[0] - close or cost <= choice[0] + close and (len(cuts), cuts) < (len(choice[1]), choice[1]):
                choice = (cost, cuts)
        best.append(choice)
    return best[-1][1]


def rating_change_points(cards: DataFrame) -> DataFrame:
    """Periods between lasting shifts in the ratings of each company's reviews (``employer_code``, ``rating``, ``date``).

    Spark adds the ratings up by month, so a company is a short list of months however many reviews it has. Cards
    without a number as rating or a date like 'Jan 5, 2026' are left out.
    """
    rated = cards.select("employer_code", F.trim("rating").try_cast("double").alias("rating"), F.trunc(
        F.when(F.trim("date").rlike(r"^[A-Z][a-z]{2} \d{1,2}, \d{4}$"), F.try_to_date(F.trim("date"), "MMM d, yyyy")), "month").alias("month")).where(
        "month is not null and not isnan(rating) and abs(rating) < double('inf')")
    monthly = rated.groupBy("employer_code", "month").agg(
        F.count("*").alias("reviews"), F.sum("rating").alias("total"), F.sum(F.col("rating") * F.col("rating")).alias("squares"))

    def cut(company: pd.DataFrame) -> pd.DataFrame:
        company = company.sort_values("month", ignore_index=True)
        count, total, squares = (company[name].sum() for name in ("reviews", "total", "squares"))
        spread = max(0.0, squares / count - (total / count) ** 2)
        months = list(company[["reviews", "total", "squares"]].itertuples(index=False, name=None))
        company["period"] = 1
        for first in cheapest_cuts(months, 4 * spread * log(count)):
            company.loc[first:, "period"] += 1
        periods = company.groupby("period").agg(first_month=("month", "min"), last_month=("month", "max"), reviews=("reviews", "sum"), total=("total", "sum"))
        return periods.reset_index().assign(employer_code=company["employer_code"][0], mean_rating=lambda p: p["total"] / p["reviews"])[
            ["employer_code", "period", "first_month", "last_month", "reviews", "mean_rating"]]

    return monthly.groupBy("employer_code").applyInPandas(
        cut, "employer_code string, period int, first_month date, last_month date, reviews bigint, mean_rating double")
