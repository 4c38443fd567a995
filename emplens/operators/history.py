"""How companies and their reviews change from crawl to crawl, and what reviewers say about them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emplens.functions import site
from emplens.session import staged

COMPLETE = (1004, 1005)
CARD_FIELDS = ["rating", "title", "date", "employee", "employee_details", "location", "pro", "con"]
SUBRATINGS = [f"rating_{name}" for _, name in site.SUBRATING_KEYS]


def company_status_history(statuses: DataFrame, runs: DataFrame) -> DataFrame:
    """Each company's status per crawl run, in run order, with the run that first completed it.

    ``statuses`` has run_id, employer_code and status, ``runs`` has run_id and first_at. A company has a
    row per run at most, so its window is small. Runs without a time come last.
    """
    timed = statuses.join(runs.select(F.col("run_id").alias("_run"), "first_at"), F.col("run_id").eqNullSafe(F.col("_run")), "left")
    order = Window.partitionBy("employer_code").orderBy(F.asc_nulls_last("first_at"), F.asc_nulls_last("run_id"))
    numbered = timed.withColumn("run_no", F.row_number().over(order))
    first = F.min(F.when(F.col("status").isin(*COMPLETE), F.struct("run_no", "run_id"))).over(Window.partitionBy("employer_code"))
    return numbered.withColumn("_first", first).select(
        "employer_code", "run_no", "run_id", "status", F.col("_first.run_id").alias("first_complete_run"),
        F.col("_first.run_no").alias("runs_needed"))


def company_rating_history(overall: DataFrame) -> DataFrame:
    """Periods in which a company's published rating stayed the same.

    ``overall`` has employer_code, overall_rating, fetched_at and page_id of first review pages; those without
    a rating or a time are left out.
    """
    seen = overall.select("employer_code", F.trim("overall_rating").try_cast("double").alias("overall_rating"), "fetched_at", "page_id").where(
        "overall_rating is not null and fetched_at is not null")
    order = Window.partitionBy("employer_code").orderBy("fetched_at", "page_id")
    changed = F.coalesce((F.col("overall_rating") != F.lag("overall_rating").over(order)).cast("int"), F.lit(1))
    periods = seen.withColumn("_changed", changed).withColumn("period", F.sum("_changed").over(order).cast("int"))
    spans = periods.groupBy("employer_code", "period", "overall_rating").agg(
        F.min("fetched_at").alias("valid_from"), F.count(F.lit(1)).alias("captures"))
    following = F.lead("valid_from").over(Window.partitionBy("employer_code").orderBy("period"))
    return spans.select("employer_code", "period", "overall_rating", "valid_from", following.alias("valid_to"), "captures")


def distinct_reviews(cards: DataFrame) -> DataFrame:
    """Every review of a company once, however often and on whatever page it was captured."""
    return cards.groupBy("employer_code", *CARD_FIELDS).agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count_distinct("page_id").alias("captures"))


def distinctive_words(reviews: DataFrame, text: str = "con", words: int = 10) -> DataFrame:
    """The words that most set a company's reviews apart from those of all others, by log-likelihood ratio.

    ``reviews`` has employer_code and the text column and is read twice: for the sizes of companies, which are
    stored, and for their words. A word counts once per review.
    """
    found = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}]+"), F.lit(0)), F.lower))
    reviews = reviews.where(F.col(text).isNotNull())
    companies = staged(reviews.groupBy("employer_code").agg(F.count(F.lit(1)).alias("company")), "company-sizes")
    total = companies.agg(F.sum("company")).first()[0] or 0
    counted = reviews.select("employer_code", F.explode(found).alias("word")).groupBy("employer_code", "word").agg(
        F.count(F.lit(1)).alias("reviews"))
    # A word has one row per company here, so its group stays small however many reviews use it.
    everywhere = F.sum("reviews").over(Window.partitionBy("word"))
    cells = counted.withColumn("all_reviews", everywhere).join(companies, "employer_code")
    n, own, other = F.lit(float(total)), F.col("company"), F.lit(total) - F.col("company")
    with_word, without = F.col("all_reviews"), F.lit(total) - F.col("all_reviews")

    def term(seen, row, column):
        return F.when(seen > 0, seen * F.log(seen * n / (row * column))).otherwise(0.0)

    both = F.col("reviews")
    score = 2 * (term(both, own, with_word) + term(own - both, own, without)
                 + term(with_word - both, other, with_word) + term(other - with_word + both, other, without))
    scored = cells.withColumn("share", both / own).withColumn("score", score).where(both * total > with_word * own)
    best = Window.partitionBy("employer_code").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= words).select(
        "employer_code", "rank", "word", "reviews", "share", "score")


def rating_drivers(reviews: DataFrame) -> DataFrame:
    """Least-squares model of a review's rating by its six sub-ratings, over reviews that have all of them.

    Spark adds up the products; the seven equations that are left are solved exactly. Coefficients are
    NULL when the reviews don't determine them.
    """
    # Decimals add up exactly, so equal ratings have no spread at all.
    rated = reviews.select(F.trim("rating").try_cast("decimal(12,6)").alias("y"), *SUBRATINGS).where(
        " and ".join(["y is not null", *(f"{name} between 1 and 5" for name in SUBRATINGS)]))
    x = [F.lit(1), *(F.col(name).cast("long") for name in SUBRATINGS)]
    size = len(x)
    sums = rated.agg(*[F.sum(x[i] * x[j]) for i in range(size) for j in range(size)], *[F.sum(c * F.col("y")) for c in x],
                     F.sum(F.col("y") * F.col("y"))).first()
    values = [Fraction(v or 0) for v in sums]
    gram = [[*values[size * i:size * (i + 1)], values[size * size + i]] for i in range(size)]
    count, sum_y, products, squares = gram[0][0], gram[0][size], [row[size] for row in gram], values[-1]
    solved = _solve(gram)
    spread = squares - sum_y * sum_y / count if count else 0
    r_squared = None
    if solved and spread:
        r_squared = float(1 - (squares - sum(b * p for b, p in zip(solved, products))) / spread)
    rows = [(term, float(solved[i]) if solved else None, int(count), r_squared) for i, term in enumerate(["intercept", *SUBRATINGS])]
    return reviews.sparkSession.createDataFrame(rows, "term string, coefficient double, reviews bigint, r_squared double")


def _solve(equations: list[list[Fraction]]) -> list[Fraction] | None:
    """Solve linear equations (coefficients, then the right side) by elimination; None if they have no single solution."""
    rows = [list(row) for row in equations]
    for i in range(len(rows)):
        pivot = next((k for k in range(i, len(rows)) if rows[k][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for k in range(len(rows)):
            if k != i and rows[k][i]:
                rows[k] = [a - rows[k][i] * b for a, b in zip(rows[k], rows[i])]
    return [row[-1] for row in rows]
