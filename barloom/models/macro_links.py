"""Join and compare prices and returns with macro series. ``macro`` is the staged macro table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barloom.defaults import ROLLING_WINDOW
from barloom.functions.numbers import annualized_pct
from barloom.operators.asof import linked_asof_join, with_series_values
from barloom.operators.series import with_previous
from barloom.operators.upsert import keep_latest
from barloom.schemas import PRICE_KEY

# Two regressors are treated as collinear when 1 - R^2 between them is below this value.
_COLLINEARITY_TOLERANCE = 1e-12


def get_latest_values(macro: DataFrame, cutoff: date) -> DataFrame:
    """Return each series' latest observation dated on or before the cutoff."""
    observations = macro.filter(F.col("date") <= cutoff).selectExpr(
        "series_id", "date", "metric_name", "double(value) AS value"
    )
    return keep_latest(observations, ["series_id"], "date")


def year_over_year_changes(macro: DataFrame, as_of: date) -> DataFrame:
    """Compute year-over-year changes for every month from a series' first observation to its last.

    A month's ``value`` is its latest observation, forward-filled if it has none. The percent change
    is null unless the prior-year value is positive. Sums and differences use decimal arithmetic.
    """
    window = Window.partitionBy("series_id").orderBy("month_start")
    monthly = (
        macro.filter(F.col("date") <= as_of)
        .groupBy("series_id", F.trunc("date", "month").alias("month_start"))
        .agg(
            F.count("*").alias("n"),
            F.sum("value").alias("total"),
            F.max_by("value", "date").alias("level"),
        )
        .withColumn(
            "span", F.months_between(F.lead("month_start").over(window), "month_start")
        )
    )
    return (
        monthly.withColumn(
            "later", F.expr("explode(sequence(0, int(nvl(span, 1)) - 1))")
        )
        .withColumn("month_start", F.add_months("month_start", "later"))
        .withColumn("earlier", F.lag("level", 12).over(window))
        .withColumn("year_change", F.expr("double(level - earlier)"))
        .selectExpr(
            "series_id",
            "month_start",
            "IF(later = 0, n, 0) AS obs_count",
            "IF(later = 0, double(total) / n, NULL) AS mean_value",
            "double(level) AS value",
            "year_change",
            "IF(earlier > 0, year_change / double(earlier) * 100, NULL) AS year_change_pct",
        )
    )


def with_linked_series(
    prices: DataFrame,
    instruments: DataFrame,
    macro: DataFrame,
    price_dates: DataFrame | None = None,
) -> DataFrame:
    """As-of join each price to its ticker's linked series, adding the latest value and its age."""
    closes = prices.select(*PRICE_KEY, "close")
    links = instruments.select("ticker", "series_id")
    observations = macro.select("series_id", "date", "value")
    return linked_asof_join(closes, links, observations, price_dates).selectExpr(
        *PRICE_KEY,
        "double(close) AS close",
        "series_id",
        "observation_date",
        "double(value) AS value",
        "datediff(date, observation_date) AS age_days",
    )


def regime_statistics(
    returns: DataFrame,
    macro: DataFrame,
    spread_series: str = "T10Y2Y",
    price_dates: DataFrame | None = None,
) -> DataFrame:
    """Summarize each ticker's returns by yield curve regime: inverted, normal or unknown."""
    regime = "IF(spread IS NULL, 'unknown', IF(spread < 0, 'inverted', 'normal'))"
    return (
        with_series_values(returns, macro, {spread_series: "spread"}, price_dates)
        .groupBy("ticker", F.expr(regime).alias("regime"))
        .agg(
            F.count("*").alias("session_count"),
            F.avg("daily_return").alias("mean_return"),
            F.expr("count_if(daily_return > 0) / count(*) AS up_share"),
            annualized_pct(F.stddev_samp("daily_return")).alias(
                "volatility_annualized_pct"
            ),
        )
    )


def fit_sensitivities(
    returns: DataFrame,
    macro: DataFrame,
    benchmark: str,
    yield_series: str = "DGS10",
    min_sessions: int = ROLLING_WINDOW,
) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on benchmark returns and yield changes.

    The normal equations are solved from one aggregate per ticker. The broadcast regressors have
    one row per session of the benchmark.
    """
    is_benchmark = F.col("ticker") == benchmark
    market = with_series_values(
        returns.filter(is_benchmark), macro, {yield_series: "level"}
    )
    regressors = (
        with_previous(market, ["ticker"], ["date"], "level")
        .selectExpr("date", "daily_return AS m", "double(level - prev_level) AS y")
        .filter("y IS NOT NULL")
    )
    means = [F.expr(f"avg({name}) AS mean_{name}") for name in "rmy"]
    moments = [
        F.expr(f"covar_pop({a}, {b}) AS {a}{b}")
        for a, b in ("mm", "yy", "my", "rm", "ry")
    ]
    determinant = "mm * yy - my * my"
    return (
        returns.filter(~is_benchmark)
        .selectExpr(*PRICE_KEY, "daily_return AS r")
        .join(F.broadcast(regressors), "date")
        .groupBy("ticker")
        .agg(F.count("*").alias("obs_count"), *means, *moments)
        .filter(F.col("obs_count") >= min_sessions)
        .selectExpr(
            "*",
            f"IF({determinant} > {_COLLINEARITY_TOLERANCE} * mm * yy, {determinant}, NULL) AS scale",
        )
        .selectExpr(
            "*",
            "(rm * yy - ry * my) / scale AS market_beta",
            "(ry * mm - rm * my) / scale AS yield_beta",
        )
        .selectExpr(
            "ticker",
            "obs_count",
            "mean_r - market_beta * mean_m - yield_beta * mean_y AS intercept",
            "market_beta",
            "yield_beta",
        )
    )
