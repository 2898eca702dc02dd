"""Scalar column functions: rates, the Beta CDF, pricing arithmetic and event times.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a client event time: UTC wall clock cut to seconds plus " UTC".
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$"

_SECONDS_PER_DAY = 86400


def smoothed_rate(hits: Column, trials: Column, alpha: Column, beta: Column) -> Column:
    """``(hits + alpha) / (trials + alpha + beta)``; null when the divisor is 0."""
    return F.try_divide(hits + alpha, trials + alpha + beta)


def beta_cdf(x: Column, a: Column, b: Column) -> Column:
    """Regularized incomplete Beta function I_x(a, b), the Beta(a, b) CDF at x.

    Evaluated on the JVM by Commons Math, which ships with Spark.  Null when
    any input is null or when a or b is not positive.  The call is
    non-deterministic to the optimizer, so filters placed after it are not
    pushed below it: filter first.
    """
    x, a, b = x.cast("double"), a.cast("double"), b.cast("double")
    value = F.try_reflect(F.lit("org.apache.commons.math3.special.Beta"),
                          F.lit("regularizedBeta"), x, a, b).cast("double")
    return F.when((a > 0) & (b > 0), F.nanvl(value, F.lit(None).cast("double")))


def beta_percentile(x: Column, a: Column, b: Column) -> Column:
    """100 times the Beta(a, b) CDF at x."""
    return beta_cdf(x, a, b) * 100.0


def blend_score(purchase_score: Column, cart_score: Column,
                weights: tuple[float, float] = (0.7, 0.3)) -> Column:
    """Weighted sum of two percentiles, from 0 to 100."""
    return purchase_score * weights[0] + cart_score * weights[1]


def price_elasticity(q0: Column, q1: Column, p0: Column, p1: Column) -> Column:
    """Arc elasticity ``((q0-q1)/(q0+q1)) / ((p0-p1+1)/(p0+p1))`` in double.

    The 1 added to the price change is part of the definition.  Null whenever
    a divisor is 0: ``q0 + q1``, ``p0 + p1`` or ``p0 - p1 + 1``.
    """
    q0, q1, p0, p1 = (c.cast("double") for c in (q0, q1, p0, p1))
    quantity = F.try_divide(q0 - q1, q0 + q1)
    price = F.try_divide(p0 - p1 + 1.0, p0 + p1)
    return F.when(price != 0, F.try_divide(quantity, price) + 0.0)


def discount_percent(pred_price: Column) -> Column:
    """``ceil((1 - pred_price) * 100)`` in double; negative for a markup."""
    return F.ceil((F.lit(1.0) - pred_price.cast("double")) * 100.0).cast("bigint")


def discounted_price(price: Column, pred_price: Column) -> Column:
    """List price times the price multiplier; null until both are known."""
    return price * pred_price


def availability_flag(atp: Column) -> Column:
    """0 stays 0, any other number becomes 1, null stays null."""
    return atp.cast("boolean").cast("int")


def stock_flag(count: Column) -> Column:
    """1 when the stock count is above 0, 0 when it is not, null when unknown."""
    return F.when(count > 0, 1).when(count <= 0, 0).cast("int")


def parse_event_time(text: Column) -> Column:
    """Instant of a ``yyyy-MM-dd HH:mm:ss UTC`` text; null for any other form.

    The zone is parsed from the text itself, so the result does not depend on
    the session time zone.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss z")))


def event_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))


def event_time_text(ts: Column) -> Column:
    """An instant written as ``yyyy-MM-dd HH:mm:ss UTC``, cut to seconds.

    Built from epoch seconds, so the text is the UTC wall clock whatever the
    session time zone is.
    """
    secs = F.unix_seconds(ts)
    in_day = F.pmod(secs, F.lit(_SECONDS_PER_DAY))
    return F.when(ts.isNotNull(), F.format_string(
        "%s %02d:%02d:%02d UTC",
        F.date_format(event_day(ts), "yyyy-MM-dd"),
        (in_day / 3600).cast("int"), (in_day % 3600 / 60).cast("int"), (in_day % 60).cast("int")))
