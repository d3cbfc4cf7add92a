"""Extract and apply the exchange rate from Brazilian reais (BRL) to US dollars (USD)."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, max_by, struct, when

from tallyhouse.functions.markup import after_span_start, leading_number, span_text
from tallyhouse.functions.numbers import nan_to_null, to_usd
from tallyhouse.functions.times import is_before

log = logging.getLogger(__name__)

# The currency pair, the rate to use when none is known, and the converter result's CSS class.
CURRENCY_PAIR = "BRL_USD"
FALLBACK_RATE = 0.20
RATE_SPAN_CLASS = "ccOutputRslt"

_MIN_HTTP_ERROR_STATUS = 400


def page_recency_key() -> Column:
    """Return a sort key that orders pages by fetch time, breaking ties by page id."""
    return struct("fetched_at", "page_id")


def extract_rates(pages: DataFrame) -> DataFrame:
    """Extract each converter page's rate, using the fallback if the fetch or parsing failed."""
    body = when(col("http_status") < _MIN_HTTP_ERROR_STATUS, col("html"))
    return (
        pages.withColumn("rest", after_span_start(body, RATE_SPAN_CLASS))
        .withColumn("shown", span_text(col("rest")))
        .withColumn("found", leading_number(col("shown")))
        .select(
            "page_id",
            "fetched_at",
            coalesce("found", lit(FALLBACK_RATE)).alias("rate"),
            isnull("found").alias("is_fallback"),
        )
    )


def valid_rate() -> Column:
    """Return the rate from `extract_rates` if it is positive and not a fallback, otherwise null."""
    return when(~col("is_fallback") & (col("rate") > 0), col("rate"))


def get_latest_rate(pages: DataFrame) -> float:
    """Return the latest page's rate, or the fallback. Older pages are never parsed or used."""
    latest_page_id = pages.agg(max_by("page_id", page_recency_key())).first()[0]
    page = extract_rates(pages.filter(col("page_id") == lit(latest_page_id))).first()
    if page is None or page.is_fallback:
        log.warning(
            "no rate on the newest page; using the fallback %.2f", FALLBACK_RATE
        )
        return FALLBACK_RATE
    return page.rate


def get_closing_rate(pages: DataFrame, year: int) -> float | None:
    """Return the last valid rate fetched in `year`, or None if there is none."""
    before_start, before_end = (
        is_before("fetched_at", date(year + offset, 1, 1)) for offset in (0, 1)
    )
    rates = extract_rates(pages.filter(~before_start & before_end))
    valid_recency_key = when(valid_rate().isNotNull(), page_recency_key())
    return rates.agg(max_by("rate", valid_recency_key)).first()[0]


def get_stored_rate(exchange_rates: DataFrame) -> float:
    """Return the stored rate for the currency pair, or the fallback if it is missing."""
    pair_rates = exchange_rates.filter(col("currency_pair") == CURRENCY_PAIR)
    row = pair_rates.select(nan_to_null("rate")).first()
    if row is None or row[0] is None:
        log.warning(
            "no stored %s rate; using the fallback %.2f", CURRENCY_PAIR, FALLBACK_RATE
        )
        return FALLBACK_RATE
    return row[0]


def with_usd_amounts(items: DataFrame, rate: float) -> DataFrame:
    """Add or recompute `item_revenue_usd` and `price_usd`, each rounded to the cent."""
    return items.withColumns(
        {
            "item_revenue_usd": to_usd("item_revenue", rate),
            "price_usd": to_usd("price", rate),
        }
    )
