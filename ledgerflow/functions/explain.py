"""Plain-language names for the features that drive a risk score."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Phrase shown for each classifier feature when it is an invoice's top driver.
RISK_FACTOR_PHRASES = {
    "amount": "Invoice amount above risk threshold",
    "payment_terms_days": "Extended payment terms increase risk",
    "customer_avg_days_to_pay": "Customer historically pays late",
    "customer_historical_overdue_rate": "Customer has prior overdue history",
    "customer_invoice_count": "Low invoice history for this customer",
    "invoice_month": "Seasonal payment pattern",
    "invoice_quarter": "Seasonal payment pattern",
    "bank_rate": "Rising interest rate environment",
    "cpi": "Elevated inflation environment",
    "sector_index": "Sector economic conditions",
    "customer_current_balance": "High outstanding balance for this customer",
    "days_since_last_payment": "No recent payment activity from customer",
}


def top_features(contributions: Column, names: list[str], n: int = 1) -> Column:
    """Names of the ``n`` features with the largest absolute contributions, largest first; the later one wins ties."""
    sizes = F.transform(contributions, lambda value, place: F.struct(F.abs(value).alias("size"), place.alias("place")))
    known = F.array(*[F.lit(name) for name in names])
    return F.transform(F.slice(F.sort_array(sizes, asc=False), 1, n), lambda top: F.element_at(known, top["place"] + 1))


def risk_factor_phrase(feature: Column) -> Column:
    """Phrase for a feature name; unknown names become title-cased words."""
    phrases = F.create_map(*[F.lit(x) for x in chain.from_iterable(RISK_FACTOR_PHRASES.items())])
    return F.coalesce(F.try_element_at(phrases, feature), F.initcap(F.regexp_replace(feature, "_", " ")))
