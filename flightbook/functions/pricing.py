"""SQL expressions that compute a delivery row's revenue from its line item's terms.

Amounts are computed in integer micros (millionths of a dollar). This is exact to the six stored
decimal places and much cheaper than decimal arithmetic on every delivery row.
"""

from flightbook.functions.decimals import from_micros, mul_div
from flightbook.functions.periods import month_of

# Discounts are entered manually, as either a fraction (0.08) or percentage points (8.0).
DISCOUNT_RATE = "CAST(discount_pct * IF(discount_pct > 1, 0.01, 1.00) AS DECIMAL(18,6))"

# Revenue is attributed to the delivery month, regardless of the month the source booked it in.
REPORTING_MONTH = month_of("event_date_local")

# Select expressions for a line item's rate (in ten-thousandths of a dollar) and discount (in parts
# per million). A null discount rate is treated as zero.
PRICE_COLUMNS = (
    "bigint(rate * 10000) AS rate_units",
    "bigint(coalesce(discount_rate, 0) * 1000000) AS discount_ppm",
)

_FLIGHT_DAYS_IN_MONTH = """1 + datediff(
    least(last_day(event_date_local), flight_end),
    greatest(trunc(event_date_local, 'month'), flight_start))"""

# CPM is billed per thousand impressions, including negative corrections. A flat fee is a monthly
# rate, allocated evenly across the flight's days in that month. Other pricing models yield null.
_GROSS_MICROS = f"""CASE pricing_model
    WHEN 'CPM' THEN {mul_div("rate_units", times="impressions", over=10)}
    WHEN 'FLAT_FEE' THEN {mul_div("rate_units", times=100, over="nullif(fee_days, 0)")}
END"""

# Select expressions for a delivery row joined to its terms and their `PRICE_COLUMNS`. Net is
# computed as gross minus discount so that the three amounts reconcile on every row.
REVENUE_COLUMNS = (
    f"IF(pricing_model = 'FLAT_FEE', {_FLIGHT_DAYS_IN_MONTH}, NULL) AS fee_days",
    f"{_GROSS_MICROS} AS gross_micros",
    f"{mul_div('gross_micros', times='discount_ppm', over=1_000_000)} AS discount_micros",
    f"{REPORTING_MONTH} AS reporting_month",
    "decode(pricing_model, 'CPM', 'CPM_DELIVERED', 'FLAT_FEE', 'FLAT_FEE_ALLOCATED')"
    " AS revenue_basis",
    f"{from_micros('gross_micros')} AS gross_revenue_usd",
    f"{from_micros('discount_micros')} AS discount_usd",
    f"{from_micros('gross_micros - discount_micros')} AS net_revenue_usd",
)
