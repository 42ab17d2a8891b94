"""Reference SQL (DuckDB dialect) stating what each query returns.

Tests run these over the same source tables, registered as views under their
names, and compare with the Spark result. They are written independently of
the Spark plans and favour the obvious formulation over a fast one: windows
with ``row_number`` for survivors, and a recursive chain for the
within-the-hour repeat rule. Timestamps are read in UTC, and rounding goes
through DECIMAL so ties round half up on the decimal value, as Spark does.
"""

from __future__ import annotations

NOW = "TIMESTAMP '2025-07-01 06:00:00'"
NOW_TZ = "CAST('2025-07-01 06:00:00+00' AS TIMESTAMPTZ)"
NOW_DATE = "DATE '2025-07-01'"


def _utc(col: str) -> str:
    return f"timezone('UTC', {col})"


def _day(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def _r(expr: str, n: int) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38,12)), {n}) AS DOUBLE)"


def _t(col: str) -> str:
    return f"trim({col}, ' ')"


def _latest(select: str, src: str, key: str, order: list[str]) -> str:
    o = ", ".join(f"{c} DESC NULLS LAST" for c in order)
    return (f"SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {o}) AS _rn "
            f"FROM (SELECT {select} FROM {src} WHERE {key} IS NOT NULL)) WHERE _rn = 1")


SILVER_CUSTOMERS_CTE = "silver_customers AS (" + _latest(
    f"CAST(customer_id AS VARCHAR) customer_id, {_t('customer_name')} customer_name, lower({_t('email')}) email, "
    f"{_t('phone')} phone, {_t('city')} city, {_t('region')} region, created_at, updated_at",
    "customers", "customer_id",
    ["updated_at", "customer_name", "email", "phone", "city", "region", "created_at"]
).replace("WHERE _rn = 1", "WHERE _rn = 1 AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}')") + ")"

SILVER_PRODUCTS_CTE = "silver_products AS (SELECT product_id, product_name, category, subcategory, brand, unit_price, cost_price, " \
    "CASE WHEN unit_price <> 0 THEN (CAST(unit_price AS DOUBLE) - CAST(cost_price AS DOUBLE)) / CAST(unit_price AS DOUBLE) * 100 END AS profit_margin_pct, " \
    "current_stock, reorder_level, reserved_stock, product_status, created_at, updated_at FROM (" + _latest(
    f"CAST(product_id AS VARCHAR) product_id, {_t('product_name')} product_name, {_t('category')} category, "
    f"{_t('subcategory')} subcategory, {_t('brand')} brand, unit_price, cost_price, current_stock, reorder_level, "
    f"reserved_stock, lower({_t('product_status')}) product_status, created_at, updated_at",
    "products", "product_id",
    ["updated_at", "product_name", "category", "subcategory", "brand", "unit_price", "cost_price", "current_stock",
     "reorder_level", "reserved_stock", "product_status", "created_at"]) + "))"

SILVER_STORES_CTE = "silver_stores AS (" + _latest(
    f"CAST(store_id AS VARCHAR) store_id, {_t('store_name')} store_name, {_t('city')} city, {_t('region')} region, "
    f"lower({_t('store_type')}) store_type, created_at, updated_at",
    "stores", "store_id", ["updated_at", "store_name", "city", "region", "store_type", "created_at"]) + ")"

SILVER_ORDERS_CTE = "silver_sales_orders AS (" + _latest(
    "CAST(order_id AS VARCHAR) order_id, CAST(customer_id AS VARCHAR) customer_id, CAST(store_id AS VARCHAR) store_id, "
    f"CAST(product_id AS VARCHAR) product_id, order_date, lower({_t('order_status')}) order_status, quantity, unit_price, "
    f"discount_amount, total_amount, vat_amount, final_amount, lower({_t('shipping_method')}) shipping_method, created_at, updated_at",
    "sales_orders", "order_id",
    ["updated_at", "customer_id", "store_id", "product_id", "order_date", "order_status", "quantity", "unit_price",
     "discount_amount", "total_amount", "vat_amount", "final_amount", "shipping_method", "created_at"]) + ")"

SILVER_PAYMENTS_CTE = "silver_payment_transactions AS (" + _latest(
    "CAST(payment_id AS VARCHAR) payment_id, CAST(order_id AS VARCHAR) order_id, "
    f"lower({_t('payment_method')}) payment_method, lower({_t('payment_gateway')}) payment_gateway, amount, gateway_fee, "
    f"net_amount, upper({_t('currency')}) currency, lower({_t('payment_status')}) payment_status, "
    f"lower({_t('settlement_status')}) settlement_status, {_t('transaction_id')} transaction_id, transaction_date, "
    "settlement_date, created_at, updated_at",
    "payment_transactions", "payment_id",
    ["updated_at", "order_id", "payment_method", "payment_gateway", "amount", "gateway_fee", "net_amount", "currency",
     "payment_status", "settlement_status", "transaction_id", "transaction_date", "settlement_date", "created_at"]) + ")"

SILVER_SHIPPING_CTE = "silver_shipping_details AS (SELECT shipping_id, order_id, carrier, tracking_number, shipping_cost, " \
    "shipping_status, shipped_date, estimated_delivery, actual_delivery, " \
    f"CAST(date_diff('day', {_day('shipped_date')}, {_day('actual_delivery')}) AS INTEGER) AS delivery_days, " \
    "coalesce(actual_delivery > estimated_delivery, false) AS is_late_delivery, delivery_address, delivery_city, " \
    "delivery_region, created_at, updated_at FROM (" + _latest(
    f"CAST(shipping_id AS VARCHAR) shipping_id, CAST(order_id AS VARCHAR) order_id, lower({_t('carrier')}) carrier, "
    f"{_t('tracking_number')} tracking_number, shipping_cost, lower({_t('shipping_status')}) shipping_status, shipped_date, "
    f"estimated_delivery, actual_delivery, {_t('delivery_address')} delivery_address, {_t('delivery_city')} delivery_city, "
    f"{_t('delivery_region')} delivery_region, created_at, updated_at",
    "shipping_details", "shipping_id",
    ["updated_at", "order_id", "carrier", "tracking_number", "shipping_cost", "shipping_status", "shipped_date",
     "estimated_delivery", "actual_delivery", "delivery_address", "delivery_city", "delivery_region", "created_at"]) + "))"

SILVER_MOVEMENTS_CTE = "silver_inventory_movements AS (" + _latest(
    "CAST(movement_id AS VARCHAR) movement_id, CAST(product_id AS VARCHAR) product_id, CAST(store_id AS VARCHAR) store_id, "
    f"lower({_t('movement_type')}) movement_type, quantity, movement_date, CAST(reference_id AS VARCHAR) reference_id, "
    f"{_t('notes')} notes",
    "inventory_movements", "movement_id",
    ["movement_date", "product_id", "store_id", "movement_type", "quantity", "reference_id", "notes"]) + ")"

SILVER_REVIEWS_CTE = "silver_product_reviews AS (" + _latest(
    "CAST(review_id AS VARCHAR) review_id, CAST(product_id AS VARCHAR) product_id, CAST(customer_id AS VARCHAR) customer_id, "
    f"CAST(order_id AS VARCHAR) order_id, rating, {_t('review_text')} review_text, review_date, verified_purchase",
    "product_reviews", "review_id",
    ["review_date", "product_id", "customer_id", "order_id", "rating", "review_text", "verified_purchase"]) + ")"


def _feed_ctes(name: str, select: str, keys: list[str], columns: list[str]) -> str:
    """Survivors of the within-the-hour repeat rule, by an explicit chain of kept arrivals per key."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in columns)
    part = ", ".join(keys + ["_arrived_at"])
    same = " AND ".join(f"x.{k} IS NOT DISTINCT FROM c.{k}" for k in keys)
    join = " AND ".join(f"i.{k} IS NOT DISTINCT FROM c.{k}" for k in keys)
    kl = ", ".join(keys)
    ck = ", ".join(f"c.{k}" for k in keys)
    return (
        f"{name}_prep AS (SELECT {select}, _arrived_at FROM {name} WHERE _rescued_data IS NULL), "
        f"{name}_inst AS (SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY {part} ORDER BY {order}) _rn "
        f"FROM {name}_prep) WHERE _rn = 1), "
        f"{name}_chain AS (SELECT {kl}, min(_arrived_at) AS t FROM {name}_inst GROUP BY ALL UNION ALL "
        f"SELECT {ck}, (SELECT min(x._arrived_at) FROM {name}_inst x WHERE {same} AND x._arrived_at > c.t + INTERVAL 1 HOUR) "
        f"FROM {name}_chain c WHERE c.t IS NOT NULL), "
        f"{name}_kept AS (SELECT i.* FROM {name}_inst i JOIN {name}_chain c ON {join} AND i._arrived_at = c.t)")


AD_COLUMNS = ["date", "campaign_name", "campaign_type", "campaign_category", "platform", "impressions", "clicks",
              "spend_sar", "conversions", "revenue_sar", "roas", "cpc", "cpm", "currency", "country", "year", "month", "day"]
AD_CTES = _feed_ctes(
    "ad_spend",
    f"date, {_t('campaign_name')} campaign_name, lower({_t('campaign_type')}) campaign_type, "
    f"lower({_t('campaign_category')}) campaign_category, lower({_t('platform')}) platform, impressions, clicks, spend_sar, "
    f"conversions, revenue_sar, roas, cpc, cpm, upper({_t('currency')}) currency, upper({_t('country')}) country, "
    "CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day",
    ["date", "campaign_name", "platform", "country"], AD_COLUMNS)
SILVER_AD_CTE = (AD_CTES + ", silver_ad_spend AS (SELECT " + ", ".join(AD_COLUMNS) +
                 " FROM ad_spend_kept WHERE date IS NOT NULL AND spend_sar IS NOT NULL AND spend_sar > 0)")

CP_COLUMNS = ["scrape_id", "scrape_timestamp", "scrape_date", "competitor_id", "competitor_name", "competitor_country",
              "product_name", "product_category", "product_subcategory", "current_price", "original_price",
              "discount_percentage", "currency", "in_stock", "rating", "review_count", "year", "month", "day"]
CP_CTES = _feed_ctes(
    "competitor_pricing",
    f"CAST(scrape_id AS VARCHAR) scrape_id, scrape_timestamp, scrape_date, {_t('competitor_id')} competitor_id, "
    f"{_t('competitor_name')} competitor_name, upper({_t('competitor_country')}) competitor_country, "
    f"{_t('product_name')} product_name, {_t('product_category')} product_category, "
    f"{_t('product_subcategory')} product_subcategory, current_price, original_price, discount_percentage, "
    f"upper({_t('currency')}) currency, in_stock, rating, review_count, CAST(year AS INTEGER) AS year, "
    "CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day",
    ["scrape_id"], CP_COLUMNS)
SILVER_CP_CTE = (CP_CTES + ", silver_competitor_pricing AS (SELECT " + ", ".join(CP_COLUMNS) +
                 " FROM competitor_pricing_kept WHERE scrape_id IS NOT NULL)")

FX_COLUMNS = ["date", "base_currency", "target_currency", "exchange_rate", "inverse_rate", "source", "fetch_timestamp",
              "year", "month", "day"]
FX_CTES = _feed_ctes(
    "exchange_rates",
    f"CASE WHEN regexp_full_match({_t('date')}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
    f"THEN CAST(try_strptime({_t('date')}, '%Y-%m-%d') AS DATE) END AS date, upper({_t('base_currency')}) base_currency, "
    f"upper({_t('target_currency')}) target_currency, exchange_rate, inverse_rate, {_t('source')} source, "
    f"try_strptime({_t('fetch_timestamp')}, '%Y-%m-%dT%H:%M:%S.%fZ') AS fetch_timestamp, CAST(year AS INTEGER) AS year, "
    "CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day",
    ["date", "base_currency", "target_currency", "source"], FX_COLUMNS)
SILVER_FX_CTE = (FX_CTES + ", silver_exchange_rates AS (SELECT " + ", ".join(FX_COLUMNS) +
                 " FROM exchange_rates_kept WHERE date IS NOT NULL)")

PS_COLUMNS = ["gateway_transaction_id", "merchant_order_id", "payment_method", "transaction_date", "amount", "currency",
              "gateway_fee", "net_amount", "status", "settlement_date", "gateway", "country", "year", "month", "day"]
PS_CTES = _feed_ctes(
    "payment_settlements",
    f"{_t('gateway_transaction_id')} gateway_transaction_id, CAST(merchant_order_id AS VARCHAR) merchant_order_id, "
    f"lower({_t('payment_method')}) payment_method, transaction_date, amount, upper({_t('currency')}) currency, "
    f"gateway_fee, net_amount, lower({_t('status')}) status, settlement_date, lower({_t('gateway')}) gateway, "
    f"upper({_t('country')}) country, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day",
    ["gateway_transaction_id"], PS_COLUMNS)
SILVER_PS_CTE = (PS_CTES + ", silver_payment_settlements AS (SELECT " + ", ".join(PS_COLUMNS) +
                 " FROM payment_settlements_kept WHERE gateway_transaction_id IS NOT NULL)")

DIM_DATE_CTE = (
    "dim_date AS (SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) date_key, d AS full_date, CAST(year(d) AS INTEGER) AS year, "
    "CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day, "
    "CAST(dayofweek(d) + 1 AS INTEGER) day_of_week, CAST(dayofyear(d) AS INTEGER) day_of_year, "
    "CAST(weekofyear(d) AS INTEGER) week_of_year, strftime(d, '%B') month_name, strftime(d, '%b') month_short, "
    "strftime(d, '%A') day_name, strftime(d, '%a') day_short, 'Q' || quarter(d) || '-' || year(d) quarter_label, "
    "strftime(d, '%Y-%m') year_month, CAST(year(d) AS INTEGER) fiscal_year, "
    "CASE WHEN dayofweek(d) IN (5, 6) THEN 1 ELSE 0 END is_weekend, CASE WHEN dayofweek(d) IN (5, 6) THEN 0 ELSE 1 END is_weekday "
    "FROM (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) d FROM "
    f"(SELECT min({_day('order_date')}) - 30 lo, max({_day('order_date')}) + 730 hi FROM silver_sales_orders) "
    "WHERE lo IS NOT NULL))")

DIM_CUSTOMERS_CTE = (
    "dim_customers AS (SELECT md5(customer_id) customer_key, customer_id, customer_name, email, phone, city, region, "
    "CASE WHEN region = 'Riyadh Region' THEN 'Central' WHEN region IN ('Makkah Region', 'Madinah Region') THEN 'Western' "
    "WHEN region = 'Eastern Region' THEN 'Eastern' WHEN region IN ('Asir Region', 'Jizan Region', 'Najran Region') "
    "THEN 'Southern' ELSE 'Northern' END region_zone, created_at customer_since, updated_at last_updated FROM silver_customers)")

DIM_PRODUCTS_CTE = (
    "dim_products AS (SELECT md5(product_id) product_key, product_id, product_name, category, subcategory, brand, "
    "product_status, unit_price, cost_price, CASE WHEN unit_price <> 0 THEN "
    "CAST(round((unit_price - cost_price) * 100 / CAST(unit_price AS DECIMAL(38,18)), 2) AS DOUBLE) END margin_pct, "
    "CASE WHEN unit_price < 100 THEN 'Budget' WHEN unit_price < 500 THEN 'Mid-Range' WHEN unit_price < 2000 THEN 'Premium' "
    "ELSE 'Luxury' END price_tier, current_stock, reserved_stock, reorder_level, CASE WHEN current_stock <= 0 THEN "
    "'Out of Stock' WHEN current_stock <= reorder_level THEN 'Low Stock' ELSE 'In Stock' END stock_status, "
    "created_at listed_at, updated_at last_updated FROM silver_products)")

DIM_STORES_CTE = (
    "dim_stores AS (SELECT md5(store_id) store_key, store_id, store_name, city, region, store_type, "
    "CASE WHEN region = 'Riyadh Region' THEN 'Central' WHEN region IN ('Makkah Region', 'Madinah Region') THEN 'Western' "
    "WHEN region = 'Eastern Region' THEN 'Eastern' ELSE 'Other' END region_zone, created_at opened_at, "
    "updated_at last_updated FROM silver_stores)")

DIM_PAYMENT_CTE = (
    "dim_payment_method AS (SELECT md5(payment_method) payment_method_key, payment_method, min(payment_gateway) payment_gateway, "
    "CASE WHEN payment_method IN ('visa', 'mastercard', 'mada') THEN 'Card' WHEN payment_method IN ('tamara', 'tabby') THEN 'BNPL' "
    "WHEN payment_method = 'stc pay' THEN 'Digital Wallet' WHEN payment_method = 'cash on delivery' THEN 'Cash' ELSE 'Other' END payment_type, "
    "CASE WHEN payment_method = 'cash on delivery' THEN 0 ELSE 1 END is_digital, "
    "CASE WHEN payment_method IN ('tamara', 'tabby') THEN 1 ELSE 0 END is_bnpl FROM silver_payment_transactions GROUP BY payment_method)")

FACT_SALES_CTE = (
    "fact_sales AS (SELECT md5(o.order_id) fact_sales_key, dd.date_key, c.customer_key, pr.product_key, st.store_key, "
    "pm.payment_method_key, o.order_id, o.quantity, o.order_status, s.carrier, p.payment_method, s.shipping_status, "
    "p.payment_status, p.settlement_status, s.delivery_days, o.unit_price, o.discount_amount, o.total_amount, o.vat_amount, "
    "o.final_amount, p.gateway_fee, s.shipping_cost, pr.cost_price, CAST(round(o.final_amount - coalesce(pr.cost_price, 0) * o.quantity "
    "- coalesce(p.gateway_fee, 0) - coalesce(s.shipping_cost, 0), 2) AS DECIMAL(38,2)) estimated_profit, "
    "CASE WHEN o.order_status = 'refunded' THEN 1 ELSE 0 END is_refund, o.order_date, s.shipped_date, s.actual_delivery "
    "FROM silver_sales_orders o LEFT JOIN silver_payment_transactions p ON o.order_id = p.order_id "
    "LEFT JOIN silver_shipping_details s ON o.order_id = s.order_id LEFT JOIN dim_customers c ON o.customer_id = c.customer_id "
    "LEFT JOIN dim_products pr ON o.product_id = pr.product_id LEFT JOIN dim_stores st ON o.store_id = st.store_id "
    "LEFT JOIN dim_payment_method pm ON p.payment_method = pm.payment_method "
    f"LEFT JOIN dim_date dd ON {_day('o.order_date')} = dd.full_date)")

STAR = ", ".join([SILVER_CUSTOMERS_CTE, SILVER_PRODUCTS_CTE, SILVER_STORES_CTE, SILVER_ORDERS_CTE, SILVER_PAYMENTS_CTE,
                  SILVER_SHIPPING_CTE, DIM_DATE_CTE, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, DIM_STORES_CTE,
                  DIM_PAYMENT_CTE, FACT_SALES_CTE])


def _silver_select(cte_name: str, cols: str = "*") -> str:
    return f"SELECT {cols}, {NOW_TZ} AS _silver_timestamp FROM {cte_name}"


SILVER_CUSTOMERS = f"WITH {SILVER_CUSTOMERS_CTE} " + _silver_select("silver_customers")
SILVER_PRODUCTS = f"WITH {SILVER_PRODUCTS_CTE} " + _silver_select("silver_products")
SILVER_STORES = f"WITH {SILVER_STORES_CTE} " + _silver_select("silver_stores")
SILVER_SALES_ORDERS = f"WITH {SILVER_ORDERS_CTE} " + _silver_select("silver_sales_orders")
SILVER_PAYMENT_TRANSACTIONS = f"WITH {SILVER_PAYMENTS_CTE} " + _silver_select("silver_payment_transactions")
SILVER_SHIPPING_DETAILS = f"WITH {SILVER_SHIPPING_CTE} " + _silver_select("silver_shipping_details")
SILVER_INVENTORY_MOVEMENTS = f"WITH {SILVER_MOVEMENTS_CTE} " + _silver_select("silver_inventory_movements")
SILVER_PRODUCT_REVIEWS = f"WITH {SILVER_REVIEWS_CTE} " + _silver_select("silver_product_reviews")
SILVER_AD_SPEND = f"WITH RECURSIVE {SILVER_AD_CTE} " + _silver_select("silver_ad_spend")
SILVER_COMPETITOR_PRICING = f"WITH RECURSIVE {SILVER_CP_CTE} " + _silver_select("silver_competitor_pricing")
SILVER_EXCHANGE_RATES = f"WITH RECURSIVE {SILVER_FX_CTE} " + _silver_select("silver_exchange_rates")
SILVER_PAYMENT_SETTLEMENTS = f"WITH RECURSIVE {SILVER_PS_CTE} " + _silver_select("silver_payment_settlements")

_GOLD_TS = f"{NOW_TZ} AS _gold_timestamp"
DIM_DATE = f"WITH {SILVER_ORDERS_CTE}, {DIM_DATE_CTE} SELECT *, {_GOLD_TS} FROM dim_date"
DIM_CUSTOMERS = f"WITH {SILVER_CUSTOMERS_CTE}, {DIM_CUSTOMERS_CTE} SELECT *, {_GOLD_TS} FROM dim_customers"
DIM_PRODUCTS = f"WITH {SILVER_PRODUCTS_CTE}, {DIM_PRODUCTS_CTE} SELECT *, {_GOLD_TS} FROM dim_products"
DIM_STORES = f"WITH {SILVER_STORES_CTE}, {DIM_STORES_CTE} SELECT *, {_GOLD_TS} FROM dim_stores"
DIM_PAYMENT_METHOD = f"WITH {SILVER_PAYMENTS_CTE}, {DIM_PAYMENT_CTE} SELECT *, {_GOLD_TS} FROM dim_payment_method"
FACT_SALES = f"WITH {STAR} SELECT *, {_GOLD_TS} FROM fact_sales"

FACT_AD_CTE = (
    "fact_ad_spend AS (SELECT md5(concat_ws('|', strftime(a.date, '%Y-%m-%d'), a.campaign_name, a.platform, a.country)) "
    "fact_ad_spend_key, d.date_key, a.date, a.campaign_name, a.platform, a.currency, a.country, a.campaign_type, "
    "a.campaign_category, a.impressions, a.clicks, a.spend_sar, a.conversions, a.revenue_sar, a.roas, a.cpc cost_per_click, "
    f"a.cpm cost_per_mille, CASE WHEN a.impressions <> 0 THEN {_r('CAST(a.clicks AS DOUBLE) / a.impressions * 100', 4)} END ctr_pct, "
    f"CASE WHEN a.conversions > 0 THEN {_r('a.spend_sar / a.conversions', 2)} END cost_per_conversion, "
    f"{_r('a.revenue_sar - a.spend_sar', 2)} net_revenue_sar FROM silver_ad_spend a LEFT JOIN dim_date d ON a.date = d.full_date)")
FACT_AD_SPEND = (f"WITH RECURSIVE {SILVER_AD_CTE}, {SILVER_ORDERS_CTE}, {DIM_DATE_CTE}, {FACT_AD_CTE} "
                 f"SELECT *, {_GOLD_TS} FROM fact_ad_spend")

FACT_CP_CTE = (
    "fact_competitor_pricing AS (SELECT md5(concat_ws('|', c.scrape_id, c.competitor_id)) fact_competitor_key, d.date_key, "
    "p.product_key, c.scrape_id, c.scrape_date, c.scrape_timestamp, c.competitor_id, c.competitor_name, c.competitor_country, "
    "c.product_name, c.product_category, c.product_subcategory, c.currency, c.in_stock, c.current_price, c.original_price, "
    "c.discount_percentage, c.rating, c.review_count, p.unit_price our_unit_price, "
    f"{_r('c.current_price - CAST(p.unit_price AS DOUBLE)', 2)} price_diff_sar, "
    f"CASE WHEN p.unit_price <> 0 THEN {_r('(c.current_price - CAST(p.unit_price AS DOUBLE)) / CAST(p.unit_price AS DOUBLE) * 100', 2)} END price_diff_pct, "
    "CASE WHEN c.current_price < p.unit_price THEN 'We are more expensive' WHEN c.current_price > p.unit_price "
    "THEN 'We are cheaper' ELSE 'Same price' END competitive_position "
    "FROM silver_competitor_pricing c LEFT JOIN dim_products p ON lower(trim(c.product_name, ' ')) = lower(trim(p.product_name, ' ')) "
    "LEFT JOIN dim_date d ON c.scrape_date = d.full_date)")
FACT_COMPETITOR_PRICING = (
    f"WITH RECURSIVE {SILVER_CP_CTE}, {SILVER_PRODUCTS_CTE}, {DIM_PRODUCTS_CTE}, {SILVER_ORDERS_CTE}, {DIM_DATE_CTE}, "
    f"{FACT_CP_CTE} SELECT *, {_GOLD_TS} FROM fact_competitor_pricing")

PROFIT_BY_MONTH_TIER = (
    f"WITH {STAR} SELECT d.year_month, p.price_tier, count(*) fact_rows, count(DISTINCT f.order_id) orders, "
    "CAST(sum(f.final_amount) AS DECIMAL(38,2)) final_amount, CAST(sum(f.estimated_profit) AS DECIMAL(38,2)) estimated_profit "
    "FROM fact_sales f LEFT JOIN dim_date d ON f.date_key = d.date_key LEFT JOIN dim_products p ON f.product_key = p.product_key "
    "GROUP BY ALL")

SALES_BY_ZONE_MONTH = (
    f"WITH {STAR} SELECT c.region_zone, d.year_month, count(DISTINCT f.order_id) orders, count(DISTINCT f.customer_key) customers, "
    "CAST(sum(f.final_amount) AS DECIMAL(38,2)) final_amount, count(DISTINCT CASE WHEN f.is_refund = 1 THEN f.order_id END) refunds "
    "FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key LEFT JOIN dim_date d ON f.date_key = d.date_key "
    "GROUP BY ALL")

PAYMENT_METHOD_MIX = (
    f"WITH {STAR} SELECT d.year_month, m.payment_type, count(DISTINCT f.order_id) orders, "
    "CAST(sum(f.gateway_fee) AS DECIMAL(38,2)) gateway_fee, CAST(sum(f.final_amount) AS DECIMAL(38,2)) final_amount "
    "FROM fact_sales f LEFT JOIN dim_payment_method m ON f.payment_method_key = m.payment_method_key "
    "LEFT JOIN dim_date d ON f.date_key = d.date_key GROUP BY ALL")

ORPHAN_KEY_REPORT = (
    f"WITH {STAR}, j AS (SELECT f.*, o.customer_id, o.product_id, o.store_id FROM fact_sales f "
    "LEFT JOIN silver_sales_orders o ON f.order_id = o.order_id) " + " UNION ALL ".join(
        f"SELECT '{dim}' dimension, count(*) FILTER (WHERE {key} IS NULL AND {src} IS NOT NULL) orphan_rows, "
        f"count(DISTINCT CASE WHEN {key} IS NULL AND {src} IS NOT NULL THEN {src} END) orphan_values, "
        f"count(*) FILTER (WHERE {src} IS NULL) null_source_rows FROM j"
        for dim, src, key in [("customer", "customer_id", "customer_key"), ("product", "product_id", "product_key"),
                              ("store", "store_id", "store_key"), ("payment_method", "payment_method", "payment_method_key"),
                              ("date", "order_date", "date_key")]))

RFM_METRICS_CTE = (
    "rfm_metrics AS (SELECT c.customer_id, c.customer_name, c.email, c.city, c.region, c.created_at customer_since, "
    "max(o.order_date) last_order_date, count(DISTINCT o.order_id) total_orders, "
    "CAST(round(sum(o.final_amount), 2) AS DECIMAL(38,2)) total_spend, "
    "CAST(sign(sum(o.final_amount)) * ((abs(CAST(sum(o.final_amount) * 100 AS HUGEINT)) * 2 + count(o.final_amount)) "
    "// (2 * count(o.final_amount))) / 100.0 AS DECIMAL(38,2)) avg_order_value, "
    f"CAST(date_diff('day', max({_day('o.order_date')}), DATE '2025-01-01') AS INTEGER) recency_days "
    "FROM silver_customers c LEFT JOIN silver_sales_orders o ON c.customer_id = o.customer_id GROUP BY ALL)")

RFM_SCORES_CTE = (
    "rfm_scores AS (SELECT *, recency_score + frequency_score + monetary_score rfm_total FROM (SELECT *, "
    "CASE WHEN recency_days <= 30 THEN 5 WHEN recency_days <= 90 THEN 4 WHEN recency_days <= 180 THEN 3 "
    "WHEN recency_days <= 365 THEN 2 ELSE 1 END recency_score, "
    "CASE WHEN total_orders >= 200 THEN 5 WHEN total_orders >= 100 THEN 4 WHEN total_orders >= 50 THEN 3 "
    "WHEN total_orders >= 10 THEN 2 ELSE 1 END frequency_score, "
    "CASE WHEN total_spend >= 50000 THEN 5 WHEN total_spend >= 20000 THEN 4 WHEN total_spend >= 5000 THEN 3 "
    "WHEN total_spend >= 1000 THEN 2 ELSE 1 END monetary_score FROM rfm_metrics))")

RFM_SEGMENTS_CTE = (
    "rfm_segments AS (SELECT *, CASE "
    "WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'Champions' "
    "WHEN recency_score >= 3 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Loyal' "
    "WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New' "
    "WHEN recency_score >= 3 AND frequency_score >= 2 AND monetary_score >= 2 THEN 'Potential Loyalist' "
    "WHEN recency_score >= 3 AND frequency_score <= 2 AND monetary_score >= 2 THEN 'Promising' "
    "WHEN recency_score = 2 AND frequency_score >= 3 THEN 'Need Attention' "
    "WHEN recency_score = 2 AND frequency_score <= 2 THEN 'About to Sleep' "
    "WHEN recency_score = 1 AND frequency_score >= 4 THEN 'Cant Lose' "
    "WHEN recency_score = 1 AND frequency_score >= 2 THEN 'At Risk' ELSE 'Hibernating' END segment FROM rfm_scores)")

RFM_BASE = f"{SILVER_CUSTOMERS_CTE}, {SILVER_ORDERS_CTE}, {RFM_METRICS_CTE}, {RFM_SCORES_CTE}, {RFM_SEGMENTS_CTE}"

RFM_METRICS = f"WITH {RFM_BASE} SELECT * FROM rfm_metrics"
RFM_SCORES = (f"WITH {RFM_BASE} SELECT customer_id, CAST(recency_score AS INTEGER) recency_score, "
              "CAST(frequency_score AS INTEGER) frequency_score, CAST(monetary_score AS INTEGER) monetary_score, "
              "CAST(rfm_total AS INTEGER) rfm_total FROM rfm_scores")
RFM_SEGMENTS = (f"WITH {RFM_BASE} SELECT customer_id, CAST(recency_score AS INTEGER) recency_score, "
                "CAST(frequency_score AS INTEGER) frequency_score, CAST(monetary_score AS INTEGER) monetary_score, "
                "segment FROM rfm_segments")
_YEARLY = ("CASE WHEN segment = 'Champions' THEN 50.0 * frequency_score + 15 WHEN segment = 'Loyal' THEN 30.0 * frequency_score + 10 "
           "WHEN segment IN ('New', 'Promising') THEN 12.5 WHEN segment IN ('At Risk', 'Cant Lose') THEN 10.0 * frequency_score + 5 "
           "ELSE 3.5 END")
CUSTOMER_LIFETIME_VALUE = (
    f"WITH {RFM_BASE} SELECT customer_id, segment, avg_order_value, CAST(trunc({_YEARLY}) AS INTEGER) predicted_annual_orders, "
    f"{_r('coalesce(CAST(avg_order_value AS DOUBLE), 150.0) * (' + _YEARLY + ')', 2)} clv_12_months FROM rfm_segments")
_CHURN = ("CASE segment WHEN 'Champions' THEN 0.045 WHEN 'Loyal' THEN 0.10 WHEN 'Potential Loyalist' THEN 0.175 "
          "WHEN 'New' THEN 0.30 WHEN 'Promising' THEN 0.30 WHEN 'Need Attention' THEN 0.45 WHEN 'Cant Lose' THEN 0.525 "
          "WHEN 'About to Sleep' THEN 0.60 WHEN 'At Risk' THEN 0.70 ELSE 0.85 END")
CHURN_RISK = f"WITH {RFM_BASE} SELECT customer_id, segment, CAST({_CHURN} AS DOUBLE) churn_probability FROM rfm_segments"
SEGMENT_DISTRIBUTION = (
    f"WITH {RFM_BASE} SELECT segment, count(*) customer_count, "
    f"{_r('count(*) * 100.0 / sum(count(*)) OVER ()', 2)} share_pct FROM rfm_segments GROUP BY segment "
    "ORDER BY customer_count DESC, segment")

DEMAND_HISTORY_CTE = (
    "demand_history AS (SELECT product_id, store_id, count(*) order_rows, "
    f"CAST(date_diff('day', min({_day('order_date')}), max({_day('order_date')})) AS INTEGER) span_days "
    "FROM silver_sales_orders WHERE order_status IS NOT NULL AND order_status <> 'cancelled' GROUP BY ALL)")
DEMAND_HISTORY = (
    f"WITH {SILVER_ORDERS_CTE}, {DEMAND_HISTORY_CTE} SELECT *, CASE WHEN span_days <> 0 THEN "
    f"{_r('CAST(order_rows AS DOUBLE) / span_days', 2)} END avg_daily_demand FROM demand_history")

CARRIER_DELIVERY_PERFORMANCE = (
    f"WITH {SILVER_SHIPPING_CTE} SELECT carrier, count(*) shipments, count(actual_delivery) delivered, "
    f"{_r('avg(delivery_days)', 2)} avg_delivery_days, count(*) FILTER (WHERE is_late_delivery) late, "
    f"CASE WHEN count(actual_delivery) <> 0 THEN {_r('count(*) FILTER (WHERE is_late_delivery) * 100.0 / count(actual_delivery)', 2)} END late_pct "
    "FROM silver_shipping_details GROUP BY carrier")

STOCK_BALANCE = (
    f"WITH {SILVER_MOVEMENTS_CTE} SELECT product_id, store_id, count(*) movements, CAST(sum(quantity) AS BIGINT) net_quantity, "
    "CAST(coalesce(sum(quantity) FILTER (WHERE quantity > 0), 0) AS BIGINT) inbound, "
    "CAST(coalesce(sum(quantity) FILTER (WHERE quantity < 0), 0) AS BIGINT) outbound, max(movement_date) last_movement_date "
    "FROM silver_inventory_movements GROUP BY ALL")

PRODUCT_RATING_SUMMARY = (
    f"WITH {SILVER_REVIEWS_CTE} SELECT product_id, count(*) reviews, {_r('avg(rating)', 2)} avg_rating, "
    "count(*) FILTER (WHERE verified_purchase) verified, count(*) FILTER (WHERE rating = 5) five_star, "
    "count(*) FILTER (WHERE rating = 1) one_star FROM silver_product_reviews "
    "WHERE rating BETWEEN 1 AND 5 AND product_id IS NOT NULL GROUP BY product_id")

SAMPLE_ORDERS = (
    f"WITH {SILVER_ORDERS_CTE} SELECT order_id, customer_id, store_id, product_id, order_date, order_status, final_amount "
    "FROM silver_sales_orders WHERE CAST(('0x' || substr(md5(order_id), 1, 8)) AS UBIGINT) < 0.25 * 4294967296")

RETURN_CANDIDATES = (
    f"WITH {SILVER_ORDERS_CTE} SELECT order_id, customer_id, product_id, store_id, order_date, order_status, quantity, "
    "final_amount FROM silver_sales_orders WHERE order_date >= CAST('2024-01-01 00:00:00+00' AS TIMESTAMPTZ) "
    "AND order_date < CAST('2025-01-01 00:00:00+00' AS TIMESTAMPTZ) AND order_status IN ('completed', 'refunded', 'cancelled')")

EXPECTED_SETTLEMENTS = (
    f"WITH {SILVER_ORDERS_CTE}, {SILVER_PAYMENTS_CTE} SELECT o.order_id, p.payment_id, p.payment_method, "
    "CASE WHEN p.payment_method IN ('visa', 'mastercard', 'mada') THEN 'card' WHEN p.payment_method IN ('tamara', 'tabby') "
    f"THEN 'bnpl' ELSE 'other' END gateway_class, {_day('o.order_date')} transaction_date, "
    f"{_day('o.order_date')} + 3 due_date, o.final_amount amount, "
    "CAST(round(o.final_amount * 0.0225, 2) AS DECIMAL(18,2)) expected_fee, "
    "CAST(o.final_amount - CAST(round(o.final_amount * 0.0225, 2) AS DECIMAL(18,2)) AS DECIMAL(38,2)) expected_net, "
    "CASE WHEN o.order_status = 'cancelled' THEN 'failed' WHEN o.order_status = 'refunded' THEN 'chargeback' ELSE 'settled' END "
    "expected_status FROM silver_sales_orders o JOIN silver_payment_transactions p ON o.order_id = p.order_id "
    "WHERE o.order_date >= CAST('2024-01-01 00:00:00+00' AS TIMESTAMPTZ) AND o.order_date < CAST('2025-01-01 00:00:00+00' AS TIMESTAMPTZ)")

INVOICE_TOTALS = (
    f"WITH {SILVER_MOVEMENTS_CTE}, {SILVER_PRODUCTS_CTE} SELECT m.movement_id, m.reference_id invoice_number, m.product_id, "
    f"{_day('m.movement_date')} invoice_date, m.quantity, p.cost_price unit_cost, "
    "CAST(round(m.quantity * p.cost_price, 2) AS DECIMAL(38,2)) line_total, "
    "CAST(round(CAST(round(m.quantity * p.cost_price, 2) AS DECIMAL(38,2)) * 0.15, 2) AS DECIMAL(38,2)) vat_amount, "
    "CAST(round(m.quantity * p.cost_price, 2) + round(CAST(round(m.quantity * p.cost_price, 2) AS DECIMAL(38,2)) * 0.15, 2) AS DECIMAL(38,2)) total_amount, "
    f"{_day('m.movement_date')} + 30 due_date FROM silver_inventory_movements m JOIN silver_products p ON m.product_id = p.product_id "
    "WHERE m.movement_type IN ('restock', 'stock_in') AND m.quantity > 0")

SHIPMENT_MILESTONES = (
    f"WITH {SILVER_ORDERS_CTE}, {SILVER_CUSTOMERS_CTE}, o AS (SELECT o.order_id, c.region customer_region, "
    "CASE WHEN c.region = 'Riyadh Region' THEN 2 WHEN c.region IN ('Makkah Region', 'Eastern Region') THEN 3 "
    "WHEN c.region IN ('Madinah Region', 'Asir Region') THEN 5 ELSE 7 END transit_days, "
    f"{_day('o.order_date')} + 1 ship FROM silver_sales_orders o LEFT JOIN silver_customers c ON o.customer_id = c.customer_id "
    "WHERE o.order_status IS NOT NULL AND o.order_status <> 'cancelled') "
    "SELECT order_id, e.event_type, CAST(ship + e.off AS DATE) event_date, CAST(transit_days AS INTEGER) transit_days, customer_region "
    "FROM (SELECT *, unnest([{'event_type': 'picked_up', 'off': 0}, {'event_type': 'in_transit', 'off': 1}, "
    "{'event_type': 'out_for_delivery', 'off': transit_days - 1}, {'event_type': 'delivered', 'off': transit_days}]) e FROM o)")

SETTLEMENT_RECONCILIATION = (
    f"WITH RECURSIVE {SILVER_PS_CTE}, {SILVER_PAYMENTS_CTE}, paid AS (SELECT order_id, count(*) n, "
    "CAST(sum(amount) AS DECIMAL(38,2)) paid_amount FROM silver_payment_transactions WHERE order_id IS NOT NULL GROUP BY order_id) "
    "SELECT s.gateway_transaction_id, s.merchant_order_id, s.status, s.amount, coalesce(p.n, 0) payments, p.paid_amount, "
    f"{_r('s.amount - CAST(p.paid_amount AS DOUBLE)', 2)} amount_diff, CASE WHEN coalesce(p.n, 0) = 0 THEN 'unmatched' "
    f"WHEN abs({_r('s.amount - CAST(p.paid_amount AS DOUBLE)', 2)}) <= 0.02 THEN 'match' ELSE 'mismatch' END outcome "
    "FROM silver_payment_settlements s LEFT JOIN paid p ON s.merchant_order_id = p.order_id")

AD_KPIS = (
    f"WITH RECURSIVE {SILVER_AD_CTE} SELECT date, campaign_name, platform, country, "
    f"CASE WHEN spend_sar > 0 THEN {_r('revenue_sar / spend_sar', 2)} ELSE 0.0 END roas, "
    f"CASE WHEN clicks > 0 THEN {_r('spend_sar / clicks', 2)} ELSE 0.0 END cpc, "
    f"CASE WHEN impressions > 0 THEN {_r('spend_sar / impressions * 1000', 2)} ELSE 0.0 END cpm FROM silver_ad_spend")

AD_SEASONALITY = (
    f"WITH RECURSIVE {SILVER_AD_CTE} SELECT date, CASE WHEN date BETWEEN DATE '2024-03-10' AND DATE '2024-04-09' THEN 2.0 "
    "WHEN date BETWEEN DATE '2024-11-25' AND DATE '2024-11-30' THEN 3.0 WHEN month(date) = 9 AND day(date) = 23 THEN 1.8 "
    "WHEN month(date) IN (7, 8) THEN 0.8 ELSE 1.0 END::DOUBLE season_factor, "
    "CASE WHEN dayofweek(date) IN (5, 6) THEN 0.7 ELSE 1.0 END::DOUBLE weekend_factor, sum(spend_sar) spend_sar "
    "FROM silver_ad_spend WHERE date IS NOT NULL GROUP BY date")

COMPETITOR_DISCOUNT = (
    f"WITH RECURSIVE {SILVER_CP_CTE} SELECT scrape_id, competitor_id, product_name, current_price, original_price, "
    f"CASE WHEN original_price <> 0 THEN {_r('(1 - current_price / original_price) * 100', 1)} END discount_pct "
    "FROM silver_competitor_pricing")

INVERSE_RATES = (
    f"WITH RECURSIVE {SILVER_FX_CTE} SELECT date, base_currency, target_currency, source, exchange_rate, "
    f"CASE WHEN exchange_rate <> 0 THEN {_r('1 / exchange_rate', 6)} END inverse, CAST(year(date) AS INTEGER) AS year, "
    "CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day FROM silver_exchange_rates")

AD_PLATFORM_MONTHLY = (
    f"WITH RECURSIVE {SILVER_AD_CTE} SELECT platform, strftime(date, '%Y-%m') year_month, sum(spend_sar) spend_sar, "
    "sum(revenue_sar) revenue_sar, CAST(sum(impressions) AS BIGINT) impressions, CAST(sum(clicks) AS BIGINT) clicks, "
    "CAST(sum(conversions) AS BIGINT) conversions, "
    f"CASE WHEN sum(spend_sar) <> 0 THEN {_r('sum(revenue_sar) / sum(spend_sar)', 2)} END roas, "
    f"CASE WHEN sum(impressions) <> 0 THEN {_r('sum(clicks) * 100.0 / sum(impressions)', 4)} END ctr_pct "
    "FROM silver_ad_spend GROUP BY ALL")

FRESHNESS_REPORT = (
    "WITH a AS (SELECT 'ad_spend' table_name, max(_arrived_at) last_arrival FROM ad_spend UNION ALL "
    "SELECT 'competitor_pricing', max(_arrived_at) FROM competitor_pricing UNION ALL "
    "SELECT 'exchange_rates', max(_arrived_at) FROM exchange_rates UNION ALL "
    "SELECT 'payment_settlements', max(_arrived_at) FROM payment_settlements), "
    f"h AS (SELECT *, epoch_us({NOW_TZ} - last_arrival) / 3.6e9 AS hours FROM a) "
    f"SELECT table_name, last_arrival, {_r('hours', 1)} hours_since, CASE WHEN last_arrival IS NULL THEN 'ALERT' "
    "WHEN hours > 48 THEN 'ALERT' WHEN hours > 24 THEN 'WARNING' ELSE 'FRESH' END status FROM h "
    "ORDER BY hours_since DESC NULLS LAST")

LATE_ARRIVAL_REPORT = " UNION ALL ".join(
    f"SELECT '{feed}' feed, band, count(*) rows, CAST(max(lag) AS INTEGER) max_lag_days FROM (SELECT lag, CASE "
    "WHEN bd IS NULL THEN 'unknown' WHEN lag < 0 THEN 'early' WHEN lag BETWEEN 0 AND 1 THEN 'on_time' "
    "WHEN lag BETWEEN 2 AND 7 THEN 'late' WHEN lag BETWEEN 8 AND 30 THEN 'very_late' ELSE 'stale' END band FROM "
    f"(SELECT bd, date_diff('day', bd, {_day('_arrived_at')}) lag FROM (SELECT {bd} bd, _arrived_at FROM {feed}))) GROUP BY band"
    for feed, bd in [("ad_spend", "date"), ("competitor_pricing", "scrape_date"),
                     ("exchange_rates", "CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                                        "THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END"),
                     ("payment_settlements", "transaction_date")])

COMPETITOR_POSITION_SUMMARY = (
    "WITH f AS (" + FACT_COMPETITOR_PRICING + ") "
    "SELECT competitor_name, product_category, competitive_position, count(*) offers, count(product_key) matched, "
    f"{_r('avg(price_diff_pct)', 2)} avg_price_diff_pct FROM f GROUP BY ALL")


DEMAND_GRID_CTE = (
    "demand_grid AS (SELECT p.product_id, s.store_id, CAST(d.d AS DATE) forecast_date, p.category, p.product_name, "
    "s.store_name, s.city store_city, s.region store_region, coalesce(CASE WHEN h.span_days <> 0 THEN "
    f"{_r('CAST(h.order_rows AS DOUBLE) / h.span_days', 2)} END, 1.5) historical_avg_demand FROM silver_products p "
    "CROSS JOIN silver_stores s CROSS JOIN (SELECT unnest(generate_series(DATE '2025-01-01', DATE '2025-03-31', "
    "INTERVAL 1 DAY)) d) d LEFT JOIN demand_history h ON p.product_id = h.product_id AND s.store_id = h.store_id)")
DEMAND_FORECAST_CTE = (
    "demand_forecast AS (SELECT *, greatest(0.0, "
    f"{_r('historical_avg_demand * season_factor * category_boost', 1)}) predicted_demand FROM (SELECT *, "
    "CASE WHEN forecast_date BETWEEN DATE '2025-02-28' AND DATE '2025-03-29' THEN 1.75 "
    "WHEN dayofweek(forecast_date) IN (5, 6) THEN 0.75 ELSE 1.0 END::DOUBLE season_factor, "
    "CASE WHEN category IN ('Food', 'Grocery', 'Personal Care') THEN 1.3 WHEN category IN ('Electronics', 'Fashion') "
    "THEN 1.1 ELSE 1.0 END::DOUBLE category_boost FROM demand_grid))")
FORECAST_INTERVAL_CTE = (
    "forecast_interval AS (SELECT *, greatest(0.0, "
    f"{_r('predicted_demand - 1.96 * prediction_std', 1)}) lower_bound, "
    f"{_r('predicted_demand + 1.96 * prediction_std', 1)} upper_bound, 0.95::DOUBLE confidence_level FROM "
    f"(SELECT *, {_r('0.25 * predicted_demand', 1)} prediction_std FROM demand_forecast))")
DEMAND_BASE = (f"{SILVER_PRODUCTS_CTE}, {SILVER_STORES_CTE}, {SILVER_ORDERS_CTE}, {DEMAND_HISTORY_CTE}, "
               f"{DEMAND_GRID_CTE}, {DEMAND_FORECAST_CTE}, {FORECAST_INTERVAL_CTE}")
DEMAND_GRID = (f"WITH {DEMAND_BASE} SELECT product_id, store_id, forecast_date, category, historical_avg_demand "
               "FROM demand_grid")
DEMAND_FORECAST = (f"WITH {DEMAND_BASE} SELECT product_id, store_id, forecast_date, historical_avg_demand, season_factor, "
                   "category_boost, predicted_demand FROM demand_forecast")
FORECAST_INTERVAL = (f"WITH {DEMAND_BASE} SELECT product_id, store_id, forecast_date, predicted_demand, prediction_std, "
                     "lower_bound, upper_bound, confidence_level FROM forecast_interval")
DEMAND_FORECAST_EXPORT = (
    f"WITH {DEMAND_BASE} SELECT product_id, product_name, category, store_id, store_name, store_city, store_region, "
    "forecast_date, historical_avg_demand, season_factor, category_boost, predicted_demand, prediction_std, lower_bound, "
    f"upper_bound, confidence_level, {NOW_TZ} forecast_generated_at, CAST(year(forecast_date) AS INTEGER) AS year, "
    "CAST(month(forecast_date) AS INTEGER) AS month FROM forecast_interval")

CUSTOMER_SEGMENTATION_EXPORT = (
    f"WITH {RFM_BASE} SELECT customer_id, customer_name, email, city, region, customer_since, last_order_date, total_orders, "
    "total_spend, avg_order_value, recency_days, CAST(recency_score AS INTEGER) recency_score, "
    "CAST(frequency_score AS INTEGER) frequency_score, CAST(monetary_score AS INTEGER) monetary_score, "
    f"CAST(rfm_total AS INTEGER) rfm_total, segment, CAST(trunc({_YEARLY}) AS INTEGER) predicted_annual_orders, "
    f"{_r('coalesce(CAST(avg_order_value AS DOUBLE), 150.0) * (' + _YEARLY + ')', 2)} clv_12_months, "
    f"CAST({_CHURN} AS DOUBLE) churn_probability, DATE '2025-01-01' scoring_date, {NOW_TZ} _scored_at FROM rfm_segments")

_SNAPSHOT_KEYS = [("customers", "customer_id"), ("products", "product_id"), ("stores", "store_id"),
                  ("sales_orders", "order_id"), ("payment_transactions", "payment_id"),
                  ("shipping_details", "shipping_id"), ("inventory_movements", "movement_id"),
                  ("product_reviews", "review_id")]
BRONZE_DATABASE_SNAPSHOT = " UNION ALL ".join(
    f"SELECT '{t}' table_name, count(*) row_count, count(*) FILTER (WHERE {k} IS NULL) null_id_rows FROM {t}"
    for t, k in _SNAPSHOT_KEYS)

_FEED_KEYS = {"ad_spend": ["date", "campaign_name", "platform", "country"], "competitor_pricing": ["scrape_id"],
              "exchange_rates": ["date", "base_currency", "target_currency", "source"],
              "payment_settlements": ["gateway_transaction_id"]}
FEED_REPEAT_REPORT = (
    f"WITH RECURSIVE {AD_CTES}, {CP_CTES}, {FX_CTES}, {PS_CTES} " + " UNION ALL ".join(
        f"SELECT '{f}' feed, (SELECT count(*) FROM {f}) rows, (SELECT count(_rescued_data) FROM {f}) malformed, "
        f"(SELECT count(*) FROM {f}_prep) - (SELECT count(*) FROM {f}_kept) repeats_dropped, "
        f"(SELECT count(*) FROM {f}_kept) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {f}_kept)) repeats_kept"
        for f, k in _FEED_KEYS.items()))

_ALL_SILVER = (f"{SILVER_AD_CTE}, {SILVER_CP_CTE}, {SILVER_FX_CTE}, {SILVER_PS_CTE}, {STAR}, {SILVER_MOVEMENTS_CTE}, "
               f"{SILVER_REVIEWS_CTE}, {FACT_AD_CTE}, {FACT_CP_CTE}")
_SOURCES = [t for t, _ in _SNAPSHOT_KEYS] + list(_FEED_KEYS)
_GOLD = ["dim_date", "dim_customers", "dim_products", "dim_stores", "dim_payment_method", "fact_sales", "fact_ad_spend",
         "fact_competitor_pricing"]
_MINIMUMS = {"customers": 9000, "products": 30, "stores": 40, "sales_orders": 1000000, "payment_transactions": 1000000,
             "shipping_details": 1000000, "inventory_movements": 400000, "product_reviews": 80000}
_MIN_ROWS = ([f"('bronze_{t}', {_MINIMUMS.get(t, 0)})" for t in _MINIMUMS] +
             [f"('silver_{t}', {n})" for t, n in _MINIMUMS.items()] +
             ["('bronze_ad_spend', 30000)", "('silver_ad_spend', 25000)", "('bronze_competitor_pricing', 40000)",
              "('silver_competitor_pricing', 4000)", "('bronze_exchange_rates', 4000)", "('silver_exchange_rates', 3500)",
              "('bronze_payment_settlements', 80000)", "('silver_payment_settlements', 75000)", "('dim_date', 2000)",
              "('dim_customers', 9000)", "('dim_products', 30)", "('dim_stores', 40)", "('dim_payment_method', 5)",
              "('fact_sales', 1000000)", "('fact_ad_spend', 25000)", "('fact_competitor_pricing', 4000)"])
COUNTS_CTE = "counts AS (" + " UNION ALL ".join(
    [f"SELECT 'bronze' layer, 'bronze_{t}' table_name, count(*) row_count FROM {t}" for t in _SOURCES] +
    [f"SELECT 'silver', 'silver_{t}', count(*) FROM silver_{t}" for t in _SOURCES] +
    [f"SELECT 'gold', '{t}', count(*) FROM {t}" for t in _GOLD]) + ")"
ROW_COUNT_CTE = (
    "mins(table_name, expected_min) AS (VALUES " + ", ".join(_MIN_ROWS) + "), "
    "row_count_report AS (SELECT c.layer, c.table_name, c.row_count, CAST(m.expected_min AS BIGINT) expected_min, "
    f"{_r('c.row_count * 100.0 / m.expected_min', 1)} pct_of_expected, CASE WHEN c.row_count = 0 THEN 'ALERT' "
    "WHEN c.row_count * 2 < m.expected_min THEN 'ALERT' WHEN c.row_count < m.expected_min THEN 'WARNING' ELSE 'PASS' END "
    "status FROM counts c JOIN mins m USING (table_name))")
FILTER_RATE_CTE = (
    "filter_rate_report AS (SELECT source, bronze_rows, silver_rows, bronze_rows - silver_rows rows_filtered, "
    f"CASE WHEN bronze_rows <> 0 THEN {_r('(bronze_rows - silver_rows) * 100.0 / bronze_rows', 1)} END filter_pct, "
    "CASE WHEN bronze_rows = 0 THEN 'ALERT' WHEN (bronze_rows - silver_rows) * 100.0 / bronze_rows > 50 THEN 'ALERT' "
    "WHEN (bronze_rows - silver_rows) * 100.0 / bronze_rows > 20 THEN 'WARNING' ELSE 'NORMAL' END status FROM "
    "(SELECT substr(b.table_name, 8) source, b.row_count bronze_rows, s.row_count silver_rows FROM counts b "
    "JOIN counts s ON substr(b.table_name, 8) = substr(s.table_name, 8) AND b.layer = 'bronze' AND s.layer = 'silver'))")
FRESHNESS_CTE = "freshness_report AS (" + FRESHNESS_REPORT.replace("WITH a AS", "SELECT * FROM (WITH a AS") + "))"
HEALTH_ISSUES_CTE = (
    "health_issues AS (SELECT 'CRITICAL' severity, 'empty' \"check\", table_name, 0.0 value FROM row_count_report "
    "WHERE row_count = 0 UNION ALL SELECT 'CRITICAL', 'low_row_count', table_name, row_count FROM row_count_report "
    "WHERE row_count > 0 AND row_count * 2 < expected_min UNION ALL SELECT 'CRITICAL', 'stale', table_name, hours_since "
    "FROM freshness_report WHERE last_arrival IS NULL OR hours_since > 48 UNION ALL SELECT 'CRITICAL', "
    "'excessive_filtering', source, filter_pct FROM filter_rate_report WHERE filter_pct > 50 UNION ALL "
    "SELECT 'WARNING', 'stale', table_name, hours_since FROM freshness_report WHERE hours_since > 24 AND hours_since <= 48)")
HEALTH_BASE = f"{_ALL_SILVER}, {COUNTS_CTE}, {ROW_COUNT_CTE}, {FILTER_RATE_CTE}, {FRESHNESS_CTE}, {HEALTH_ISSUES_CTE}"
ROW_COUNT_REPORT = (f"WITH RECURSIVE {HEALTH_BASE} SELECT * FROM row_count_report ORDER BY CASE WHEN row_count = 0 THEN 0 "
                    "WHEN row_count * 2 < expected_min THEN 1 ELSE 2 END, pct_of_expected, table_name")
FILTER_RATE_REPORT = f"WITH RECURSIVE {HEALTH_BASE} SELECT * FROM filter_rate_report ORDER BY filter_pct DESC NULLS LAST, source"
HEALTH_ISSUES = f"WITH RECURSIVE {HEALTH_BASE} SELECT * FROM health_issues"
HEALTH_VERDICT = (
    f"WITH RECURSIVE {HEALTH_BASE} SELECT CASE WHEN count(*) FILTER (WHERE severity = 'CRITICAL') > 0 THEN 'FAIL' "
    f"ELSE 'PASS' END status, {NOW_TZ} checked_at, count(*) FILTER (WHERE severity = 'CRITICAL') critical_count, "
    "count(*) FILTER (WHERE severity = 'WARNING') warning_count, "
    "coalesce(list_sort(list(\"check\" || ':' || table_name) FILTER (WHERE severity = 'CRITICAL')), []) critical_issues, "
    "coalesce(list_sort(list(\"check\" || ':' || table_name) FILTER (WHERE severity = 'WARNING')), []) warnings "
    "FROM health_issues")
DAILY_REFRESH = HEALTH_VERDICT


STOCK_COVER = (
    f"WITH {SILVER_PRODUCTS_CTE}, {SILVER_ORDERS_CTE}, sold AS (SELECT product_id, sum(quantity) units_sold "
    f"FROM silver_sales_orders WHERE {_day('order_date')} >= {NOW_DATE} - 90 "
    f"AND {_day('order_date')} < {NOW_DATE} AND order_status IS NOT NULL AND order_status <> 'cancelled' "
    "GROUP BY product_id) SELECT p.product_id, p.product_name, p.current_stock, p.reorder_level, "
    "CAST(coalesce(s.units_sold, 0) AS BIGINT) units_sold, "
    f"{_r('coalesce(s.units_sold, 0) / 90.0', 4)} daily_demand, CASE WHEN coalesce(s.units_sold, 0) <> 0 THEN "
    f"{_r('p.current_stock / (s.units_sold / 90.0)', 1)} END days_of_cover, "
    "p.current_stock <= p.reorder_level below_reorder_level "
    "FROM silver_products p LEFT JOIN sold s ON p.product_id = s.product_id")

DAILY_FX_RATES = (
    f"WITH RECURSIVE {SILVER_FX_CTE} SELECT date, base_currency, target_currency, count(DISTINCT source) sources, "
    f"count(*) quotes, {_r('avg(exchange_rate)', 6)} rate, min(exchange_rate) min_rate, max(exchange_rate) max_rate, "
    f"{_r('(max(exchange_rate) - min(exchange_rate)) / avg(exchange_rate) * 100', 4)} spread_pct "
    "FROM silver_exchange_rates WHERE exchange_rate > 0 GROUP BY ALL")

#: The words of a product name: runs of letters, marks and digits in any script.
_WORDS = r"list_distinct(list_transform(regexp_extract_all({0}, '[\p{{L}}\p{{M}}\p{{Nd}}]+'), lambda w: lower(w)))"
SIMILAR_COMPETITOR_PRODUCTS = (
    f"WITH RECURSIVE {SILVER_CP_CTE}, {SILVER_PRODUCTS_CTE}, theirs AS (SELECT lower(product_name) competitor_product, "
    f"count(*) offers, {_WORDS.format('lower(product_name)')} w FROM silver_competitor_pricing WHERE product_name IS NOT NULL "
    f"GROUP BY ALL), ours AS (SELECT product_id, {_WORDS.format('product_name')} w FROM silver_products), pairs AS ("
    "SELECT competitor_product, product_id, len(list_intersect(t.w, o.w)) / len(list_distinct(t.w || o.w)) similarity "
    "FROM theirs t, ours o), best AS (SELECT * FROM pairs WHERE similarity >= 0.5 "
    "QUALIFY rank() OVER (PARTITION BY competitor_product ORDER BY similarity DESC) = 1) "
    "SELECT competitor_product, product_id, similarity, offers FROM theirs LEFT JOIN best USING (competitor_product)")

PRODUCT_AFFINITY = (
    f"WITH {SILVER_ORDERS_CTE}, b AS (SELECT DISTINCT customer_id c, CAST(product_id AS BIGINT) p FROM silver_sales_orders "
    "WHERE order_status IS DISTINCT FROM 'cancelled' AND customer_id IS NOT NULL AND product_id IS NOT NULL), "
    "n AS (SELECT p, count(*) n FROM b GROUP BY p) "
    "SELECT CAST(x.p AS VARCHAR) product_a, CAST(y.p AS VARCHAR) product_b, any_value(nx.n) customers_a, any_value(ny.n) customers_b, "
    "count(*) customers_both, count(*) * (SELECT count(DISTINCT c) FROM b) / (any_value(nx.n) * any_value(ny.n)) lift "
    "FROM b x JOIN b y ON x.c = y.c AND x.p < y.p JOIN n nx ON nx.p = x.p JOIN n ny ON ny.p = y.p GROUP BY x.p, y.p "
    "HAVING count(*) >= 5")

GATEWAY_PAYOUTS = (
    f"WITH RECURSIVE {SILVER_PS_CTE}, {SILVER_FX_CTE}, one AS (SELECT * FROM silver_payment_settlements QUALIFY row_number() OVER ("
    f"PARTITION BY gateway_transaction_id ORDER BY {', '.join(f'{c} DESC NULLS LAST' for c in PS_COLUMNS)}) = 1), "
    "quotes AS (SELECT currency, date, avg(r) r FROM (SELECT target_currency currency, date, source, max(exchange_rate) r "
    "FROM silver_exchange_rates WHERE base_currency = 'SAR' AND exchange_rate > 0 GROUP BY ALL) GROUP BY ALL), "
    "rated AS (SELECT o.*, CASE WHEN currency = 'SAR' THEN 1 ELSE (SELECT arg_max(q.r, q.date) FROM quotes q "
    "WHERE q.currency = o.currency AND q.date <= o.transaction_date) END rate FROM one o) "
    "SELECT gateway, strftime(transaction_date, '%Y-%m') AS month, count(*) settlements, count(*) FILTER (WHERE rate IS NULL) unconverted, "
    "coalesce(sum(gateway_fee / rate), 0) fees_sar, coalesce(sum(net_amount / rate) FILTER (WHERE status = 'settled'), 0) paid_sar, "
    "coalesce(sum(net_amount / rate) FILTER (WHERE status = 'pending'), 0) pending_sar, "
    "coalesce(sum(amount / rate) FILTER (WHERE status = 'chargeback'), 0) chargeback_sar FROM rated GROUP BY ALL")

ORDER_EXCEPTIONS = (
    f"WITH {SILVER_ORDERS_CTE}, {SILVER_PAYMENTS_CTE}, {SILVER_SHIPPING_CTE}, o AS (SELECT order_id, order_status, final_amount, "
    "coalesce((SELECT sum(amount) FROM silver_payment_transactions p WHERE p.order_id = s.order_id "
    "AND payment_status IN ('paid', 'completed')), 0) received FROM silver_sales_orders s) "
    "SELECT order_id, 'unpaid' AS exception, order_status, final_amount at_stake FROM o WHERE order_status = 'delivered' AND received = 0 "
    "UNION ALL SELECT order_id, 'not_refunded', order_status, received FROM o WHERE order_status IN ('cancelled', 'refunded') "
    "AND received > 0 UNION ALL SELECT order_id, 'overpaid', order_status, received - final_amount FROM o "
    "WHERE coalesce(order_status, '') NOT IN ('cancelled', 'refunded') AND received > final_amount + 0.02 UNION ALL "
    "SELECT order_id, 'shipped_cancelled', order_status, final_amount FROM o WHERE order_status = 'cancelled' AND order_id IN ("
    "SELECT order_id FROM silver_shipping_details WHERE shipping_status IN ('shipped', 'in_transit', 'out_for_delivery', 'delivered'))")

_DETAILS = "customer_name, email, phone, city, region"
CUSTOMER_HISTORY = (
    f"WITH c AS (SELECT CAST(customer_id AS VARCHAR) customer_id, {_t('customer_name')} customer_name, lower({_t('email')}) email, "
    f"{_t('phone')} phone, {_t('city')} city, {_t('region')} region, updated_at FROM customers), v AS (SELECT * FROM c "
    f"QUALIFY row_number() OVER (PARTITION BY customer_id, updated_at ORDER BY "
    f"{', '.join(f'{d} DESC NULLS LAST' for d in _DETAILS.split(', '))}) = 1), "
    "changed AS (SELECT * FROM v WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at) QUALIFY row_number() OVER w = 1 OR "
    + " OR ".join(f"{d} IS DISTINCT FROM lag({d}) OVER w" for d in _DETAILS.split(", ")) + ") "
    f"SELECT customer_id, {_DETAILS}, updated_at valid_from, lead(updated_at) OVER w valid_to, lead(updated_at) OVER w IS NULL is_current "
    "FROM changed WINDOW w AS (PARTITION BY customer_id ORDER BY updated_at)")

CUSTOMER_RETENTION = (
    f"WITH {SILVER_ORDERS_CTE}, o AS (SELECT customer_id, date_trunc('month', {_day('order_date')}) AS m, final_amount "
    "FROM silver_sales_orders WHERE order_status IS DISTINCT FROM 'cancelled' AND customer_id IS NOT NULL AND order_date IS NOT NULL), "
    "first AS (SELECT customer_id, min(m) cohort FROM o GROUP BY customer_id), "
    "size AS (SELECT cohort, count(*) n FROM first GROUP BY cohort) "
    "SELECT strftime(cohort, '%Y-%m') cohort_month, datediff('month', cohort, m) months_since, any_value(n) cohort_size, "
    "count(DISTINCT customer_id) active_customers, coalesce(sum(final_amount), 0) sales, "
    "100 * count(DISTINCT customer_id) / any_value(n) retention_pct FROM o JOIN first USING (customer_id) JOIN size USING (cohort) "
    "GROUP BY cohort, m")

FORECAST_ACCURACY = (
    f"WITH {SILVER_ORDERS_CTE}, f AS (SELECT *, lower({_t('model_algorithm')}) AS model FROM demand_forecasts WHERE _rescued_data IS NULL "
    "AND product_id IS NOT NULL AND store_id IS NOT NULL AND forecast_date IS NOT NULL AND training_date IS NOT NULL "
    "AND predicted_demand IS NOT NULL QUALIFY row_number() OVER (PARTITION BY model, product_id, store_id, forecast_date, training_date "
    "ORDER BY _arrived_at DESC, predicted_demand DESC, lower_bound DESC NULLS LAST, upper_bound DESC NULLS LAST) = 1), "
    f"a AS (SELECT product_id, store_id, {_day('order_date')} AS day, count(*) n FROM silver_sales_orders "
    "WHERE order_status <> 'cancelled' GROUP BY ALL), j AS (SELECT f.*, coalesce(a.n, 0) n FROM f LEFT JOIN a "
    "ON a.product_id = CAST(f.product_id AS VARCHAR) AND a.store_id = CAST(f.store_id AS VARCHAR) AND a.day = f.forecast_date) "
    "SELECT model, CAST(floor((forecast_date - training_date) / 7) AS INTEGER) lead_weeks, count(*) forecasts, "
    "sum(predicted_demand) predicted, sum(n) actual, CASE WHEN sum(n) > 0 THEN sum(abs(predicted_demand - n)) / sum(n) END wape, "
    "100 * count(*) FILTER (WHERE lower_bound <= n AND n <= upper_bound) / count(*) covered_pct FROM j GROUP BY ALL")

CATEGORY_MARKETING_RETURN = (
    f"WITH RECURSIVE {SILVER_AD_CTE}, {SILVER_ORDERS_CTE}, {SILVER_PRODUCTS_CTE}, a AS (SELECT strftime(date, '%Y-%m') AS m, "
    "lower(campaign_category) AS cat, sum(spend_sar) spend, sum(revenue_sar) claimed FROM (SELECT DISTINCT * FROM silver_ad_spend) "
    f"GROUP BY ALL), o AS (SELECT strftime({_day('order_date')}, '%Y-%m') AS m, lower(category) AS cat, count(*) n, sum(final_amount) sales "
    "FROM silver_sales_orders LEFT JOIN silver_products USING (product_id) WHERE coalesce(order_status, '') NOT IN ('cancelled', 'refunded') "
    "GROUP BY ALL), cells AS (SELECT m, cat FROM a UNION SELECT m, cat FROM o) "
    "SELECT c.m AS month, c.cat AS category, coalesce(spend, 0) spend, coalesce(claimed, 0) claimed_revenue, coalesce(n, 0) orders, "
    "coalesce(sales, 0) sales, CASE WHEN spend <> 0 THEN CAST(coalesce(sales, 0) AS DOUBLE) / spend END sales_per_spend FROM cells c "
    "LEFT JOIN a ON a.m IS NOT DISTINCT FROM c.m AND a.cat IS NOT DISTINCT FROM c.cat "
    "LEFT JOIN o ON o.m IS NOT DISTINCT FROM c.m AND o.cat IS NOT DISTINCT FROM c.cat")


def _exact(name: str) -> str:
    return globals()[name.upper()]


#: Query name -> reference SQL.
REFERENCE_SQL = {name: _exact(name) for name in [
    "silver_customers", "silver_products", "silver_stores", "silver_sales_orders", "silver_payment_transactions",
    "silver_shipping_details", "silver_inventory_movements", "silver_product_reviews", "silver_ad_spend",
    "silver_competitor_pricing", "silver_exchange_rates", "silver_payment_settlements", "dim_date", "dim_customers",
    "dim_products", "dim_stores", "dim_payment_method", "fact_sales", "fact_ad_spend", "fact_competitor_pricing",
    "profit_by_month_tier", "sales_by_zone_month", "payment_method_mix", "orphan_key_report", "rfm_metrics",
    "rfm_scores", "rfm_segments", "customer_lifetime_value", "churn_risk", "segment_distribution", "demand_history",
    "carrier_delivery_performance", "stock_balance", "product_rating_summary", "sample_orders", "return_candidates",
    "expected_settlements", "invoice_totals", "shipment_milestones", "settlement_reconciliation", "ad_kpis",
    "ad_seasonality", "competitor_discount", "inverse_rates", "ad_platform_monthly", "freshness_report",
    "late_arrival_report", "competitor_position_summary", "demand_grid", "demand_forecast", "forecast_interval",
    "demand_forecast_export", "customer_segmentation_export", "bronze_database_snapshot", "feed_repeat_report",
    "row_count_report", "filter_rate_report", "health_issues", "health_verdict", "daily_refresh", "stock_cover",
    "daily_fx_rates", "similar_competitor_products", "product_affinity", "gateway_payouts", "order_exceptions",
    "customer_history", "customer_retention", "forecast_accuracy", "category_marketing_return"]}
