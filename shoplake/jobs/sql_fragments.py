"""DuckDB SQL building blocks that state the shared rules of the jobs independently.

Each fragment is a list of common table expressions over the landing tables,
registered as views under their own names. The reference SQL constants beside
the jobs start with ``WITH`` and these fragments, then state one result.
"""

# Latest export per order_id, with the lenient order-time parse.
CURRENT_ORDERS = r"""
cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY order_id ORDER BY event_date DESC, landed_at DESC, file_name DESC) AS rn
        FROM order_feed)
    WHERE rn = 1
),
orders AS (
    SELECT *, CAST(order_time AS DATE) AS order_day FROM (
        SELECT *, CASE
            WHEN regexp_full_match(order_date, '[0-9]+') THEN CASE
                WHEN length(order_date) <= 11 THEN make_timestamp(try_cast(order_date AS BIGINT) * 1000000)
                WHEN length(order_date) <= 14 THEN make_timestamp(try_cast(order_date AS BIGINT) * 1000)
                WHEN length(order_date) <= 17 THEN make_timestamp(try_cast(order_date AS BIGINT))
                ELSE make_timestamp(try_cast(order_date AS BIGINT) // 1000) END
            WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?')
                THEN try_cast(replace(order_date, 'T', ' ') AS TIMESTAMP)
            END AS order_time
        FROM cur)
)"""

# CSV data lines of every rate file, typed, and the latest line per (rate_date, currency).
RATE_LINES = r"""
raw_lines AS (
    SELECT file_id, file_name, event_date, landed_at,
           unnest(string_split(body, chr(10))) AS line,
           unnest(generate_series(0, len(string_split(body, chr(10))) - 1)) AS line_no
    FROM rate_files
),
rate_lines AS (
    SELECT file_id, file_name, event_date, landed_at, line_no,
           nullif(trim(f[1], '"'), '') AS raw_currency,
           nullif(trim(f[2], '"'), '') AS raw_rate,
           nullif(trim(f[3], '"'), '') AS raw_date
    FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), ',') AS f FROM raw_lines
          WHERE line_no > 0 AND length(regexp_replace(line, '\r$', '')) > 0)
),
typed_rates AS (
    SELECT raw_currency AS currency,
           try_cast(raw_rate AS DECIMAL(15, 4)) AS exchange_rate_to_usd,
           CAST(try_strptime(raw_date, '%Y-%m-%d') AS DATE) AS rate_date,
           event_date, landed_at, line_no, file_id
    FROM rate_lines
),
silver_rates AS (
    SELECT currency, exchange_rate_to_usd, rate_date, event_date FROM (
        SELECT *, row_number() OVER (
            PARTITION BY rate_date, currency ORDER BY event_date DESC, landed_at DESC, line_no DESC) AS rn
        FROM typed_rates WHERE rate_date IS NOT NULL AND currency IS NOT NULL)
    WHERE rn = 1
    UNION ALL
    SELECT currency, exchange_rate_to_usd, rate_date, event_date
    FROM typed_rates WHERE rate_date IS NULL OR currency IS NULL
)"""

# Orders priced in dollars with exact half-up cents: cents = round(amount * 100 / rate).
PRICED_ORDERS = r"""
priced AS (
    SELECT o.*, r.exchange_rate_to_usd AS rate,
        CASE WHEN o.currency = 'USD' THEN CAST(o.total_amount * 100 AS HUGEINT)
             WHEN r.exchange_rate_to_usd IS NULL OR r.exchange_rate_to_usd = 0 THEN NULL
             ELSE (2 * CAST(o.total_amount * 100 AS HUGEINT) * 10000 + CAST(r.exchange_rate_to_usd * 10000 AS HUGEINT))
                  // (2 * CAST(r.exchange_rate_to_usd * 10000 AS HUGEINT)) END AS usd_cents
    FROM orders o
    LEFT JOIN silver_rates r
      ON r.rate_date = o.order_day AND r.currency = o.currency
     AND r.rate_date IS NOT NULL AND r.currency IS NOT NULL
)"""

# Click records of both layouts: JSON Lines rows and elements of valid JSON-array files.
CLICK_RECORDS = r"""
array_files AS (
    SELECT *, json_valid(body) AND ltrim(body) LIKE '[%' AS ok FROM click_payloads
),
click_records AS (
    SELECT 'lines' AS source, event_id, user_id, event_type, "timestamp", payload_event_date AS event_date_field,
           device, event_date, file_name, landed_at
    FROM click_events
    UNION ALL
    SELECT 'arrays', e.event_id, e.user_id, e.event_type, e."timestamp", e.event_date, e.device,
           event_date, file_name, landed_at
    FROM (SELECT event_date, file_name, landed_at, unnest(from_json(body,
            '[{"event_id":"VARCHAR","user_id":"VARCHAR","event_type":"VARCHAR","timestamp":"VARCHAR","event_date":"VARCHAR","device":"VARCHAR"}]')) AS e
          FROM array_files WHERE ok)
),
timed_clicks AS (
    SELECT * FROM (
        SELECT *, CASE WHEN regexp_full_match("timestamp",
                    '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?')
                  THEN try_cast(regexp_extract("timestamp", '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?') AS TIMESTAMP)
                  END AS event_time
        FROM click_records)
    WHERE event_time IS NOT NULL
)"""


def with_ctes(*fragments: str) -> str:
    """``WITH`` followed by the given fragments, ready for a final SELECT."""
    return "WITH " + ",\n".join(f.strip() for f in fragments) + "\n"
