"""DuckDB reference SQL for the auction queries, written for readability rather than scale."""

RECORDS_CTES = """
answers AS (
    SELECT *, CASE WHEN list_bool_and([json_type(item) = 'OBJECT' FOR item IN items]) IS NOT FALSE
                   THEN items END AS objects
    FROM (SELECT *, CASE WHEN status_code = 200 AND json_valid(body)
                         THEN CASE WHEN json_type(body) = 'ARRAY'
                                   THEN json_extract(body, '$[*]') END END AS items
          FROM (SELECT DISTINCT * FROM responses))),
parsed AS (
    SELECT issuer, fetched_at, feed, request_type, position::INT AS position, record, body,
           length(body)::INT AS blob_chars,
           record ->> 'type' AS type, record ->> 'term' AS term,
           record ->> 'reopening' AS reopening, record ->> 'cusip' AS cusip,
           try_cast(record ->> 'offeringAmount' AS BIGINT) AS offering_amount,
           try_cast(record ->> 'announcementDate' AS TIMESTAMP) AS announcement_date,
           try_cast(record ->> 'auctionDate' AS TIMESTAMP) AS auction_date,
           try_cast(record ->> 'issueDate' AS TIMESTAMP) AS issue_date,
           try_cast(record ->> 'highYield' AS DOUBLE) AS high_yield,
           try_cast(record ->> 'highDiscountMargin' AS DOUBLE) AS high_discount_margin,
           try_cast(record ->> 'interestRate' AS DOUBLE) AS interest_rate,
           try_cast(record ->> 'highPrice' AS DOUBLE) AS high_price,
           NOT regexp_matches(term, '^.+-(Week|Day|Year)') AS bad_term,
           NOT regexp_full_match(cusip, '[A-Za-z0-9]{9}') AS bad_cusip
    FROM (SELECT *, unnest(objects) AS record, generate_subscripts(objects, 1) AS position
          FROM answers)),
runs AS (
    SELECT issuer, fetched_at, n_responses, n_bad_status, n_bad_body,
           count(position) AS n_records, count(*) FILTER (bad_term) AS n_bad_term,
           count(*) FILTER (bad_cusip) AS n_bad_cusip,
           n_responses = 10 AND n_bad_status + n_bad_body + n_bad_term + n_bad_cusip = 0 AS accepted
    FROM (SELECT issuer, fetched_at, count(*) AS n_responses,
                 count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_bad_status,
                 count(*) FILTER (status_code = 200 AND objects IS NULL) AS n_bad_body
          FROM answers GROUP BY ALL)
    LEFT JOIN parsed USING (issuer, fetched_at) GROUP BY 1, 2, 3, 4, 5),
records AS (
    SELECT parsed.*, fetched_at AS version FROM parsed JOIN runs USING (issuer, fetched_at)
    WHERE accepted),
listings AS (
    SELECT *, row_number() OVER (PARTITION BY feed, issuer, cusip, issue_date
                                 ORDER BY version DESC, request_type DESC, position DESC) AS age
    FROM records WHERE cusip IS NOT NULL AND issue_date IS NOT NULL),
versions AS (
    SELECT * FROM listings
    QUALIFY age = min(age) OVER (PARTITION BY feed, issuer, cusip, issue_date, version)),
results AS (SELECT * FROM listings WHERE feed = 'auctioned' AND age = 1)"""

INGEST_AUCTION_RESULTS = f"""
WITH {RECORDS_CTES}
SELECT issuer, version, request_type, position, type, term, reopening, cusip, issue_date,
       high_yield, high_discount_margin, interest_rate, high_price, blob_chars
FROM records WHERE feed = 'auctioned'"""

INGEST_UPCOMING_AUCTIONS = f"""
WITH {RECORDS_CTES}
SELECT issuer, version, request_type, position, type, term, reopening, cusip, offering_amount,
       announcement_date, auction_date, issue_date, blob_chars
FROM records WHERE feed = 'upcoming'"""

AUCTION_CURRENT_UPSERT = f"""
WITH {RECORDS_CTES}
SELECT feed, issuer, type, cusip, version, min(version) OVER security AS first_version, term,
       reopening, auction_date, issue_date, offering_amount, high_yield, high_price
FROM records WHERE type IS NOT NULL AND cusip IS NOT NULL
WINDOW security AS (PARTITION BY feed, issuer, type, cusip)
QUALIFY row_number() OVER (security
    ORDER BY version DESC, issue_date DESC NULLS LAST, request_type DESC, position DESC) = 1"""

AUCTION_RUN_AUDIT = f"WITH {RECORDS_CTES} SELECT * FROM runs"

AUCTION_INVALID_VALUES = f"""
WITH {RECORDS_CTES}
SELECT issuer, fetched_at, feed, request_type, position, 'term' AS field, term AS value
FROM parsed WHERE bad_term
UNION ALL SELECT issuer, fetched_at, feed, request_type, position, 'cusip', cusip
FROM parsed WHERE bad_cusip"""

AUCTION_SCOPE = f"""
WITH {RECORDS_CTES}
SELECT issuer, version, feed, request_type, position, type, term, cusip, auction_date,
       (version::DATE - auction_date::DATE)::INT AS age_days
FROM records
WHERE type IN ('Bill', 'Note', 'Bond', 'TIPS', 'FRN')
  AND (feed = 'upcoming' OR age_days BETWEEN 0 AND 720)"""

# The blobs match auction_record_blobs only after parsing, as the engines escape JSON differently.
RECORDS_WITH_OWN_JSON = f"""
WITH {RECORDS_CTES}
SELECT issuer, version, feed, request_type, position, cusip, record::VARCHAR AS blob,
       len(json_keys(record))::INT AS n_fields,
       try_cast(record ->> 'bidToCoverRatio' AS DOUBLE) AS bid_to_cover,
       try_cast(record ->> '$.allotment.dealers' AS DOUBLE) AS dealer_percent,
       record ->> 'notice' AS notice
FROM records"""

AUCTION_KEY_VIOLATIONS = f"""
WITH {RECORDS_CTES}
SELECT feed, issuer, version, type, cusip, sum(n)::BIGINT AS n_rows, count(*) AS n_issue_dates,
       CASE WHEN max(n) = 1 THEN 'reopening' WHEN max(n_variants) > 1 THEN 'conflict'
            ELSE 'repeat' END AS cause
FROM (SELECT feed, issuer, version, type, cusip, issue_date, count(*) AS n,
             count(DISTINCT (offering_amount, high_yield, high_price)) AS n_variants
      FROM records GROUP BY ALL)
GROUP BY feed, issuer, version, type, cusip HAVING n_rows > 1"""

AUCTION_CHANGE_HISTORY = f"""
WITH {RECORDS_CTES},
stretches AS (
    SELECT issuer, cusip, issue_date, high_yield, high_discount_margin, interest_rate, high_price,
           island, min(version) AS valid_from, max(version) AS last_seen, count(*) AS n_versions
    FROM (SELECT *, row_number() OVER (PARTITION BY issuer, cusip, issue_date ORDER BY version)
                  - row_number() OVER (PARTITION BY issuer, cusip, issue_date, high_yield,
                        high_discount_margin, interest_rate, high_price ORDER BY version) AS island
          FROM versions WHERE feed = 'auctioned')
    GROUP BY ALL)
SELECT issuer, cusip, issue_date, valid_from,
       lead(valid_from) OVER (PARTITION BY issuer, cusip, issue_date ORDER BY valid_from)
           AS valid_to,
       last_seen, n_versions, high_yield, high_discount_margin, interest_rate, high_price
FROM stretches"""

UPCOMING_SNAPSHOT_DIFF = f"""
WITH {RECORDS_CTES},
steps AS (
    SELECT issuer, fetched_at AS version,
           lag(fetched_at) OVER (PARTITION BY issuer ORDER BY fetched_at) AS prev_version
    FROM runs WHERE accepted QUALIFY prev_version IS NOT NULL),
sides AS (
    SELECT s.*, cusip, issue_date, offering_amount, auction_date, v.version = s.version AS is_new
    FROM steps s JOIN versions v
        ON v.issuer = s.issuer AND feed = 'upcoming' AND v.version IN (s.version, prev_version))
SELECT issuer, version, cusip, issue_date, prev_version,
       CASE WHEN o.is_new IS NULL THEN 'added' WHEN n.is_new IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       o.offering_amount AS old_amount, n.offering_amount AS new_amount,
       o.auction_date AS old_auction_date, n.auction_date AS new_auction_date
FROM (FROM sides WHERE NOT is_new) o
FULL JOIN (FROM sides WHERE is_new) n USING (issuer, version, prev_version, cusip, issue_date)
WHERE change <> 'changed' OR old_amount IS DISTINCT FROM new_amount
   OR old_auction_date IS DISTINCT FROM new_auction_date"""

AUCTION_RESULTS_AS_OF = f"""
WITH {RECORDS_CTES}
SELECT issuer, cusip, issue_date, k.version, k.high_yield, k.high_price,
       r.high_yield AS high_yield_now, r.high_price AS high_price_now,
       k.high_yield IS DISTINCT FROM r.high_yield OR k.high_price IS DISTINCT FROM r.high_price
           AS revised
FROM listings k JOIN results r USING (feed, issuer, cusip, issue_date)
WHERE k.version <= (SELECT max(fetched_at) - INTERVAL 7 DAY FROM responses)
QUALIFY k.age = min(k.age) OVER (PARTITION BY issuer, cusip, issue_date)"""

AUCTION_DAILY_COVERAGE = f"""
WITH {RECORDS_CTES},
days AS (
    SELECT issuer, unnest(generate_series(
               min(fetched_at)::DATE, (SELECT max(fetched_at)::DATE FROM responses), INTERVAL 1 DAY
           ))::DATE AS run_date
    FROM runs GROUP BY issuer)
SELECT issuer, run_date, count(*) FILTER (fetched_at::DATE = run_date) AS n_runs,
       count(*) FILTER (fetched_at::DATE = run_date AND accepted) AS n_accepted,
       CASE WHEN n_accepted > 0 THEN 'ok' WHEN n_runs > 0 THEN 'failed' ELSE 'missed' END AS status,
       max(fetched_at) FILTER (accepted) AS version, (run_date - version::DATE)::INT AS stale_days
FROM days JOIN runs USING (issuer) WHERE fetched_at::DATE <= run_date
GROUP BY issuer, run_date"""

ANNOUNCED_VS_AUCTIONED = f"""
WITH {RECORDS_CTES}
SELECT issuer, cusip, issue_date,
       CASE WHEN count(DISTINCT feed) = 2 THEN 'held'
            WHEN max(feed) = 'auctioned' THEN 'unannounced'
            WHEN bool_or(version = latest) THEN 'pending' ELSE 'vanished' END AS status,
       min(version) FILTER (feed = 'upcoming') AS first_announced,
       min(version) FILTER (feed = 'auctioned') AS first_result,
       arg_max(offering_amount, age) FILTER (feed = 'upcoming' AND offering_amount IS NOT NULL)
           AS announced_amount,
       max(offering_amount) FILTER (feed = 'auctioned' AND age = 1) AS final_amount,
       max(high_yield) FILTER (feed = 'auctioned' AND age = 1) AS high_yield
FROM listings
JOIN (SELECT issuer, max(fetched_at) AS latest FROM runs WHERE accepted GROUP BY ALL) USING (issuer)
GROUP BY issuer, cusip, issue_date"""

AUCTION_YIELD_CURVE = rf"""
WITH {RECORDS_CTES}
SELECT issuer, version, term,
       list_sum([try_cast(split_part(piece, '-', 1) AS DOUBLE) * CASE split_part(piece, '-', 2)
                     WHEN 'Year' THEN 1 WHEN 'Month' THEN 1 / 12 WHEN 'Week' THEN 7 / 365
                     ELSE 1 / 365 END
                 FOR piece IN string_split(term, ' ')]) AS term_years,
       cusip, auction_date, high_yield
FROM records
WHERE feed = 'auctioned' AND type IN ('Bill', 'Note', 'Bond') AND high_yield IS NOT NULL
  AND auction_date IS NOT NULL AND term_years > 0
  AND regexp_full_match(term || ' ', '(\d+-(Year|Month|Week|Day) )+')
QUALIFY row_number() OVER (PARTITION BY issuer, version, term
                           ORDER BY auction_date DESC, request_type DESC, position DESC) = 1"""

ISSUANCE_ROLLUP = f"""
WITH {RECORDS_CTES}
SELECT (3 - grouping(issuer) - grouping(type) - grouping(issue_month))::INT AS level,
       issuer, type, issue_month, count(*) AS n_auctions,
       coalesce(sum(offering_amount), 0)::BIGINT AS total_amount,
       sum(high_yield * offering_amount) FILTER (offering_amount > 0)
           / sum(offering_amount) FILTER (offering_amount > 0 AND high_yield IS NOT NULL)
           AS mean_yield
FROM (SELECT *, date_trunc('month', issue_date)::DATE AS issue_month FROM results)
GROUP BY ROLLUP (issuer, type, issue_month) HAVING n_auctions > 0"""

REOPENING_HISTORY = f"""
WITH {RECORDS_CTES}
SELECT issuer, cusip, issue_date, (row_number() OVER sales)::INT AS sale_no, term, offering_amount,
       coalesce(sum(offering_amount) OVER sales, 0)::BIGINT AS cum_amount, high_yield,
       high_yield - lag(high_yield) OVER sales AS yield_change
FROM results WINDOW sales AS (PARTITION BY issuer, cusip ORDER BY issue_date)
QUALIFY count(*) OVER (PARTITION BY issuer, cusip) > 1"""

AUCTION_IMPLIED_YIELD = rf"""
WITH RECURSIVE {RECORDS_CTES},
guesses AS (
    SELECT issuer, cusip, issue_date,
           try_cast(regexp_extract(term, '^(\d+)-Year$', 1) AS INT) AS years,
           interest_rate, high_price, high_yield, -200::DOUBLE AS implied_yield, 2 ** 20 AS step
    FROM results
    WHERE type IN ('Note', 'Bond', 'TIPS') AND years BETWEEN 1 AND 100
      AND interest_rate >= 0 AND high_price > 0
    UNION ALL
    SELECT * REPLACE (step / 2 AS step, implied_yield + CASE WHEN high_price < list_sum(
        [(interest_rate / 2 + 100 * (k = 2 * years)::INT) / (1 + (implied_yield + step) / 200) ** k
         FOR k IN generate_series(1, 2 * years)]) THEN step ELSE 0 END AS implied_yield)
    FROM guesses WHERE step >= 1e-12)
SELECT * EXCLUDE (step) FROM guesses WHERE step < 1e-12"""

AUCTION_FIELD_DRIFT = f"""
WITH {RECORDS_CTES}
SELECT issuer, feed, entry.key AS field,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_kind,
       count(*) AS n_records, count(*) FILTER (entry.value::VARCHAR = '""') AS n_blank,
       min(version) AS first_version, max(version) AS last_version
FROM records, LATERAL json_each(record) entry GROUP BY ALL"""

_TERM_UNITS = ", ".join(
    rf"coalesce(list_sum(regexp_extract_all(term, '(\d+)-{unit}', 1)::DOUBLE[]), 0) AS n_{unit}"
    for unit in ("Year", "Month", "Week", "Day")
)

DEBT_SERVICE_SCHEDULE = rf"""
WITH {RECORDS_CTES},
bonds AS MATERIALIZED (
    SELECT *, 12 * n_year + n_month AS n_months, 7 * n_week + n_day AS n_days
    FROM (SELECT *, {_TERM_UNITS} FROM results
          WHERE regexp_full_match(term || ' ', '(\d+-(Year|Month|Week|Day) )+'))
    WHERE offering_amount > 0 AND n_months + n_days > 0 AND n_months / 12 + n_days / 365 <= 100),
calendar AS (
    SELECT *, unnest(generate_series(first_month, last_month, INTERVAL 1 MONTH))::DATE AS pay_month
    FROM (SELECT *, date_trunc('month', issue_date) AS first_month,
                 date_trunc('month', issue_date + to_months(n_months::INT) + to_days(n_days::INT))
                     AS last_month
          FROM bonds))
SELECT *, (sum(principal) OVER (PARTITION BY issuer ORDER BY pay_month DESC) - principal)::BIGINT
          AS remaining_principal
FROM (SELECT issuer, pay_month, count(*) AS n_auctions,
             sum(if(pay_month = last_month, offering_amount, 0))::BIGINT AS principal,
             sum(if(interest_rate > 0, offering_amount * interest_rate / 200, 0)) AS interest
      FROM calendar
      WHERE pay_month = last_month OR interest_rate > 0 AND pay_month > first_month
            AND date_diff('month', pay_month, last_month) % 6 = 0
      GROUP BY ALL)"""
