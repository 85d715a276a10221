"""The jobs' results stated as DuckDB SQL, used to check the Spark operators.

Each constant is a complete statement over views named after the input
tables (``trip_feed``, ``order_lines``, ``products``, ``category_values``,
``trip_vehicles``, ``vehicle_shifts``).
The statements share the cleaning rules through common table expressions,
written independently of the DataFrame code they check.
"""

from __future__ import annotations

# Characters trimmed from feed text: space, tab, line feed, carriage return,
# vertical tab, form feed.
_WS = "(' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12))"

_TS_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?'"
_NUM_RE = r"'[+-]?[0-9]+(\.[0-9]+)?'"

PARSED_FEED_SQL = f"""
SELECT trip_id,
       nullif(trim(vehicle_type, {_WS}), '') AS vehicle_type,
       nullif(trim(location, {_WS}), '') AS location,
       distance,
       CASE WHEN regexp_full_match(trim(fare, {_WS}), {_NUM_RE})
            THEN TRY_CAST(regexp_extract(trim(fare, {_WS}), '^[+-]?[0-9]+') AS BIGINT) END AS fare,
       CASE WHEN regexp_full_match(timestamp, {_TS_RE})
            THEN TRY_CAST(replace(timestamp, 'T', ' ') AS TIMESTAMP) END AS ts,
       timestamp AS raw_timestamp,
       ingest_time,
       batch_id
FROM trip_feed
"""

CLEAN_TRIPS_WITH_ARRIVAL_SQL = f"""
SELECT trip_id,
       first(vehicle_type ORDER BY ingest_time) FILTER (WHERE ts IS NOT NULL) AS vehicle_type,
       first(location ORDER BY ingest_time) FILTER (WHERE ts IS NOT NULL) AS location,
       first(distance ORDER BY ingest_time) FILTER (WHERE ts IS NOT NULL) AS distance,
       first(fare ORDER BY ingest_time) FILTER (WHERE ts IS NOT NULL) AS fare,
       first(ts ORDER BY ingest_time) FILTER (WHERE ts IS NOT NULL) AS timestamp,
       min(ingest_time) AS arrival
FROM ({PARSED_FEED_SQL}) parsed
GROUP BY trip_id
HAVING count(ts) > 0
"""

_WITH = f"""
WITH parsed AS ({PARSED_FEED_SQL}),
     arrived AS ({CLEAN_TRIPS_WITH_ARRIVAL_SQL}),
     clean AS (SELECT trip_id, vehicle_type, location, distance, fare, timestamp FROM arrived),
     recent_arrived AS (SELECT * FROM arrived ORDER BY arrival DESC, trip_id DESC LIMIT 1000),
     recent AS (SELECT trip_id, vehicle_type, location, distance, fare, timestamp FROM recent_arrived)
"""

_SIX = "trip_id, vehicle_type, location, distance, fare, timestamp"

LOAD_TRIP_FEED_SQL = "SELECT * FROM trip_feed"

CLEAN_TRIPS_SQL = _WITH + "SELECT * FROM clean"

QUARANTINE_BAD_TRIPS_SQL = _WITH + f"""
SELECT trip_id, timestamp,
       CASE WHEN nullif(trim(timestamp, {_WS}), '') IS NULL THEN 'missing_timestamp'
            ELSE 'bad_timestamp' END AS reason
FROM (SELECT trip_id, first(raw_timestamp ORDER BY ingest_time) AS timestamp
      FROM parsed GROUP BY trip_id HAVING count(ts) = 0)
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT trip_id, count(*) AS deliveries, min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM trip_feed GROUP BY trip_id HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = _WITH + """
SELECT trip_id, timestamp, arrival AS first_ingest,
       (epoch_us(arrival) - epoch_us(timestamp)) / 1e6 AS delay_seconds
FROM arrived WHERE (epoch_us(arrival) - epoch_us(timestamp)) / 1e6 > 120
"""

FEED_BATCH_STATS_SQL = _WITH + """
SELECT batch_id, count(*) AS rows, count(DISTINCT trip_id) AS trips,
       count(*) FILTER (WHERE ts IS NULL) AS bad_rows,
       min(ingest_time) AS first_ingest, max(ingest_time) AS last_ingest
FROM parsed GROUP BY batch_id
"""

EXPORT_TRIPS_CSV_SQL = _WITH + """
SELECT trip_id, vehicle_type, location, distance, fare,
       strftime(timestamp, '%Y-%m-%dT%H:%M:%S.%g') AS timestamp
FROM clean
"""

PREVIEW_SQL = _WITH + "SELECT * FROM clean ORDER BY trip_id LIMIT 20"

TOTAL_TRIPS_SQL = _WITH + "SELECT count(*)::BIGINT AS total_trips FROM clean"

TOTAL_FARE_SQL = _WITH + "SELECT coalesce(sum(fare), 0)::BIGINT AS total_fare FROM clean"

TOP_LOCATION_SQL = _WITH + """
SELECT location, coalesce(sum(fare), 0)::BIGINT AS score FROM clean
WHERE location IS NOT NULL GROUP BY location ORDER BY score DESC, location LIMIT 1
"""

TOP_LOCATION_BY_TRIPS_SQL = _WITH + """
SELECT location, count(*)::BIGINT AS score FROM clean
WHERE location IS NOT NULL GROUP BY location ORDER BY score DESC, location LIMIT 1
"""

PEAK_HOUR_SQL = _WITH + """
SELECT hour(timestamp)::INT AS peak_hour, count(*)::BIGINT AS trips FROM clean
GROUP BY 1 ORDER BY trips DESC, peak_hour LIMIT 1
"""

HOURLY_TRIP_PROFILE_SQL = _WITH + """
SELECT hour(timestamp)::INT AS hour, count(*)::BIGINT AS trips, coalesce(sum(fare), 0)::BIGINT AS total_fare
FROM clean GROUP BY 1
"""

KPI_SUMMARY_SQL = _WITH + """,
totals AS (SELECT count(*)::BIGINT AS total_trips, coalesce(sum(fare), 0)::BIGINT AS total_fare FROM clean),
top AS (SELECT location FROM clean WHERE location IS NOT NULL GROUP BY location
        ORDER BY coalesce(sum(fare), 0) DESC, location LIMIT 1),
peak AS (SELECT hour(timestamp)::INT AS h FROM clean GROUP BY 1 ORDER BY count(*) DESC, h LIMIT 1)
SELECT total_trips, total_fare,
       coalesce((SELECT location FROM top), '-') AS top_location,
       (SELECT h FROM peak) AS peak_hour,
       replace(format('{:,}', total_fare), ',', '.') AS fare_label,
       coalesce((SELECT h FROM peak)::VARCHAR || ':00', '—') AS peak_label
FROM totals
"""

TRIP_ALERTS_SQL = _WITH + """
SELECT 'high_fare' AS rule, format('Highest fare {} exceeds {}', max(fare), 80000) AS message
FROM clean HAVING max(fare) > 80000
UNION ALL
SELECT 'high_volume', format('{} trips exceed {}', count(*), 1000) FROM clean HAVING count(*) > 1000
"""

LOCATION_HOUR_ROLLUP_SQL = _WITH + """
SELECT location, date_trunc('hour', timestamp) AS hour_start, count(*)::BIGINT AS trips,
       coalesce(sum(fare), 0)::BIGINT AS total_fare, max(fare) AS max_fare
FROM clean GROUP BY 1, 2
"""

FARE_PER_LOCATION_ALL_SQL = _WITH + """
SELECT location, coalesce(sum(fare), 0)::BIGINT AS total_fare FROM clean
WHERE location IS NOT NULL GROUP BY location
"""

VEHICLE_DISTRIBUTION_ALL_SQL = _WITH + """
SELECT vehicle_type, count(*)::BIGINT AS trips FROM clean WHERE vehicle_type IS NOT NULL GROUP BY 1
"""

TRAFFIC_PER_WINDOW_SPARSE_SQL = _WITH + """
SELECT date_trunc('minute', timestamp) AS window_start, count(*)::BIGINT AS trips FROM clean GROUP BY 1
"""

TRAFFIC_PER_WINDOW_SQL = _WITH + """,
sparse AS (SELECT date_trunc('minute', timestamp) AS window_start, count(*)::BIGINT AS trips
           FROM clean GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(window_start), max(window_start), INTERVAL 1 MINUTE))
                 AS window_start FROM sparse)
SELECT spine.window_start, coalesce(sparse.trips, 0)::BIGINT AS trips
FROM spine LEFT JOIN sparse USING (window_start)
"""

_TEN_SECONDS = "make_timestamp((epoch_us(timestamp) // 10000000) * 10000000)"

MOBILITY_TREND_ALL_SQL = _WITH + f"""
SELECT {_TEN_SECONDS} AS window_start, avg(fare)::DOUBLE AS avg_fare FROM clean GROUP BY 1
"""

FARE_ANOMALIES_ALL_SQL = _WITH + "SELECT * FROM clean WHERE fare > 80000"

FARE_ANOMALIES_SIGMA_SQL = _WITH + """
SELECT * FROM clean WHERE fare > (SELECT avg(fare) + stddev_samp(fare) FROM clean)
"""

FARE_THRESHOLD_P80_SQL = _WITH + """,
ranked AS (SELECT fare, row_number() OVER (ORDER BY fare) AS rn, count(*) OVER () AS n
           FROM clean WHERE fare IS NOT NULL)
SELECT (SELECT min(fare) FROM ranked WHERE rn >= 0.8 * n)::DOUBLE AS p80_fare
"""

ANOMALIES_PER_LOCATION_SQL = _WITH + """
SELECT location, count(*)::BIGINT AS trips, count(*) FILTER (WHERE fare > 80000)::BIGINT AS anomalies,
       (count(*) FILTER (WHERE fare > 80000))::DOUBLE / count(*) AS anomaly_share
FROM clean WHERE location IS NOT NULL GROUP BY location
"""

RECENT_TRIPS_SQL = _WITH + "SELECT * FROM recent"

LIVE_TRIPS_SQL = _WITH + f"""
SELECT {_SIX} FROM recent_arrived ORDER BY arrival DESC, trip_id DESC LIMIT 50
"""

FARE_ANOMALIES_SQL = _WITH + "SELECT * FROM recent WHERE fare > 80000"

LATEST_ANOMALIES_SQL = _WITH + f"""
SELECT {_SIX} FROM recent_arrived WHERE fare > 80000 ORDER BY arrival DESC, trip_id DESC LIMIT 20
"""

FARE_PER_LOCATION_SQL = _WITH + """
SELECT location, coalesce(sum(fare), 0)::BIGINT AS total_fare FROM recent
WHERE location IS NOT NULL GROUP BY location
"""

REVENUE_LABELS_SQL = _WITH + """
SELECT location, total_fare, format('{:,}', total_fare) AS label
FROM (SELECT location, coalesce(sum(fare), 0)::BIGINT AS total_fare FROM recent
      WHERE location IS NOT NULL GROUP BY location)
"""

VEHICLE_DISTRIBUTION_SQL = _WITH + """
SELECT vehicle_type, count(*)::BIGINT AS trips FROM recent WHERE vehicle_type IS NOT NULL GROUP BY 1
"""

MOBILITY_TREND_SQL = _WITH + f"""
SELECT {_TEN_SECONDS} AS window_start, avg(fare)::DOUBLE AS avg_fare FROM recent GROUP BY 1
"""

_LINES = f"""
WITH lines AS (
  SELECT order_id, line_no, first(product_id) AS product_id, first(quantity) AS quantity,
         first(unit_price) AS unit_price
  FROM order_lines GROUP BY order_id, line_no),
catalogue AS (
  SELECT product_id, product_name AS product, nullif(trim(category, {_WS}), '') AS category FROM products),
counted AS (SELECT l.*, c.product, c.category FROM lines l JOIN catalogue c USING (product_id))
"""

CATEGORY_REVENUE_SQL = _LINES + """
SELECT category, sum(quantity * unit_price::DECIMAL(18,2))::DOUBLE AS category_revenue FROM counted
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND category IS NOT NULL GROUP BY category
"""

CATEGORY_REVENUE_DAILY_SQL = f"""
WITH lines AS (
  SELECT order_id, line_no, first(order_time) AS order_time, first(product_id) AS product_id,
         first(quantity) AS quantity, first(unit_price) AS unit_price
  FROM order_lines GROUP BY order_id, line_no),
catalogue AS (
  SELECT product_id, nullif(trim(category, {_WS}), '') AS category FROM products)
SELECT c.category, CAST(timezone('UTC', l.order_time) AS DATE) AS order_date,
       sum(l.quantity * l.unit_price::DECIMAL(18,2))::DOUBLE AS category_revenue
FROM lines l JOIN catalogue c USING (product_id)
WHERE l.quantity IS NOT NULL AND l.unit_price IS NOT NULL AND c.category IS NOT NULL
GROUP BY 1, 2
"""

TOP_PRODUCTS_SQL = _LINES + """
SELECT product, sum(quantity)::BIGINT AS total_quantity FROM counted WHERE quantity IS NOT NULL
GROUP BY product ORDER BY total_quantity DESC, product LIMIT 10
"""

TOP_PRODUCTS_BY_REVENUE_SQL = _LINES + """
SELECT product, sum(quantity * unit_price::DECIMAL(18,2))::DOUBLE AS revenue FROM counted
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
GROUP BY product ORDER BY revenue DESC, product LIMIT 10
"""

QUANTITY_PER_CATEGORY_SQL = _LINES + """
SELECT category, sum(quantity)::BIGINT AS total_quantity FROM counted
WHERE quantity IS NOT NULL AND category IS NOT NULL GROUP BY category
"""

ORPHAN_ORDER_LINES_SQL = _LINES + """
SELECT order_id, line_no, product_id FROM lines
WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM products)
"""

CATEGORY_VALUE_TOTALS_SQL = f"""
SELECT nullif(trim(category, {_WS}), '') AS category, sum(value)::DECIMAL(38,0) AS total
FROM category_values
WHERE nullif(trim(category, {_WS}), '') IS NOT NULL AND value IS NOT NULL
GROUP BY 1
"""

STREAM_TRAFFIC_WATERMARKED_SQL = _WITH + """,
rows AS (SELECT trip_id, arg_min(batch_id, ingest_time) AS batch_id, arg_min(epoch_us(ts), ingest_time) AS us
         FROM parsed WHERE ts IS NOT NULL GROUP BY trip_id),
batches AS (SELECT batch_id, max(us) AS batch_max FROM rows GROUP BY batch_id),
marks AS (SELECT batch_id,
                 max(batch_max) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                   - 120000000 AS mark
          FROM batches),
kept AS (SELECT f.trip_id, f.us - f.us % 60000000 AS w FROM rows f JOIN marks m USING (batch_id)
         WHERE m.mark IS NULL OR f.us - f.us % 60000000 + 60000000 > m.mark)
SELECT make_timestamp(w) AS window_start, count(*)::BIGINT AS trips FROM kept
WHERE w + 60000000 <= (SELECT max(us) - 120000000 FROM rows)
GROUP BY w
"""

BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines
                 WHERE quantity > 0 AND product_id IN (SELECT product_id FROM products)),
     orders AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY 1),
     pairs AS (SELECT a.product_id, b.product_id AS companion_id, count(*) AS together
               FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
     ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY together DESC, companion_id) AS rank FROM pairs)
SELECT product_id, rank, companion_id, together, together / n FROM ranked JOIN orders USING (product_id) WHERE rank <= 5
"""

INGEST_SALES_SQL = f"""
SELECT order_id, line_no, CAST(order_time AT TIME ZONE 'UTC' AS DATE) AS order_date, order_time, channel, product_id,
       product_name, nullif(trim(category, {_WS}), '') AS category, quantity, unit_price, quantity * unit_price AS amount
FROM (SELECT DISTINCT * FROM order_lines) lines JOIN products USING (product_id)
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL
"""

LABEL_DICTIONARY_SQL = _WITH + f"""
, labels AS (SELECT 'location' AS field, location AS label FROM clean UNION ALL SELECT 'vehicle_type', vehicle_type FROM clean
             UNION ALL SELECT 'category', nullif(trim(category, {_WS}), '') FROM products),
  used AS (SELECT field, label, count(*) AS uses FROM labels WHERE label IS NOT NULL GROUP BY 1, 2)
SELECT field, label, first(label) OVER (PARTITION BY field, lower(label) ORDER BY uses DESC, label), uses FROM used
"""

# A shift counts where it has a later end, and a ride where its vehicle and length are known.
_FLEET = _WITH + """
, log AS (SELECT DISTINCT * FROM trip_vehicles),
  shifts AS (SELECT DISTINCT vehicle_id, shift_start AT TIME ZONE 'UTC' AS s, shift_end AT TIME ZONE 'UTC' AS e
             FROM vehicle_shifts WHERE shift_start < shift_end),
  rides AS (SELECT vehicle_id, trip_id, location, timestamp AS s, timestamp + to_seconds(duration_s) AS e
            FROM clean JOIN log USING (trip_id) WHERE vehicle_id IS NOT NULL AND duration_s > 0)
"""

RECONCILE_FLEET_LOG_SQL = _FLEET + """
, ids AS (SELECT trip_id FROM trip_feed UNION SELECT trip_id FROM trip_vehicles),
  faults AS (
    SELECT trip_id,
           CASE WHEN trip_id NOT IN (SELECT trip_id FROM trip_feed) THEN 'not_in_feed'
                WHEN trip_id NOT IN (SELECT trip_id FROM log) THEN 'not_logged'
                WHEN vehicle_id IS NULL THEN 'no_vehicle'
                WHEN duration_s IS NULL OR duration_s <= 0 THEN 'no_duration'
                WHEN timestamp IS NOT NULL AND trip_id NOT IN (
                    SELECT trip_id FROM rides r JOIN shifts d ON r.vehicle_id = d.vehicle_id AND r.s >= d.s AND r.s < d.e)
                THEN 'off_duty' END AS fault,
           vehicle_id, fare
    FROM ids LEFT JOIN log USING (trip_id) LEFT JOIN clean USING (trip_id))
SELECT * FROM faults WHERE fault IS NOT NULL
"""

# Two rides are a move if no time between their starts is off duty, that is, if no stretch begins there.
VEHICLE_MOVES_SQL = _FLEET + """
, begins AS (SELECT DISTINCT vehicle_id, s FROM shifts a WHERE NOT EXISTS (
               SELECT 1 FROM shifts b WHERE a.vehicle_id = b.vehicle_id AND b.s < a.s AND b.e >= a.s)),
  on_duty AS (SELECT r.*, (SELECT max(b.s) FROM begins b WHERE b.vehicle_id = r.vehicle_id AND b.s <= r.s) AS stretch,
                     EXISTS (SELECT 1 FROM shifts d WHERE r.vehicle_id = d.vehicle_id AND r.s >= d.s AND r.s < d.e) AS duty
              FROM rides r),
  pairs AS (SELECT location AS here, s, stretch, duty, lag(location) OVER w AS there, lag(stretch) OVER w AS stretch_before,
                   lag(duty) OVER w AS duty_before,
                   max(e) OVER (PARTITION BY vehicle_id ORDER BY s, trip_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS free
            FROM on_duty WINDOW w AS (PARTITION BY vehicle_id ORDER BY s, trip_id)),
  uses AS (SELECT location, count(*) AS n FROM clean WHERE location IS NOT NULL GROUP BY 1),
  places AS (SELECT location, first(location) OVER (PARTITION BY lower(location) ORDER BY n DESC, location) AS name FROM uses)
SELECT a.name, b.name, count(*), avg(greatest(epoch_us(s) - epoch_us(free), 0) / 1e6)
FROM pairs JOIN places a ON there = a.location JOIN places b ON here = b.location
WHERE duty AND duty_before AND stretch = stretch_before GROUP BY 1, 2
"""

STREAM_FLEET_STATUS_SQL = _FLEET + """
SELECT vehicle_id, count(*), arg_max(trip_id, (s, trip_id)), max((s, trip_id, location))[3], max(s), max(e) FROM rides GROUP BY 1
"""

SALES_CUBE_SQL = f"""
WITH sales AS ({INGEST_SALES_SQL}),
     uses AS (SELECT nullif(trim(category, {_WS}), '') AS category, count(*) AS n FROM products GROUP BY 1),
     names AS (SELECT category, first(category) OVER (PARTITION BY lower(category) ORDER BY n DESC, category) AS name
               FROM uses WHERE category IS NOT NULL),
     named AS (SELECT order_date, channel, name AS category, amount, quantity, order_id FROM sales LEFT JOIN names USING (category))
SELECT ['total', 'category', 'channel', 'channel+category', 'order_date', 'order_date+category', 'order_date+channel',
        'order_date+channel+category'][8 - grouping(order_date, channel, category)],
       order_date, channel, category, sum(amount), CAST(sum(quantity) AS BIGINT), count(DISTINCT order_id)
FROM named GROUP BY CUBE (order_date, channel, category)
"""

ORACLE_SQL = {
    "load_trip_feed": LOAD_TRIP_FEED_SQL,
    "clean_trips": CLEAN_TRIPS_SQL,
    "quarantine_bad_trips": QUARANTINE_BAD_TRIPS_SQL,
    "duplicate_deliveries": DUPLICATE_DELIVERIES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "feed_batch_stats": FEED_BATCH_STATS_SQL,
    "export_trips_csv": EXPORT_TRIPS_CSV_SQL,
    "preview": PREVIEW_SQL,
    "total_trips": TOTAL_TRIPS_SQL,
    "total_fare": TOTAL_FARE_SQL,
    "top_location": TOP_LOCATION_SQL,
    "top_location_by_trips": TOP_LOCATION_BY_TRIPS_SQL,
    "peak_hour": PEAK_HOUR_SQL,
    "hourly_trip_profile": HOURLY_TRIP_PROFILE_SQL,
    "kpi_summary": KPI_SUMMARY_SQL,
    "trip_alerts": TRIP_ALERTS_SQL,
    "location_hour_rollup": LOCATION_HOUR_ROLLUP_SQL,
    "fare_per_location_all": FARE_PER_LOCATION_ALL_SQL,
    "vehicle_distribution_all": VEHICLE_DISTRIBUTION_ALL_SQL,
    "traffic_per_window": TRAFFIC_PER_WINDOW_SQL,
    "traffic_per_window_sparse": TRAFFIC_PER_WINDOW_SPARSE_SQL,
    "mobility_trend_all": MOBILITY_TREND_ALL_SQL,
    "fare_anomalies_all": FARE_ANOMALIES_ALL_SQL,
    "fare_anomalies_sigma": FARE_ANOMALIES_SIGMA_SQL,
    "fare_threshold_p80": FARE_THRESHOLD_P80_SQL,
    "anomalies_per_location": ANOMALIES_PER_LOCATION_SQL,
    "recent_trips": RECENT_TRIPS_SQL,
    "live_trips": LIVE_TRIPS_SQL,
    "fare_anomalies": FARE_ANOMALIES_SQL,
    "latest_anomalies": LATEST_ANOMALIES_SQL,
    "fare_per_location": FARE_PER_LOCATION_SQL,
    "revenue_labels": REVENUE_LABELS_SQL,
    "vehicle_distribution": VEHICLE_DISTRIBUTION_SQL,
    "mobility_trend": MOBILITY_TREND_SQL,
    "publish_category_revenue": CATEGORY_REVENUE_SQL,
    "publish_top_products": TOP_PRODUCTS_SQL,
    "top_products_by_revenue": TOP_PRODUCTS_BY_REVENUE_SQL,
    "quantity_per_category": QUANTITY_PER_CATEGORY_SQL,
    "category_revenue_daily": CATEGORY_REVENUE_DAILY_SQL,
    "orphan_order_lines": ORPHAN_ORDER_LINES_SQL,
    "category_value_totals": CATEGORY_VALUE_TOTALS_SQL,
    "bought_together": BOUGHT_TOGETHER_SQL,
    "ingest_sales": INGEST_SALES_SQL,
    "label_dictionary": LABEL_DICTIONARY_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "reconcile_fleet_log": RECONCILE_FLEET_LOG_SQL,
    "vehicle_moves": VEHICLE_MOVES_SQL,
    "stream_fleet_status": STREAM_FLEET_STATUS_SQL,
    "ingest_trip_stream": CLEAN_TRIPS_SQL,
    "stream_to_parquet": LOAD_TRIP_FEED_SQL,
    "stream_fare_anomalies": FARE_ANOMALIES_ALL_SQL,
    "stream_traffic_per_window": TRAFFIC_PER_WINDOW_SPARSE_SQL,
    "stream_traffic_watermarked": STREAM_TRAFFIC_WATERMARKED_SQL,
    "stream_location_hour_rollup": LOCATION_HOUR_ROLLUP_SQL,
    "stream_trip_kpis": KPI_SUMMARY_SQL,
    "stream_trip_alerts": TRIP_ALERTS_SQL,
    "stream_recent_trips": RECENT_TRIPS_SQL,
}
