"""DuckDB SQL for the dashboard queries."""

from fuelcast.plans.shared_sql import DOCUMENTS, RECENT_DOCUMENTS

IN_VIEWPORT = """
    lon_lat[1] BETWEEN 14.58984 AND 15.46875 AND lon_lat[2] BETWEEN 37.43997 AND 37.71859
"""

_LAST_ORDER = "ORDER BY scored_at, station_id, price NULLS FIRST, doc_id"
LAST_VALUES = f"""
    last(price {_LAST_ORDER}) FILTER (isfinite(price)) AS price,
    last(prediction {_LAST_ORDER}) FILTER (isfinite(prediction)) AS prediction
"""

FUEL_PRICE_TIMELINE = f"""
WITH {RECENT_DOCUMENTS}
SELECT fuel, date_trunc('minute', scored_at) AS bucket_start, {LAST_VALUES}
FROM recent WHERE fuel IN ('Benzina', 'Gasolio') GROUP BY ALL
"""

STATION_PRICE_TIMELINES = f"""
WITH {DOCUMENTS}
SELECT station_id, fuel, scored_at::DATE::TIMESTAMP AS bucket_start, count(*) AS documents,
    {LAST_VALUES}
FROM documents GROUP BY ALL
"""

RECORD_COUNT_HISTOGRAM = f"""
WITH {RECENT_DOCUMENTS},
minutes AS (
    SELECT newest - to_minutes(unnest(range(121))) AS bucket_start
    FROM (SELECT date_trunc('minute', max(scored_at)) AS newest FROM recent HAVING count(*) > 0)
)
SELECT bucket_start, nullif(count(doc_id), 0) AS documents
FROM minutes LEFT JOIN recent ON date_trunc('minute', scored_at) = bucket_start GROUP BY ALL
"""

MUNICIPALITY_SHARE = f"""
WITH {RECENT_DOCUMENTS},
shown AS (
    SELECT municipality, count(*) AS n FROM recent WHERE municipality IS NOT NULL
    GROUP BY ALL ORDER BY municipality LIMIT 59
)
SELECT municipality, n AS documents, floor(10000 * n / sum(n) OVER () + 0.5) / 100 AS pct FROM shown
"""

BRAND_CLOUD = f"""
WITH {RECENT_DOCUMENTS},
weights AS (
    SELECT 'brand' AS counted, brand, count(DISTINCT brand) AS weight FROM recent GROUP BY brand
    UNION ALL SELECT 'station_id', brand, count(DISTINCT station_id) FROM recent GROUP BY brand
)
SELECT *, (row_number() OVER (PARTITION BY counted ORDER BY weight DESC, brand))::INT AS place
FROM weights WHERE brand IS NOT NULL QUALIFY place <= 30
"""

STATION_OPTIONS = f"""
WITH {DOCUMENTS}
SELECT station_id, count(*) AS documents,
    (row_number() OVER (ORDER BY count(*) DESC, station_id))::INT AS place
FROM documents GROUP BY station_id QUALIFY place <= 5
"""

FUEL_OPTIONS = f"""
WITH {DOCUMENTS}
SELECT station_id, fuel, count(*) AS documents,
    (row_number() OVER (PARTITION BY station_id ORDER BY count(*) DESC, fuel))::INT AS place
FROM documents GROUP BY station_id, fuel QUALIFY place <= 5
"""

PRICE_COLOUR_RANGE = f"""
WITH {RECENT_DOCUMENTS}
SELECT count(*) AS n, avg(price) AS mean_price, stddev_pop(price) AS sd_price,
    greatest(min(price), mean_price - 3 * sd_price) AS lo,
    least(max(price), mean_price + 3 * sd_price) AS hi
FROM recent WHERE isfinite(price)
"""

MAP_POINTS = f"""
WITH {RECENT_DOCUMENTS}
SELECT doc_id, row_number() OVER (ORDER BY scored_at DESC, doc_id) AS place, station_id, fuel,
    brand, station_name, price, prediction, scored_at, lon_lat[1] AS lon, lon_lat[2] AS lat
FROM recent WHERE {IN_VIEWPORT}
"""

MAP_TILE_SUMMARY = f"""
WITH {RECENT_DOCUMENTS},
points AS (
    SELECT *, lon_lat[1] AS lon, lon_lat[2] AS lat, unnest(range(11))::INT AS zoom FROM recent
    WHERE isfinite(price) AND lon_lat[1] >= -180 AND lon_lat[1] < 180 AND abs(lon_lat[2]) <= 85
)
SELECT zoom, floor((lon + 180) / 360 * 2 ** zoom)::INT AS tile_x,
    floor((1 - asinh(tan(radians(lat))) / pi()) / 2 * 2 ** zoom)::INT AS tile_y, fuel,
    count(*) AS documents, count(DISTINCT station_id) AS stations, avg(price) AS mean_price
FROM points GROUP BY ALL
"""

DASHBOARD_REFRESH = f"""
WITH charts AS (
    SELECT if(fuel = 'Benzina', 'petrol_', 'diesel_') || metric AS panel, bucket_start, amount
    FROM ({FUEL_PRICE_TIMELINE}) UNPIVOT (amount FOR metric IN (price, prediction))
    UNION ALL SELECT 'records', bucket_start, documents FROM ({RECORD_COUNT_HISTOGRAM})
)
SELECT panel, strftime(bucket_start, '%Y-%m-%d %H:%M') AS label, amount FROM charts
UNION ALL SELECT 'municipalities', municipality, documents FROM ({MUNICIPALITY_SHARE})
UNION ALL SELECT 'brands', brand, weight FROM ({BRAND_CLOUD}) WHERE counted = 'brand'
UNION ALL SELECT 'map', 'points', count(*) FROM ({MAP_POINTS}) HAVING EXISTS (FROM charts)
"""

EXPLORE_DASHBOARD = f"""
WITH {DOCUMENTS},
ends AS (
    SELECT min(scored_at) AS oldest, max(scored_at) AS newest FROM documents HAVING count(*) > 0
),
settings(view_name, starts, stops, west, east, south, north) AS (
    SELECT 'recent', newest - INTERVAL 15 MINUTE, newest, 14.58984, 15.46875, 37.43997, 37.71859
    FROM ends
    UNION ALL SELECT 'past_week', newest - INTERVAL 14 DAY, newest - INTERVAL 7 DAY, 6, 15, 37, 47
    FROM ends
    UNION ALL SELECT 'all', oldest, newest, -180, 180, -90, 90 FROM ends
),
widths AS (
    SELECT 1000000::BIGINT * unnest([
        1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400, 604800, 2592000, 31536000
    ]) AS us
),
views AS (
    SELECT settings.*,
        coalesce(min(us) FILTER (120 * us >= epoch_us(stops) - epoch_us(starts)), max(us)) AS width
    FROM settings, widths GROUP BY ALL
),
shown AS (
    SELECT *, epoch_us(scored_at) // width AS bucket
    FROM documents JOIN views ON scored_at BETWEEN starts AND stops
),
buckets AS (
    SELECT view_name,
        unnest(generate_series(epoch_us(starts) // width, epoch_us(stops) // width)) AS bucket
    FROM views
),
charts AS (
    SELECT view_name, if(fuel = 'Benzina', 'petrol_', 'diesel_') || metric AS panel, bucket, amount
    FROM (
        SELECT view_name, fuel, bucket, {LAST_VALUES}
        FROM shown WHERE fuel IN ('Benzina', 'Gasolio') GROUP BY ALL
    ) UNPIVOT (amount FOR metric IN (price, prediction))
    UNION ALL SELECT view_name, 'records', bucket, nullif(count(doc_id), 0)
    FROM buckets LEFT JOIN shown USING (view_name, bucket) GROUP BY ALL
),
terms AS (
    SELECT view_name, field, term, count(*) AS documents,
        row_number() OVER (PARTITION BY view_name, field ORDER BY term) AS place
    FROM shown UNPIVOT (term FOR field IN (municipality, brand)) GROUP BY view_name, field, term
),
points AS (
    FROM shown WHERE lon_lat[1] BETWEEN west AND east AND lon_lat[2] BETWEEN south AND north
),
panels AS (
    SELECT view_name, panel, strftime(make_timestamp(bucket * width), '%Y-%m-%d %H:%M:%S') AS label,
        amount
    FROM charts JOIN views USING (view_name)
    UNION ALL SELECT view_name, 'municipalities', term, documents
    FROM terms WHERE field = 'municipality' AND place <= 59
    UNION ALL SELECT view_name, 'brands', term, 1 FROM terms WHERE field = 'brand' AND place <= 30
    UNION ALL SELECT view_name, 'map', 'points', count(doc_id)
    FROM views LEFT JOIN points USING (view_name) GROUP BY view_name
)
SELECT view_name, panel, label, width // 1000000 AS bucket_seconds, amount
FROM panels JOIN views USING (view_name)
"""

_WORD_PATTERN = r"'[\p{L}\p{M}\p{Nd}]+'"

SEARCH_STATIONS = f"""
WITH {DOCUMENTS},
searches(search_text) AS (
    VALUES ('stazione nord'), ('LOCALITÀ'), ('Carburanti S.r.l.'), ('lavaggio bar')
)
SELECT search_text, station_id, count(*) OVER found AS documents, manager, station_name, address,
    municipality, scored_at
FROM documents JOIN searches ON list_has_all(
    regexp_extract_all(lower(concat_ws(' ', manager, station_name, address)), {_WORD_PATTERN}),
    regexp_extract_all(lower(search_text), {_WORD_PATTERN})
)
WINDOW found AS (PARTITION BY search_text, station_id)
QUALIFY row_number() OVER (found ORDER BY scored_at DESC, doc_id DESC) = 1
"""

EXPECTED_PRICE_DROPS = f"""
WITH {DOCUMENTS},
latest AS (
    FROM documents QUALIFY row_number() OVER (
        PARTITION BY station_id, fuel ORDER BY snapshot_date DESC, scored_at DESC, doc_id
    ) = 1
)
SELECT fuel, (row_number() OVER by_drop)::INT AS place, station_id, municipality, snapshot_date,
    price, prediction, price - prediction AS expected_drop
FROM latest WHERE isfinite(price) AND isfinite(prediction) AND prediction < price
WINDOW by_drop AS (PARTITION BY fuel ORDER BY price - prediction DESC, station_id)
QUALIFY place <= 10
"""

APPROX_FREQUENT_TERMS = f"""
WITH {DOCUMENTS}
SELECT field, term, count(*) AS documents,
    (sum(count(*)) OVER (PARTITION BY field))::BIGINT AS field_total
FROM documents UNPIVOT (term FOR field IN (station_id, brand, municipality))
GROUP BY field, term QUALIFY 100 * count(*) >= field_total
"""

MERGE_SERVING_INDICES = f"""
WITH {DOCUMENTS}
SELECT doc_id, index_name, snapshot_date, station_id, fuel, price, prediction, scored_at,
    count(*) OVER same_price AS copies
FROM documents WINDOW same_price AS (PARTITION BY snapshot_date, station_id, fuel, price)
QUALIFY row_number() OVER (same_price ORDER BY scored_at, doc_id) = 1
"""
