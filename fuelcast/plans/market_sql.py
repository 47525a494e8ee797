"""DuckDB SQL for the market queries."""

from fuelcast.plans.shared_sql import DAILY, HAS_POSITION, STATIONS

# Stations within 3 km of each other differ by less than 0.03 degrees of latitude.
_DISTANCES = f"""{STATIONS},
placed AS (SELECT station_id, lat, lon FROM stations WHERE {HAS_POSITION}),
distances AS (
    SELECT a.station_id, b.station_id AS other_id, 2 * 6371 * asin(sqrt(least(1,
        sin(radians(b.lat - a.lat) / 2) ** 2
        + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2
    ))) AS distance_km
    FROM placed AS a JOIN placed AS b
        ON b.lat BETWEEN a.lat - 0.03 AND a.lat + 0.03 AND a.station_id <> b.station_id
)"""

PROVINCE_PRICE_INDEX = f"""
WITH {DAILY},{STATIONS}
SELECT snapshot_date, province, fuel, count(*) AS stations, min(price) AS min_price,
    max(price) AS max_price, avg(price) AS mean_price, median(price) AS median_price
FROM daily JOIN stations USING (station_id) WHERE province IS NOT NULL GROUP BY ALL
"""

CHEAPEST_STATIONS = f"""
WITH {DAILY},{STATIONS}
SELECT snapshot_date, province, fuel, (row_number() OVER by_price)::INT AS place, station_id, price,
    brand, municipality
FROM daily JOIN stations USING (station_id) WHERE station_type = 'Stradale' AND province IS NOT NULL
WINDOW by_price AS (PARTITION BY snapshot_date, province, fuel ORDER BY price, station_id)
QUALIFY place <= 5
"""

BRAND_PRICE_LEVEL = f"""
WITH {DAILY},{STATIONS},
ratios AS (
    SELECT upper(trim(brand, ' ')) AS brand, fuel, station_id,
        price / avg(price) OVER (PARTITION BY snapshot_date, province, fuel) AS ratio
    FROM daily JOIN stations USING (station_id) WHERE province IS NOT NULL
)
SELECT brand, fuel, count(DISTINCT station_id) AS stations, count(*) AS prices,
    avg(ratio) AS price_level
FROM ratios WHERE brand <> '' GROUP BY ALL
"""

ATTENDED_SERVICE_PREMIUM = f"""
WITH {STATIONS},
prices AS (
    SELECT snapshot_date, station_id, fuel, is_self, arg_min(price, line_no) AS price
    FROM price_reports WHERE fuel IN ('Benzina', 'Gasolio') AND isfinite(price) AND price > 0
    GROUP BY ALL
)
SELECT brand, fuel, count(*) AS matches,
    count(*) FILTER (attended.price > unattended.price) AS dearer,
    avg(unattended.price) AS mean_self, avg(attended.price) AS mean_attended
FROM (FROM prices WHERE is_self = 1) AS unattended
JOIN (FROM prices WHERE is_self = 0) AS attended USING (snapshot_date, station_id, fuel)
JOIN stations USING (station_id) WHERE brand IS NOT NULL GROUP BY ALL
"""

MOTORWAY_PREMIUM = f"""
WITH {DAILY},{STATIONS}
SELECT date_trunc('week', snapshot_date)::DATE AS week_start, fuel,
    count(*) FILTER (station_type = 'Stradale') AS road_prices,
    count(*) FILTER (station_type = 'Autostradale') AS motorway_prices,
    avg(price) FILTER (station_type = 'Stradale') AS road_mean,
    avg(price) FILTER (station_type = 'Autostradale') AS motorway_mean,
    motorway_mean / road_mean AS ratio
FROM daily JOIN stations USING (station_id) WHERE station_type IN ('Stradale', 'Autostradale')
GROUP BY week_start, fuel
"""

PRICE_SPELLS = f"""
WITH {DAILY},
places AS (
    SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS place
    FROM (SELECT DISTINCT snapshot_date FROM price_reports)
),
runs AS (
    SELECT *, place - row_number() OVER (PARTITION BY station_id, fuel, price ORDER BY place) AS run
    FROM daily JOIN places USING (snapshot_date)
)
SELECT station_id, fuel, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
    count(*) AS snapshots, price,
    lag(price) OVER (PARTITION BY station_id, fuel ORDER BY min(place)) AS previous_price
FROM runs GROUP BY station_id, fuel, price, run
"""

ROLLING_PRICE_STATS = f"""
WITH {DAILY}
SELECT today.*, count(*) AS n, avg(earlier.price) AS mean_price, min(earlier.price) AS min_price,
    max(earlier.price) AS max_price
FROM daily AS today JOIN daily AS earlier USING (station_id, fuel)
WHERE today.snapshot_date - earlier.snapshot_date BETWEEN 0 AND 6 GROUP BY ALL
"""

FILLED_DAILY_PRICES = f"""
WITH {DAILY},
days AS (
    SELECT station_id, fuel,
        unnest(generate_series(min(snapshot_date), max(snapshot_date), INTERVAL 1 DAY))::DATE
            AS price_date
    FROM daily GROUP BY station_id, fuel
)
SELECT days.*, price, (price_date - snapshot_date)::INT AS age_days
FROM days ASOF JOIN daily
    ON days.station_id = daily.station_id AND days.fuel = daily.fuel AND price_date >= snapshot_date
"""

CHEAPER_STATION_NEARBY = f"""
WITH {DAILY},{_DISTANCES},
latest AS (
    SELECT station_id, fuel, arg_max(price, snapshot_date) AS price
    FROM daily SEMI JOIN placed USING (station_id) GROUP BY ALL
),
nearby AS (
    SELECT distances.*, fuel, price AS other_price
    FROM distances JOIN latest ON latest.station_id = other_id WHERE distance_km <= 3
)
SELECT station_id, fuel, price, count(other_id) AS rivals,
    first(other_id ORDER BY distance_km, other_id) FILTER (other_price < price)
        AS cheaper_station_id,
    first(other_price ORDER BY distance_km, other_id) FILTER (other_price < price) AS cheaper_price,
    min(distance_km) FILTER (other_price < price) AS distance_km
FROM latest LEFT JOIN nearby USING (station_id, fuel) GROUP BY station_id, fuel, price
"""

LOCAL_MARKETS = f"""
WITH RECURSIVE {_DISTANCES},
links AS MATERIALIZED (SELECT station_id, other_id FROM distances WHERE distance_km <= 1),
reached AS (
    SELECT station_id, station_id AS origin FROM placed
    UNION SELECT other_id, origin FROM reached JOIN links USING (station_id) WHERE origin < other_id
)
SELECT station_id, min(origin) AS market_id, count(*) OVER (PARTITION BY min(origin)) AS market_size
FROM reached GROUP BY station_id
"""
