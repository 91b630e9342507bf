"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each constant is a complete query over the landing tables registered as
views under their own names.  They are written independently of the Spark
code -- string functions, CASE and FILTER clauses instead of the DataFrame
operators -- and serve as test oracles for the jobs of the same name.
Shares use integer arithmetic for exact half-away-from-zero rounding.
"""

# Landing files -> discovered files -> raw summary rows -> staged rows -> fact rows.
LISTING_FACT_CTES = r"""
WITH files AS (
  SELECT f.*,
         regexp_extract(source_file, '^vis/(.+)-(\d{4}-\d{2}-\d{2})-listings\.csv$', 1) AS s_slug,
         regexp_extract(source_file, '^vis/(.+)-(\d{4}-\d{2}-\d{2})-listings\.csv$', 2) AS s_date_text,
         lower(regexp_extract(source_file, '^detail/([^/]+)/(\d{4}-\d{2}-\d{2})/listings\.csv\.gz$', 1)) AS d_folder,
         regexp_extract(source_file, '^detail/([^/]+)/(\d{4}-\d{2}-\d{2})/listings\.csv\.gz$', 2) AS d_date_text
  FROM snapshot_files f
),
classified AS (
  SELECT f.source_file, f.subdistrict_from, f.header,
         CASE WHEN f.manifest_city IS NOT NULL AND f.manifest_date IS NOT NULL THEN 'summary'
              WHEN s.city IS NOT NULL AND strftime(try_strptime(f.s_date_text, '%Y-%m-%d'), '%Y-%m-%d') = f.s_date_text THEN 'summary'
              WHEN d.city IS NOT NULL AND strftime(try_strptime(f.d_date_text, '%Y-%m-%d'), '%Y-%m-%d') = f.d_date_text THEN 'detail'
         END AS kind,
         CASE WHEN f.manifest_city IS NOT NULL AND f.manifest_date IS NOT NULL THEN f.manifest_city
              WHEN s.city IS NOT NULL THEN s.city ELSE d.city END AS city,
         CASE WHEN f.manifest_city IS NOT NULL AND f.manifest_date IS NOT NULL THEN f.manifest_date
              WHEN s.city IS NOT NULL THEN CAST(try_strptime(f.s_date_text, '%Y-%m-%d') AS DATE)
              ELSE CAST(try_strptime(f.d_date_text, '%Y-%m-%d') AS DATE) END AS snapshot_date
  FROM files f
  LEFT JOIN city_slugs s ON f.s_slug <> '' AND s.slug = f.s_slug
  LEFT JOIN city_slugs d ON f.d_folder <> '' AND lower(d.city) = f.d_folder
),
discovered AS (
  SELECT * FROM classified WHERE kind IS NOT NULL AND city IS NOT NULL AND snapshot_date IS NOT NULL
),
summary_files AS (
  SELECT source_file, subdistrict_from,
         list_transform(header, lambda h: lower(trim(h))) AS hdr
  FROM discovered WHERE kind = 'summary'
),
raw AS (
  SELECT
    CASE WHEN list_contains(f.hdr, 'id') THEN r.listing_id END AS listing_id,
    r.city, r.snapshot_date, r.source_file,
    CASE WHEN list_contains(f.hdr, 'name') THEN r.name END AS listing_name,
    CASE WHEN list_contains(f.hdr, 'host_id') THEN r.host_id END AS host_id,
    CASE WHEN list_contains(f.hdr, 'host_name') THEN r.host_name END AS host_name,
    CASE WHEN list_contains(f.hdr, 'neighbourhood_group') THEN nullif(trim(r.neighbourhood_group), '') END AS district,
    CASE WHEN f.subdistrict_from = 'neighbourhood_cleansed' THEN
              CASE WHEN list_contains(f.hdr, 'neighbourhood_cleansed') THEN nullif(trim(r.neighbourhood_cleansed), '') END
         WHEN f.subdistrict_from = 'neighbourhood' OR f.subdistrict_from IS NULL THEN
              CASE WHEN list_contains(f.hdr, 'neighbourhood') THEN nullif(trim(r.neighbourhood), '') END
    END AS subdistrict,
    CASE WHEN list_contains(f.hdr, 'latitude') THEN r.latitude END AS latitude,
    CASE WHEN list_contains(f.hdr, 'longitude') THEN r.longitude END AS longitude,
    CASE WHEN list_contains(f.hdr, 'room_type') THEN nullif(trim(r.room_type), '') END AS room_type,
    CASE WHEN list_contains(f.hdr, 'price') THEN
         TRY_CAST(nullif(regexp_replace(r.price, '[^0-9.]', '', 'g'), '') AS DOUBLE) END AS price_eur,
    CASE WHEN list_contains(f.hdr, 'minimum_nights') THEN r.minimum_nights END AS min_nights,
    CASE WHEN list_contains(f.hdr, 'number_of_reviews') THEN r.number_of_reviews END AS review_count,
    CASE WHEN list_contains(f.hdr, 'last_review') THEN r.last_review END AS last_review_date,
    CASE WHEN list_contains(f.hdr, 'reviews_per_month') THEN r.reviews_per_month END AS reviews_per_month,
    CASE WHEN list_contains(f.hdr, 'calculated_host_listings_count') THEN r.calculated_host_listings_count END AS host_listings_count,
    CASE WHEN list_contains(f.hdr, 'availability_365') THEN r.availability_365 END AS availability_365,
    CASE WHEN list_contains(f.hdr, 'number_of_reviews_ltm') THEN r.number_of_reviews_ltm END AS reviews_ltm,
    CASE WHEN list_contains(f.hdr, 'license') THEN nullif(trim(r.license), '') END AS license
  FROM listing_rows r JOIN summary_files f ON r.source_file = f.source_file
),
staged AS (
  SELECT raw.*,
         coalesce(district, subdistrict) AS analysis_district,
         CASE WHEN district IS NOT NULL THEN 'neighbourhood_group' ELSE 'neighbourhood' END AS analysis_level,
         rt.room_type_label, rt.room_category,
         price_eur IS NOT NULL AS has_price,
         raw.room_type = 'Entire home/apt' AS is_entire_home,
         coalesce(host_listings_count, 0) > 1 AS is_commercial_host
  FROM raw LEFT JOIN room_types rt ON raw.room_type = rt.room_type
),
fact AS (
  SELECT city || '|' || strftime(snapshot_date, '%Y-%m-%d') || '|' || CAST(listing_id AS VARCHAR) AS listing_snapshot_key,
         city || '|' || coalesce(analysis_district, 'unbekannt') AS district_key,
         listing_id, city, snapshot_date, analysis_district AS district, subdistrict, analysis_level,
         room_type, room_type_label, room_category, is_entire_home, is_commercial_host, host_id,
         host_listings_count, price_eur, has_price, price_eur > 1000 AS is_price_outlier,
         min_nights, availability_365, review_count, reviews_ltm, reviews_per_month, last_review_date,
         latitude, longitude
  FROM staged
)
"""

DISCOVER_SNAPSHOT_FILES = LISTING_FACT_CTES + """
SELECT source_file, kind, city, snapshot_date, subdistrict_from FROM discovered
"""

LOAD_SUMMARY_SNAPSHOTS = LISTING_FACT_CTES + "SELECT * FROM raw"

STAGE_LISTINGS = LISTING_FACT_CTES + """
SELECT listing_id, city, snapshot_date, source_file, listing_name, host_id, host_name, district, subdistrict,
       analysis_district, analysis_level, latitude, longitude, room_type, room_type_label, room_category,
       price_eur, has_price, min_nights, review_count, last_review_date, reviews_per_month, host_listings_count,
       availability_365, reviews_ltm, license, is_entire_home, is_commercial_host
FROM staged
"""

BUILD_LISTING_FACT = LISTING_FACT_CTES + "SELECT * FROM fact"

# Exact half-away-from-zero share of two non-negative counts, 4 decimals.
_SHARE4 = "((2 * ({a}) * 10000 + ({b})) // (2 * ({b}))) / 10000.0"


def _share4(a: str, b: str) -> str:
    return f"CASE WHEN ({b}) = 0 THEN NULL ELSE {_SHARE4.format(a=a, b=b)} END"


DISTRICT_KPIS = LISTING_FACT_CTES + f"""
SELECT district_key, city, district, snapshot_date,
       count(*) AS listing_count,
       count(*) FILTER (WHERE is_entire_home) AS entire_home_count,
       {_share4("count(*) FILTER (WHERE is_entire_home)", "count(*)")} AS entire_home_share,
       count(*) FILTER (WHERE has_price) AS listings_with_price,
       {_share4("count(*) FILTER (WHERE has_price)", "count(*)")} AS price_coverage_share,
       round(CAST(median(price_eur) FILTER (WHERE has_price AND NOT is_price_outlier) AS DECIMAL(28,6)), 2)::DOUBLE AS median_price_eur,
       round(sum(CAST(price_eur AS DECIMAL(28,12))) FILTER (WHERE has_price AND NOT is_price_outlier)
             / count(price_eur) FILTER (WHERE has_price AND NOT is_price_outlier), 2)::DOUBLE AS avg_price_eur,
       count(*) FILTER (WHERE is_price_outlier) AS price_outlier_count,
       CASE WHEN count(availability_365) = 0 THEN NULL ELSE
            ((2 * sum(availability_365) * 10 + count(availability_365)) // (2 * count(availability_365))) / 10.0 END AS avg_availability_365,
       CASE WHEN count(reviews_ltm) = 0 THEN NULL ELSE
            ((2 * sum(reviews_ltm) * 10 + count(reviews_ltm)) // (2 * count(reviews_ltm))) / 10.0 END AS avg_reviews_ltm,
       count(DISTINCT host_id) AS host_count,
       count(DISTINCT host_id) FILTER (WHERE is_commercial_host) AS commercial_host_count,
       {_share4("count(DISTINCT host_id) FILTER (WHERE is_commercial_host)", "count(DISTINCT host_id)")} AS commercial_host_share,
       {_share4("count(*) FILTER (WHERE is_commercial_host)", "count(*)")} AS listings_from_commercial_hosts_share
FROM fact
GROUP BY district_key, city, district, snapshot_date
"""

DISTRICT_PRICE_TREND = DISTRICT_KPIS.replace(
    LISTING_FACT_CTES, LISTING_FACT_CTES.rstrip() + ",\nkpis AS (", 1
).rstrip() + """
)
SELECT city, district, snapshot_date, median_price_eur, listing_count, listings_with_price,
       lag(median_price_eur) OVER w AS previous_median_price_eur,
       lag(snapshot_date) OVER w AS previous_snapshot_date,
       round(CAST(median_price_eur AS DECIMAL(24,6)) - CAST(lag(median_price_eur) OVER w AS DECIMAL(24,6)), 2)::DOUBLE
         AS price_change_eur,
       CASE WHEN lag(median_price_eur) OVER w = 0 THEN NULL ELSE
         round((CAST(median_price_eur AS DECIMAL(24,6)) - CAST(lag(median_price_eur) OVER w AS DECIMAL(24,6)))
               / CAST(lag(median_price_eur) OVER w AS DECIMAL(24,6)), 4)::DOUBLE END AS price_change_share
FROM kpis
WHERE median_price_eur IS NOT NULL
WINDOW w AS (PARTITION BY city, district ORDER BY snapshot_date)
"""

MEDIAN_PRICE = LISTING_FACT_CTES + """
SELECT city, district, snapshot_date,
       count(*) FILTER (WHERE has_price AND NOT is_price_outlier) AS usable_count,
       median(price_eur) FILTER (WHERE has_price AND NOT is_price_outlier) AS median_all,
       count(*) FILTER (WHERE has_price AND NOT is_price_outlier AND is_entire_home) AS usable_entire_count,
       median(price_eur) FILTER (WHERE has_price AND NOT is_price_outlier AND is_entire_home) AS median_entire
FROM fact GROUP BY city, district, snapshot_date
"""

PRICE_COVERAGE = LISTING_FACT_CTES + """
SELECT city, district, snapshot_date, count(*) AS row_count,
       count(*) FILTER (WHERE has_price) AS priced_count,
       (count(*) FILTER (WHERE has_price)) / count(*) AS coverage_share,
       count(*) FILTER (WHERE is_price_outlier) AS outlier_count
FROM fact GROUP BY city, district, snapshot_date
"""

SNAPSHOT_DIMENSION = LISTING_FACT_CTES + """
SELECT row_number() OVER (ORDER BY snapshot_date) AS snapshot_key, snapshot_date,
       ['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'][month(snapshot_date)]
         || ' ' || CAST(year(snapshot_date) AS VARCHAR) AS snapshot_label,
       CAST(year(snapshot_date) AS BIGINT) AS snapshot_year, CAST(quarter(snapshot_date) AS BIGINT) AS snapshot_quarter,
       CAST(month(snapshot_date) AS BIGINT) AS snapshot_month, strftime(snapshot_date, '%Y-%m') AS snapshot_sort
FROM (SELECT DISTINCT snapshot_date FROM fact)
"""

VOLUME_DRIFT = LISTING_FACT_CTES + """
, counts AS (
  SELECT city, snapshot_date, count(*) AS listing_count,
         lag(count(*)) OVER (PARTITION BY city ORDER BY snapshot_date) AS previous_count
  FROM staged GROUP BY city, snapshot_date
)
SELECT city, snapshot_date, listing_count, previous_count,
       sign(listing_count - previous_count)
         * ((2 * abs(listing_count - previous_count) * 10000 + previous_count) // (2 * previous_count)) / 10000.0 AS change_share
FROM counts
WHERE previous_count IS NOT NULL AND abs(listing_count - previous_count) * 100 > 30 * previous_count
"""

ROOM_TYPE_MIX = LISTING_FACT_CTES + """
SELECT city, snapshot_date, room_type, count(*) AS rows,
       count(*) / sum(count(*)) OVER (PARTITION BY city, snapshot_date) AS share
FROM fact GROUP BY city, snapshot_date, room_type
"""

HOST_PORTFOLIO = LISTING_FACT_CTES + """
SELECT city, snapshot_date, host_id, count(DISTINCT listing_id) AS listings, count(*) AS rows,
       max(host_listings_count) AS claimed_max, coalesce(bool_or(is_commercial_host), false) AS commercial
FROM fact WHERE host_id IS NOT NULL GROUP BY city, snapshot_date, host_id
"""

COVERAGE_PROFILE = LISTING_FACT_CTES + f"""
SELECT city, snapshot_date, count(*) AS row_count,
       {_share4("count(price_eur)", "count(*)")} AS price_share,
       {_share4("count(district)", "count(*)")} AS district_share,
       {_share4("count(subdistrict)", "count(*)")} AS subdistrict_share,
       {_share4("count(room_type)", "count(*)")} AS room_type_share,
       {_share4("count(reviews_ltm)", "count(*)")} AS reviews_ltm_share,
       {_share4("count(license)", "count(*)")} AS license_share,
       {_share4("count(availability_365)", "count(*)")} AS availability_share,
       max(price_eur) AS max_price_eur,
       count(*) FILTER (WHERE price_eur > 1000) AS outlier_count
FROM staged GROUP BY city, snapshot_date
"""

DUPLICATE_LISTING_SNAPSHOTS = LISTING_FACT_CTES + """
SELECT city, snapshot_date, listing_id, count(*) AS row_count
FROM staged GROUP BY city, snapshot_date, listing_id HAVING count(*) > 1
"""

CHANGE_VS_PREVIOUS_SNAPSHOT = LISTING_FACT_CTES + """
, m AS (
  SELECT city, district, snapshot_date,
         median(price_eur) FILTER (WHERE has_price AND NOT is_price_outlier) AS median
  FROM fact GROUP BY city, district, snapshot_date
)
SELECT city, district, snapshot_date, median,
       lag(snapshot_date) OVER w AS previous_date, lag(median) OVER w AS previous_median,
       CASE WHEN lag(median) OVER w = 0 THEN NULL ELSE (median - lag(median) OVER w) / lag(median) OVER w END AS change_share
FROM m WINDOW w AS (PARTITION BY city, district ORDER BY snapshot_date)
"""

PRICE_INDEX = LISTING_FACT_CTES + """
, m AS (
  SELECT city, snapshot_date,
         median(price_eur) FILTER (WHERE has_price AND NOT is_price_outlier AND is_entire_home) AS median
  FROM fact GROUP BY city, snapshot_date
), b AS (
  SELECT city, arg_min(median, snapshot_date) AS baseline_median FROM m WHERE median IS NOT NULL GROUP BY city
)
SELECT m.city, m.snapshot_date, m.median, b.baseline_median,
       CASE WHEN b.baseline_median = 0 THEN NULL ELSE m.median / b.baseline_median * 100 END AS price_index,
       CASE WHEN b.baseline_median = 0 THEN NULL ELSE m.median / b.baseline_median - 1 END AS growth
FROM m LEFT JOIN b USING (city)
"""

DETAIL_SUMMARY_RECONCILE = LISTING_FACT_CTES + """
, detail_files AS (
  SELECT regexp_replace(source_file, '/[^/]+$', '') AS folder FROM discovered WHERE kind = 'detail'
), d AS (
  SELECT DISTINCT l.city, l.snapshot_date, l.listing_id
  FROM listing_details l JOIN detail_files f ON l.source_file = f.folder
), s AS (
  SELECT DISTINCT r.city, r.snapshot_date, r.listing_id FROM raw r
  WHERE (r.city, r.snapshot_date) IN (SELECT city, snapshot_date FROM d)
)
SELECT coalesce(d.city, s.city) AS city, coalesce(d.snapshot_date, s.snapshot_date) AS snapshot_date,
       count(*) FILTER (WHERE d.listing_id IS NOT NULL AND s.listing_id IS NOT NULL) AS in_both,
       count(*) FILTER (WHERE d.listing_id IS NULL) AS summary_only,
       count(*) FILTER (WHERE s.listing_id IS NULL) AS detail_only
FROM d FULL JOIN s ON d.city = s.city AND d.snapshot_date = s.snapshot_date AND d.listing_id = s.listing_id
GROUP BY 1, 2
"""

# Query name -> reference SQL.
BY_QUERY = {
    "discover_snapshot_files": DISCOVER_SNAPSHOT_FILES,
    "load_summary_snapshots": LOAD_SUMMARY_SNAPSHOTS,
    "stage_listings": STAGE_LISTINGS,
    "build_listing_fact": BUILD_LISTING_FACT,
    "district_kpis": DISTRICT_KPIS,
    "district_price_trend": DISTRICT_PRICE_TREND,
    "median_price": MEDIAN_PRICE,
    "price_coverage": PRICE_COVERAGE,
    "snapshot_dimension": SNAPSHOT_DIMENSION,
    "volume_drift": VOLUME_DRIFT,
    "room_type_mix": ROOM_TYPE_MIX,
    "host_portfolio": HOST_PORTFOLIO,
    "coverage_profile": COVERAGE_PROFILE,
    "duplicate_listing_snapshots": DUPLICATE_LISTING_SNAPSHOTS,
    "change_vs_previous_snapshot": CHANGE_VS_PREVIOUS_SNAPSHOT,
    "price_index": PRICE_INDEX,
    "detail_summary_reconcile": DETAIL_SUMMARY_RECONCILE,
}

# --- marts ---------------------------------------------------------------------------

_AREA_CTES = LISTING_FACT_CTES.rstrip() + """,
areas AS (
  SELECT city, neighbourhood_group AS district, neighbourhood AS subdistrict FROM area_lists
  WHERE neighbourhood IS NOT NULL AND trim(neighbourhood) <> ''
),
staged_areas AS (
  SELECT city, district, subdistrict, coalesce(district, subdistrict) AS analysis_district FROM areas
  WHERE district IS NOT NULL OR subdistrict IS NOT NULL
),
area_dim AS (
  SELECT a.city || '|' || a.analysis_district AS district_key, a.city, a.analysis_district AS district,
         a.subdistrict_count, c.centroid_latitude, c.centroid_longitude
  FROM (SELECT city, analysis_district, count(DISTINCT subdistrict) AS subdistrict_count
        FROM staged_areas GROUP BY city, analysis_district) a
  LEFT JOIN (SELECT city, analysis_district,
                    round(sum(CAST(latitude AS DECIMAL(28,12))) / count(latitude), 6)::DOUBLE AS centroid_latitude,
                    round(sum(CAST(longitude AS DECIMAL(28,12))) / count(longitude), 6)::DOUBLE AS centroid_longitude
             FROM staged GROUP BY city, analysis_district) c
    ON a.city = c.city AND a.analysis_district = c.analysis_district
)
"""

LOAD_AREA_LISTS = _AREA_CTES + "SELECT city, district, subdistrict FROM areas"

STAGE_AREAS = _AREA_CTES + "SELECT * FROM staged_areas"

AREA_DIMENSION = _AREA_CTES + "SELECT * FROM area_dim"


def _round1_mean(col: str, pred: str = "TRUE") -> str:
    s = f"sum({col}) FILTER (WHERE {pred})"
    n = f"count({col}) FILTER (WHERE {pred})"
    return f"CASE WHEN {n} = 0 THEN NULL ELSE ((2 * {s} * 10 + {n}) // (2 * {n})) / 10.0 END"


AVAILABILITY_PROFILE = DISTRICT_KPIS.replace(
    LISTING_FACT_CTES, LISTING_FACT_CTES.rstrip() + ",\nkpis AS (", 1
).rstrip() + f"""
), shape AS (
  SELECT district_key, city, district, snapshot_date,
         count(*) FILTER (WHERE availability_365 > 0) AS avail_active_count,
         {_round1_mean("availability_365", "availability_365 > 0")} AS avail_mean_active,
         round(CAST(median(availability_365) AS DECIMAL(20,2)), 1)::DOUBLE AS avail_median_all,
         {_share4("count(*) FILTER (WHERE availability_365 = 0)", "count(*)")} AS share_blocked,
         {_share4("count(*) FILTER (WHERE availability_365 BETWEEN 1 AND 89)", "count(*)")} AS share_1_89,
         {_share4("count(*) FILTER (WHERE availability_365 BETWEEN 90 AND 299)", "count(*)")} AS share_90_299,
         {_share4("count(*) FILTER (WHERE availability_365 >= 300)", "count(*)")} AS share_300plus
  FROM fact GROUP BY district_key, city, district, snapshot_date
)
SELECT row_number() OVER (ORDER BY k.district_key, k.snapshot_date) AS district_snapshot_id,
       k.district_key, k.city, k.district, k.snapshot_date,
       ['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'][month(k.snapshot_date)]
         || ' ' || CAST(year(k.snapshot_date) AS VARCHAR) AS snapshot_label,
       k.listing_count AS avail_base_count, s.avail_active_count, k.avg_availability_365 AS avail_mean_all,
       s.avail_median_all, s.avail_mean_active, s.share_blocked, s.share_1_89, s.share_90_299, s.share_300plus,
       k.listings_with_price, k.price_coverage_share, k.median_price_eur, k.avg_price_eur
FROM kpis k JOIN shape s
  ON k.district_key = s.district_key AND k.snapshot_date = s.snapshot_date
 AND k.city = s.city AND k.district IS NOT DISTINCT FROM s.district
"""

CITY_KPIS = LISTING_FACT_CTES + f"""
SELECT city, snapshot_date, count(*) AS listing_count,
       {_share4("count(*) FILTER (WHERE is_entire_home)", "count(*)")} AS entire_home_share,
       count(*) FILTER (WHERE has_price) AS listings_with_price,
       {_share4("count(*) FILTER (WHERE has_price)", "count(*)")} AS price_coverage_share,
       round(CAST(median(price_eur) FILTER (WHERE has_price AND NOT is_price_outlier) AS DECIMAL(28,6)), 2)::DOUBLE AS median_price_eur,
       round(sum(CAST(price_eur AS DECIMAL(28,12))) FILTER (WHERE has_price AND NOT is_price_outlier)
             / count(price_eur) FILTER (WHERE has_price AND NOT is_price_outlier), 2)::DOUBLE AS avg_price_eur,
       count(*) FILTER (WHERE is_price_outlier) AS price_outlier_count,
       count(DISTINCT host_id) AS host_count,
       {_share4("count(DISTINCT host_id) FILTER (WHERE is_commercial_host)", "count(DISTINCT host_id)")} AS commercial_host_share
FROM fact GROUP BY city, snapshot_date
"""

# --- measures ------------------------------------------------------------------------

_USABLE = "has_price AND NOT is_price_outlier"
_ENTIRE = "has_price AND NOT is_price_outlier AND is_entire_home"

_CITY_MEDIANS = LISTING_FACT_CTES.rstrip() + f""",
em AS (
  SELECT city, snapshot_date, median(price_eur) FILTER (WHERE {_ENTIRE}) AS median
  FROM fact GROUP BY city, snapshot_date
),
base AS (
  SELECT city, min(snapshot_date) AS baseline_date, arg_min(median, snapshot_date) AS baseline_median
  FROM em WHERE median IS NOT NULL GROUP BY city
),
cities AS (SELECT DISTINCT city FROM fact)
"""

PRICE_BASELINE = _CITY_MEDIANS + """
SELECT c.city, b.baseline_date, b.baseline_median, e.start_date AS pinned_date, m.median AS pinned_median
FROM cities c LEFT JOIN base b USING (city)
LEFT JOIN index_endpoints e ON e.city = c.city
LEFT JOIN em m ON m.city = c.city AND m.snapshot_date = e.start_date
"""

ANNUALIZED_PRICE_INDEX = _CITY_MEDIANS + """
SELECT m.city, m.snapshot_date, m.median, b.baseline_date,
       (m.snapshot_date - b.baseline_date) / 365.25 AS years,
       CASE WHEN (m.snapshot_date - b.baseline_date) > 0 AND m.median IS NOT NULL
            THEN pow(m.median / b.baseline_median, 1.0 / ((m.snapshot_date - b.baseline_date) / 365.25)) * 100 END
         AS annual_index
FROM em m LEFT JOIN base b USING (city)
"""

PRICE_CAGR = _CITY_MEDIANS + """
, span AS (
  SELECT city, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date,
         arg_min(median, snapshot_date) AS first_median, arg_max(median, snapshot_date) AS last_median
  FROM em WHERE median IS NOT NULL GROUP BY city
)
SELECT c.city, first_date, last_date, first_median, last_median, (last_date - first_date) / 365.25 AS years,
       CASE WHEN (last_date - first_date) > 0 AND first_median > 0
            THEN pow(last_median / first_median, 1.0 / ((last_date - first_date) / 365.25)) - 1 END AS cagr
FROM cities c LEFT JOIN span USING (city)
"""

PRICE_CAGR_PINNED = _CITY_MEDIANS + """
, span AS (
  SELECT city, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date
  FROM em WHERE median IS NOT NULL GROUP BY city
), ends AS (
  SELECT c.city,
         CASE WHEN e.city IS NOT NULL THEN e.start_date ELSE s.first_date END AS start_date,
         CASE WHEN e.city IS NOT NULL THEN e.end_date ELSE s.last_date END AS end_date
  FROM cities c LEFT JOIN span s USING (city) LEFT JOIN index_endpoints e ON e.city = c.city
)
SELECT x.city, x.start_date, x.end_date, a.median AS start_median, z.median AS end_median,
       (x.end_date - x.start_date) / 365.25 AS years,
       CASE WHEN (x.end_date - x.start_date) > 0 AND a.median > 0 AND z.median IS NOT NULL
            THEN pow(z.median / a.median, 1.0 / ((x.end_date - x.start_date) / 365.25)) - 1 END AS cagr
FROM ends x LEFT JOIN em a ON a.city = x.city AND a.snapshot_date = x.start_date
LEFT JOIN em z ON z.city = x.city AND z.snapshot_date = x.end_date
"""

CHANGE_TO_DATE_RANGE = _CITY_MEDIANS + f"""
, firsts AS (SELECT city, min(snapshot_date) AS first_date FROM em GROUP BY city),
pooled AS (
  SELECT city, median(price_eur) FILTER (WHERE {_ENTIRE} AND snapshot_date BETWEEN DATE '2026-06-01' AND DATE '2026-06-30')
           AS range_median
  FROM fact GROUP BY city
)
SELECT p.city, p.range_median, f.first_date, m.median AS first_median,
       CASE WHEN m.median <> 0 THEN p.range_median / m.median - 1 END AS change_share
FROM pooled p JOIN firsts f USING (city) LEFT JOIN em m ON m.city = f.city AND m.snapshot_date = f.first_date
"""

FIRST_TO_LAST_CHANGE = LISTING_FACT_CTES + f"""
, dm AS (
  SELECT city, district, snapshot_date, median(price_eur) FILTER (WHERE {_ENTIRE}) AS median
  FROM fact GROUP BY city, district, snapshot_date
), ends AS (
  SELECT city, district, min(snapshot_date) AS first_date, max(snapshot_date) AS last_date FROM dm GROUP BY city, district
)
SELECT e.city, e.district, e.first_date, e.last_date, a.median AS first_median, z.median AS last_median,
       CASE WHEN a.median <> 0 THEN z.median / a.median - 1 END AS change_share
FROM ends e
LEFT JOIN dm a ON a.city = e.city AND a.district IS NOT DISTINCT FROM e.district AND a.snapshot_date = e.first_date
LEFT JOIN dm z ON z.city = e.city AND z.district IS NOT DISTINCT FROM e.district AND z.snapshot_date = e.last_date
"""

PERIOD_PRICE_GAP = LISTING_FACT_CTES + f"""
, g AS (
  SELECT city, district,
         median(price_eur) FILTER (WHERE {_ENTIRE} AND year(snapshot_date) = 2026 AND month(snapshot_date) = 3) AS median_a,
         median(price_eur) FILTER (WHERE {_ENTIRE} AND year(snapshot_date) = 2026 AND month(snapshot_date) = 6) AS median_b
  FROM fact
  WHERE year(snapshot_date) = 2026 AND month(snapshot_date) IN (3, 6)
  GROUP BY city, district
)
SELECT city, district, median_a, median_b, median_b - median_a AS gap_abs,
       CASE WHEN median_a <> 0 THEN median_b / median_a - 1 END AS gap_rel
FROM g
"""

TOP_GAP_MOVERS = PERIOD_PRICE_GAP.replace(
    "SELECT city, district, median_a, median_b, median_b - median_a AS gap_abs,",
    ", gaps AS (SELECT city, district, median_a, median_b, median_b - median_a AS gap_abs,", 1
).rstrip() + """
)
SELECT city, district, median_a, median_b, gap_abs, rnk AS rank FROM (
  SELECT *, rank() OVER (PARTITION BY city ORDER BY abs(gap_abs) DESC) AS rnk FROM gaps WHERE gap_abs IS NOT NULL
) WHERE rnk <= 5
"""

LATEST_SNAPSHOT_GAP = LISTING_FACT_CTES + f"""
, ranked AS (
  SELECT city, snapshot_date, dense_rank() OVER (PARTITION BY city ORDER BY snapshot_date DESC) AS r
  FROM (SELECT DISTINCT city, snapshot_date FROM fact)
), marks AS (
  SELECT city, max(snapshot_date) FILTER (WHERE r = 1) AS last_date, max(snapshot_date) FILTER (WHERE r = 2) AS prev_date
  FROM ranked GROUP BY city
)
SELECT f.city, f.district, m.last_date, m.prev_date,
       median(f.price_eur) FILTER (WHERE {_ENTIRE} AND f.snapshot_date = m.last_date) AS last_median,
       median(f.price_eur) FILTER (WHERE {_ENTIRE} AND f.snapshot_date = m.prev_date) AS prev_median,
       median(f.price_eur) FILTER (WHERE {_ENTIRE} AND f.snapshot_date = m.last_date)
         - median(f.price_eur) FILTER (WHERE {_ENTIRE} AND f.snapshot_date = m.prev_date) AS gap
FROM fact f JOIN marks m USING (city)
GROUP BY f.city, f.district, m.last_date, m.prev_date
"""

LATEST_SNAPSHOT_SUMMARY = LISTING_FACT_CTES + f"""
, latest AS (SELECT city, max(snapshot_date) AS latest_date FROM fact GROUP BY city)
SELECT l.city, l.latest_date,
       count(*) FILTER (WHERE is_entire_home) AS entire_count,
       count(*) FILTER (WHERE {_ENTIRE}) AS usable_entire_count,
       CASE WHEN count(*) FILTER (WHERE is_entire_home) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE {_ENTIRE})) / (count(*) FILTER (WHERE is_entire_home)) END AS usable_share,
       'Stand ' || ['Januar','Februar','März','April','Mai','Juni','Juli','August','September','Oktober','November','Dezember'][month(l.latest_date)]
         || ' ' || CAST(year(l.latest_date) AS VARCHAR) AS caption
FROM fact f JOIN latest l ON f.city = l.city AND f.snapshot_date = l.latest_date
GROUP BY l.city, l.latest_date
"""

_ELIGIBLE = LISTING_FACT_CTES.rstrip() + f""",
elig AS (
  SELECT city, snapshot_date, district, median(price_eur) FILTER (WHERE {_USABLE}) AS median,
         count(*) FILTER (WHERE has_price) AS priced
  FROM fact WHERE district IS NOT NULL GROUP BY city, snapshot_date, district
  HAVING median(price_eur) FILTER (WHERE {_USABLE}) IS NOT NULL AND count(*) FILTER (WHERE has_price) >= 30
)
"""


def _amount(col: str) -> str:
    return f"replace(format('{{:,}}', CAST(round({col}) AS BIGINT)), ',', '.') || ' €'"


EXTREME_DISTRICTS = _ELIGIBLE + f"""
, ext AS (
  SELECT city, snapshot_date, max(median) AS hi, min(median) AS lo FROM elig GROUP BY city, snapshot_date
), labels AS (
  SELECT e.city, e.snapshot_date,
         string_agg(CASE WHEN g.median = e.hi THEN g.district END, ' / ' ORDER BY g.district) AS dearest, e.hi,
         string_agg(CASE WHEN g.median = e.lo THEN g.district END, ' / ' ORDER BY g.district) AS cheapest, e.lo
  FROM ext e JOIN elig g ON g.city = e.city AND g.snapshot_date = e.snapshot_date
  GROUP BY e.city, e.snapshot_date, e.hi, e.lo
)
SELECT city, snapshot_date, dearest, hi AS dearest_median, dearest || ' ' || {_amount("hi")} AS dearest_label,
       cheapest, lo AS cheapest_median, cheapest || ' ' || {_amount("lo")} AS cheapest_label
FROM labels
"""

DISTRICT_RANKING_TOP5 = _ELIGIBLE + """
, spread AS (SELECT city, snapshot_date, max(median) - min(median) AS spread FROM elig GROUP BY city, snapshot_date),
ranked AS (
  SELECT city, snapshot_date, 'top' AS direction, rank() OVER (PARTITION BY city, snapshot_date ORDER BY median DESC) AS rank,
         district, median FROM elig
  UNION ALL
  SELECT city, snapshot_date, 'bottom', rank() OVER (PARTITION BY city, snapshot_date ORDER BY median ASC), district, median FROM elig
)
SELECT r.city, r.snapshot_date, r.direction, r.rank, r.district, r.median, s.spread
FROM ranked r JOIN spread s USING (city, snapshot_date) WHERE r.rank <= 5
"""

POOLED_VS_SNAPSHOT = LISTING_FACT_CTES + f"""
, p AS (
  SELECT city, district, median(price_eur) FILTER (WHERE {_USABLE}) AS pooled_median,
         median(price_eur) FILTER (WHERE {_USABLE} AND year(snapshot_date) = 2026 AND month(snapshot_date) = 6) AS period_median,
         (count(*) FILTER (WHERE year(snapshot_date) = 2026 AND month(snapshot_date) = 6)) / count(*) AS period_row_share
  FROM fact GROUP BY city, district
)
SELECT city, district, pooled_median,
       CASE WHEN pooled_median IS NOT NULL THEN
         1 + (SELECT count(*) FROM p q WHERE q.city = p.city AND q.pooled_median > p.pooled_median) END AS pooled_rank,
       period_median,
       CASE WHEN period_median IS NOT NULL THEN
         1 + (SELECT count(*) FROM p q WHERE q.city = p.city AND q.period_median > p.period_median) END AS period_rank,
       period_row_share
FROM p
"""

ESTIMATOR_COMPARISON = LISTING_FACT_CTES + f"""
, pooled AS (
  SELECT city, snapshot_date,
         (sum(CAST(price_eur AS DECIMAL(28,12))) FILTER (WHERE has_price) / count(price_eur) FILTER (WHERE has_price))::DOUBLE AS mean_priced,
         median(price_eur) FILTER (WHERE has_price) AS median_priced,
         (sum(CAST(price_eur AS DECIMAL(28,12))) FILTER (WHERE {_USABLE}) / count(price_eur) FILTER (WHERE {_USABLE}))::DOUBLE AS mean_usable,
         median(price_eur) FILTER (WHERE {_USABLE}) AS median_usable
  FROM fact GROUP BY city, snapshot_date
), dm AS (
  SELECT city, snapshot_date, district, median(price_eur) FILTER (WHERE {_USABLE}) AS m
  FROM fact GROUP BY city, snapshot_date, district
), d AS (
  SELECT city, snapshot_date, avg(m) AS mean_of_district_medians, median(m) AS median_of_district_medians
  FROM dm GROUP BY city, snapshot_date
)
SELECT * FROM pooled LEFT JOIN d USING (city, snapshot_date)
"""

CITY_GAP_BY_MONTH = LISTING_FACT_CTES + f"""
, g AS (
  SELECT CAST(year(snapshot_date) AS BIGINT) AS year, CAST(month(snapshot_date) AS BIGINT) AS month,
         median(price_eur) FILTER (WHERE {_ENTIRE} AND city = 'Altstein') AS median_a,
         median(price_eur) FILTER (WHERE {_ENTIRE} AND city = 'Brelau') AS median_b
  FROM fact WHERE city IN ('Altstein', 'Brelau') GROUP BY 1, 2
)
SELECT year, month, median_a, median_b, median_b - median_a AS gap_abs,
       CASE WHEN median_a <> 0 THEN median_b / median_a - 1 END AS gap_rel
FROM g
"""

WEIGHTED_CITY_SHARES = LISTING_FACT_CTES + f"""
SELECT city, snapshot_date, count(*) AS base_count,
       {_share4("count(*) FILTER (WHERE availability_365 = 0)", "count(*)")} AS share_blocked,
       {_share4("count(*) FILTER (WHERE availability_365 BETWEEN 1 AND 89)", "count(*)")} AS share_1_89,
       {_share4("count(*) FILTER (WHERE availability_365 BETWEEN 90 AND 299)", "count(*)")} AS share_90_299,
       {_share4("count(*) FILTER (WHERE availability_365 >= 300)", "count(*)")} AS share_300plus
FROM fact GROUP BY city, snapshot_date
"""

MEDIAN_BY_ROOM_CATEGORY = LISTING_FACT_CTES + f"""
SELECT city, district, snapshot_date, room_category, count(*) AS row_count,
       count(*) FILTER (WHERE {_USABLE}) AS usable_count, median(price_eur) FILTER (WHERE {_USABLE}) AS median_price
FROM fact GROUP BY city, district, snapshot_date, room_category
"""

ENTIRE_HOME_AVAILABILITY = LISTING_FACT_CTES + """
SELECT city, district, snapshot_date, count(*) AS entire_count,
       median(availability_365) AS median_availability,
       avg(availability_365) FILTER (WHERE availability_365 > 0) AS mean_active
FROM fact WHERE is_entire_home GROUP BY city, district, snapshot_date
"""

CITY_MEDIAN_BESIDE_DISTRICT = LISTING_FACT_CTES + f"""
SELECT f.city, f.district, f.snapshot_date,
       median(f.price_eur) FILTER (WHERE {_USABLE}) AS district_median,
       any_value(c.city_median) AS city_median
FROM fact f JOIN (SELECT city, snapshot_date, median(price_eur) FILTER (WHERE {_USABLE}) AS city_median
                  FROM fact GROUP BY city, snapshot_date) c
  ON f.city = c.city AND f.snapshot_date = c.snapshot_date
GROUP BY f.city, f.district, f.snapshot_date
"""

_DETAIL_CTES = LISTING_FACT_CTES.rstrip() + """,
detail_folders AS (
  SELECT regexp_replace(source_file, '/[^/]+$', '') AS folder FROM discovered WHERE kind = 'detail'
),
detail AS (
  SELECT l.city, l.snapshot_date, l.last_scraped,
         coalesce(nullif(trim(l.neighbourhood_group_cleansed), ''), nullif(trim(l.neighbourhood_cleansed), '')) AS district,
         l.estimated_occupancy_l365d AS occupancy_l365d, l.estimated_revenue_l365d AS revenue_l365d,
         lower(l.host_is_superhost) = 't' AS host_is_superhost
  FROM listing_details l JOIN detail_folders f ON l.source_file = f.folder
)
"""

TRAILING_OCCUPANCY_WINDOW = _DETAIL_CTES + """
SELECT city, snapshot_date, last_scraped, count(*) AS rows, CAST(last_scraped - INTERVAL 365 DAY AS DATE) AS window_start,
       last_scraped AS window_end, count(*) FILTER (WHERE occupancy_l365d > 0) AS occupied_rows,
       median(occupancy_l365d) AS median_occupancy
FROM detail WHERE last_scraped IS NOT NULL GROUP BY city, snapshot_date, last_scraped
"""

DETAIL_OCCUPANCY_BY_DISTRICT = _DETAIL_CTES + """
SELECT city, district, snapshot_date, count(*) AS rows, count(*) FILTER (WHERE occupancy_l365d > 0) AS occupied_rows,
       median(occupancy_l365d) AS median_occupancy, median(revenue_l365d) AS median_revenue,
       (count(*) FILTER (WHERE host_is_superhost)) / count(*) AS superhost_share
FROM detail GROUP BY city, district, snapshot_date
"""

BY_QUERY.update({
    "load_area_lists": LOAD_AREA_LISTS,
    "stage_areas": STAGE_AREAS,
    "area_dimension": AREA_DIMENSION,
    "availability_profile": AVAILABILITY_PROFILE,
    "city_kpis": CITY_KPIS,
    "price_baseline": PRICE_BASELINE,
    "annualized_price_index": ANNUALIZED_PRICE_INDEX,
    "price_cagr": PRICE_CAGR,
    "price_cagr_pinned": PRICE_CAGR_PINNED,
    "change_to_date_range": CHANGE_TO_DATE_RANGE,
    "first_to_last_change": FIRST_TO_LAST_CHANGE,
    "period_price_gap": PERIOD_PRICE_GAP,
    "top_gap_movers": TOP_GAP_MOVERS,
    "latest_snapshot_gap": LATEST_SNAPSHOT_GAP,
    "latest_snapshot_summary": LATEST_SNAPSHOT_SUMMARY,
    "extreme_districts": EXTREME_DISTRICTS,
    "district_ranking_top5": DISTRICT_RANKING_TOP5,
    "pooled_vs_snapshot": POOLED_VS_SNAPSHOT,
    "estimator_comparison": ESTIMATOR_COMPARISON,
    "city_gap_by_month": CITY_GAP_BY_MONTH,
    "weighted_city_shares": WEIGHTED_CITY_SHARES,
    "median_by_room_category": MEDIAN_BY_ROOM_CATEGORY,
    "entire_home_availability": ENTIRE_HOME_AVAILABILITY,
    "city_median_beside_district": CITY_MEDIAN_BESIDE_DISTRICT,
    "trailing_occupancy_window": TRAILING_OCCUPANCY_WINDOW,
    "detail_occupancy_by_district": DETAIL_OCCUPANCY_BY_DISTRICT,
})
