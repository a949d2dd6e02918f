"""DuckDB SQL equivalents of the sun time jobs. Assumes HTML with lowercase tags, double quotes and no nested tables."""

_SUN_TIMES_SQL = """
WITH visible AS (
    SELECT page_id, station, fetched_at, regexp_replace(html, '(?s)<!--.*?-->|<script.*?</script>', '', 'g') AS page
    FROM calendar_pages
), tables AS (
    SELECT * EXCLUDE (page),
           regexp_extract(page, '(?s)<tr class="table-header text-center align-middle">(.*?)</?t(r|head|body)', 1)
               AS head,
           split(regexp_extract(page, '(?s)<tbody class="text-center align-middle">(.*?)</t(body|able)>', 1), '<tr')[2:]
               AS body
    FROM visible
), table_rows AS (
    SELECT * EXCLUDE (body), regexp_extract(markup, '(?s)>.*?class="([^" ]+)', 1) = 'sunrise' AS rising,
           if(rising, regexp_extract_all(markup, '<td rowspan="2">([^<]*)', 1)[1], NULL) AS own_day,
           [cell FOR cell IN split(split(markup, '</tr>')[1], '<td')[2:]
                 IF NOT (rising AND starts_with(cell, ' rowspan="2"'))] AS cells
    FROM (SELECT *, unnest(body) AS markup, generate_subscripts(body, 1) AS row_no FROM tables)
), cells AS (
    SELECT page_id, station, fetched_at, rising, day, unnest(cells) AS cell, unnest(split(head, '<td')[3:]) AS heading
    FROM (
        SELECT *, coalesce(last_value(own_day IGNORE NULLS) OVER (PARTITION BY page_id ORDER BY row_no), '1') AS day
        FROM table_rows
    )
), dated AS (
    SELECT page_id, station, fetched_at, rising,
           replace(regexp_replace(split(cell, '</td>')[1], '^[^>]*>|<[^>]*>', '', 'g'), '&nbsp;', chr(160)) AS clock,
           list_position(split('ม.ค. ก.พ. มี.ค. เม.ย. พ.ค. มิ.ย. ก.ค. ส.ค. ก.ย. ต.ค. พ.ย. ธ.ค.', ' '),
                         regexp_replace(heading, '^[^>]*>|<[^>]*>|[[:space:]]', '', 'g')) AS month,
           try_cast(year(fetched_at) || '-' || month || '-' || try_cast(day AS INT) AS DATE) AS sun_date
    FROM cells WHERE cell IS NOT NULL
), days AS (
    SELECT page_id, station, fetched_at, sun_date,
           max(clock) FILTER (rising) AS sunrise_time, max(clock) FILTER (NOT rising) AS sunset_time,
           count(*) > count(DISTINCT rising) AS repeated
    FROM dated WHERE sun_date IS NOT NULL GROUP BY ALL
)
SELECT * EXCLUDE (repeated) FROM days
WHERE sunrise_time <> '' AND sunset_time IS DISTINCT FROM ''
  AND page_id NOT IN (SELECT page_id FROM days WHERE repeated)
"""
_LATEST_SUN_TIMES_SQL = f"""
FROM ({_SUN_TIMES_SQL}) QUALIFY row_number() OVER (PARTITION BY station, sun_date ORDER BY fetched_at DESC, page_id DESC) = 1
"""


def _build_minute_of_day_sql(time_col: str) -> str:
    parsed_time_sql = f"try_cast(regexp_extract({time_col}, '^ *(([01][0-9]|2[0-3]):[0-5][0-9]) *$', 1) AS TIME)"
    return f"(hour({parsed_time_sql}) * 60 + minute({parsed_time_sql}))::INT"


SUN_TIMES = f"SELECT * EXCLUDE (fetched_at) FROM ({_SUN_TIMES_SQL})"

LATEST_DAYS_WITH_PAGE_ID = f"""
WITH latest AS MATERIALIZED ({_LATEST_SUN_TIMES_SQL})
SELECT station, sun_date, sunrise_time, sunset_time, page_id FROM latest
UNION ALL SELECT *, NULL FROM sun_days ANTI JOIN latest USING (station, sun_date)
"""

SUN_TIMES_UPSERT = f"SELECT * EXCLUDE (page_id) FROM ({LATEST_DAYS_WITH_PAGE_ID})"

SUN_TIMES_DATABASE_UPSERT = f"""
SELECT station, count(*) - count(was.station) AS inserted,
       count(was.station) FILTER (now.sunrise_time IS DISTINCT FROM was.sunrise_time
                                  OR now.sunset_time IS DISTINCT FROM was.sunset_time) AS updated,
       count(was.station) - updated AS unchanged, count(*) AS total_rows
FROM ({SUN_TIMES_UPSERT}) now LEFT JOIN sun_days was USING (station, sun_date) GROUP BY station
"""

DAYLIGHT_BY_MONTH = f"""
SELECT station, date_trunc('month', sun_date)::DATE AS month_start,
       count(minutes) AS usable_days, count(*) - count(minutes) AS unusable_days,
       min(minutes) AS min_minutes, max(minutes) AS max_minutes, avg(minutes) AS avg_minutes
FROM (
    SELECT *, nullif(greatest({_build_minute_of_day_sql("sunset_time")} - {_build_minute_of_day_sql("sunrise_time")}, 0), 0) AS minutes FROM ({_LATEST_SUN_TIMES_SQL})
) GROUP BY ALL
"""

SUN_TIME_REVISIONS = f"""
SELECT page_id, sun_date, station, lag(page_id) OVER fetches AS previous_page_id,
       lag(sunrise_time) OVER fetches AS old_sunrise, sunrise_time AS new_sunrise,
       lag(sunset_time) OVER fetches AS old_sunset, sunset_time AS new_sunset
FROM ({_SUN_TIMES_SQL}) WINDOW fetches AS (PARTITION BY station, sun_date ORDER BY fetched_at, page_id)
QUALIFY previous_page_id IS NOT NULL AND (old_sunrise <> new_sunrise OR old_sunset IS DISTINCT FROM new_sunset)
"""


def _build_gap_fill_sql(event: str) -> str:
    valid_times_sql = f"SELECT station, sun_date, {_build_minute_of_day_sql(f'{event}_time')} AS minutes FROM sun_days WHERE minutes IS NOT NULL"
    return f"""
    SELECT days.*, earlier.sun_date < later.sun_date AS interpolated,
           earlier.minutes + (later.minutes - earlier.minutes) * (days.sun_date - earlier.sun_date)
               / greatest(later.sun_date - earlier.sun_date, 1) AS {event}_minute
    FROM days
    ASOF LEFT JOIN ({valid_times_sql}) earlier ON days.station = earlier.station AND days.sun_date >= earlier.sun_date
    ASOF LEFT JOIN ({valid_times_sql}) later ON days.station = later.station AND days.sun_date <= later.sun_date
    """


SUN_DAYS_GAP_FILL = f"""
WITH days AS (
    SELECT station, unnest(generate_series(min(sun_date), max(sun_date), INTERVAL 1 DAY))::DATE AS sun_date
    FROM sun_days GROUP BY station
)
SELECT station, sun_date, sunrise_minute, sunset_minute,
       coalesce(rises.interpolated OR sets.interpolated, false) AS estimated
FROM ({_build_gap_fill_sql("sunrise")}) rises JOIN ({_build_gap_fill_sql("sunset")}) sets USING (station, sun_date)
"""
