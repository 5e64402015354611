"""Reference SQL for the event-file jobs (:mod:`quarry.plans.event_files`) and the
streaming loads (:mod:`quarry.streaming.plays`), stated over the input tables."""

from __future__ import annotations

from quarry.plans.event_files import CSV_COLUMNS, DEFAULT_WIDTH
from quarry.sources.tables import SCHEMAS

_PLAY_LOG_COLUMNS = [part.strip().split(" ", 1) for part in SCHEMAS["play_log"].split(",")]


def _staged(name: str, kind: str) -> str:
    if kind != "string":
        return name
    return (f"CASE WHEN regexp_matches({name}, '^[\\s\\x{{85}}\\x{{A0}}\\x{{1680}}\\x{{2000}}-\\x{{200A}}"
            f"\\x{{2028}}\\x{{2029}}\\x{{202F}}\\x{{205F}}\\x{{3000}}\\x0B]*$') THEN NULL "
            f"ELSE substring({name}, 1, {DEFAULT_WIDTH}) END AS {name}")


STAGE_PLAY_EVENTS_SQL = ("SELECT " + ", ".join(_staged(n, k) for n, k in _PLAY_LOG_COLUMNS)
                         + " FROM play_log")

EVENT_CSV_CONSOLIDATE_SQL = (
    f"SELECT {', '.join(CSV_COLUMNS)} FROM play_log WHERE artist IS NOT NULL AND artist <> ''")

CAPPED_PARTITION_EXPORT_SQL = "SELECT *, CAST(epoch_ms(ts) AS DATE) AS day FROM play_log"

INPUT_FILE_MANIFEST_SQL = r"""
SELECT file_path, count(*) AS rows, min(epoch_ms(ts)) AS min_ts, max(epoch_ms(ts)) AS max_ts,
       count(*) FILTER (WHERE CAST(epoch_ms(ts) AS DATE) <
         TRY_CAST(regexp_extract(file_path, '(\d{4}-\d{2}-\d{2})[^/]*$', 1) AS DATE)) AS late_rows
FROM play_log WHERE file_path IS NOT NULL GROUP BY file_path
"""

MERGE_PERIOD_TOTALS_SQL = """
SELECT uid AS user_id, count(*) AS plays, sum(length) AS total_length,
       sum(length) / count(length) AS mean_length
FROM (SELECT TRY_CAST(trim(userId) AS BIGINT) AS uid, length FROM play_log WHERE page = 'NextSong')
WHERE uid IS NOT NULL GROUP BY uid
"""

HOURLY_PLAY_LOAD_SQL = """
WITH s AS (SELECT title, artist_name, round(duration) AS sec, song_id, artist_id FROM song_meta),
p AS (SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time FROM play_log
      WHERE page = 'NextSong')
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.start_time, '%Y-%m-%d %H:%M:%S')) AS playid,
       p.start_time, TRY_CAST(trim(p.userId) AS BIGINT) AS userid, p.level, s.song_id, s.artist_id,
       p.sessionId AS sessionid, p.location, p.userAgent AS user_agent
FROM p LEFT JOIN s ON p.song = s.title AND p.artist = s.artist_name AND round(p.length) = s.sec
"""

PLAY_INTERVAL_COUNTS_SQL = """
SELECT date_trunc('hour', epoch_ms(ts)) AS window_start,
       date_trunc('hour', epoch_ms(ts)) + INTERVAL 1 HOUR AS window_end, count(*) AS plays
FROM play_log WHERE page = 'NextSong' GROUP BY 1, 2
"""
