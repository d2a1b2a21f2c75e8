-- Terms that every SQL definition may use. Those that a definition leaves unused are not computed.
WITH plays AS (
    SELECT DISTINCT * FROM activity_log WHERE page = 'NextSong'
), matches AS NOT MATERIALIZED (
    -- Plays of either log delivery beside the songs of either catalog delivery that they match.
    SELECT ts AS start_time, month(epoch_ms(ts))::INT AS month, year(epoch_ms(ts))::INT AS year,
           userId AS user_id, level, song_id, artist_id, sessionId AS session_id, location,
           userAgent AS user_agent, late_event, late_song
    FROM (SELECT *, false AS late_event FROM activity_log
          UNION ALL SELECT *, true FROM activity_delta)
    JOIN (SELECT *, false AS late_song FROM song_catalog
          UNION ALL SELECT *, true FROM catalog_delta)
      ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong'
), songplays AS (
    SELECT DISTINCT * EXCLUDE (late_event, late_song)
    FROM matches WHERE NOT late_event AND NOT late_song
), songs AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog
), artists AS (
    SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    FROM song_catalog
), resolved_artists AS (
    WITH votes AS (
        SELECT *, count(*) OVER (PARTITION BY artist_id, artist_name) AS for_name,
               count(*) OVER (PARTITION BY artist_id, artist_location) AS for_location,
               count(*) OVER (PARTITION BY artist_id, artist_latitude, artist_longitude)
                   AS for_point,
               abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180 AS on_earth
        FROM (SELECT DISTINCT * FROM song_catalog WHERE artist_id <> '')
    )
    SELECT artist_id,
           first(artist_name ORDER BY for_name DESC, artist_name) FILTER (artist_name <> '') AS name,
           first(artist_location ORDER BY for_location DESC, artist_location)
               FILTER (artist_location <> '') AS location,
           first(artist_latitude ORDER BY for_point DESC, artist_latitude, artist_longitude)
               FILTER (on_earth) AS latitude,
           first(artist_longitude ORDER BY for_point DESC, artist_latitude, artist_longitude)
               FILTER (on_earth) AS longitude,
           count(DISTINCT song_id) AS songs,
           count(DISTINCT nullif(artist_name, '')) AS name_variants
    FROM votes
    GROUP BY artist_id
), users AS (
    SELECT DISTINCT userId AS userid, firstName, lastName, gender, level FROM activity_log
), time AS (
    SELECT ts AS start_time, strftime(t, '%Y-%m-%d %H:%M:%S') AS timestamp, hour(t)::INT AS hour,
           day(t)::INT AS day, week(t)::INT AS week, month(t)::INT AS month, year(t)::INT AS year,
           (dayofweek(t) + 1)::INT AS weekday
    FROM (SELECT DISTINCT ts, epoch_ms(ts - ts % 1000) AS t FROM plays)
), user_events AS (
    -- Distinct, timed events of signed-in users.
    SELECT DISTINCT * RENAME (userId AS user_id, sessionId AS session_id)
    FROM activity_log WHERE userId <> '' AND ts IS NOT NULL
), transitions AS (
    -- How often one song directly follows another in a session.
    SELECT song_id, next_song_id, count(*) AS transitions
    FROM (SELECT min(song_id) AS song_id,
                 lead(min(song_id)) OVER (PARTITION BY user_id, session_id ORDER BY start_time)
                     AS next_song_id
          FROM songplays
          WHERE user_id <> '' AND session_id IS NOT NULL AND start_time IS NOT NULL
            AND song_id IS NOT NULL
          GROUP BY user_id, session_id, start_time)
    WHERE song_id <> next_song_id
    GROUP BY ALL
), json_lines AS NOT MATERIALIZED (
    -- Every line of both feeds; `doc` is null unless the line is one complete object.
    SELECT *, regexp_full_match(line, '\s*') AS blank,
           CASE WHEN regexp_matches(line, '^\s*\{') AND json_valid(line) THEN line END::JSON AS doc
    FROM (SELECT 'catalog' AS feed, file_path, line,
                 regexp_full_match(file_path, 'song-data(/[^/]+){4}') AS selected
          FROM catalog_lines
          UNION ALL
          SELECT 'log', file_path, line, regexp_full_match(file_path, 'log-data/[^/]*\.json')
          FROM log_lines)
), catalog_records AS (
    SELECT doc ->> 'artist_id' AS artist_id,
           try_cast((doc -> 'artist_latitude')::TEXT AS DOUBLE) AS artist_latitude,
           doc ->> 'artist_location' AS artist_location,
           try_cast((doc -> 'artist_longitude')::TEXT AS DOUBLE) AS artist_longitude,
           doc ->> 'artist_name' AS artist_name,
           try_cast((doc -> 'duration')::TEXT AS DOUBLE) AS duration,
           try_cast(regexp_extract((doc -> 'num_songs')::TEXT, '^-?\d+$') AS BIGINT)
               AS num_songs,
           doc ->> 'song_id' AS song_id,
           doc ->> 'title' AS title,
           try_cast(regexp_extract((doc -> 'year')::TEXT, '^-?\d+$') AS BIGINT)
               AS year,
           CASE WHEN doc IS NULL
                  OR (artist_latitude IS NULL AND (doc ->> 'artist_latitude') IS NOT NULL)
                  OR (artist_longitude IS NULL AND (doc ->> 'artist_longitude') IS NOT NULL)
                  OR (duration IS NULL AND (doc ->> 'duration') IS NOT NULL)
                  OR (num_songs IS NULL AND (doc ->> 'num_songs') IS NOT NULL)
                  OR (year IS NULL AND (doc ->> 'year') IS NOT NULL)
                THEN line END AS bad_line
    FROM json_lines
    WHERE feed = 'catalog' AND selected AND NOT blank
), filed_log_records AS (
    SELECT file_path,
           doc ->> 'artist' AS artist,
           doc ->> 'auth' AS auth,
           doc ->> 'firstName' AS firstName,
           doc ->> 'gender' AS gender,
           try_cast(regexp_extract((doc -> 'itemInSession')::TEXT, '^-?\d+$') AS BIGINT)
               AS itemInSession,
           doc ->> 'lastName' AS lastName,
           try_cast((doc -> 'length')::TEXT AS DOUBLE) AS length,
           doc ->> 'level' AS level,
           doc ->> 'location' AS location,
           doc ->> 'method' AS method,
           doc ->> 'page' AS page,
           try_cast((doc -> 'registration')::TEXT AS DOUBLE) AS registration,
           try_cast(regexp_extract((doc -> 'sessionId')::TEXT, '^-?\d+$') AS BIGINT)
               AS sessionId,
           doc ->> 'song' AS song,
           try_cast(regexp_extract((doc -> 'status')::TEXT, '^-?\d+$') AS BIGINT)
               AS status,
           try_cast(regexp_extract((doc -> 'ts')::TEXT, '^-?\d+$') AS BIGINT)
               AS ts,
           doc ->> 'userAgent' AS userAgent,
           doc ->> 'userId' AS userId,
           CASE WHEN doc IS NULL
                  OR (itemInSession IS NULL AND (doc ->> 'itemInSession') IS NOT NULL)
                  OR (length IS NULL AND (doc ->> 'length') IS NOT NULL)
                  OR (registration IS NULL AND (doc ->> 'registration') IS NOT NULL)
                  OR (sessionId IS NULL AND (doc ->> 'sessionId') IS NOT NULL)
                  OR (status IS NULL AND (doc ->> 'status') IS NOT NULL)
                  OR (ts IS NULL AND (doc ->> 'ts') IS NOT NULL)
                THEN line END AS bad_line
    FROM json_lines
    WHERE feed = 'log' AND selected AND NOT blank
), log_records AS (
    SELECT * EXCLUDE (file_path) FROM filed_log_records
), feed_songplays AS (
    SELECT DISTINCT ts AS start_time, month(epoch_ms(ts))::INT AS month,
           year(epoch_ms(ts))::INT AS year, userId AS user_id, level, song_id, artist_id,
           sessionId AS session_id, location, userAgent AS user_agent
    FROM log_records
    JOIN catalog_records ON artist = artist_name AND song = title AND length = duration
    WHERE page = 'NextSong'
)
