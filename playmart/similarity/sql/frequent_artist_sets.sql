WITH members AS (
    SELECT basket, artist_id, count(DISTINCT basket) OVER () AS baskets,
           count(*) OVER (PARTITION BY artist_id) AS alone
    FROM (SELECT DISTINCT dense_rank() OVER (ORDER BY user_id, session_id) AS basket, artist_id
          FROM songplays WHERE user_id <> '' AND session_id IS NOT NULL AND artist_id <> '')
    QUALIFY alone >= 5
), pairs AS (
    SELECT basket, a.baskets, [a.artist_id, b.artist_id] AS artist_ids,
           a.alone / a.baskets * b.alone / a.baskets AS by_chance
    FROM members AS a JOIN members AS b USING (basket)
    WHERE a.artist_id < b.artist_id
    QUALIFY count(*) OVER (PARTITION BY a.artist_id, b.artist_id) >= greatest(5, a.baskets / 2000)
), triples AS (
    SELECT basket, c.baskets, artist_ids || [c.artist_id], by_chance * c.alone / c.baskets
    FROM pairs JOIN members AS c USING (basket)
    WHERE artist_ids[2] < c.artist_id
)
SELECT artist_ids, count(*) AS sessions, count(*) / baskets AS support, support / by_chance AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY artist_ids, baskets, by_chance
HAVING sessions >= 5 AND sessions * 2000 >= baskets
