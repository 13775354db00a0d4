-- Each song row once for every name in its credit.
SELECT * EXCLUDE (name), trim(name, ' ') AS artist
FROM (SELECT *, unnest(string_split(artists, ';')) AS name FROM songs)
WHERE artist <> ''
