SELECT track_id, count(*) AS plays FROM plays WHERE track_id IS NOT NULL GROUP BY track_id
