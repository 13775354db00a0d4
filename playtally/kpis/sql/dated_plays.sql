SELECT CAST(listen_time AS DATE) AS listen_date, * FROM plays WHERE listen_time IS NOT NULL
