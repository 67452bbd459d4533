SELECT endpoint, time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start,
       count(*) AS n_responses,
       count(*) - count(n_records) AS n_failed,
       coalesce(sum(n_records), 0)::BIGINT AS n_records
FROM measured_responses
GROUP BY 1, 2
