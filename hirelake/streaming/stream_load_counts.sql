-- The distinct cards of each site and hour.
SELECT source, date_trunc('hour', seen_at) AS window_start,
       count(*) AS cards,
       count(*) - count(link) AS rejected,
       count(*) FILTER (received_at > seen_at + INTERVAL 1 HOUR) AS late,
       floor(max(epoch_us(received_at) - epoch_us(seen_at)) / 1e6)::BIGINT AS max_lag_seconds
FROM (SELECT DISTINCT * FROM listing_cards)
GROUP BY ALL
