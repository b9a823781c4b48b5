SELECT m.message_id, m.received_at, m.station_id, m.wban, u.obs_day, u.t AS temp, u.n AS obs_count,
       (make_timestamp(epoch_us(m.received_at))::DATE - u.obs_day)::INTEGER AS delay_days,
       CASE WHEN delay_days IS NULL THEN 'quarantined'
            WHEN delay_days > 1 THEN 'late'
            ELSE 'on_time' END AS status
FROM messages m LEFT JOIN usable_messages u USING (message_id)
