SELECT recv_id, ts, channel, topic, editor, delta,
       to_timestamp(0) + to_microseconds((epoch_us(ts) // 10000000 - k) * 10000000) AS window_start,
       to_timestamp(0) + to_microseconds((epoch_us(ts) // 10000000 - k) * 10000000 + 30000000) AS window_end
FROM (@EDITS@), range(3) t(k)
