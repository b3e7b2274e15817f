SELECT DISTINCT ON (channel, topic) channel, topic, recv_id, ts, url, flags, editor, delta FROM (@EDITS@)
WHERE topic <> '' AND NOT starts_with(topic, 'Special:') ORDER BY channel, topic, ts DESC, recv_id DESC
