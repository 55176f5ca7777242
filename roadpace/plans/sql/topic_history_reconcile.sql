WITH stored AS (SELECT DISTINCT id, event_time, true AS in_history FROM (${history}) WHERE id IS NOT NULL AND event_time IS NOT NULL),
sent AS (SELECT id, event_time, count(*) AS messages FROM (${messages}) WHERE id IS NOT NULL AND event_time IS NOT NULL GROUP BY ALL)
SELECT id, count(*) FILTER (messages IS NULL) AS history_only, count(*) FILTER (in_history IS NULL) AS topic_only,
       count(*) FILTER (in_history AND messages > 0) AS in_both, coalesce(sum(messages - 1), 0)::BIGINT AS resent
FROM stored FULL JOIN sent USING (id, event_time) GROUP BY id
