SELECT segment_id, segment, count(user_id) AS users
FROM segments LEFT JOIN players USING (segment_id)
GROUP BY ALL
