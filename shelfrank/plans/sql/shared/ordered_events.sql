-- Each user's scored events, with age 1 for the newest.
SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, event_id DESC) AS age
FROM rating_events
WHERE isfinite(score)
