-- Leaves out: predicted_cause
SELECT base64url AS feed_base64, entity_id, min(cause) FILTER (cause BETWEEN 3 AND 12) AS known_cause
FROM service_alerts
WHERE entity_id IS NOT NULL
GROUP BY 1, 2
HAVING known_cause IS NULL OR min(date) >= DATE '2026-03-11'
