-- The person topic after log compaction.
WITH r AS (
  SELECT DISTINCT partition, key, "offset", timestamp, value FROM topic_messages
  WHERE topic = 'crm.person.v1' AND key IS NOT NULL
)
SELECT partition, key, "offset", timestamp, value FROM r
QUALIFY row_number() OVER (PARTITION BY partition, key ORDER BY "offset" DESC) = 1 AND value IS NOT NULL
