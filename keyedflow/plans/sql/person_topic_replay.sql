-- The person table from the records of each partition that follow its first one created since 2026-02-15:
-- per first name the record last by (timestamp, partition, offset).
WITH s AS (
  SELECT partition, min("offset") AS first_offset FROM topic_messages
  WHERE topic = 'crm.person.v1' AND timestamp >= TIMESTAMP '2026-02-15 00:00:00' GROUP BY partition
), r AS (
  SELECT DISTINCT m.topic, m.partition, m."offset", m.timestamp, m.value
  FROM topic_messages m JOIN s ON m.partition = s.partition AND m."offset" >= s.first_offset
  WHERE m.topic = 'crm.person.v1'
), t AS (
  SELECT *, decode(value) AS value_text FROM r
), j AS (
  SELECT *, CASE WHEN json_valid(value_text) THEN json(value_text) END AS doc FROM t
), o AS (
  SELECT *, CASE WHEN json_type(doc) = 'OBJECT' THEN doc END AS obj FROM j
), p AS (
  SELECT *,
    json_extract_string(obj, '$.firstname') AS firstname,
    json_extract_string(obj, '$.lastname') AS lastname,
    json_extract_string(obj, '$.birthdate') AS birthdate
  FROM o
)
SELECT firstname, lastname, birthdate FROM p WHERE firstname IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY firstname ORDER BY timestamp DESC, partition DESC, "offset" DESC) = 1
