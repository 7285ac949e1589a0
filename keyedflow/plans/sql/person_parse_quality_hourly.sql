-- Complete, partial and rejected person records per UTC hour.
WITH r AS (
  SELECT DISTINCT topic, partition, "offset", timestamp, value FROM topic_messages WHERE topic = 'crm.person.v1'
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
SELECT date_trunc('hour', timestamp) AS hour_start, count(*) AS records,
  count(*) FILTER (WHERE firstname IS NOT NULL AND lastname IS NOT NULL AND birthdate IS NOT NULL) AS complete,
  count(*) FILTER (WHERE firstname IS NOT NULL AND (lastname IS NULL OR birthdate IS NULL)) AS partial,
  count(*) FILTER (WHERE firstname IS NULL) AS rejected
FROM p GROUP BY 1
