-- First names whose accepted records carry more than one distinct (lastname, birthdate).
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
SELECT firstname, count(*) AS records, count(DISTINCT (lastname, birthdate)) AS variants
FROM p WHERE firstname IS NOT NULL GROUP BY firstname HAVING count(DISTINCT (lastname, birthdate)) > 1
