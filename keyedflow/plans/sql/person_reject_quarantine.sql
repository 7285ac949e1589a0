-- Person-topic records without a first name, with the first reason.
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
SELECT partition, "offset", value_text,
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN doc IS NULL THEN 'invalid_json'
       WHEN obj IS NULL THEN 'not_object'
       ELSE 'no_firstname' END AS reason
FROM p WHERE firstname IS NULL
