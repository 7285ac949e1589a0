-- Accepted person records with a flag for the birthdate layout.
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
SELECT partition, "offset", firstname, birthdate,
  CASE WHEN birthdate IS NULL THEN NULL
       ELSE regexp_full_match(birthdate, '[0-9]{4}/[0-9]{2}/[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            AND try_strptime(birthdate, '%Y/%m/%d %H:%M:%S') IS NOT NULL END AS birthdate_ok
FROM p WHERE firstname IS NOT NULL
