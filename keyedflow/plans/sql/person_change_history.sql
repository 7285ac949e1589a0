-- Changes of last name or birth date per first name, with validity intervals.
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
), a AS (
  SELECT *, lag(lastname) OVER w AS pl, lag(birthdate) OVER w AS pb, row_number() OVER w AS rn
  FROM p WHERE firstname IS NOT NULL
  WINDOW w AS (PARTITION BY firstname ORDER BY timestamp, partition, "offset")
), c AS (
  SELECT * FROM a WHERE rn = 1 OR lastname IS DISTINCT FROM pl OR birthdate IS DISTINCT FROM pb
)
SELECT firstname, partition, "offset", lastname, birthdate, timestamp AS valid_from,
  lead(timestamp) OVER (PARTITION BY firstname ORDER BY timestamp, partition, "offset") AS valid_to
FROM c
