-- Persons as keyed compact JSON messages; null fields left out, birth time in UTC.
SELECT 'person-' || person_id AS key,
  CAST(json_merge_patch('{}', json_object(
    'firstname', firstname,
    'lastname', lastname,
    'birthdate', strftime(timezone('UTC', born_at), '%Y/%m/%d %H:%M:%S'))) AS VARCHAR) AS value,
  'crm.person.v1' AS topic
FROM persons
