-- Connected components of current documents linked by a shared address or phone number.
WITH RECURSIVE cur AS (
  SELECT * FROM contact_docs
  QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY updated_at DESC) = 1
), split AS (
  SELECT doc_key,
    list_transform(
      CASE WHEN email_hist IS NULL THEN NULL
           WHEN email_hist = '' THEN ['']
           WHEN regexp_replace(email_hist, ',+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(email_hist, ',+$', ''), ',') END,
      lambda e: CASE WHEN e = '' THEN [''] WHEN regexp_replace(e, ':+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(e, ':+$', ''), ':') END) AS ep,
    list_transform(
      CASE WHEN phn_hist IS NULL THEN NULL
           WHEN phn_hist = '' THEN ['']
           WHEN regexp_replace(phn_hist, ',+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(phn_hist, ',+$', ''), ',') END,
      lambda e: CASE WHEN e = '' THEN [''] WHEN regexp_replace(e, ':+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(e, ':+$', ''), ':') END) AS pp
  FROM cur
), cut AS (
  SELECT doc_key, ep, pp,
    coalesce(list_position(list_transform(ep, lambda p: len(p) < 1), true), 0) AS ebad,
    coalesce(list_position(list_transform(pp, lambda p: len(p) < 3), true), 0) AS pbad
  FROM split
), fields AS (
  SELECT doc_key,
    coalesce(list_transform(CASE WHEN ebad = 0 THEN ep ELSE ep[1:ebad - 1] END, lambda p: p[1]), []::VARCHAR[]) AS email_addr,
    coalesce(list_transform(CASE WHEN pbad = 0 THEN pp ELSE pp[1:pbad - 1] END, lambda p: p[2]), []::VARCHAR[]) AS phn_country_cd,
    coalesce(list_transform(CASE WHEN pbad = 0 THEN pp ELSE pp[1:pbad - 1] END, lambda p: p[3]), []::VARCHAR[]) AS phn_num,
    ebad > 0 AS email_truncated,
    pbad > 0 AS phone_truncated
  FROM cut
), vals AS (
  SELECT DISTINCT doc_key, 'email|' || e AS v FROM fields, unnest(email_addr) AS t(e) WHERE e <> ''
  UNION
  SELECT DISTINCT doc_key, 'phone|' || phn_country_cd[i] || ':' || phn_num[i] FROM fields, range(1, len(phn_num) + 1) AS t(i) WHERE phn_num[i] <> ''
), edges AS (
  SELECT DISTINCT a.doc_key AS src, b.doc_key AS dst FROM vals a JOIN vals b ON a.v = b.v AND a.doc_key <> b.doc_key
), reach(node, label) AS (
  SELECT doc_key, doc_key FROM fields
  UNION
  SELECT e.dst, r.label FROM reach r JOIN edges e ON e.src = r.node
), comp AS (
  SELECT node, min(label) AS cluster_id FROM reach GROUP BY node
)
SELECT node AS doc_key, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp
