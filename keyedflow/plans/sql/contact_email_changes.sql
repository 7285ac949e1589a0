-- Addresses each document version gained over its previous version.
WITH ver AS (
  SELECT DISTINCT doc_key, updated_at, email_hist FROM contact_docs
), split AS (
  SELECT doc_key, updated_at,
    list_transform(
      CASE WHEN email_hist IS NULL THEN NULL
           WHEN email_hist = '' THEN ['']
           WHEN regexp_replace(email_hist, ',+$', '') = '' THEN []::VARCHAR[]
           ELSE string_split(regexp_replace(email_hist, ',+$', ''), ',') END,
      lambda e: CASE WHEN e = '' THEN [''] WHEN regexp_replace(e, ':+$', '') = '' THEN []::VARCHAR[]
                ELSE string_split(regexp_replace(e, ':+$', ''), ':') END) AS ep
  FROM ver
), cut AS (
  SELECT doc_key, updated_at, ep, coalesce(list_position(list_transform(ep, lambda p: len(p) < 1), true), 0) AS ebad FROM split
), em AS (
  SELECT doc_key, updated_at,
    coalesce(list_transform(CASE WHEN ebad = 0 THEN ep ELSE ep[1:ebad - 1] END, lambda p: p[1]), []::VARCHAR[]) AS email_addr,
    lag(updated_at) OVER (PARTITION BY doc_key ORDER BY updated_at) AS prev_at
  FROM cut
), pairs AS (
  SELECT a.doc_key, a.updated_at, a.email_addr AS cur, b.email_addr AS prev
  FROM em a JOIN em b ON a.doc_key = b.doc_key AND b.updated_at = a.prev_at
)
SELECT DISTINCT doc_key, updated_at, e AS email FROM pairs, unnest(cur) AS t(e) WHERE NOT list_contains(prev, e)
