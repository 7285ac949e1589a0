-- Packed history columns of current documents as one long table.
WITH cur AS (
  SELECT * FROM contact_docs
  QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY updated_at DESC) = 1
)
SELECT doc_key, 'email_hist' AS field, email_hist AS packed FROM cur
UNION ALL
SELECT doc_key, 'phn_hist', phn_hist FROM cur
