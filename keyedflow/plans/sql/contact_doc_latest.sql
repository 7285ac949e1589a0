-- Current version of every contact document.
SELECT doc_key, full_name, email_hist, phn_hist, updated_at
FROM contact_docs
QUALIFY row_number() OVER (PARTITION BY doc_key ORDER BY updated_at DESC) = 1
