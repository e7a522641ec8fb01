SELECT * FROM (
    SELECT *, CASE WHEN archived THEN coalesce(archived_at, updated_at) ELSE updated_at END
        AS sequence
    FROM crm_records
)
WHERE sequence IS NOT NULL
