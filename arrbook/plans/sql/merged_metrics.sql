-- The merged metrics with the columns of the source table.
-- uses: metrics_merge
SELECT * EXCLUDE (change_id, last_change_id, changed_at, received_at, is_deleted) FROM metrics_merge
