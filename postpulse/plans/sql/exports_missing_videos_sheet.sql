-- standalone
listed AS (SELECT export_id, file_name, sheet_names FROM export_files)
SELECT export_id, file_name, sheet_names FROM listed
WHERE NOT coalesce(list_contains(sheet_names, 'videos'), false)
