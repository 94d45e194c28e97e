SELECT id AS module_id, module_name AS module
FROM known_modules
WHERE module_type = 'CONNECTION' AND module_version = '' AND module_name <> ''
