SELECT DISTINCT module FROM {{module_catalog}}
