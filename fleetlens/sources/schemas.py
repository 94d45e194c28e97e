"""Explicit schemas for the input tables. Timestamps are UTC, stored without a time zone."""

SCHEMAS = {
    "installs": """
        id BIGINT, app_name STRING, app_build STRING, os_platform STRING, os_release STRING, os_arch STRING,
        created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ
    """,
    "known_modules": "id BIGINT, module_type STRING, module_name STRING, module_version STRING",
    "module_usage": "user_id BIGINT, module_id BIGINT, last_seen TIMESTAMP_NTZ",
    "surface_usage": """
        id BIGINT, user_id BIGINT, surface_serial STRING, surface_description STRING, last_seen TIMESTAMP_NTZ
    """,
    "checkins": """
        checkin_id BIGINT, user_id BIGINT, seen_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ,
        app_name STRING, app_build STRING, os_platform STRING, os_release STRING, os_arch STRING,
        modules ARRAY<STRUCT<module_type: STRING, module_name: STRING, module_version: STRING>>,
        surfaces ARRAY<STRUCT<surface_serial: STRING, surface_description: STRING>>
    """,
    "build_aliases": "app_build STRING, version STRING",
    "module_history": "id BIGINT, type STRING, module STRING, user_count INT, ts TIMESTAMP_NTZ",
    "pull_requests": """
        id BIGINT, number BIGINT, title STRING, html_url STRING, repository_url STRING, owner STRING,
        repo_archived BOOLEAN, is_pr BOOLEAN, author STRUCT<login: STRING, app: STRING>, state STRING,
        created_at TIMESTAMP_NTZ, updated_at TIMESTAMP_NTZ, closed_at TIMESTAMP_NTZ, merged_at TIMESTAMP_NTZ
    """,
    "repos": "repo STRING, archived BOOLEAN, default_branch STRING, pushed_at TIMESTAMP_NTZ",
    "repo_files": "repo STRING, path STRING, sha STRING, content STRING",
    "file_templates": "path STRING, kind STRING, body STRING, also_accepted ARRAY<STRING>",
}
