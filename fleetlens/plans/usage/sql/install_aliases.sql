SELECT id, app_build, version AS alias FROM installs LEFT JOIN build_aliases USING (app_build)
