SELECT id, app_build, version, rule FROM installs JOIN {{build_labels}} ON app_build IS NOT DISTINCT FROM build
