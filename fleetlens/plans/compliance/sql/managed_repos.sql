SELECT * FROM {{repos_in_scope}} WHERE repo IN (SELECT repo FROM repo_files WHERE path = 'manifest.json')
